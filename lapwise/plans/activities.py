"""Transform raw feed records into the stored activity schema."""

from pyspark.sql import Column, DataFrame

from lapwise import schemas
from lapwise.functions.numbers import pace_and_duration_columns, stored_unit_columns
from lapwise.functions.titles import with_title_parts
from lapwise.operators.columns import conform_to_schema, create_empty_dataframe
from lapwise.operators.keys import first_per_key
from lapwise.plans.plan_ids import PER_NAME, with_plan_ids
from lapwise.plans.volumes import refresh_weekly_columns
from lapwise.plans.zones import with_zone_profile


def deduplicate_feed(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the first record to arrive for each id, ignoring later duplicates even if edited."""
    return first_per_key(feed, ["id"], ["arrival"], *aggregates)


def transform_activities(
    raw_activities: DataFrame,
    laps: DataFrame,
    history: DataFrame | None = None,
    plan_id_rule: str = PER_NAME,
) -> DataFrame:
    """Compute all stored columns except the two weekly ones for deduplicated raw activities."""
    if history is None:
        history = create_empty_dataframe(
            raw_activities.sparkSession, schemas.BASE_ACTIVITIES
        )
    return enrich_activities(
        to_base_activities(raw_activities, history, plan_id_rule), laps
    )


def to_base_activities(
    raw_activities: DataFrame, history: DataFrame, plan_id_rule: str = PER_NAME
) -> DataFrame:
    """Convert units and assign plan ids. Apply only once per activity."""
    converted_df = conform_to_schema(
        raw_activities, schemas.ACTIVITY_FIELDS
    ).withColumns(stored_unit_columns())
    return with_plan_ids(converted_df, history, plan_id_rule).drop(
        "prepa_name", "known"
    )


def enrich_activities(activities: DataFrame, laps: DataFrame) -> DataFrame:
    """Derive title parts, pace and zone columns from each activity and its laps.

    Units and plan ids are unchanged, so this is idempotent and safe to apply to stored rows.
    """
    with_zones_df = with_zone_profile(
        conform_to_schema(activities, schemas.BASE_ACTIVITIES), laps
    )
    enriched_df = with_title_parts(with_zones_df).withColumns(
        pace_and_duration_columns()
    )
    return enriched_df.selectExpr(*schemas.TRANSFORMED_ACTIVITIES.names)


def rebuild_activities(activities: DataFrame, laps: DataFrame) -> DataFrame:
    """Recompute all derived columns, including the weekly ones, for a full activity history."""
    return refresh_weekly_columns(enrich_activities(activities, laps))
