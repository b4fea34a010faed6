"""Streaming queries over the activity and lap feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapwise import schemas
from lapwise.functions.numbers import stored_unit_columns
from lapwise.operators.columns import conform_to_schema, create_empty_dataframe
from lapwise.operators.keys import exclude_existing_keys
from lapwise.plans.dashboard import (
    SUMMARY_INPUTS,
    add_up_weeks,
    compute_weekly_contributions,
)
from lapwise.plans.plan_ids import PER_NAME
from lapwise.plans.sync import sync_feeds
from lapwise.plans.volumes import PLAN_WEEK_KEYS
from lapwise.plans.zones import add_up_zones, compute_zone_contributions, zone_profiles
from lapwise.sources.store import Store
from lapwise.sources.tables import Table
from lapwise.streaming.runner import for_each_batch, for_each_deduplicated_batch, start


def start_sync(
    feed_df: DataFrame,
    read_lap_feed: Callable[[], DataFrame],
    store: Store,
    trigger_interval: str | None = None,
    rule: str = PER_NAME,
) -> StreamingQuery:
    """Sync each micro-batch of activities into ``store``, with the laps available at that time.

    The ledger is the only state, so replaying a batch after a restart is idempotent.
    """

    def sync_batch(batch_df: DataFrame, _: int) -> None:
        sync_feeds(store, batch_df, read_lap_feed(), rule=rule)

    return start(
        store.spark, for_each_batch(feed_df, sync_batch), store.root, trigger_interval
    )


def new_activity_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for `start_new_activities`."""
    return Table(spark, path, schemas.ACTIVITY_FEED, ["id"])


def start_new_activities(
    feed_df: DataFrame, ledger: Table, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each activity not in ``ledger`` exactly once, keeping the first record to arrive."""

    def append_batch(deduplicated_df: DataFrame, batch_id: int) -> None:
        table.append(
            exclude_existing_keys(
                deduplicated_df, ledger.read(deduplicated_df.select("id"))
            ),
            batch_id,
        )

    input_df = conform_to_schema(feed_df, table.schema)
    return start(
        table.spark,
        for_each_deduplicated_batch(input_df, append_batch),
        table.folder.path,
        trigger_interval,
    )


def weekly_summary_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for `start_weekly_summary`, with a sum and count for each mean."""
    summary_df = add_up_weeks(
        compute_weekly_contributions(
            create_empty_dataframe(spark, schemas.ACTIVITY_FIELDS)
        )
    )
    return Table(spark, path, summary_df.schema, PLAN_WEEK_KEYS, PLAN_WEEK_KEYS)


def start_weekly_summary(
    feed_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate each activity into its plan week summary exactly once, however late it arrives."""

    def upsert_batch(deduplicated_df: DataFrame, batch_id: int) -> None:
        contributions_df = compute_weekly_contributions(
            deduplicated_df.withColumns(stored_unit_columns())
        )
        _upsert_totals(table, contributions_df, add_up_weeks, batch_id)

    input_df = feed_df.select("id", "arrival", *SUMMARY_INPUTS)
    return start(
        table.spark,
        for_each_deduplicated_batch(input_df, upsert_batch),
        table.folder.path,
        trigger_interval,
    )


def zone_profile_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for `start_zone_profiles`."""
    profiles_df = zone_profiles(create_empty_dataframe(spark, schemas.LAP_FIELDS))
    return Table(spark, path, profiles_df.schema, ["activity"], ["activity"])


def start_zone_profiles(
    feed_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate each lap into its activity's zone profile exactly once, however late it arrives."""

    def upsert_batch(deduplicated_df: DataFrame, batch_id: int) -> None:
        _upsert_totals(
            table, compute_zone_contributions(deduplicated_df), add_up_zones, batch_id
        )

    input_df = feed_df.select("id", "arrival", "activity", "distance", "pace_zone")
    return start(
        table.spark,
        for_each_deduplicated_batch(input_df, upsert_batch),
        table.folder.path,
        trigger_interval,
    )


def _upsert_totals(
    table: Table,
    contributions_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Upsert the totals for the keys in a batch. The batch id prevents double counting on replay."""
    existing_df = table.read(matching=contributions_df.select(*table.key).distinct())
    table.upsert(
        aggregate(existing_df.unionByName(contributions_df, allowMissingColumns=True)),
        batch_id,
    )
