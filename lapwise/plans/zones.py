"""Pace-zone profiles for laps, activities and groups of activities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lapwise.functions.numbers import total
from lapwise.functions.titles import with_title_parts
from lapwise.functions.zones import zone_distances, zone_shares, zone_totals
from lapwise.operators.columns import conform_to_schema
from lapwise.schemas import LAP_FIELDS, ZONE_COLUMNS, ZONE_SHARE_COLUMNS


def enrich_laps(laps: DataFrame) -> DataFrame:
    """Conform laps to the storage schema, without converting units, and add five zone distances."""
    return conform_to_schema(laps, LAP_FIELDS).withColumns(zone_distances())


def compute_zone_contributions(laps: DataFrame) -> DataFrame:
    """Add each lap's contribution to its activity profile: a count of 1 and its zone distances."""
    return laps.withColumns({"laps": expr("1L"), **zone_distances()})


def add_up_zones(contributions: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum the output of `compute_zone_contributions` per activity.

    The result can be re-aggregated with later contributions.
    """
    return (
        contributions.groupBy("activity")
        .agg(total("laps"), total("distance"), *aggregates, *zone_totals())
        .withColumns(zone_shares("distance"))
    )


def zone_profiles(laps: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the lap count, total and per-zone metres, and zone shares for each ``activity``."""
    return add_up_zones(compute_zone_contributions(laps), *aggregates)


def compute_zone_profiles_with_start(laps: DataFrame) -> DataFrame:
    """Return `zone_profiles` with each activity's first non-null start time in lap order."""
    first_start = expr(
        """min_by(start_date_local, struct(lap_index IS NULL, lap_index, id))
           FILTER (WHERE start_date_local IS NOT NULL) AS start_date_local"""
    )
    return zone_profiles(laps, first_start)


def with_zone_profile(activities: DataFrame, laps: DataFrame) -> DataFrame:
    """Add or replace the ten zone columns. They are null, not 0, for an activity without laps."""
    columns = ZONE_COLUMNS + ZONE_SHARE_COLUMNS
    profiles = zone_profiles(laps).selectExpr("activity AS id", *columns)
    return activities.drop(*columns).join(profiles, "id", "left")


def compute_zone_distribution(
    activities: DataFrame, laps: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the distribution of lap distance across zones per athlete and ``group_cols``.

    ``group_cols`` are parsed from the title. Activities with no laps or with a null grouping
    column are excluded.
    """
    labelled = (
        with_title_parts(activities, *group_cols)
        .select("id", "athlete", *group_cols)
        .dropna(subset=group_cols)
    )
    return (
        labelled.join(zone_profiles(laps), expr("id = activity"))
        .groupBy("athlete", *group_cols)
        .agg(
            expr("count(*) AS sessions"),
            total("distance", "lap_distance"),
            *zone_totals()
        )
        .withColumns(zone_shares("lap_distance"))
    )
