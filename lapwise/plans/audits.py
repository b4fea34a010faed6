"""Read-only data quality checks for the stored tables and feeds."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lapwise.functions.numbers import METRES_PER_KM, metres_to_km, total
from lapwise.functions.times import utc_date
from lapwise.functions.titles import SEPARATOR, SESSION_PATTERN, WEEK_PATTERN
from lapwise.operators.keys import last_per_key
from lapwise.plans.zones import zone_profiles
from lapwise.schemas import ZONE_COLUMNS

DISTANCE_TOLERANCE_KM = 1e-6

# A HyperLogLog sketch has 2 ** SKETCH_BITS registers, which gives a standard error of 0.8%.
SKETCH_BITS = 14


def _audit_tables(tables: Mapping[str, DataFrame], audit_fn) -> DataFrame:
    reports = (
        audit_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, reports)


def audit_id_uniqueness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report exact counts of rows, distinct ids and duplicated ids for each table."""

    def audit_table(df: DataFrame) -> DataFrame:
        id_counts_df = df.groupBy("id").agg(expr("count(*) AS copies"))
        return id_counts_df.agg(
            total("copies", "row_count"),
            expr("count(id) AS distinct_ids"),
            expr("count_if(copies > 1) AS repeated_ids"),
        )

    return _audit_tables(tables, audit_table).selectExpr(
        "*", "row_count = distinct_ids AS is_unique"
    )


def estimate_feed_cardinalities(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct ids and athletes for each feed, by UTC day and overall."""

    def audit_feed(feed: DataFrame) -> DataFrame:
        daily_df = feed.groupBy(utc_date("fetched_at").cast("string").alias("day")).agg(
            expr("count(*) AS row_count"),
            expr(f"hll_sketch_agg(id, {SKETCH_BITS}) AS ids"),
            expr(f"hll_sketch_agg(athlete, {SKETCH_BITS}) AS athletes"),
        )
        by_period = daily_df.selectExpr(
            "*", "explode(array(day, 'all')) AS period"
        ).groupBy("period")
        # Union each sketch with itself so the estimate does not depend on insertion order.
        return by_period.agg(
            total("row_count"),
            expr("hll_union_agg(ids) AS ids"),
            expr("hll_union_agg(athletes) AS athletes"),
        ).selectExpr(
            "period",
            "row_count",
            "hll_sketch_estimate(hll_union(ids, ids)) AS distinct_ids",
            "hll_sketch_estimate(hll_union(athletes, athletes)) AS distinct_athletes",
        )

    return _audit_tables(feeds, audit_feed)


def audit_store_consistency(
    activities: DataFrame, laps: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Check referential integrity across the tables, returning a row per activity and finding."""
    references_df = (
        activities.selectExpr("id", "'activities' AS source")
        .union(laps.selectExpr("activity", "'laps'"))
        .union(ledger.selectExpr("id", "'ledger'"))
    )
    return (
        references_df.groupBy("id")
        .agg(
            expr("some(source = 'activities') AS stored"),
            expr("some(source = 'ledger') AS recorded"),
            expr("count_if(source = 'laps') AS laps"),
        )
        .selectExpr(
            "id",
            """explode(array_compact(array(
                   if(stored AND NOT recorded, 'not_in_ledger', NULL),
                   if(recorded AND NOT stored, 'ledger_only', NULL),
                   if(stored AND laps = 0, 'no_laps', NULL),
                   if(laps > 0 AND NOT stored, 'orphan_laps', NULL)))) AS finding""",
            "laps",
        )
    )


def find_source_edits(activities: DataFrame, feed: DataFrame) -> DataFrame:
    """Find stored activities whose title, distance or kudos differ from the latest feed record."""
    source_df = feed.select(
        "id", "arrival", "name", metres_to_km().alias("distance"), "kudos_count"
    )
    latest_df = last_per_key(source_df, ["id"], ["arrival"]).alias("source")
    diff_df = (
        activities.alias("stored")
        .join(latest_df, "id")
        .selectExpr(
            "id",
            "athlete",
            "NOT stored.name <=> source.name AS name_changed",
            f"""coalesce(abs(stored.distance - source.distance) > {DISTANCE_TOLERANCE_KM},
                         NOT stored.distance <=> source.distance) AS distance_changed""",
            "NOT stored.kudos_count <=> source.kudos_count AS kudos_changed",
            "stored.name AS stored_name",
            "source.name AS source_name",
            "stored.distance AS stored_distance",
            "source.distance AS source_distance",
        )
    )
    return diff_df.filter("name_changed OR distance_changed OR kudos_changed")


def find_malformed_titles(activities: DataFrame) -> DataFrame:
    """Find titles that do not match the training plan format and flag missing or extra parts."""
    return (
        activities.selectExpr("*", f"split(coalesce(name, ''), '{SEPARATOR}') AS parts")
        .selectExpr(
            "id",
            "athlete",
            "name",
            f"(get(parts, 0) RLIKE '{WEEK_PATTERN}') IS NOT TRUE AS no_week",
            f"(get(parts, 1) RLIKE '{SESSION_PATTERN}') IS NOT TRUE AS no_session",
            "coalesce(get(parts, 2), '') = '' AS no_plan",
            "coalesce(get(parts, 3), '') = '' AS no_type",
            "greatest(size(parts) - 4, 0) AS extra_parts",
        )
        .filter("no_week OR no_session OR no_plan OR no_type OR extra_parts > 0")
    )


def compute_lap_coverage(activities: DataFrame, laps: DataFrame) -> DataFrame:
    """Compare each activity's distance with the totals of all laps and of laps with a pace zone."""
    lap_totals_df = zone_profiles(laps).selectExpr(
        "activity AS id",
        "laps",
        f"distance / {METRES_PER_KM} AS lap_km",
        f"({' + '.join(ZONE_COLUMNS)}) / {METRES_PER_KM} AS zoned_km",
    )
    joined_df = activities.select("id", "athlete", "distance").join(
        lap_totals_df, "id", "left"
    )
    return joined_df.fillna({"laps": 0}).selectExpr(
        "*", "try_divide(lap_km, distance) AS coverage"
    )
