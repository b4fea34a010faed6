"""Descriptive analysis of sessions: by type, by day and by heart rate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, weekday

from lapwise.functions.numbers import total
from lapwise.functions.times import parse_service_timestamp, start_date
from lapwise.functions.titles import lower_case, with_title_parts
from lapwise.operators.keys import lookup
from lapwise.operators.quartiles import approx_quartiles, exact_quartiles, value_counts
from lapwise.runtime import materialize

ATHLETE_TYPE_KEYS = ["athlete", "type_seance"]

# The outlier fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def filter_sessions_with_type(activities: DataFrame) -> DataFrame:
    """Return the activities whose title contains a session type, added as ``type_seance``."""
    return with_title_parts(activities, "type_seance").filter("type_seance IS NOT NULL")


def sum_distance_by_type(activities: DataFrame) -> DataFrame:
    """Sum distance per athlete and session type."""
    return (
        filter_sessions_with_type(activities)
        .groupBy(*ATHLETE_TYPE_KEYS)
        .agg(total("distance"))
    )


def count_type_spellings(activities: DataFrame) -> DataFrame:
    """Count sessions and distinct spellings per case-insensitive session type."""
    return (
        filter_sessions_with_type(activities)
        .groupBy("type_seance")
        .agg(expr("count(*) AS sessions"))
        .groupBy(lower_case(col("type_seance")).alias("type_lower"))
        .agg(total("sessions"), expr("count(*) AS spellings"))
    )


def count_sessions_by_weekday(activities: DataFrame) -> DataFrame:
    """Count sessions per athlete and day of the week (Monday is 0)."""
    weekdays = activities.select("athlete", weekday(start_date()).alias("weekday"))
    counts = weekdays.groupBy("athlete", "weekday").agg(
        expr("count(weekday) AS sessions")
    )
    return counts.filter("sessions > 0")


def compute_distance_trend(activities: DataFrame) -> DataFrame:
    """Return the average distance per athlete and start time, along with the year."""
    return (
        activities.select(
            "athlete", parse_service_timestamp().alias("start"), "distance"
        )
        .dropna(subset=["start", "distance"])
        .groupBy("athlete", "start")
        .agg(expr("year(start) AS year"), expr("avg(distance) AS distance"))
    )


def get_duration_distance_points(activities: DataFrame) -> DataFrame:
    """Return each session's moving time in seconds, distance and session type, if any."""
    metric_columns = ["moving_time", "distance"]
    sessions = with_title_parts(activities.dropna(subset=metric_columns), "type_seance")
    return sessions.select("id", "athlete", *metric_columns, "type_seance")


def _outlier_side_sql(column: str) -> str:
    fence_offset = f"{IQR_MULTIPLIER}d * (q3 - q1)"
    return f"""CASE WHEN (q1 - {fence_offset}) - {column} > {FENCE_TOLERANCE} THEN 'low'
                    WHEN {column} - (q3 + {fence_offset}) > {FENCE_TOLERANCE} THEN 'high' END"""


def _count_heartrate_values(activities: DataFrame) -> DataFrame:
    return value_counts(
        filter_sessions_with_type(activities), ATHLETE_TYPE_KEYS, "average_heartrate"
    )


def compute_heartrate_box_stats(activities: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of average heart rate per athlete and session type."""
    counts = materialize(_count_heartrate_values(activities))
    return (
        lookup(counts, exact_quartiles(counts, ATHLETE_TYPE_KEYS), ATHLETE_TYPE_KEYS)
        .selectExpr("*", f"{_outlier_side_sql('value')} IS NULL AS inside")
        .groupBy(*ATHLETE_TYPE_KEYS, expr("size AS sessions"), "q1", "median", "q3")
        .agg(
            expr("min(value) FILTER (WHERE inside) AS whisker_low"),
            expr("max(value) FILTER (WHERE inside) AS whisker_high"),
            total("if(inside, 0, copies)", "outliers"),
        )
    )


def find_heartrate_outliers(activities: DataFrame) -> DataFrame:
    """Return sessions outside the fences of `compute_heartrate_box_stats`, labelled low or high."""
    quartiles = exact_quartiles(
        _count_heartrate_values(activities), ATHLETE_TYPE_KEYS
    ).drop("size", "median")
    sessions = filter_sessions_with_type(activities).select(
        "id", *ATHLETE_TYPE_KEYS, "average_heartrate"
    )
    return (
        lookup(
            sessions.dropna(subset="average_heartrate"), quartiles, ATHLETE_TYPE_KEYS
        )
        .selectExpr("*", f"{_outlier_side_sql('average_heartrate')} AS side")
        .filter("side IS NOT NULL")
    )


def compute_heartrate_quartiles(activities: DataFrame) -> DataFrame:
    """Compute approximate quartiles of average heart rate per session type, across all athletes."""
    quartiles = approx_quartiles(
        filter_sessions_with_type(activities), ["type_seance"], "average_heartrate"
    )
    return quartiles.withColumnRenamed("size", "sessions")
