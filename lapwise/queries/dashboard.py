"""Dashboard queries over the stored activity history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapwise.plans import dashboard
from lapwise.queries import sql
from lapwise.runtime import new_scratch_path
from lapwise.sources.dataset import load_stored_activities

# Plan and date range filters for the default dashboard.
PLANS = ("Prépa Semi Brumeval", "Prépa Marathon Sauveval", "Prépa 10 km Tilmval")
FIRST_DAY = date(2024, 1, 10)
LAST_DAY = date(2024, 12, 18)

_SELECTION_PREDICATE = (
    f"prepa_name IN {PLANS} AND start::DATE BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'"
)


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each athlete trained in each week of each plan."""
    return dashboard.weekly_summary(load_stored_activities(spark, data_dir))


WEEKLY_SUMMARY_SQL = f"""
SELECT athlete, prepa_name, week_no, {sql.WEEKLY_MEASURES}
FROM {sql.STORED_ACTIVITIES} WHERE prepa_name IS NOT NULL GROUP BY ALL
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables for the selected plans and date range, and return the KPIs."""
    output_dir = new_scratch_path(spark, "dashboard")
    return dashboard.refresh_dashboard(
        load_stored_activities(spark, data_dir), PLANS, FIRST_DAY, LAST_DAY, output_dir
    )


DASHBOARD_REFRESH_SQL = f"""
WITH selected AS (
    SELECT *, row_number() OVER (PARTITION BY athlete, prepa_id, week_no) AS nth_in_week
    FROM (SELECT *, {sql.WEEK_TOTAL} FROM {sql.STORED_ACTIVITIES}) WHERE {_SELECTION_PREDICATE}
)
SELECT athlete, count(*) AS sessions, coalesce(sum(distance), 0) AS total_distance,
    avg(total_weekly_volume) AS mean_weekly_volume,
    avg(total_weekly_volume) FILTER (nth_in_week = 1) AS mean_of_weeks
FROM selected GROUP BY athlete
"""


def filter_plan_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter activities to the selected plans and date range."""
    return dashboard.filter_activities(
        load_stored_activities(spark, data_dir), PLANS, FIRST_DAY, LAST_DAY
    )


FILTER_PLAN_PERIOD_SQL = f"""
SELECT {sql.ACTIVITY_FIELDS}, prepa_id, prepa_name, start::DATE AS date
FROM {sql.STORED_ACTIVITIES} WHERE {_SELECTION_PREDICATE}
"""


def plan_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plan names available to each athlete."""
    return dashboard.list_plan_choices(load_stored_activities(spark, data_dir))


PLAN_CHOICES_SQL = f"""
SELECT athlete, prepa_name, count(*) AS sessions FROM {sql.STORED_ACTIVITIES} GROUP BY ALL
"""


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's earliest and latest activity dates."""
    return dashboard.date_bounds(load_stored_activities(spark, data_dir))


DATE_BOUNDS_SQL = f"""
SELECT athlete, min(start)::DATE AS date_min, max(start)::DATE AS date_max,
    max(start) AS latest_start
FROM {sql.STORED_ACTIVITIES} GROUP BY athlete
"""


def session_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each athlete's sessions by type."""
    return dashboard.session_type_share(load_stored_activities(spark, data_dir))


SESSION_TYPE_SHARE_SQL = f"""
SELECT athlete, type_seance, count(*) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY athlete) AS share
FROM {sql.STORED_ACTIVITIES} WHERE type_seance IS NOT NULL GROUP BY athlete, type_seance
"""


def speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series of average speed for each athlete."""
    return dashboard.speed_trend(load_stored_activities(spark, data_dir))


SPEED_TREND_SQL = f"""
SELECT id, athlete, row_number() OVER (PARTITION BY athlete ORDER BY start, id) AS position,
    start::DATE AS date, average_speed
FROM {sql.STORED_ACTIVITIES} WHERE start IS NOT NULL
"""


def recent_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each athlete's activities by start time, most recent first."""
    display_cols = ("start_date_local", "name", "distance")
    ranked = dashboard.rank_by_recency(
        load_stored_activities(spark, data_dir).select("id", "athlete", *display_cols)
    )
    return ranked.select("id", "athlete", "position", *display_cols)


RECENT_FIRST_SQL = """
SELECT id, athlete,
    row_number() OVER (PARTITION BY athlete ORDER BY start_date_local DESC NULLS LAST, id)
        AS position,
    start_date_local, name, distance
FROM stored_activities
"""
