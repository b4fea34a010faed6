"""The tables behind the training dashboard: its choices, its selection and its charts."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lapwise.functions.numbers import round_to_hundredths, total
from lapwise.functions.times import parse_service_timestamp, start_date
from lapwise.functions.titles import title_part, with_title_parts
from lapwise.operators.keys import lookup
from lapwise.operators.ordering import Descending, with_row_number
from lapwise.plans.volumes import (
    PLAN_WEEK_KEYS,
    filter_plan_activities,
    aggregate_volume_by_plan_id,
)
from lapwise.runtime import run_concurrently, materialize
from lapwise.schemas import PLAN_WEEK
from lapwise.sources.tables import publish

SUMMARY_INPUTS = [
    "athlete",
    "name",
    "start_date_local",
    "distance",
    "total_elevation_gain",
    "moving_time",
    "average_speed",
    "suffer_score",
]
_WEEKLY_SUMS = [
    "total_weekly_volume",
    "total_weekly_elevation",
    "total_weekly_time",
    "total_weekly_activities",
    "intensity",
    "speed_sum",
    "speed_count",
]


def list_plan_choices(activities: DataFrame) -> DataFrame:
    """The plan names each athlete can choose from, null included, and their sessions."""
    named = with_title_parts(activities, "prepa_name")
    return named.groupBy("athlete", "prepa_name").agg(expr("count(*) AS sessions"))


def date_bounds(activities: DataFrame) -> DataFrame:
    """The period each athlete can choose from, and their latest start."""
    return (
        activities.select("athlete", parse_service_timestamp().alias("start"))
        .groupBy("athlete")
        .agg(
            expr("date(min(start)) AS date_min"),
            expr("date(max(start)) AS date_max"),
            expr("max(start) AS latest_start"),
        )
    )


def filter_activities(
    activities: DataFrame, plans: Sequence[str], first_day: date, last_day: date
) -> DataFrame:
    """The activities of the chosen plans within a period, both days included; no plans, no rows."""
    dated = activities.withColumns(
        {"prepa_name": title_part("prepa_name"), "date": start_date()}
    )
    # Valid starts sort as text, so this wider test can be pushed into the scan.
    roughly = col("start_date_local").between(
        first_day.isoformat(), f"{last_day.isoformat()}U"
    )
    in_period = expr(f"date BETWEEN DATE '{first_day}' AND DATE '{last_day}'")
    exactly = col("prepa_name").isin(list(plans)) & in_period
    return dated.filter(roughly & exactly)


def key_figures(activities: DataFrame, selection: DataFrame) -> DataFrame:
    """Each athlete's sessions, distance and mean weekly volume within a selection.

    A week's volume counts all its ``activities``, selected or not. ``mean_weekly_volume`` weighs a
    week by its selected sessions and ``mean_of_weeks`` counts it once.
    """
    selected_weeks = (
        with_title_parts(selection, "week_no")
        .groupBy(*PLAN_WEEK)
        .agg(expr("count(*) AS selected"), total("distance"))
    )
    return (
        lookup(selected_weeks, aggregate_volume_by_plan_id(activities), PLAN_WEEK)
        .groupBy("athlete")
        .agg(
            total("selected", "sessions"),
            total("distance", "total_distance"),
            expr(
                """sum(total_weekly_volume * selected)
                   / sum(selected) FILTER (WHERE prepa_id IS NOT NULL) AS mean_weekly_volume"""
            ),
            expr("avg(total_weekly_volume) AS mean_of_weeks"),
        )
    )


def compute_weekly_contributions(activities: DataFrame) -> DataFrame:
    """What each activity adds to the summary of its plan week."""
    dated = filter_plan_activities(activities).withColumn("date", start_date())
    return dated.selectExpr(
        *PLAN_WEEK_KEYS,
        "date",
        "distance AS total_weekly_volume",
        "total_elevation_gain AS total_weekly_elevation",
        "moving_time AS total_weekly_time",
        "1L AS total_weekly_activities",
        "suffer_score AS intensity",
        "average_speed AS speed_sum",
        "bigint(average_speed IS NOT NULL) AS speed_count",
    )


def add_up_weeks(contributions: DataFrame) -> DataFrame:
    """Sum `weekly_contributions`. The result can itself be added to later contributions."""
    weeks = contributions.groupBy(*PLAN_WEEK_KEYS)
    return weeks.agg(expr("min(date) AS date"), *map(total, _WEEKLY_SUMS)).selectExpr(
        *PLAN_WEEK_KEYS,
        "date",
        *_WEEKLY_SUMS[:3],
        "try_divide(speed_sum, speed_count) AS average_weekly_speed",
        *_WEEKLY_SUMS[3:],
    )


def weekly_summary(activities: DataFrame) -> DataFrame:
    """Per athlete, plan and week: first day, distance, climb, time, speed, sessions and effort."""
    return add_up_weeks(compute_weekly_contributions(activities)).drop(
        "speed_sum", "speed_count"
    )


def session_type_share(activities: DataFrame) -> DataFrame:
    """Each athlete's sessions per type, and their share of the sessions that have a type."""
    counts = (
        with_title_parts(activities, "type_seance")
        .filter("type_seance IS NOT NULL")
        .groupBy("athlete", "type_seance")
        .agg(expr("count(*) AS sessions"))
    )
    typed = counts.groupBy("athlete").agg(total("sessions", "typed"))
    return lookup(counts, typed, ["athlete"]).selectExpr(
        *counts.columns, "sessions / typed AS share"
    )


def speed_trend(activities: DataFrame) -> DataFrame:
    """Each athlete's average speed by date, numbered in order of start."""
    timed = activities.select(
        "id", "athlete", parse_service_timestamp().alias("start"), "average_speed"
    )
    series = with_row_number(
        timed.dropna(subset="start"), ["athlete"], ["start", "id"], "position"
    )
    return series.selectExpr(
        "id", "athlete", "position", "date(start) AS date", "average_speed"
    )


def rank_by_recency(activities: DataFrame) -> DataFrame:
    """Add a ``position`` that lists each athlete's newest activity first."""
    newest = [Descending("start_date_local"), "id"]
    return with_row_number(activities, ["athlete"], newest, "position")


def refresh_dashboard(
    activities: DataFrame,
    plans: Sequence[str],
    first_day: date,
    last_day: date,
    root: str,
) -> DataFrame:
    """Save every table of the dashboard under ``root`` and return the exact `key_figures`."""
    chosen = filter_activities(activities, plans, first_day, last_day)
    selection = publish(chosen, f"{root}/activities")

    def save_figures() -> DataFrame:
        figures = materialize(key_figures(activities, selection))
        distances = ("total_distance", "mean_weekly_volume", "mean_of_weeks")
        shown = figures.withColumns(
            {name: round_to_hundredths(col(name)) for name in distances}
        )
        publish(shown, f"{root}/key_figures")
        return figures

    def save_chart(chart) -> None:
        publish(chart(selection), f"{root}/{chart.__name__}")

    charts = [
        partial(save_chart, c)
        for c in (weekly_summary, session_type_share, speed_trend)
    ]
    return run_concurrently(activities.sparkSession, save_figures, *charts)[0]
