"""Training plan reports: summaries, adherence, volume progression and weekly alerts.

Activities are aggregated by week first, so a window partition only holds the weeks of one plan.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, expr, inline

from lapwise.functions.numbers import total
from lapwise.functions.times import start_date
from lapwise.functions.titles import with_title_parts
from lapwise.operators.keys import lookup
from lapwise.operators.quartiles import approx_quartiles
from lapwise.plans.volumes import (
    PLAN_WEEK_KEYS,
    filter_plan_activities,
    aggregate_volume_by_plan_name,
)

_PLAN_WEEK_WINDOW = "OVER (PARTITION BY athlete, prepa_name ORDER BY week_no)"


@dataclass(frozen=True)
class AlertThresholds:
    """Weekly alert thresholds, as ratios to the previous week or to the planned session count."""

    volume_spike: float = 1.3
    volume_drop: float = 0.5
    intensity_spike: float = 1.5
    least_adherence: float = 0.75


def _get_previous_week_value(column: str) -> Column:
    """Return the value of ``column`` in week ``week_no - 1``, or null if that week is missing."""
    is_consecutive = f"lag(week_no) {_PLAN_WEEK_WINDOW} = week_no - 1"
    return expr(f"if({is_consecutive}, lag({column}) {_PLAN_WEEK_WINDOW}, NULL)")


def summarize_plans(activities: DataFrame) -> DataFrame:
    """Summarize dates, sessions, weeks, distance and peak weekly volume per athlete and plan."""
    weekly_stats = (
        filter_plan_activities(activities)
        .withColumn("date", start_date())
        .groupBy(*PLAN_WEEK_KEYS)
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("count(*) AS sessions"),
            total("distance"),
        )
    )
    return weekly_stats.groupBy("athlete", "prepa_name").agg(
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
        total("sessions"),
        expr("count_if(week_no > 0) AS weeks"),
        total("distance", "total_distance"),
        expr("max(distance) FILTER (WHERE week_no > 0) AS peak_weekly_volume"),
    )


def compute_plan_adherence(activities: DataFrame) -> DataFrame:
    """Compare completed sessions in each numbered week with the planned count from its titles."""
    sessions = (
        with_title_parts(
            filter_plan_activities(activities), "session_no", "sessions_per_week"
        )
        .filter("week_no > 0")
        .groupBy(*PLAN_WEEK_KEYS, "session_no")
        .agg(expr("count(*) AS copies"), expr("max(sessions_per_week) AS announced"))
    )
    planned_sql = f"bigint(max(announced) OVER (PARTITION BY {', '.join(PLAN_WEEK_KEYS)})) AS planned"
    return (
        sessions.selectExpr("*", planned_sql)
        .groupBy(*PLAN_WEEK_KEYS)
        .agg(
            total("copies", "logged"),
            expr("max(planned) AS planned"),
            expr("count_if(session_no BETWEEN 1 AND planned) AS done"),
        )
        .selectExpr(
            "*", "planned - done AS missed", "try_divide(done, planned) AS adherence"
        )
    )


def compute_volume_change(activities: DataFrame) -> DataFrame:
    """Compute week-over-week distance change and the plan's running total per numbered week."""
    return (
        aggregate_volume_by_plan_name(activities)
        .filter("week_no > 0")
        .withColumn("previous_volume", _get_previous_week_value("total_weekly_volume"))
        .selectExpr(
            *PLAN_WEEK_KEYS,
            "total_weekly_volume",
            "previous_volume",
            "try_divide(total_weekly_volume, previous_volume) AS ratio",
            f"sum(total_weekly_volume) {_PLAN_WEEK_WINDOW} AS plan_volume_to_date",
        )
    )


def compute_weekly_volume_quartiles(activities: DataFrame) -> DataFrame:
    """Compute approximate distance quartiles per plan and numbered week, across athletes."""
    weekly_volumes = aggregate_volume_by_plan_name(activities).filter("week_no > 0")
    quartiles = approx_quartiles(
        weekly_volumes, ["prepa_name", "week_no"], "total_weekly_volume"
    )
    return quartiles.withColumnRenamed("size", "athletes")


def generate_weekly_alerts(
    activities: DataFrame, limits: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return one row per numbered plan week and ``alert``, with its ``value`` and ``baseline``.

    * ``volume_spike``, ``volume_drop``: distance in km vs. the previous week;
    * ``intensity_spike``: total effort vs. the previous week;
    * ``missed_sessions``: completed vs. planned sessions;
    * ``skipped_weeks``: week number vs. that of the last week with any session.
    """
    weekly_stats = (
        filter_plan_activities(activities)
        .filter("week_no > 0")
        .groupBy(*PLAN_WEEK_KEYS)
        .agg(
            F.min(start_date()).alias("date"),
            total("distance"),
            total("suffer_score", "effort"),
        )
        .withColumns(
            {
                "last_distance": _get_previous_week_value("distance"),
                "last_effort": _get_previous_week_value("effort"),
                "last_week": expr(f"lag(week_no) {_PLAN_WEEK_WINDOW}"),
            }
        )
    )
    adherence = compute_plan_adherence(activities).select(
        *PLAN_WEEK_KEYS, "planned", "done"
    )
    alert_exprs = [
        _build_alert(
            "volume_spike",
            ("distance", "last_distance"),
            f"distance > {limits.volume_spike} * last_distance",
            "Distance rose to %.1f km from %.1f km the week before",
        ),
        _build_alert(
            "volume_drop",
            ("distance", "last_distance"),
            f"distance < {limits.volume_drop} * last_distance",
            "Distance fell to %.1f km from %.1f km the week before",
        ),
        _build_alert(
            "intensity_spike",
            ("effort", "last_effort"),
            f"effort > {limits.intensity_spike} * last_effort",
            "Effort rose to %.0f from %.0f the week before",
        ),
        _build_alert(
            "missed_sessions",
            ("done", "planned"),
            f"done < {limits.least_adherence} * planned",
            "Only %.0f of %.0f planned sessions were done",
        ),
        _build_alert(
            "skipped_weeks",
            ("week_no", "last_week"),
            "week_no - last_week > 1",
            "Week %.0f is the first with a session since week %.0f",
        ),
    ]
    triggered_alerts = inline(array_compact(array(*alert_exprs)))
    return lookup(weekly_stats, adherence, PLAN_WEEK_KEYS).select(
        *PLAN_WEEK_KEYS, "date", triggered_alerts
    )


def _build_alert(
    name: str, compared_columns: tuple[str, str], condition: str, message: str
) -> Column:
    """Return an alert struct if ``condition`` holds and the baseline is positive, else null."""
    value, baseline = (f"double({column})" for column in compared_columns)
    return expr(f"""if({baseline} > 0 AND {condition},
               struct('{name}' AS alert, {value} AS value, {baseline} AS baseline,
                      format_string('{message}', {value}, {baseline}) AS message),
               NULL)""")
