"""Weekly training volume. Weeks are plan weeks parsed from the title, never calendar weeks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lapwise.functions.numbers import total
from lapwise.functions.titles import with_title_parts
from lapwise.operators.keys import lookup
from lapwise.operators.ordering import Descending, with_row_number, with_running_sum
from lapwise.runtime import run_concurrently, scratch_table
from lapwise.schemas import DOUBLE, INT, LONG, PLAN_WEEK, STRING, build_schema
from lapwise.sources.tables import Table

PLAN_WEEK_KEYS = ["athlete", "prepa_name", "week_no"]
WEEKLY_INPUTS = ["id", "athlete", "prepa_id", "name", "start_date_local", "distance"]
WEEKLY_COLUMNS = ["cumul_weekly_volume", "total_weekly_volume"]
_SESSION_ORDER = ["session_no", "start_date_local", "id"]
PLAN_ORDER = [Descending("prepa_id"), Descending("week_no"), *_SESSION_ORDER]

WEEKLY_VOLUMES_SCHEMA = build_schema(
    athlete=LONG,
    prepa_name=STRING,
    week_no=INT,
    sessions=LONG,
    total_weekly_volume=DOUBLE,
)
WEEKLY_SESSIONS_SCHEMA = build_schema(
    id=LONG, athlete=LONG, prepa_name=STRING, week_no=INT, distance=DOUBLE
)


def filter_plan_activities(activities: DataFrame) -> DataFrame:
    """Return the activities whose title names a plan, adding ``prepa_name`` and ``week_no``."""
    return with_title_parts(activities, "prepa_name", "week_no").filter(
        "prepa_name IS NOT NULL"
    )


def with_weekly_volume(activities: DataFrame) -> DataFrame:
    """Add or replace the cumulative and total weekly distance, ``week_no`` and ``session_no``.

    Both distances are null when the plan id is null. The cumulative distance is also null when
    the session's distance is null.
    """
    sessions = with_title_parts(
        activities.drop(*WEEKLY_COLUMNS), "week_no", "session_no"
    )
    with_totals = with_running_sum(
        sessions, PLAN_WEEK, _SESSION_ORDER, "distance", *WEEKLY_COLUMNS
    )
    return with_totals.withColumns(
        {
            "cumul_weekly_volume": expr(
                "if(prepa_id IS NULL OR distance IS NULL, NULL, cumul_weekly_volume)"
            ),
            "total_weekly_volume": expr(
                "if(prepa_id IS NULL, NULL, total_weekly_volume)"
            ),
        }
    )


def refresh_weekly_columns(*dfs: DataFrame) -> DataFrame:
    """Union wide DataFrames and recompute their weekly volume, sorting only the required columns.

    Each input is joined before the union to avoid shuffling one already partitioned by id.
    """
    weekly_inputs = reduce(
        DataFrame.union, (df.selectExpr(*WEEKLY_INPUTS) for df in dfs)
    )
    weekly_volumes = with_weekly_volume(weekly_inputs).selectExpr("id", *WEEKLY_COLUMNS)
    joined_dfs = (
        df.drop(*WEEKLY_COLUMNS).join(weekly_volumes, "id", "left") for df in dfs
    )
    return reduce(DataFrame.unionByName, joined_dfs)


def rank_in_plan_order(activities: DataFrame) -> DataFrame:
    """Add weekly volume and a per-athlete ``position``, with the latest plan and week first."""
    return with_row_number(
        with_weekly_volume(activities), ["athlete"], PLAN_ORDER, "position"
    )


def aggregate_volume_by_plan_id(activities: DataFrame) -> DataFrame:
    """Return the total distance and session count per athlete, plan id and week."""
    return (
        with_title_parts(activities.filter("prepa_id IS NOT NULL"), "week_no")
        .groupBy(*PLAN_WEEK)
        .agg(total("distance", "total_weekly_volume"), expr("count(*) AS sessions"))
    )


def aggregate_volume_by_plan_name(activities: DataFrame) -> DataFrame:
    """Return the session count and total distance per athlete, plan name and week."""
    return _aggregate_by_week(filter_plan_activities(activities))


def _aggregate_by_week(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*PLAN_WEEK_KEYS).agg(
        expr("count(*) AS sessions"), total("distance", "total_weekly_volume")
    )


class WeeklyVolumeStore:
    """Store for `aggregate_volume_by_plan_name` results (``weeks``) and their source ``sessions``.

    Both tables are bucketed by week, so an incremental update reads only the affected buckets and
    never scans the activity history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.weeks = Table(
            spark,
            f"{root}/weeks",
            WEEKLY_VOLUMES_SCHEMA,
            PLAN_WEEK_KEYS,
            PLAN_WEEK_KEYS,
        )
        self.sessions = Table(
            spark,
            f"{root}/sessions",
            WEEKLY_SESSIONS_SCHEMA,
            ["id", *PLAN_WEEK_KEYS],
            PLAN_WEEK_KEYS,
        )

    def rebuild(self, history: DataFrame) -> None:
        """Overwrite both tables from the full activity history."""
        sessions = filter_plan_activities(history).select(WEEKLY_SESSIONS_SCHEMA.names)
        run_concurrently(
            history.sparkSession,
            lambda: self.sessions.replace(sessions),
            lambda: self.weeks.replace(_aggregate_by_week(sessions)),
        )

    def apply(self, batch: DataFrame) -> DataFrame:
        """Upsert the weeks affected by ``batch`` and return every stored week with its outcome.

        Affected weeks are recomputed rather than incremented, so applying a batch of activities
        is idempotent.
        """
        previous_weeks = self.weeks.read()
        sessions = scratch_table(
            filter_plan_activities(batch).select(WEEKLY_SESSIONS_SCHEMA.names)
        )
        self.sessions.upsert(sessions)
        self.weeks.upsert(
            _aggregate_by_week(
                self.sessions.read(sessions.select(*PLAN_WEEK_KEYS).distinct())
            )
        )
        previous_totals = previous_weeks.toDF(
            *PLAN_WEEK_KEYS, "old_sessions", "old_volume"
        )
        return lookup(self.weeks.read(), previous_totals, PLAN_WEEK_KEYS).selectExpr(
            *WEEKLY_VOLUMES_SCHEMA.names,
            "old_volume",
            """CASE WHEN old_sessions IS NULL THEN 'inserted'
                    WHEN old_sessions != sessions THEN 'updated'
                    ELSE 'unchanged' END AS outcome""",
        )
