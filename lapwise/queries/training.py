"""Training plan and weekly reports over the stored activities."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.plans import plan_ids, training, volumes
from lapwise.queries import sql
from lapwise.sources.dataset import load_stored_activities, load


def update_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stored sessions in plan order and add cumulative and total weekly distance."""
    sessions_df = load_stored_activities(spark, data_dir).select(*volumes.WEEKLY_INPUTS)
    return volumes.rank_in_plan_order(sessions_df).select(
        *("id", "athlete", "position", "prepa_id", "week_no", "session_no"),
        *("distance", *volumes.WEEKLY_COLUMNS),
    )


UPDATE_WEEKLY_VOLUME_SQL = f"""
SELECT id, athlete,
    row_number() OVER (PARTITION BY athlete ORDER BY prepa_id DESC NULLS LAST, week_no DESC,
                       session_no, start_date_local NULLS LAST, id) AS position,
    prepa_id, week_no, session_no, distance, {sql.WEEK_RUNNING_TOTAL}, {sql.WEEK_TOTAL}
FROM {sql.STORED_ACTIVITIES}
"""


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total distance per athlete, plan id and week."""
    return volumes.aggregate_volume_by_plan_id(load_stored_activities(spark, data_dir))


WEEKLY_VOLUME_SQL = f"""
SELECT athlete, prepa_id, week_no, coalesce(sum(distance), 0) AS total_weekly_volume,
    count(*) AS sessions
FROM {sql.STORED_ACTIVITIES} WHERE prepa_id IS NOT NULL GROUP BY ALL
"""


def plan_alias_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alias coverage, including plan names without an alias id and unused aliases."""
    return plan_ids.compute_alias_coverage(
        load_stored_activities(spark, data_dir), load(spark, data_dir, "plan_aliases")
    )


PLAN_ALIAS_COVERAGE_SQL = f"""
SELECT prepa_name, plan_aliases.prepa_id, count(id) AS sessions,
    count(DISTINCT athlete) AS athletes
FROM {sql.STORED_ACTIVITIES} FULL JOIN plan_aliases USING (prepa_name)
WHERE prepa_name IS NOT NULL GROUP BY ALL
"""


def plan_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per athlete and training plan."""
    return training.summarize_plans(load_stored_activities(spark, data_dir))


PLAN_OVERVIEW_SQL = f"""
SELECT athlete, prepa_name, min(start)::DATE AS first_date, max(start)::DATE AS last_date,
    count(*) AS sessions, count(DISTINCT week_no) FILTER (week_no > 0) AS weeks,
    coalesce(sum(distance), 0) AS total_distance,
    max(coalesce(week_km, 0)) FILTER (week_no > 0) AS peak_weekly_volume
FROM (SELECT *, sum(distance) OVER (PARTITION BY athlete, prepa_name, week_no) AS week_km
      FROM {sql.STORED_ACTIVITIES})
WHERE prepa_name IS NOT NULL GROUP BY ALL
"""


def plan_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completed and planned sessions per plan week."""
    return training.compute_plan_adherence(load_stored_activities(spark, data_dir))


PLAN_ADHERENCE_SQL = f"""
SELECT athlete, prepa_name, week_no, count(*) AS logged, max(announced)::BIGINT AS planned,
    count(DISTINCT session_no) FILTER (session_no BETWEEN 1 AND announced) AS done,
    planned - done AS missed, done / nullif(planned, 0) AS adherence
FROM (SELECT *, max(sessions_per_week) OVER (PARTITION BY athlete, prepa_name, week_no) AS announced
      FROM {sql.STORED_ACTIVITIES})
WHERE prepa_name IS NOT NULL AND week_no > 0 GROUP BY athlete, prepa_name, week_no
"""


def weekly_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in distance within each plan."""
    return training.compute_volume_change(load_stored_activities(spark, data_dir))


WEEKLY_VOLUME_CHANGE_SQL = f"""
WITH numbered AS (
    SELECT athlete, prepa_name, week_no, coalesce(sum(distance), 0) AS km
    FROM {sql.STORED_ACTIVITIES} WHERE prepa_name IS NOT NULL AND week_no > 0 GROUP BY ALL
)
SELECT w.athlete, w.prepa_name, w.week_no, w.km AS total_weekly_volume, p.km AS previous_volume,
    w.km / nullif(p.km, 0) AS ratio,
    sum(w.km) OVER (PARTITION BY w.athlete, w.prepa_name ORDER BY w.week_no) AS plan_volume_to_date
FROM numbered w LEFT JOIN numbered p
    ON p.athlete = w.athlete AND p.prepa_name = w.prepa_name AND p.week_no = w.week_no - 1
"""


def weekly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for distance spikes and drops, effort spikes, and missed sessions or weeks."""
    return training.generate_weekly_alerts(load_stored_activities(spark, data_dir))


def approx_weekly_volume_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distance quartiles per plan and week, across the plan's athletes."""
    return training.compute_weekly_volume_quartiles(
        load_stored_activities(spark, data_dir)
    )
