"""Queries over stored sessions: session types, weekdays, heart rates and pace zones."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.plans import bests, sessions, zones
from lapwise.queries import sql
from lapwise.sources.dataset import load_stored_activities, load


def distance_by_session_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total distance per athlete and session type."""
    return sessions.sum_distance_by_type(load_stored_activities(spark, data_dir))


DISTANCE_BY_SESSION_TYPE_SQL = f"""
SELECT athlete, type_seance, coalesce(sum(distance), 0) AS distance
FROM {sql.STORED_ACTIVITIES} WHERE type_seance IS NOT NULL GROUP BY ALL
"""


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per athlete and day of the week."""
    return sessions.count_sessions_by_weekday(load_stored_activities(spark, data_dir))


WEEKDAY_COUNTS_SQL = f"""
SELECT athlete, (isodow(start) - 1)::INT AS weekday, count(*) AS sessions
FROM {sql.STORED_ACTIVITIES} WHERE start IS NOT NULL GROUP BY ALL
"""

_CLASSIFIED_HEARTRATES_SQL = f"""(
SELECT *, CASE WHEN average_heartrate < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
               WHEN average_heartrate > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM {sql.STORED_ACTIVITIES} JOIN (
    SELECT athlete, type_seance, quantile_cont(average_heartrate, 0.25) AS q1,
        quantile_cont(average_heartrate, 0.5) AS median,
        quantile_cont(average_heartrate, 0.75) AS q3
    FROM {sql.STORED_ACTIVITIES} GROUP BY ALL) USING (athlete, type_seance)
WHERE average_heartrate IS NOT NULL)"""


def heartrate_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of average heart rate per athlete and session type."""
    return sessions.compute_heartrate_box_stats(load_stored_activities(spark, data_dir))


HEARTRATE_BOX_STATS_SQL = f"""
SELECT athlete, type_seance, count(*) AS sessions, q1, median, q3,
    min(average_heartrate) FILTER (side IS NULL) AS whisker_low,
    max(average_heartrate) FILTER (side IS NULL) AS whisker_high, count(side) AS outliers
FROM {_CLASSIFIED_HEARTRATES_SQL} GROUP BY ALL
"""


def heartrate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with an outlier heart rate (1.5 IQR rule) per athlete and session type."""
    return sessions.find_heartrate_outliers(load_stored_activities(spark, data_dir))


HEARTRATE_OUTLIERS_SQL = f"""
SELECT id, athlete, type_seance, average_heartrate, q1, q3, side
FROM {_CLASSIFIED_HEARTRATES_SQL} WHERE side IS NOT NULL
"""


def approx_heartrate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate heart rate quartiles per session type, across all athletes."""
    return sessions.compute_heartrate_quartiles(load_stored_activities(spark, data_dir))


def distance_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a distance time series for each athlete and year."""
    return sessions.compute_distance_trend(load_stored_activities(spark, data_dir))


DISTANCE_TREND_BY_YEAR_SQL = f"""
SELECT athlete, start, year(start)::INT AS year, avg(distance) AS distance
FROM {sql.STORED_ACTIVITIES} WHERE start IS NOT NULL AND distance IS NOT NULL GROUP BY ALL
"""


def duration_distance_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of moving time against distance."""
    return sessions.get_duration_distance_points(
        load_stored_activities(spark, data_dir)
    )


DURATION_DISTANCE_POINTS_SQL = f"""
SELECT id, athlete, moving_time, distance, type_seance
FROM {sql.STORED_ACTIVITIES} WHERE moving_time IS NOT NULL AND distance IS NOT NULL
"""


def lower_session_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and distinct spellings per lowercased session type."""
    return sessions.count_type_spellings(load_stored_activities(spark, data_dir))


LOWER_SESSION_TYPES_SQL = f"""
SELECT lower(type_seance) AS type_lower, count(*) AS sessions,
    count(DISTINCT type_seance) AS spellings
FROM {sql.STORED_ACTIVITIES} WHERE type_seance IS NOT NULL GROUP BY ALL
"""


def activity_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's distance and percentage of distance in the five pace zones."""
    activities_df = load_stored_activities(spark, data_dir).select("id", "athlete")
    return zones.with_zone_profile(activities_df, load(spark, data_dir, "stored_laps"))


ACTIVITY_ZONE_PROFILE_SQL = f"""
SELECT id, athlete, {sql.ZONES_AND_SHARES}
FROM stored_activities LEFT JOIN {sql.zone_profiles("stored_laps")} ON id = activity
"""


def lap_rollup_with_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored laps by activity id, including laps with no matching activity."""
    return zones.compute_zone_profiles_with_start(
        load(spark, data_dir, "stored_laps")
    ).drop("laps")


LAP_ROLLUP_WITH_START_SQL = f"""
SELECT activity, coalesce(sum(distance), 0) AS distance,
    first(start_date_local ORDER BY lap_index NULLS LAST, id)
        FILTER (start_date_local IS NOT NULL) AS start_date_local,
    {sql.ZONE_SUMS}, {sql.ZONE_SHARES}
FROM stored_laps GROUP BY activity
"""

_ZONE_DISTRIBUTION = f"""count(DISTINCT activity) AS sessions,
    coalesce(sum(distance), 0) AS lap_distance, {sql.ZONE_SUMS}, {sql.ZONE_SHARES}
FROM (SELECT id AS activity, athlete, prepa_name, week_no, type_seance FROM {sql.STORED_ACTIVITIES})
JOIN (SELECT activity, distance, pace_zone FROM stored_laps) USING (activity)"""


def weekly_zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of distance across pace zones per athlete and plan week."""
    laps_df = load(spark, data_dir, "stored_laps")
    return zones.compute_zone_distribution(
        load_stored_activities(spark, data_dir), laps_df, ["prepa_name", "week_no"]
    )


WEEKLY_ZONE_DISTRIBUTION_SQL = f"""
SELECT athlete, prepa_name, week_no, {_ZONE_DISTRIBUTION}
WHERE prepa_name IS NOT NULL GROUP BY athlete, prepa_name, week_no
"""


def session_type_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of distance across pace zones per athlete and session type."""
    laps_df = load(spark, data_dir, "stored_laps")
    return zones.compute_zone_distribution(
        load_stored_activities(spark, data_dir), laps_df, ["type_seance"]
    )


SESSION_TYPE_ZONE_PROFILE_SQL = f"""
SELECT athlete, type_seance, {_ZONE_DISTRIBUTION}
WHERE type_seance IS NOT NULL GROUP BY athlete, type_seance
"""


def personal_best_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose laps set a 1, 5 or 10 km personal best, with the previous best time."""
    return bests.find_personal_bests(
        load_stored_activities(spark, data_dir), load(spark, data_dir, "stored_laps")
    )


PERSONAL_BEST_HISTORY_SQL = f"""
WITH laps AS (
    SELECT *, row_number() OVER (PARTITION BY activity ORDER BY lap_index NULLS LAST, id) AS n
    FROM stored_laps
), stretches AS (
    SELECT a.activity, a.n AS first_lap, b.n AS last_lap,
        sum(b.distance) OVER so_far AS metres, sum(b.moving_time) OVER so_far AS taken,
        bool_and((b.distance > 0 AND b.moving_time > 0) IS TRUE) OVER so_far AS counts
    FROM laps a JOIN laps b ON a.activity = b.activity AND a.n <= b.n
    WINDOW so_far AS (PARTITION BY a.activity, a.n ORDER BY b.n)
), reached AS (
    SELECT activity, target_metres, arg_min(taken * target_metres / metres, last_lap) AS seconds
    FROM stretches, unnest([1000, 5000, 10000]) AS targets(target_metres)
    WHERE counts AND metres >= target_metres - 0.001 GROUP BY activity, target_metres, first_lap
), efforts AS (
    SELECT id, target_metres, athlete, start, min(seconds) AS seconds
    FROM reached JOIN {sql.STORED_ACTIVITIES} ON id = activity
    WHERE type = 'Run' AND start IS NOT NULL GROUP BY ALL
)
SELECT *, min(seconds) OVER (PARTITION BY athlete, target_metres ORDER BY start, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best
FROM efforts QUALIFY previous_best IS NULL OR previous_best - seconds > 0.000001
"""
