"""Queries that sync fetched activities into a store or run individual sync steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lapwise import schemas
from lapwise.functions.numbers import metres_to_km, total
from lapwise.operators.keys import exclude_existing_keys
from lapwise.plans import activities, plan_ids, sync, volumes, zones
from lapwise.plans.activities import deduplicate_feed
from lapwise.queries import sql
from lapwise.queries.replies import create_landing_folder
from lapwise.runtime import materialize, new_scratch_path
from lapwise.sources.dataset import load, create_working_store
from lapwise.sources.replies import PAGES, PAYLOADS
from lapwise.sources.store import Store


def load_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the dataset's activity feed and lap feed."""
    return load(spark, data_dir, "activity_feed"), load(spark, data_dir, "lap_feed")


def load_backlog(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the raw id, athlete, name and ``extra_columns`` of the activities a sync would add."""
    columns = ("id", "arrival", "athlete", "name", *extra_columns)
    feed_df = load(spark, data_dir, "activity_feed").select(*columns)
    existing_dfs = load(spark, data_dir, "sync_ledger"), load(
        spark, data_dir, "stored_activities"
    )
    return exclude_existing_keys(deduplicate_feed(feed_df), *existing_dfs).drop(
        "arrival"
    )


def with_is_new(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add an ``is_new`` flag to ``current_df`` that is true for ids not in ``previous_df``."""
    existing_ids_df = previous_df.selectExpr("id", "false AS is_new")
    return current_df.join(existing_ids_df, "id", "left").fillna({"is_new": True})


def sync_landed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync landed JSON responses into the store and return one row per inserted activity."""
    store = create_working_store(spark, data_dir)
    result = sync.sync_landing(
        spark, create_landing_folder(spark, data_dir, PAGES, PAYLOADS), store.root
    )
    lap_counts_df = result.laps.groupBy(expr("activity AS id")).agg(
        expr("count(*) AS laps")
    )
    return (
        store.activities.read()
        .join(result.added.select("id"), "id", "left_semi")
        .join(lap_counts_df, "id", "left")
        .selectExpr(
            *("id", "athlete", "name", "start_date_local", "distance", "prepa_name"),
            "coalesce(laps, 0) AS laps",
            *schemas.ZONE_COLUMNS,
        )
    )


SYNC_LANDED_REPLIES_SQL = f"""
WITH answers AS (
    SELECT activity_id, min(payload_id) AS payload_id
    FROM lap_payloads WHERE {sql.IS_VALID_RESPONSE} GROUP BY ALL
), fetched_laps AS (
    SELECT activity_id AS activity, (record ->> 'distance')::DOUBLE AS distance,
        (record ->> 'pace_zone')::INT AS pace_zone
    FROM {sql.records("lap_payloads")}
    WHERE id IS NOT NULL AND payload_id IN (SELECT payload_id FROM answers)
    QUALIFY row_number() OVER (PARTITION BY payload_id, id ORDER BY position) = 1
), listed AS (
    SELECT {sql.extract_record_fields(schemas.ACTIVITY_FIELDS)} FROM {sql.records("activity_pages")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id, position) = 1
)
SELECT id, athlete, name, start_date_local, distance / 1000 AS distance, prepa_name,
    coalesce(laps, 0) AS laps, {sql.ZONES}
FROM {sql.with_title_fields("listed")} LEFT JOIN {sql.zone_profiles("fetched_laps")} ON id = activity
WHERE id IN (SELECT activity_id FROM answers)
    AND id NOT IN (SELECT id FROM sync_ledger UNION SELECT id FROM stored_activities)
"""


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the feeds incrementally and return all activities with plan ids and weekly volumes."""
    store = create_working_store(spark, data_dir)
    previous_df = store.activities.read()
    sync.sync_feeds(store, *load_feeds(spark, data_dir))
    return with_is_new(sync.read_current_activities(store), previous_df).select(
        *("id", "athlete", "is_new", "name", "start_date_local", "distance"),
        *("prepa_name", "prepa_id", "week_no", "session_no", *volumes.WEEKLY_COLUMNS),
    )


INCREMENTAL_SYNC_SQL = f"""
SELECT id, athlete, is_new, name, start_date_local, distance, prepa_name, prepa_id, week_no,
    session_no, {sql.WEEK_RUNNING_TOTAL}, {sql.WEEK_TOTAL}
FROM (SELECT *, false AS is_new FROM {sql.STORED_ACTIVITIES}
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM {sql.with_plan_ids(sql.NEW_ACTIVITIES, sql.STORED_ACTIVITIES)})
"""


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the feeds into a new store and read back all three tables."""
    store = Store(spark, new_scratch_path(spark, "store"))
    sync.sync_feeds(store, *load_feeds(spark, data_dir))
    lap_counts_df = (
        store.laps.read().groupBy(expr("activity AS id")).agg(expr("count(*) AS laps"))
    )
    return (
        store.activities.read()
        .join(lap_counts_df, "id", "left")
        .join(store.ledger.read().selectExpr("id", "true AS in_ledger"), "id", "left")
        .select(
            *("id", "athlete", "distance", "prepa_name", "prepa_id", "week_no"),
            *("total_weekly_volume", "laps", "in_ledger"),
        )
        .fillna({"laps": 0, "in_ledger": False})
    )


FIRST_LOAD_SQL = f"""
SELECT id, athlete, distance, prepa_name, prepa_id, week_no, {sql.WEEK_TOTAL},
    coalesce(laps, 0) AS laps, true AS in_ledger
FROM {sql.with_derived_columns(sql.with_plan_ids(sql.FETCHED_ACTIVITIES, sql.EMPTY_HISTORY), sql.DEDUPLICATED_LAPS)}
"""


def sync_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a sync after its first and second writes, complete it, and count rows per id."""
    store = create_working_store(spark, data_dir)
    for stop_after in ("activities", "laps", None):
        sync.sync_feeds(
            Store(spark, store.root),
            *load_feeds(spark, data_dir),
            stop_after=stop_after,
        )
    return (
        store.laps.read()
        .selectExpr("activity AS id", "'laps' AS source", "distance")
        .union(store.activities.read().selectExpr("id", "'activities'", "NULL"))
        .union(store.ledger.read().selectExpr("id", "'ledger'", "NULL"))
        .groupBy("id")
        .agg(
            expr("count_if(source = 'activities') AS activity_rows"),
            expr("count_if(source = 'laps') AS lap_rows"),
            expr("count_if(source = 'ledger') AS ledger_rows"),
            total("distance", "lap_distance"),
        )
    )


SYNC_RESTART_AFTER_STOP_SQL = f"""
WITH final_activities AS (SELECT id FROM stored_activities UNION SELECT id FROM {sql.UNSYNCED_ACTIVITIES}),
final_ledger AS (SELECT id FROM sync_ledger UNION SELECT id FROM activity_feed),
final_laps AS (
    SELECT activity AS id, count(*) AS laps, sum(distance) AS metres
    FROM (SELECT activity, distance FROM stored_laps
          UNION ALL SELECT activity, distance FROM {sql.NEW_LAPS}) GROUP BY ALL
)
SELECT id, (id IN (SELECT id FROM final_activities))::BIGINT AS activity_rows,
    coalesce(laps, 0) AS lap_rows, (id IN (SELECT id FROM final_ledger))::BIGINT AS ledger_rows,
    coalesce(metres, 0) AS lap_distance
FROM final_activities FULL JOIN final_ledger USING (id) FULL JOIN final_laps USING (id)
"""


def transform_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the activity feed to the 55-column schema, with plan ids starting at 1."""
    activity_feed_df, lap_feed_df = load_feeds(spark, data_dir)
    laps_df = deduplicate_feed(
        lap_feed_df.select("id", "arrival", "activity", "distance", "pace_zone")
    )
    return activities.transform_activities(
        materialize(deduplicate_feed(activity_feed_df)), laps_df
    )


TRANSFORM_ACTIVITIES_SQL = f"""
SELECT {sql.TRANSFORMED_FIELDS}
FROM {sql.with_derived_columns(sql.with_plan_ids(sql.FETCHED_ACTIVITIES, sql.EMPTY_HISTORY), sql.DEDUPLICATED_LAPS)}
"""


def transform_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lap feed and add a distance column for each pace zone."""
    return zones.enrich_laps(deduplicate_feed(load(spark, data_dir, "lap_feed")))


TRANSFORM_LAPS_SQL = (
    f"SELECT {sql.LAP_FIELDS}, {sql.LAP_ZONES} FROM {sql.DEDUPLICATED_LAPS}"
)


def new_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities not in the ledger, with the number of times each appears in the feed."""
    feed_df = load(spark, data_dir, "activity_feed").select(
        "id", "arrival", "athlete", "name", "start_date_local", "distance"
    )
    deduplicated_df = deduplicate_feed(feed_df, expr("count(*) AS times_listed"))
    return exclude_existing_keys(deduplicated_df, load(spark, data_dir, "sync_ledger"))


NEW_ACTIVITIES_SQL = f"""
SELECT id, arrival, athlete, name, start_date_local, distance, times_listed
FROM {sql.UNSYNCED_ACTIVITIES}
JOIN (SELECT id, count(*) AS times_listed FROM activity_feed GROUP BY id) USING (id)
"""


def merge_new_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the laps of unsynced activities into the stored laps and return the merged table."""
    store = create_working_store(spark, data_dir)
    inserted_df = sync.merge_laps(store, *load_feeds(spark, data_dir)).selectExpr(
        "id", "true AS is_new"
    )
    merged_df = store.laps.read().drop(*schemas.ZONE_COLUMNS)
    return merged_df.join(inserted_df, "id", "left").fillna({"is_new": False})


MERGE_NEW_LAPS_SQL = f"""
SELECT {sql.LAP_FIELDS}, false AS is_new FROM stored_laps
UNION ALL SELECT {sql.LAP_FIELDS}, true FROM {sql.NEW_LAPS}
"""


def resolve_plan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the plan id of each plan name in the backlog, assigning each new name its own id."""
    backlog_df = load_backlog(spark, data_dir, "start_date_local")
    return plan_ids.plan_ids_per_name(
        backlog_df, load(spark, data_dir, "stored_activities")
    )


RESOLVE_PLAN_IDS_SQL = f"SELECT * FROM {sql.resolve_plan_ids_by_name(sql.NEW_ACTIVITIES, sql.STORED_ACTIVITIES)}"


def resolve_plan_ids_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each backlog activity's plan id, with an athlete's new plan names sharing one id."""
    history_df = load(spark, data_dir, "stored_activities")
    resolved_df = plan_ids.with_plan_ids(
        load_backlog(spark, data_dir), history_df, plan_ids.SHARED
    )
    return resolved_df.select("id", "athlete", "prepa_name", "prepa_id", "known")


RESOLVE_PLAN_IDS_SHARED_SQL = f"""
SELECT id, athlete, prepa_name, coalesce(stored_id, highest_id + 1, 1) AS prepa_id,
    stored_id IS NOT NULL AS known
FROM (SELECT n.id, athlete, n.prepa_name, max(h.prepa_id) AS highest_id,
          max(h.prepa_id) FILTER (h.prepa_name = n.prepa_name) AS stored_id
      FROM {sql.NEW_ACTIVITIES} n
      LEFT JOIN (SELECT DISTINCT athlete, prepa_name, prepa_id FROM {sql.STORED_ACTIVITIES}) h USING (athlete)
      GROUP BY ALL)
"""


def plan_ids_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the backlog as one sync per day, assigning plan ids with the shared-id rule."""
    history_df = load(spark, data_dir, "stored_activities")
    replayed_df = plan_ids.replay_daily_plan_ids(
        load_backlog(spark, data_dir, "fetched_at"), history_df
    )
    return replayed_df.select("id", "athlete", "sync_day", "prepa_name", "prepa_id")


def weekly_volume_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly volumes from the history, then upsert the weeks affected by the backlog."""
    history_df = load(spark, data_dir, "stored_activities").select(
        "id", "athlete", "name", "distance"
    )
    backlog_df = load_backlog(spark, data_dir, "distance").withColumn(
        "distance", metres_to_km()
    )
    volume_store = volumes.WeeklyVolumeStore(
        spark, new_scratch_path(spark, "weekly-volumes")
    )
    volume_store.rebuild(history_df)
    return volume_store.apply(backlog_df)


WEEKLY_VOLUME_UPSERT_SQL = f"""
SELECT athlete, prepa_name, week_no, count(*) AS sessions,
    coalesce(sum(distance), 0) AS total_weekly_volume,
    CASE WHEN bool_or(saved) THEN coalesce(sum(distance) FILTER (saved), 0) END AS old_volume,
    CASE WHEN bool_and(saved) THEN 'unchanged' WHEN bool_or(saved) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM (SELECT *, true AS saved FROM {sql.STORED_ACTIVITIES}
      UNION ALL BY NAME SELECT *, false AS saved FROM {sql.NEW_ACTIVITIES})
WHERE prepa_name IS NOT NULL GROUP BY ALL
"""
