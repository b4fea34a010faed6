"""Streaming queries that replay the dataset in batches, restarting the job for each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapwise.plans.sync import read_current_activities
from lapwise.queries import sql
from lapwise.queries.sync import with_is_new
from lapwise.runtime import new_scratch_path
from lapwise.sources.csv_files import OTHER_CELLS
from lapwise.sources.dataset import load, create_working_store
from lapwise.sources.filesystem import FileSystem
from lapwise.sources.replies import PAGES, PAYLOADS, land
from lapwise.sources.tables import Table
from lapwise.streaming import devices, feeds, replies
from lapwise.streaming.replay import ReplaySource, replay
from lapwise.streaming.runner import read_feed_stream


def _create_replay_stream(
    spark: SparkSession, data_dir: str, name: str, order: str = "arrival"
) -> tuple[ReplaySource, DataFrame]:
    """Return a replay source for a dataset table and a stream over the new folder it writes to."""
    df = load(spark, data_dir, name)
    input_dir = new_scratch_path(spark, name)
    FileSystem(spark, input_dir).create_folder(input_dir)
    source = ReplaySource(
        df, order, lambda batch_df: batch_df.write.parquet(input_dir, mode="append")
    )
    return source, read_feed_stream(spark, input_dir, df.schema)


def _create_bucketed_ledger(spark: SparkSession, data_dir: str) -> Table:
    ledger = create_working_store(spark, data_dir).ledger
    ledger.replace(ledger.read().distinct())
    return ledger


def streaming_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the activity feed in micro-batches and return the final stored activities."""
    store = create_working_store(spark, data_dir)
    previous_df = store.activities.read()
    source, stream_df = _create_replay_stream(spark, data_dir, "activity_feed")
    read_lap_feed = partial(load, spark, data_dir, "lap_feed")
    replay([source], lambda: feeds.start_sync(stream_df, read_lap_feed, store))
    return with_is_new(read_current_activities(store), previous_df).select(
        *("id", "athlete", "is_new", "distance"),
        *("prepa_name", "prepa_id", "week_no", "total_weekly_volume"),
    )


def stream_new_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the activity stream and return the activities not in the ledger."""
    table = feeds.new_activity_table(spark, new_scratch_path(spark, "new-activities"))
    source, stream_df = _create_replay_stream(spark, data_dir, "activity_feed")
    ledger = _create_bucketed_ledger(spark, data_dir)
    replay([source], lambda: feeds.start_new_activities(stream_df, ledger, table))
    return table.read().select(
        "id", "arrival", "fetched_at", "athlete", "name", "start_date_local", "distance"
    )


STREAM_NEW_ACTIVITIES_SQL = f"""
SELECT id, arrival, fetched_at, athlete, name, start_date_local, distance FROM {sql.UNSYNCED_ACTIVITIES}
"""


def stream_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the activity feed into a weekly summary."""
    table = feeds.weekly_summary_table(spark, new_scratch_path(spark, "weekly-summary"))
    source, stream_df = _create_replay_stream(spark, data_dir, "activity_feed")
    replay([source], lambda: feeds.start_weekly_summary(stream_df, table))
    return table.read().drop("speed_sum", "speed_count")


STREAM_WEEKLY_SUMMARY_SQL = f"""
SELECT athlete, prepa_name, week_no, {sql.WEEKLY_MEASURES}
FROM {sql.FETCHED_ACTIVITIES} WHERE prepa_name IS NOT NULL GROUP BY ALL
"""


def stream_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the lap feed into a zone profile per activity."""
    table = feeds.zone_profile_table(spark, new_scratch_path(spark, "zone-profiles"))
    source, stream_df = _create_replay_stream(spark, data_dir, "lap_feed")
    replay([source], lambda: feeds.start_zone_profiles(stream_df, table))
    return table.read()


STREAM_ZONE_PROFILE_SQL = f"""
SELECT activity, laps, metres AS distance, {sql.ZONES_AND_SHARES}
FROM {sql.zone_profiles(sql.DEDUPLICATED_LAPS)}
"""


def stream_landed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each new activity once both a valid page and a valid lap response for it have landed."""
    root = new_scratch_path(spark, "pairing")
    landing_dir = f"{root}/landing"
    ledger = _create_bucketed_ledger(spark, data_dir)
    sources, streams = [], []
    for endpoint in (PAGES, PAYLOADS):
        FileSystem(spark, landing_dir).create_folder(f"{landing_dir}/{endpoint.name}")
        write_batch = partial(land, landing=landing_dir, endpoint=endpoint)
        responses_df = load(spark, data_dir, endpoint.name)
        sources.append(ReplaySource(responses_df, endpoint.reply_id, write_batch))
        streams.append(replies.read_response_stream(spark, landing_dir, endpoint))
    replay(sources, lambda: replies.start_activity_lap_join(*streams, ledger, root))
    return replies.ready_activity_table(spark, root).read()


STREAM_LANDED_REPLIES_SQL = f"""
WITH listed AS (
    SELECT * FROM {sql.records("activity_pages")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id, position) = 1
), answered AS (
    SELECT * FROM lap_payloads WHERE {sql.IS_VALID_RESPONSE}
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY payload_id) = 1
), counted AS (
    SELECT payload_id, count(DISTINCT id) AS laps FROM {sql.records("lap_payloads")} GROUP BY ALL
)
SELECT id, (record ->> '$.athlete.id')::BIGINT AS athlete, page_id, payload_id,
    greatest(listed.fetched_at, answered.fetched_at) AS ready_at, record ->> 'name' AS name,
    (record ->> 'distance')::DOUBLE / 1000 AS distance, coalesce(laps, 0) AS laps
FROM listed JOIN answered ON id = activity_id LEFT JOIN counted USING (payload_id)
WHERE id NOT IN (SELECT id FROM sync_ledger)
"""


def stream_device_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest device export files as they arrive and return the combined rows."""
    output_dir = new_scratch_path(spark, "combined-exports")
    source, stream_df = _create_replay_stream(
        spark, data_dir, "device_files", order="hash(file_name)"
    )
    replay([source], lambda: devices.start_export_ingestion(stream_df, output_dir))
    return devices.read_ingested_exports(spark, output_dir).drop(OTHER_CELLS)
