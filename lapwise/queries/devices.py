"""Queries over the device vendor's exports and activities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapwise.plans import devices
from lapwise.queries import sql
from lapwise.runtime import new_scratch_path
from lapwise.schemas import DEVICE_LAP
from lapwise.sources.dataset import load, load_text_table, table_path
from lapwise.sources.folders import read_shards, write_files

RUN_DATE = date(2025, 6, 30)


def device_export_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the missing exports for runs up to `RUN_DATE` and report the status of each."""
    archive = devices.get_export_archive(spark, new_scratch_path(spark, "exports"))
    archive.adopt(table_path(data_dir, "device_files"))
    return devices.save_exports(
        load(spark, data_dir, "device_listing"), archive, RUN_DATE
    )


def device_files_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the saved exports to a directory and consolidate the files into one table."""
    output_dir = new_scratch_path(spark, "devices")
    write_files(load(spark, data_dir, "device_files"), f"{output_dir}/exports")
    files = read_shards(spark, f"{output_dir}/exports", devices.EXPORT_PATTERN)
    combined = devices.consolidate_exports(files, f"{output_dir}/combined")
    return combined.select(
        "row_index", "file_name", "row_no", "date", *DEVICE_LAP.names
    )


def device_rows_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 rows of the combined exports."""
    preview = devices.preview_exports(load_text_table(spark, data_dir, "device_files"))
    return preview.select(
        "row_index", "file_name", "row_no", "lap", "duration", "distance_km"
    )


def unified_activity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each athlete's service and device activities, matching them by start time."""
    history = load(spark, data_dir, "stored_activities")
    return devices.build_unified_view(history, load(spark, data_dir, "device_listing"))


UNIFIED_ACTIVITY_VIEW_SQL = f"""
WITH entries AS (
    SELECT DISTINCT activity_id AS device_id, athlete,
        {sql.parse_local_timestamp("start_time_local", " ", "")} AS start
    FROM device_listing
), matched AS (
    SELECT s.id, device_id, e.athlete, if(s.id IS NULL, 'device', 'both') AS source,
        coalesce(s.start, e.start) AS start, date_diff('second', s.start, e.start) AS gap_seconds
    FROM entries e LEFT JOIN {sql.STORED_ACTIVITIES} s
        ON s.athlete = e.athlete AND abs(date_diff('second', s.start, e.start)) <= 60
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY abs(gap_seconds), s.id) = 1
)
SELECT * FROM matched
UNION ALL
SELECT id, NULL, athlete, 'service', start, NULL FROM {sql.STORED_ACTIVITIES} ANTI JOIN matched USING (id)
"""


def unified_training_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's monthly training totals, including device-only activities."""
    history = load(spark, data_dir, "stored_activities")
    return devices.compute_monthly_totals(
        history, load(spark, data_dir, "device_listing")
    )
