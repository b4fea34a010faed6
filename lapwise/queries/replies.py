"""Parse and validate the activity service's API responses in the landing zone."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapwise import schemas
from lapwise.plans import landing
from lapwise.queries import sql
from lapwise.runtime import run_concurrently, new_scratch_path
from lapwise.sources.dataset import load, load_text_table
from lapwise.sources.replies import PAGES, PAYLOADS, Endpoint, land


def create_landing_folder(
    spark: SparkSession, data_dir: str, *endpoints: Endpoint
) -> str:
    """Write the dataset's raw responses as JSON to a new landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    write_tasks = [
        partial(land, load_text_table(spark, data_dir, e.name), landing_dir, e)
        for e in endpoints
    ]
    run_concurrently(spark, *write_tasks)
    return landing_dir


def activity_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the activity pages into one flattened, typed row per activity record."""
    landing_dir = create_landing_folder(spark, data_dir, PAGES)
    return landing.read_landing_records(
        spark, landing_dir, PAGES, f"{landing_dir}/rejected"
    )


ACTIVITY_PAGES_SCAN_SQL = f"""
SELECT page_id, position, {sql.extract_record_fields(schemas.ACTIVITY_FIELDS)}
FROM {sql.records("activity_pages")} WHERE id IS NOT NULL
"""


def lap_payloads_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lap payloads into one flattened, typed row per lap record."""
    landing_dir = create_landing_folder(spark, data_dir, PAYLOADS)
    return landing.read_landing_records(
        spark, landing_dir, PAYLOADS, f"{landing_dir}/rejected"
    )


LAP_PAYLOADS_SCAN_SQL = f"""
SELECT payload_id, position, {sql.extract_record_fields(schemas.LAP_FIELDS)}
FROM {sql.records("lap_payloads")} WHERE id IS NOT NULL
"""


def reply_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the responses that are fully or partially invalid."""
    pages = load_text_table(spark, data_dir, PAGES.name)
    payloads = load_text_table(spark, data_dir, PAYLOADS.name)
    return landing.quarantine(
        pages, payloads, new_scratch_path(spark, "quarantine")
    ).drop("body")


REPLY_QUARANTINE_SQL = f"""
WITH replies AS (
    SELECT 'activity_pages' AS source, page_id AS reply_id, status, body FROM activity_pages
    UNION ALL SELECT 'lap_payloads', payload_id, status, body FROM lap_payloads
)
SELECT source, reply_id, status, 'missing_id' AS reason, count(*) AS bad_records
FROM {sql.records("replies")} WHERE id IS NULL GROUP BY source, reply_id, status
UNION ALL
SELECT source, reply_id, status,
    CASE WHEN status IS NULL THEN 'no_reply' WHEN status <> 200 THEN 'http_error'
        ELSE 'bad_body' END, NULL
FROM replies WHERE NOT {sql.IS_VALID_RESPONSE}
"""


def listing_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listing run is complete and, if not, which page to resume from."""
    return landing.compute_listing_progress(
        load_text_table(spark, data_dir, PAGES.name)
    )


LISTING_RUN_AUDIT_SQL = f"""
WITH RECURSIVE good AS (
    SELECT *, json_array_length(try_cast(body AS JSON)) AS size
    FROM activity_pages WHERE {sql.IS_VALID_RESPONSE}
    QUALIFY row_number() OVER (PARTITION BY athlete, run_id, page_no ORDER BY page_id) = 1
), walk AS (
    SELECT athlete, run_id, 1 AS page_no FROM activity_pages
    UNION
    SELECT athlete, run_id, page_no + 1 FROM walk JOIN good USING (athlete, run_id, page_no)
    WHERE size > 0
)
SELECT athlete, run_id, coalesce(bool_or(good.size = 0), false) AS complete,
    CASE WHEN NOT complete THEN max(page_no) END AS resume_page,
    count(DISTINCT page_no) FILTER (good.size > 0) AS pages, count(position) AS records,
    count(DISTINCT id) AS activities
FROM walk LEFT JOIN good USING (athlete, run_id, page_no)
LEFT JOIN {sql.records("good")} USING (athlete, run_id, page_no)
GROUP BY athlete, run_id
"""


def activities_awaiting_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new activities whose laps still need to be fetched."""
    pages = load_text_table(spark, data_dir, PAGES.name)
    payloads = load_text_table(spark, data_dir, PAYLOADS.name)
    return landing.find_activities_awaiting_laps(
        pages, payloads, load(spark, data_dir, "sync_ledger")
    )


ACTIVITIES_AWAITING_LAPS_SQL = f"""
SELECT id, athlete, first_page_id, count(payload_id) AS attempts,
    first(status ORDER BY payload_id DESC) AS last_status
FROM (SELECT id, arg_min(athlete, page_id) AS athlete, min(page_id) AS first_page_id
      FROM {sql.records("activity_pages")} WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN lap_payloads ON id = activity_id
WHERE id NOT IN (SELECT id FROM sync_ledger
                 UNION SELECT activity_id FROM lap_payloads WHERE {sql.IS_VALID_RESPONSE})
GROUP BY ALL
"""


def page_tail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last six records of each valid page for spot checks."""
    return landing.get_last_page_records(load_text_table(spark, data_dir, PAGES.name))


PAGE_TAIL_RECORDS_SQL = f"""
SELECT page_id, position, id, (record ->> '$.athlete.id')::BIGINT AS athlete,
    record ->> 'name' AS name, record ->> 'start_date_local' AS start_date_local
FROM {sql.records("activity_pages")}
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY position DESC) <= 6
"""


def raw_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all listed records to CSV, and read back each record's route and start coordinates."""
    pages = load_text_table(spark, data_dir, PAGES.name)
    snapshot = landing.export_raw_snapshot(pages, new_scratch_path(spark, "snapshot"))
    return landing.extract_snapshot_locations(snapshot)


RAW_SNAPSHOT_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY page_id, position) - 1 AS row_index, id,
    (record ->> '$.athlete.id')::BIGINT AS athlete, nullif(record ->> 'name', '') AS name,
    (record ->> 'distance')::DOUBLE AS distance,
    nullif(record ->> '$.map.summary_polyline', '') AS summary_polyline,
    (record ->> '$.start_latlng[0]')::DOUBLE AS start_lat,
    (record ->> '$.start_latlng[1]')::DOUBLE AS start_lng
FROM {sql.records("activity_pages")}
"""
