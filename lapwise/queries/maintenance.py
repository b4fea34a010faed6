"""Store repair, backfill and CSV import/export jobs."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.plans import csv_store, repair
from lapwise.plans.sync import read_current_activities
from lapwise.plans.volumes import WEEKLY_COLUMNS
from lapwise.queries import sql
from lapwise.runtime import new_scratch_path
from lapwise.schemas import STRING
from lapwise.sources.dataset import load, load_text_table, create_working_store


def rebuild_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger from the stored activities and return the outcome for each id."""
    return repair.rebuild_ledger(create_working_store(spark, data_dir))


REBUILD_LEDGER_SQL = """
SELECT id, CASE WHEN copies IS NULL THEN 'added' WHEN athlete IS NULL THEN 'dropped'
    ELSE 'kept' END AS outcome, coalesce(copies, 0) AS old_rows
FROM stored_activities
FULL JOIN (SELECT id, count(*) AS copies FROM sync_ledger GROUP BY id) USING (id)
"""


def backfill_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill zone distances for the stored laps and return the rewritten table."""
    return repair.backfill_laps(create_working_store(spark, data_dir))


BACKFILL_LAPS_SQL = f"SELECT {sql.LAP_FIELDS}, {sql.LAP_ZONES} FROM stored_laps"


def backfill_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored activities to the full 57-column schema and return them."""
    return repair.backfill_activities(create_working_store(spark, data_dir))


BACKFILL_ACTIVITIES_SQL = f"""
SELECT {sql.TRANSFORMED_FIELDS}, {sql.WEEK_RUNNING_TOTAL}, {sql.WEEK_TOTAL}
FROM {sql.with_derived_columns(sql.STORED_ACTIVITIES, "stored_laps")}
"""


def attach_late_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save late-arriving laps from the feed for stored activities that have none.

    Returns one row per repaired activity.
    """
    store = create_working_store(spark, data_dir)
    return repair.attach_late_laps(store, load(spark, data_dir, "lap_feed"))


ATTACH_LATE_LAPS_SQL = f"""
WITH late AS (
    SELECT * FROM {sql.DEDUPLICATED_LAPS} WHERE id NOT IN (SELECT id FROM stored_laps)
        AND activity IN (SELECT id FROM stored_activities EXCEPT SELECT activity FROM stored_laps)
)
SELECT activity, laps, metres AS distance, {sql.ZONES_AND_SHARES} FROM {sql.zone_profiles("late")}
"""


def apply_manual_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual deletions and plan overrides, and return the saved activity history."""
    store = create_working_store(spark, data_dir)
    fixes = load(spark, data_dir, "activity_fixes")
    return repair.apply_fixes(store, fixes).select(
        "id", "athlete", "name", "distance", "prepa_id", "old_prepa_id", "fix_id"
    )


APPLY_MANUAL_FIXES_SQL = """
SELECT id, athlete, name, distance, coalesce(f.prepa_id, a.prepa_id) AS prepa_id,
    a.prepa_id AS old_prepa_id, fix_id
FROM stored_activities a
LEFT JOIN (SELECT * FROM activity_fixes WHERE fix_kind = 'set_plan' AND prepa_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fix_id DESC) = 1) f
    ON id = activity_id
WHERE id NOT IN (SELECT activity_id FROM activity_fixes WHERE fix_kind = 'delete')
"""


def relabel_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview labelled sessions with plan ids from the alias table and recomputed weekly volume."""
    history = load(spark, data_dir, "stored_activities")
    return repair.preview_relabelling(
        history, load(spark, data_dir, "plan_aliases")
    ).select(
        *("id", "athlete", "prepa_name", "prepa_id", "week_no", "session_no"),
        *("distance", *WEEKLY_COLUMNS),
    )


RELABEL_PLAN_HISTORY_SQL = f"""
SELECT id, athlete, prepa_name, prepa_id, week_no, session_no, distance,
    {sql.WEEK_RUNNING_TOTAL}, {sql.WEEK_TOTAL}
FROM (SELECT * EXCLUDE (prepa_id) FROM {sql.STORED_ACTIVITIES} WHERE numero_seance_semaine IS NOT NULL)
LEFT JOIN plan_aliases USING (prepa_name)
"""


def csv_import_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import activities from the legacy CSV stores into one typed table."""
    archive = load_text_table(spark, data_dir, "csv_archive")
    return csv_store.import_activities(archive, new_scratch_path(spark, "import"))


def csv_import_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import laps from the legacy CSV stores into one typed table."""
    archive = load_text_table(spark, data_dir, "csv_archive")
    return csv_store.import_laps(archive, new_scratch_path(spark, "import"))


def csv_import_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each athlete's ledger of fetched ids from the legacy CSV stores."""
    archive = load_text_table(spark, data_dir, "csv_archive")
    return csv_store.import_ledgers(archive, new_scratch_path(spark, "import"))


def csv_migrate_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge legacy CSV stores into the store and return their activities with all 57 columns."""
    store = create_working_store(spark, data_dir)
    imported = csv_store.migrate(load_text_table(spark, data_dir, "csv_archive"), store)
    return read_current_activities(store).join(imported.select("id"), "id", "left_semi")


def csv_export_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three stored tables as CSV, and read the activities back."""
    output_dir = new_scratch_path(spark, "export")
    table_names = ("stored_activities", "stored_laps", "sync_ledger")
    csv_store.export_store(
        *(load(spark, data_dir, name) for name in table_names), output_dir
    )
    return csv_store.read_export(
        spark, output_dir, "activities", csv_store.EXPORTED_ACTIVITIES_SCHEMA
    )


_EMPTY_TEXT_AS_NULL = ", ".join(
    (
        f"nullif({field.name}, '') AS {field.name}"
        if field.dataType == STRING
        else field.name
    )
    for field in csv_store.EXPORTED_ACTIVITIES_SCHEMA
)
CSV_EXPORT_STORE_SQL = f"SELECT {_EMPTY_TEXT_AS_NULL} FROM {sql.STORED_ACTIVITIES}"


def export_athlete_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one CSV store per athlete, and read the activities back in file order."""
    output_dir = new_scratch_path(spark, "athlete-exports")
    table_names = ("stored_activities", "stored_laps", "sync_ledger")
    csv_store.export_by_athlete(
        *(load(spark, data_dir, name) for name in table_names), output_dir
    )
    return csv_store.read_athlete_exports(spark, output_dir).select(
        *(
            "id",
            "athlete",
            "row_no",
            "name",
            "start_date_local",
            "distance",
            "prepa_id",
        ),
        *("week_no", "session_no", "total_weekly_volume", "laps", "in_ledger"),
    )


EXPORT_ATHLETE_STORES_SQL = f"""
SELECT id, athlete,
    row_number() OVER (PARTITION BY athlete ORDER BY prepa_id DESC NULLS LAST, week_no DESC,
                       session_no, s.start_date_local NULLS LAST, id) - 1 AS row_no,
    nullif(name, '') AS name, nullif(start_date_local, '') AS start_date_local,
    distance, prepa_id, week_no, session_no, {sql.WEEK_TOTAL},
    (SELECT count(*) FROM stored_laps l WHERE l.activity = s.id AND l.athlete = s.athlete) AS laps,
    id IN (SELECT id FROM sync_ledger) AS in_ledger
FROM {sql.STORED_ACTIVITIES} s
"""
