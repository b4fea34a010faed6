"""Data quality checks for the stored tables and feeds."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.plans import audits
from lapwise.queries import sql
from lapwise.sources.dataset import load_stored_activities, load

FEEDS = ("activity_feed", "lap_feed")
STORED_TABLES = ("stored_activities", "stored_laps", "sync_ledger")


def id_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with distinct id counts for each stored table and feed."""
    table_names = STORED_TABLES + FEEDS
    return audits.audit_id_uniqueness(
        {name: load(spark, data_dir, name) for name in table_names}
    )


ID_UNIQUENESS_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
        count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
        row_count = distinct_ids AS is_unique
    FROM (SELECT id, count(*) OVER (PARTITION BY id) AS copies FROM {name})"""
    for name in STORED_TABLES + FEEDS
)


def approx_feed_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct records and athletes fetched each day."""
    return audits.estimate_feed_cardinalities(
        {name: load(spark, data_dir, name) for name in FEEDS}
    )


def store_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities that are inconsistent across the three stored tables."""
    return audits.audit_store_consistency(
        *(load(spark, data_dir, name) for name in STORED_TABLES)
    )


STORE_CONSISTENCY_AUDIT_SQL = """
WITH lapped AS (SELECT activity AS id, count(*) AS laps FROM stored_laps GROUP BY ALL)
SELECT id, finding, coalesce(laps, 0) AS laps
FROM (SELECT id, 'not_in_ledger' AS finding FROM stored_activities ANTI JOIN sync_ledger USING (id)
      UNION SELECT id, 'ledger_only' FROM sync_ledger ANTI JOIN stored_activities USING (id)
      UNION SELECT id, 'no_laps' FROM stored_activities ANTI JOIN lapped USING (id)
      UNION SELECT id, 'orphan_laps' FROM lapped ANTI JOIN stored_activities USING (id))
LEFT JOIN lapped USING (id)
"""


def ignored_source_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored activities that were later edited at the source. The sync ignores these edits."""
    return audits.find_source_edits(
        load_stored_activities(spark, data_dir), load(spark, data_dir, "activity_feed")
    )


IGNORED_SOURCE_EDITS_SQL = """
SELECT id, s.athlete, s.name IS DISTINCT FROM f.name AS name_changed,
    (s.distance IS NULL) <> (f.distance IS NULL)
        OR coalesce(abs(s.distance - f.distance / 1000) > 1e-6, false) AS distance_changed,
    s.kudos_count IS DISTINCT FROM f.kudos_count AS kudos_changed,
    s.name AS stored_name, f.name AS source_name,
    s.distance AS stored_distance, f.distance / 1000 AS source_distance
FROM stored_activities s
JOIN (SELECT * FROM activity_feed
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1) f USING (id)
WHERE name_changed OR distance_changed OR kudos_changed
"""


def title_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities whose title lacks a week, session, plan or type, or has extra parts."""
    return audits.find_malformed_titles(load_stored_activities(spark, data_dir))


TITLE_FORMAT_AUDIT_SQL = f"""
SELECT id, athlete, name,
    NOT regexp_matches(coalesce(numero_semaine_prepa, ''), 'S[0-9]+/[0-9]+') AS no_week,
    NOT regexp_matches(coalesce(numero_seance_semaine, ''), '[0-9]+/[0-9]+') AS no_session,
    coalesce(prepa_name, '') = '' AS no_plan, coalesce(type_seance, '') = '' AS no_type,
    greatest(len(string_split(name, ' - ')) - 4, 0)::INT AS extra_parts
FROM {sql.STORED_ACTIVITIES} WHERE no_week OR no_session OR no_plan OR no_type OR extra_parts > 0
"""


def lap_distance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each activity's distance with its lap and pace-zone totals."""
    return audits.compute_lap_coverage(
        load_stored_activities(spark, data_dir), load(spark, data_dir, "stored_laps")
    )


LAP_DISTANCE_RECONCILIATION_SQL = f"""
SELECT id, athlete, distance, coalesce(laps, 0) AS laps, metres / 1000 AS lap_km,
    (z1 + z2 + z3 + z4 + z5) / 1000 AS zoned_km, lap_km / nullif(distance, 0) AS coverage
FROM stored_activities LEFT JOIN {sql.zone_profiles("stored_laps")} ON id = activity
"""
