"""Import and export stores for single-user tools that keep their three tables as CSV files."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    input_file_name,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    try_element_at,
)
from pyspark.sql.types import StructType

from lapwise import schemas
from lapwise.functions.titles import with_title_parts
from lapwise.operators.keys import first_per_key
from lapwise.operators.ordering import sort_key, with_row_number
from lapwise.plans.activities import rebuild_activities
from lapwise.plans.sync import merge_history
from lapwise.plans.volumes import PLAN_ORDER
from lapwise.plans.zones import enrich_laps
from lapwise.runtime import run_concurrently, materialize, scratch_table
from lapwise.schemas import LONG, PACE_ZONES, STRING, build_schema
from lapwise.sources.csv_files import (
    many_small_files,
    parse_csv,
    read_csv,
    write_csv,
    write_csv_folders,
)
from lapwise.sources.folders import read_files
from lapwise.sources.store import Store
from lapwise.sources.tables import publish, read_published

# Maps column names to CSV headers where the two differ.
CSV_HEADERS = {
    "week_no": "Numéro de semaine",
    "plan_weeks": "Durée de prépa",
    "session_no": "Numéro de seance",
    "sessions_per_week": "Seance/semaine",
    **{f"z{zone}": f"Z{zone}" for zone in PACE_ZONES},
    **{f"pct_z{zone}": f"%Z{zone}" for zone in PACE_ZONES},
    "cumul_weekly_volume": "Cumul_weekly_volume",
}
NULL_TEXTS = ["None"]
FILE_KINDS = ("activities", "laps", "ledger")

# Weekly totals in legacy files are stale and often duplicated, so they are not imported.
IMPORTED_ACTIVITIES_SCHEMA = build_schema(
    schemas.ACTIVITY_FIELDS,
    build_schema(type_seance=STRING, prepa_name=STRING),
    schemas.TITLE_COUNTERS,
    prepa_id=LONG,
)
EXPORTED_ACTIVITIES_SCHEMA = build_schema(
    schemas.BASE_ACTIVITIES, schemas.TITLE_COUNTERS
)


def read_archive(
    spark: SparkSession, folder: str, kind_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Read legacy stores laid out as ``<athlete>/<kind>.csv``, returning one row per file.

    ``kind_overrides`` maps other file names to one of `FILE_KINDS`. Unmapped files get a null kind.
    """
    kind_by_name = {f"{kind}.csv": kind for kind in FILE_KINDS} | dict(
        kind_overrides or {}
    )
    if unknown_kinds := set(kind_by_name.values()) - set(FILE_KINDS):
        raise ValueError(
            f"A file holds one of {FILE_KINDS}, not {sorted(unknown_kinds)}"
        )
    kind_map = map_from_arrays(
        lit(list(kind_by_name)), lit(list(kind_by_name.values()))
    )
    return read_files(spark, folder, "*.csv").select(
        expr("path AS file_path"),
        expr("try_cast(split_part(path, '/', -2) AS BIGINT) AS athlete"),
        try_element_at(kind_map, "file_name").alias("kind"),
        "content",
    )


def import_activities(archive: DataFrame, root: str) -> DataFrame:
    """Load the archive's activity files into the table ``activities`` under ``root``."""
    return _import_records(archive, "activities", IMPORTED_ACTIVITIES_SCHEMA, root)


def import_laps(archive: DataFrame, root: str) -> DataFrame:
    """Load the archive's lap files into the table ``laps`` under ``root``."""
    return _import_records(archive, "laps", schemas.LAP_FIELDS, root)


def import_ledgers(archive: DataFrame, root: str) -> DataFrame:
    """Combine the archive's ledger files, if any, into the table ``ledger`` under ``root``."""
    files_df = archive.filter("kind = 'ledger'").select("athlete", "content")
    ids_df = parse_csv(files_df, schemas.LEDGER).filter("id IS NOT NULL")
    id_counts_df = ids_df.groupBy("athlete", "id").agg(expr("count(*) AS times_listed"))
    return publish(id_counts_df, f"{root}/ledger")


def migrate(archive: DataFrame, store: Store) -> DataFrame:
    """Merge legacy stores into ``store`` so syncs resume from them, and return their activities.

    A null athlete defaults to the file's owner. The typed tables, rejected records and
    ``unmatched`` files (those of unknown kind) are written to ``imported`` under the store root.
    """
    root = f"{store.root}/imported"
    unmatched_df = archive.filter(
        isnull("kind") | ~col("kind").isin(*FILE_KINDS)
    ).select("file_path")
    *tables, _ = run_concurrently(
        store.spark,
        partial(
            _import_records,
            archive,
            "activities",
            IMPORTED_ACTIVITIES_SCHEMA,
            root,
            owned=True,
        ),
        partial(_import_records, archive, "laps", schemas.LAP_FIELDS, root, owned=True),
        partial(import_ledgers, archive, root),
        partial(publish, unmatched_df, f"{root}/unmatched"),
    )
    merge_history(store, *tables)
    return tables[0]


def read_unmatched_files(store: Store) -> DataFrame:
    """Return the files that the latest `migrate` run skipped because their kind was unknown."""
    return read_published(store.spark, f"{store.root}/imported/unmatched")


def _import_records(
    archive: DataFrame, kind: str, schema: StructType, root: str, owned: bool = False
) -> DataFrame:
    """Write the first record per id; null-id records go to ``rejected`` with their file and row."""
    files_df = archive.filter(f"kind = '{kind}'").selectExpr(
        "file_path", "athlete AS owner", "content"
    )
    parsed_df = parse_csv(files_df, schema, CSV_HEADERS, NULL_TEXTS)
    if owned:
        parsed_df = parsed_df.withColumn("athlete", coalesce("athlete", "owner"))
    records_df = materialize(parsed_df.drop("owner"))
    deduplicated_df = first_per_key(
        records_df.filter("id IS NOT NULL"), ["id"], ["file_path", "row_no"]
    )
    published_df, _ = run_concurrently(
        archive.sparkSession,
        lambda: publish(deduplicated_df.drop("file_path", "row_no"), f"{root}/{kind}"),
        lambda: publish(records_df.filter("id IS NULL"), f"{root}/rejected/csv_{kind}"),
    )
    return published_df


def export_store(
    activities: DataFrame, laps: DataFrame, ledger: DataFrame, root: str
) -> None:
    """Write the three tables as CSV under ``root``. An empty table keeps its previous export.

    Each athlete's activities are written with the latest plan and week first.
    """
    with_counters_df = with_title_parts(activities, *schemas.TITLE_COUNTERS.names)
    run_concurrently(
        activities.sparkSession,
        partial(
            _export_table,
            with_counters_df.orderBy("athlete", *map(sort_key, PLAN_ORDER)),
            f"{root}/activities",
        ),
        partial(_export_table, laps, f"{root}/laps"),
        partial(_export_table, ledger.select("id").distinct(), f"{root}/ledger"),
    )


def export_by_athlete(
    activities: DataFrame,
    laps: DataFrame,
    ledger: DataFrame,
    root: str,
    table_names: Sequence[str] = FILE_KINDS,
) -> None:
    """Write a complete single-user store for every athlete, overwriting the previous export.

    The three tables in ``table_names`` are partitioned by ``owner=<athlete>``. Large tables span
    several files, ordered by file name. Activities are in plan order, and each athlete's ledger
    contains the ledger ids referenced by their activities and laps.
    """
    rebuilt_df = scratch_table(rebuild_activities(activities, laps))
    referenced_ids_df = activities.select("id", "athlete").union(
        laps.select("activity", "athlete")
    )
    athlete_ledger_df = referenced_ids_df.distinct().join(
        ledger.select("id").distinct(), "id", "left_semi"
    )

    def export_partitioned(
        rows: DataFrame, order_cols: Sequence[str], schema: StructType, table_name: str
    ) -> None:
        export_df = rows.selectExpr("athlete AS owner", *schema.names)
        if not export_df.isEmpty():
            sorted_df = export_df.orderBy("owner", *map(sort_key, order_cols))
            write_csv_folders(
                _format_for_export(sorted_df), f"{root}/{table_name}", "owner"
            )

    run_concurrently(
        activities.sparkSession,
        partial(
            export_partitioned,
            rebuilt_df,
            PLAN_ORDER,
            schemas.ACTIVITIES,
            table_names[0],
        ),
        partial(
            export_partitioned,
            enrich_laps(laps),
            ["activity", "lap_index", "id"],
            schemas.LAPS,
            table_names[1],
        ),
        partial(
            export_partitioned,
            athlete_ledger_df,
            ["id"],
            schemas.LEDGER,
            table_names[2],
        ),
    )


def _export_table(rows: DataFrame, path: str) -> None:
    if not rows.isEmpty():
        write_csv(_format_for_export(rows), path)


def _format_for_export(rows: DataFrame) -> DataFrame:
    boolean_cols = {
        c: expr(f"initcap({c})") for c, dtype in rows.dtypes if dtype == "boolean"
    }
    return rows.withColumns(boolean_cols).withColumnsRenamed(CSV_HEADERS)


def read_export(
    spark: SparkSession, root: str, table_name: str, schema: StructType
) -> DataFrame:
    """Read one table written by `export_store`, given the schema it was exported with."""
    csv_schema = build_schema(
        **{CSV_HEADERS.get(field.name, field.name): field.dataType for field in schema}
    )
    return read_csv(spark, f"{root}/{table_name}", csv_schema).toDF(*schema.names)


def read_athlete_exports(
    spark: SparkSession, root: str, table_names: Sequence[str] = FILE_KINDS
) -> DataFrame:
    """Read the activities written by `export_by_athlete`.

    Adds each activity's on-disk position (``row_no``), lap count (``laps``) and ``in_ledger`` flag.
    """
    position_cols = {"file": input_file_name(), "line": monotonically_increasing_id()}

    def read_table(table_name: str, schema: StructType) -> DataFrame:
        return read_export(spark, root, table_name, build_schema(schema, owner=LONG))

    def number_activities() -> DataFrame:
        activities_df = read_table(table_names[0], schemas.ACTIVITIES).withColumns(
            position_cols
        )
        return with_row_number(
            activities_df, ["owner"], [*position_cols], "row_no", start=0
        )

    def count_laps() -> DataFrame:
        by_activity = read_table(table_names[1], schemas.LAPS).groupBy(
            "owner", expr("activity AS id")
        )
        return scratch_table(by_activity.agg(expr("count(*) AS laps")))

    with many_small_files(spark):
        numbered_df, lap_counts_df, ledger_df = run_concurrently(
            spark,
            number_activities,
            count_laps,
            lambda: scratch_table(read_table(table_names[2], schemas.LEDGER)),
        )
    return (
        numbered_df.join(lap_counts_df, ["owner", "id"], "left")
        .join(ledger_df.withColumn("in_ledger", lit(True)), ["owner", "id"], "left")
        .fillna({"laps": 0, "in_ledger": False})
        .drop("owner", *position_cols)
    )
