"""Archive and consolidate the watch vendor's exports, and match its activities to stored ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lapwise import schemas
from lapwise.functions.numbers import total
from lapwise.functions.times import (
    parse_device_timestamp,
    parse_duration_seconds,
    parse_service_timestamp,
    wall_clock_seconds,
)
from lapwise.operators.columns import collect_distinct_keys, expand_map_column
from lapwise.operators.keys import lookup, exclude_existing_keys
from lapwise.operators.ordering import with_running_sum
from lapwise.runtime import run_concurrently, materialize
from lapwise.sources.csv_files import (
    OTHER_CELLS,
    has_records,
    header_names,
    parse_csv,
    write_csv,
)
from lapwise.sources.tables import Table

EXPORT_PATTERN = "*csv"
_IS_EXPORT = "endswith(file_name, '.csv')"

# Default download filters.
DEFAULT_SPORT = "running"
DEFAULT_FIRST_DAY = date(2020, 1, 1)


def get_export_archive(spark: SparkSession, folder: str) -> Table:
    """Return the export archive, packed into Parquet by ``file_name`` to avoid small files."""
    return Table(spark, folder, schemas.DEVICE_FILES, ["file_name"])


def fetch_export(archive: Table, file_name: str) -> bytes | None:
    """Return the raw bytes of an archived export, or None if it does not exist."""
    export_df = archive.read().filter(col("file_name") == file_name)
    row = export_df.selectExpr("binary(content)").first()
    return bytes(row[0]) if row else None


def filter_listing(
    listing: DataFrame, sport: str, first_day: date, last_day: date
) -> DataFrame:
    """Filter the listing by sport and inclusive date range, and deduplicate by activity id."""
    in_date_range = parse_device_timestamp().cast("date").between(first_day, last_day)
    filtered_df = listing.filter((col("activity_type") == sport) & in_date_range)
    return filtered_df.dropDuplicates(["activity_id"])


def save_exports(
    listing: DataFrame,
    archive: Table,
    run_date: date,
    sport: str = DEFAULT_SPORT,
    first_day: date = DEFAULT_FIRST_DAY,
) -> DataFrame:
    """Archive the selected exports, skipping existing ones, and return the outcome for each."""
    selected_df = filter_listing(listing, sport, first_day, run_date).selectExpr(
        "activity_id",
        "athlete",
        "concat(activity_id, '_', start_time_local, '.csv') AS file_name",
        "export_csv",
    )
    existing_df = archive.read().selectExpr(
        "file_name", "octet_length(content) AS saved_bytes"
    )
    report_df = materialize(
        selected_df.join(existing_df, "file_name", "left").selectExpr(
            "activity_id",
            "athlete",
            "file_name",
            """CASE WHEN saved_bytes IS NOT NULL THEN 'exists'
                    WHEN export_csv IS NULL THEN 'failed'
                    ELSE 'written' END AS outcome""",
            "bigint(coalesce(saved_bytes, octet_length(export_csv))) AS bytes",
            "if(saved_bytes IS NULL, export_csv, NULL) AS content",
        )
    )
    new_exports_df = report_df.filter("outcome = 'written'").select(
        *schemas.DEVICE_FILES.names
    )
    archive.folder.files.create_folder(archive.folder.path)
    if not new_exports_df.isEmpty():
        archive.append(new_exports_df)
    return report_df.drop("content")


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse ``.csv`` files into typed rows, dated from the file name. Supports streaming input."""
    exports_df = files.filter(_IS_EXPORT).select(
        "file_name",
        parse_device_timestamp(
            expr("replace(split_part(file_name, '_', 2), '.csv', '')")
        ).alias("date"),
        "content",
    )
    parsed_df = parse_csv(exports_df, schemas.DEVICE_LAP, keep_other_cells=True)
    return parsed_df.selectExpr(
        "file_name", "row_no", "date", *schemas.DEVICE_LAP.names, OTHER_CELLS
    )


def consolidate_exports(files: DataFrame, path: str) -> DataFrame:
    """Write all `parse_exports` rows as one CSV table, with a ``row_index`` and all source columns.

    A header that collides with another column name gets a suffix. Indexes are derived from per-file
    row counts, which avoids a global sort of the rows.
    """
    exports_df = materialize(files.filter(_IS_EXPORT).select("file_name", "content"))
    parsed_df, headers = run_concurrently(
        files.sparkSession,
        lambda: materialize(parse_exports(exports_df)),
        lambda: collect_distinct_keys(exports_df, header_names()),
    )
    row_counts_df = parsed_df.groupBy("file_name").agg(expr("count(*) AS size"))
    end_offsets_df = with_running_sum(
        row_counts_df, [], ["file_name"], "size", running="end"
    )
    indexed_df = lookup(parsed_df, end_offsets_df, ["file_name"]).selectExpr(
        "end - size + row_no AS row_index", *parsed_df.columns
    )
    extra_cols = [name for name in headers if name not in schemas.DEVICE_LAP.names]
    combined_df = expand_map_column(indexed_df, OTHER_CELLS, extra_cols)
    write_csv(combined_df, path)
    return combined_df


def preview_exports(files: DataFrame, num_rows: int = 500) -> DataFrame:
    """Return the first ``num_rows`` rows of `parse_exports` by file name, with a ``row_index``.

    Only the first ``num_rows`` files with records can contain these rows, so no others are parsed.
    """
    first_files_df = (
        files.filter(_IS_EXPORT)
        .filter(has_records())
        .orderBy("file_name")
        .limit(num_rows)
    )
    preview_df = (
        parse_exports(first_files_df).orderBy("file_name", "row_no").limit(num_rows)
    )
    return preview_df.selectExpr(
        "row_number() OVER (ORDER BY file_name, row_no) - 1L AS row_index", "*"
    )


def build_unified_view(
    activities: DataFrame, listing: DataFrame, tolerance: int = 60
) -> DataFrame:
    """Combine both sources, matching device activities to stored ones by nearest start time.

    Start times within ``tolerance`` seconds fall in the same or adjacent time buckets. Stored start
    times are deduplicated first, so a bucket holds at most one candidate per second.
    """
    stored_df = activities.select(
        "id", "athlete", parse_service_timestamp().alias("start")
    )
    device_df = listing.select(
        expr("activity_id AS device_id"),
        "athlete",
        parse_device_timestamp().alias("start"),
    ).distinct()
    bucket_expr = f"floor(second / {max(tolerance, 1)})"
    candidates_df = (
        stored_df.filter("start IS NOT NULL")
        .groupBy("athlete", "start")
        .agg(expr("min(id) AS id"))
        .withColumn("second", wall_clock_seconds("start"))
        .selectExpr(
            "*", f"explode(sequence({bucket_expr} - 1, {bucket_expr} + 1)) AS bucket"
        )
        .groupBy("athlete", "bucket")
        .agg(expr("collect_list(struct(second, id, start)) AS nearby"))
    )
    device_starts_df = device_df.withColumn("second", wall_clock_seconds("start"))
    nearest_match_expr = f"""array_min(filter(
        transform(nearby, s -> struct(
            abs(second - s.second) AS apart, s.id AS id, s.start AS start, second - s.second AS gap
        )), s -> s.apart <= {tolerance}))"""
    device_matches_df = materialize(
        lookup(
            device_starts_df.selectExpr("*", f"{bucket_expr} AS bucket"),
            candidates_df,
            ["athlete", "bucket"],
        )
        .selectExpr("*", f"{nearest_match_expr} AS match")
        .selectExpr(
            "match.id",
            "device_id",
            "athlete",
            "if(match IS NULL, 'device', 'both') AS source",
            "coalesce(match.start, start) AS start",
            "match.gap AS gap_seconds",
        )
    )
    service_only_df = exclude_existing_keys(stored_df, device_matches_df).withColumn(
        "source", lit("service")
    )
    return device_matches_df.unionByName(service_only_df, allowMissingColumns=True)


def compute_monthly_totals(activities: DataFrame, listing: DataFrame) -> DataFrame:
    """Sum sessions, km and seconds per athlete and month, deduplicated across both sources.

    Exports are parsed only for activities that `build_unified_view` marks as device-only.
    """
    device_only_df = build_unified_view(activities, listing).filter(
        "source = 'device' AND start IS NOT NULL"
    )
    exports_df = listing.selectExpr("activity_id AS device_id", "export_csv AS content")
    files_df = device_only_df.join(
        exports_df.dropDuplicates(["device_id"]), "device_id"
    )
    laps_df = parse_csv(
        files_df.select("athlete", "start", "content"), schemas.DEVICE_LAP
    )
    stored_df = activities.withColumn("start", parse_service_timestamp()).filter(
        "start IS NOT NULL"
    )
    laps_with_seconds_df = laps_df.withColumn(
        "seconds", parse_duration_seconds("duration")
    )
    contributions_df = (
        stored_df.selectExpr(
            "athlete",
            "start",
            "false AS watch",
            "1 AS sessions",
            "distance",
            "moving_time",
        )
        .union(
            device_only_df.selectExpr("athlete", "start", "true", "1", "NULL", "NULL")
        )
        .union(
            laps_with_seconds_df.selectExpr(
                "athlete", "start", "true", "0", "distance_km", "seconds"
            )
        )
    )
    return contributions_df.groupBy(
        "athlete", expr("trunc(date(start), 'MONTH') AS month")
    ).agg(
        *map(total, ["sessions", "distance", "moving_time"]),
        total("if(watch, sessions, 0)", "watch_sessions"),
        total("if(watch, distance, 0)", "watch_distance"),
    )
