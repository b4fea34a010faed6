"""Jobs on landed API responses: decoding, quarantine, fetch progress and the raw snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, explode, expr, from_json, map_keys

from lapwise.operators.columns import (
    conform_to_schema,
    collect_distinct_keys,
    expand_map_column,
)
from lapwise.operators.keys import lookup, exclude_existing_keys
from lapwise.operators.ordering import with_running_sum
from lapwise.runtime import materialize, scratch_table
from lapwise.schemas import LONG, STRING, build_schema
from lapwise.sources import replies
from lapwise.sources.csv_files import read_csv, write_csv
from lapwise.sources.replies import (
    PAGES,
    PAYLOADS,
    STRICT_JSON_OPTIONS,
    Endpoint,
    extract_record_ids,
    extract_json_records,
)
from lapwise.sources.tables import Table, publish

RUN_KEYS = ["athlete", "run_id"]
_LOCATION_COLUMNS = ["id", "athlete", "name", "distance", "map", "start_latlng"]


def decode_and_quarantine(
    responses: DataFrame,
    endpoint: Endpoint,
    quarantine_path: str,
    *passthrough_columns: str,
) -> DataFrame:
    """Decode responses once and append the invalid ones to a table under ``quarantine_path``."""
    decoded = scratch_table(replies.decode(responses, endpoint, *passthrough_columns))
    rejected = replies.rejected(decoded, endpoint)
    key_columns = [endpoint.reply_id]
    table = Table(
        responses.sparkSession,
        f"{quarantine_path}/{endpoint.name}",
        rejected.schema,
        bucket_by=key_columns,
    )
    newly_rejected = exclude_existing_keys(
        rejected, table.read(rejected.select(key_columns)), key=endpoint.reply_id
    )
    if not newly_rejected.isEmpty():
        table.append(newly_rejected)
    return decoded


def read_landing_records(
    spark: SparkSession, landing: str, endpoint: Endpoint, quarantine_path: str
) -> DataFrame:
    """Return one flat, typed row per valid record in the landing directory, keeping duplicates."""
    responses = replies.read_landed_responses(spark, landing, endpoint)
    return replies.get_valid_records(
        decode_and_quarantine(responses, endpoint, quarantine_path), endpoint
    )


def quarantine(pages: DataFrame, payloads: DataFrame, path: str) -> DataFrame:
    """Write and return every fully or partly invalid response, with its body and the reason."""
    invalid = replies.get_invalid_responses(pages, PAGES).union(
        replies.get_invalid_responses(payloads, PAYLOADS)
    )
    return publish(invalid, path)


def compute_listing_progress(pages: DataFrame) -> DataFrame:
    """Report whether each listing run reached its empty last page and, if not, where to resume.

    A run stops at the first missing, invalid or empty page. That is either page 1 or follows a
    valid page, so taking the minimum of those candidates avoids iterating over the pages.
    """
    page_records = materialize(
        pages.select(*RUN_KEYS, "page_no", "page_id", extract_record_ids().alias("ids"))
        .groupBy(*RUN_KEYS, "page_no")
        .agg(expr("min_by(ids, page_id) FILTER (WHERE ids IS NOT NULL) AS ids"))
    )
    stop_pages = (
        page_records.selectExpr(
            *RUN_KEYS,
            """stack(3, 1L, NULL, bigint(page_no), array_size(ids), page_no + 1L, NULL)
               AS (number, size)""",
        )
        .groupBy(*RUN_KEYS, "number")
        .agg(expr("max(size) AS size"))
        .filter("number >= 1 AND (size IS NULL OR size = 0)")
        .groupBy(*RUN_KEYS)
        .agg(
            expr("min(number) AS stop"), expr("min_by(size <=> 0, number) AS complete")
        )
    )
    run_counts = (
        lookup(page_records, stop_pages, RUN_KEYS)
        .filter("page_no >= 1 AND page_no < stop")
        .selectExpr(*RUN_KEYS, "posexplode(ids) AS (position, id)")
        .groupBy(*RUN_KEYS)
        .agg(
            expr("count_if(position = 0) AS pages"),
            expr("count(*) AS records"),
            expr("count(DISTINCT id) AS activities"),
        )
    )
    run_status = stop_pages.selectExpr(
        *RUN_KEYS, "complete", "if(complete, NULL, int(stop)) AS resume_page"
    )
    return lookup(run_status, run_counts, RUN_KEYS).fillna(
        0, ["pages", "records", "activities"]
    )


def find_activities_awaiting_laps(
    pages: DataFrame, payloads: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return new activities that lack a valid lap response, with attempt count and last status."""
    listings = (
        pages.select("page_id", "athlete", explode(extract_record_ids()).alias("id"))
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr("min_by(athlete, page_id) AS athlete"),
            expr("min(page_id) AS first_page_id"),
        )
    )
    request_stats = payloads.groupBy(expr("activity_id AS id")).agg(
        expr("count(*) AS attempts"),
        expr("max_by(status, payload_id) AS last_status"),
        bool_or(extract_json_records().isNotNull()).alias("answered"),
    )
    pending = (
        exclude_existing_keys(listings, ledger)
        .join(request_stats, "id", "left")
        .filter("answered IS NOT TRUE")
    )
    return pending.drop("answered").fillna({"attempts": 0})


def get_last_page_records(pages: DataFrame, count: int = 6) -> DataFrame:
    """Return the last ``count`` records of each valid page, including those without an id."""
    record_schema = build_schema(
        id=LONG, athlete=build_schema(id=LONG), name=STRING, start_date_local=STRING
    )
    return (
        pages.select("page_id", extract_json_records().alias("records"))
        .selectExpr("*", f"greatest(array_size(records) - {count}, 0) AS skipped")
        .selectExpr(
            "*", f"posexplode(slice(records, skipped + 1, {count})) AS (place, text)"
        )
        .withColumn("record", from_json("text", record_schema, STRICT_JSON_OPTIONS))
        .selectExpr(
            "page_id",
            "skipped + place AS position",
            "record.id",
            "record.athlete.id AS athlete",
            "record.name",
            "record.start_date_local",
        )
    )


def export_raw_snapshot(pages: DataFrame, path: str) -> DataFrame:
    """Write all fields of the listed records to CSV with a leading ``row_index`` and read it back.

    Values remain strings, with nested values as JSON. Computing the indexes only requires sorting
    one record count per page.
    """
    page_records = materialize(
        pages.select("page_id", extract_json_records().alias("records"))
    )
    page_sizes = page_records.selectExpr(
        "page_id", "bigint(array_size(records)) AS size"
    )
    end_offsets = with_running_sum(page_sizes, [], ["page_id"], "size", running="end")
    records = materialize(
        page_records.join(
            end_offsets.selectExpr("page_id", "end - size AS first_index"), "page_id"
        )
        .selectExpr("first_index", "posexplode(records) AS (position, text)")
        .select(
            expr("first_index + position AS row_index"),
            from_json("text", "map<string, string>", STRICT_JSON_OPTIONS).alias(
                "fields"
            ),
        )
    )
    field_names = collect_distinct_keys(records, map_keys("fields"))
    snapshot = expand_map_column(
        records,
        "fields",
        field_names,
        declared={*PAGES.fields.names, *_LOCATION_COLUMNS},
    )
    write_csv(snapshot, path)
    return read_csv(pages.sparkSession, path, snapshot.schema)


def extract_snapshot_locations(snapshot: DataFrame) -> DataFrame:
    """Extract athlete, distance and location from a raw snapshot; stored tables omit location."""
    string_fields = dict.fromkeys(_LOCATION_COLUMNS, STRING)
    return conform_to_schema(
        snapshot, build_schema(row_index=LONG, **string_fields)
    ).selectExpr(
        "row_index",
        "try_cast(id AS BIGINT) AS id",
        "from_json(athlete, 'id bigint').id AS athlete",
        "name",
        "try_cast(distance AS DOUBLE) AS distance",
        """nullif(from_json(map, 'summary_polyline string').summary_polyline, '')
           AS summary_polyline""",
        "get(from_json(start_latlng, 'array<double>'), 0) AS start_lat",
        "get(from_json(start_latlng, 'array<double>'), 1) AS start_lng",
    )
