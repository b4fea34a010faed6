"""Land activity service responses and parse their JSON bodies.

A response is valid if its status is 200 and its body is a single complete JSON array. No records
are extracted from an invalid response, not even the complete records of a truncated body.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    map_keys,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from lapwise import schemas
from lapwise.operators.columns import create_empty_dataframe
from lapwise.schemas import LONG, STRING, build_schema
from lapwise.sources.filesystem import FileSystem

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fields that the service sends as {"id": ...} and that are flattened to that id.
_NESTED_IDS = ("activity", "athlete")

_RESPONSE_ERROR_SQL = """CASE WHEN status IS NULL THEN 'no_reply'
                       WHEN status != 200 THEN 'http_error'
                       WHEN records IS NULL THEN 'bad_body' END"""


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint's landing subdirectory, response key, response schema and record schema."""

    name: str
    reply_id: str
    reply: StructType
    fields: StructType


PAGES = Endpoint(
    "activity_pages", "page_id", schemas.ACTIVITY_PAGES, schemas.ACTIVITY_FIELDS
)
PAYLOADS = Endpoint(
    "lap_payloads", "payload_id", schemas.LAP_PAYLOADS, schemas.LAP_FIELDS
)


def land(replies: DataFrame, landing: str, endpoint: Endpoint) -> None:
    """Append responses to the landing directory as JSON Lines files."""
    replies.write.mode("append").json(
        f"{landing}/{endpoint.name}", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def read_landed_responses(
    spark: SparkSession, landing: str, endpoint: Endpoint
) -> DataFrame:
    """Read an endpoint's responses from the landing directory; empty if none have landed yet."""
    hadoop_fs = FileSystem(spark, landing)
    folder = f"{landing}/{endpoint.name}"
    if hadoop_fs.exists(landing) and not hadoop_fs.exists(folder):
        return create_empty_dataframe(spark, endpoint.reply)
    return spark.read.json(folder, schema=endpoint.reply, mode="FAILFAST")


def _parse_body_array(element_type: DataType) -> Column:
    """Parse the body as an array, returning null for an invalid response or any type mismatch.

    ``from_json`` accepts an object as a single-element array and ignores trailing text. To reject
    both, the body is wrapped between two random sentinel keys. They parse as the only two keys of
    one object only if the body is exactly one JSON value.
    """
    start_key = uuid.uuid4().hex
    end_key = uuid.uuid4().hex
    wrapped = concat(
        lit(f'{{"parts":{{"{start_key}":'), "body", lit(f',"{end_key}":[]}}}}')
    )
    schema = build_schema(parts=MapType(STRING, ArrayType(element_type)), unfit=STRING)
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "unfit"}
    parsed = from_json(when(col("status") == 200, wrapped), schema, options)

    def extract_if_valid(body: Column) -> Column:
        is_single_value = map_keys(body["parts"]) == lit([start_key, end_key])
        return when(is_single_value & body["unfit"].isNull(), body["parts"][start_key])

    # Bind the parsed value through transform so Spark does not reparse it for each field access.
    return transform(array(parsed), extract_if_valid)[0]


def extract_json_records() -> Column:
    """Return a response's records as JSON strings, or null if the response is invalid."""
    return _parse_body_array(STRING)


def parse_records(schema: StructType) -> Column:
    """Return a response's records as structs, or null if the response is invalid.

    The body is normally parsed once. On a type mismatch, its records are parsed individually so
    that only the mismatched value is lost.
    """
    fallback = transform(
        extract_json_records(),
        lambda text: from_json(text, schema, STRICT_JSON_OPTIONS),
    )
    return coalesce(_parse_body_array(schema), fallback)


def extract_record_ids() -> Column:
    """Return the id of each record in a valid response, with null for missing ids."""
    return transform(parse_records(build_schema(id=LONG)), lambda record: record["id"])


def decode(replies: DataFrame, endpoint: Endpoint, *passthrough_cols: str) -> DataFrame:
    """Parse and flatten responses into one typed row per record.

    An empty or invalid response yields one row with a null ``position``. Each row includes the
    response id, status and ``passthrough_cols``. ``is_good`` flags valid responses. For a rejected
    response or record, ``reason`` gives the cause and ``rejected_text`` holds its body or fields.
    """
    passthrough_cols = (endpoint.reply_id, "status", *passthrough_cols)
    nested_fields = {
        name: build_schema(id=LONG)
        for name in _NESTED_IDS
        if name in endpoint.fields.names
    }
    return (
        replies.withColumn(
            "records", parse_records(build_schema(endpoint.fields, **nested_fields))
        )
        .selectExpr(
            *passthrough_cols,
            "records",
            f"{_RESPONSE_ERROR_SQL} AS fault",
            "if(records IS NULL, body, NULL) AS body",
        )
        .selectExpr(
            *passthrough_cols,
            "fault",
            "body",
            "posexplode_outer(records) AS (position, record)",
        )
        .selectExpr(
            *passthrough_cols,
            "position",
            *(
                f"record.{f}{'.id' if f in nested_fields else ''} AS {f}"
                for f in endpoint.fields.names
            ),
            "fault IS NULL AS is_good",
            "if(position IS NOT NULL AND record.id IS NULL, 'missing_id', fault) AS reason",
            "if(record.id IS NULL, coalesce(body, to_json(record)), NULL) AS rejected_text",
        )
    )


def get_valid_records(decoded_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Filter `decode` output to records that have an id, keeping their response id and position."""
    valid_df = decoded_df.filter("id IS NOT NULL")
    return valid_df.selectExpr(endpoint.reply_id, "position", *endpoint.fields.names)


def rejected(decoded_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Filter `decode` output to invalid responses and records missing an id, with the reason."""
    rejected_df = decoded_df.filter("reason IS NOT NULL")
    return rejected_df.select(
        endpoint.reply_id, "status", "position", "reason", "rejected_text"
    )


def get_invalid_responses(replies: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per fully or partly rejected response, with its body and the first reason."""
    reason_sql = (
        f"coalesce({_RESPONSE_ERROR_SQL}, if(without_id > 0, 'missing_id', NULL))"
    )
    return (
        replies.withColumn("records", extract_record_ids())
        .selectExpr("*", "array_size(filter(records, id -> id IS NULL)) AS without_id")
        .selectExpr(
            f"'{endpoint.name}' AS source",
            f"{endpoint.reply_id} AS reply_id",
            "status",
            # Drop rows with explode: a filter would be pushed down and parse the body again.
            f"explode(array_compact(array({reason_sql}))) AS reason",
            "if(without_id > 0, bigint(without_id), NULL) AS bad_records",
            "body",
        )
    )
