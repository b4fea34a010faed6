"""Helpers for reading a dataset's corpus tables and staging large intermediate tables."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lapwise.runtime import scratch_table
from lapwise.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stage(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch table on shared storage and clean up its shuffle files.

    Downstream steps recover from the table after executor loss, so the files are no longer needed.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch_table(rows, options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = rows.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def unwrap_row(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the input columns from the ``row`` struct that isolated them from internal columns.

    ``extra_cols`` are appended and replace any input columns of the same name.
    """
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in input_cols), *extra_cols
    )
