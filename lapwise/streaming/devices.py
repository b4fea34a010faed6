"""Streaming ingestion of watch export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapwise.operators.columns import create_empty_dataframe
from lapwise.plans.devices import EXPORT_PATTERN, parse_exports
from lapwise.schemas import DEVICE_FILES
from lapwise.sources.folders import read_whole_files
from lapwise.streaming.runner import file_stream_reader, start


def read_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream individual export files as they arrive in ``folder``.

    Spark lists and logs every file. Beyond a few million files, pack them into Parquet rows of
    name and content and read those with `read_feed_stream`.
    """
    return read_whole_files(file_stream_reader(spark), folder, EXPORT_PATTERN)


def start_export_ingestion(
    files_df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of export files and append their rows to a Parquet directory exactly once."""
    writer = parse_exports(files_df).writeStream.format("parquet").option("path", path)
    return start(files_df.sparkSession, writer, path, trigger_interval)


def read_ingested_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows that `start_export_ingestion` has committed so far."""
    return spark.read.schema(
        parse_exports(create_empty_dataframe(spark, DEVICE_FILES)).schema
    ).parquet(path)
