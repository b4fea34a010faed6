"""Helpers for running file source streams and deduplicating a feed by id.

These streams use no watermark: uploads can arrive years late and an id may reappear at any time.
Each stream stores its checkpoint in its output directory, since neither is valid without the other.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lapwise.operators.keys import first_per_key
from lapwise.runtime import (
    SHUFFLE_PARTITIONS_KEY,
    ScratchScope,
    scratch_table,
    get_shuffle_partitions,
)

BatchHandler = Callable[[DataFrame, int], None]

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# State grows with the stream's history, so use RocksDB to keep it off the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that includes all unprocessed files in each micro-batch, regardless of age.

    Rows are unordered across the files of a delivery, so a delivery must not be split across
    batches. Batch size therefore depends on delivery size.

    By default, Spark launches one listing task per file in a batch. This sets the listing
    parallelism to one task per core unless the session already configures it.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark.readStream.options(maxFileAge="36500d")


def read_feed_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``."""
    return file_stream_reader(spark).schema(schema).parquet(str(folder))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint under ``output_path``.

    The query runs at ``trigger_interval``, such as ``"5 minutes"``. Without an interval, it
    processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _temporary_conf_defaults(
        spark,
        _ROCKSDB_STATE_CONF | {SHUFFLE_PARTITIONS_KEY: get_shuffle_partitions(spark)},
    ):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output_path}/_checkpoint"
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


@contextmanager
def _temporary_conf_defaults(spark: SparkSession, defaults: dict) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys so a query inherits them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def for_each_batch(df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Return a writer that calls ``handler`` on each batch, then removes its scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope():
            handler(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_batch)


def for_each_deduplicated_batch(
    feed: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that passes ``handler`` the first row of each id not seen in earlier batches.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, a stateful running
    count is unioned into the batch as one extra row per id. An id is new if its running count
    equals its row count in the current batch.
    """
    running_counts = feed.groupBy("id").agg(expr("count(*) AS copies_ever"))

    def process_new_records(batch_df: DataFrame, batch_id: int) -> None:
        is_new = expr("max(copies_ever) = count_if(copies_ever IS NULL) AS unseen")
        deduplicated_df = first_per_key(
            batch_df, ["id"], ["copies_ever IS NOT NULL", "arrival"], is_new
        )
        new_df = deduplicated_df.filter("unseen").drop("copies_ever", "unseen")
        # Read back through the feed's session: the query is stateful, so the batch's has AQE off.
        handler(scratch_table(new_df, reader=feed.sparkSession), batch_id)

    feed_with_counts = feed.unionByName(running_counts, allowMissingColumns=True)
    return for_each_batch(feed_with_counts, process_new_records).outputMode("update")
