"""Join the streams of landed activity page and lap payload responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from lapwise.functions.numbers import metres_to_km
from lapwise.operators.keys import exclude_existing_keys
from lapwise.plans.inbox import PendingResponseStore
from lapwise.runtime import scratch_table
from lapwise.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from lapwise.sources.replies import PAGES, PAYLOADS, Endpoint
from lapwise.sources.tables import Table
from lapwise.streaming.runner import file_stream_reader, for_each_batch, start

READY_ACTIVITIES = build_schema(
    id=LONG,
    athlete=LONG,
    page_id=LONG,
    payload_id=LONG,
    ready_at=TIMESTAMP,
    name=STRING,
    distance=DOUBLE,
    laps=LONG,
)


def read_response_stream(
    spark: SparkSession, landing: str, endpoint: Endpoint
) -> DataFrame:
    """Stream one endpoint's responses from the landing directory."""
    return file_stream_reader(spark).json(
        f"{landing}/{endpoint.name}", endpoint.reply, mode="FAILFAST"
    )


def ready_activity_table(spark: SparkSession, root: str) -> Table:
    """Return the table under ``root`` that `start_activity_lap_join` appends to."""
    return Table(spark, f"{root}/ready", READY_ACTIVITIES, ["id"], ["id"])


def start_activity_lap_join(
    pages: DataFrame,
    payloads: DataFrame,
    ledger: Table,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each activity not in ``ledger`` once both its page and lap payload have arrived.

    A stream-stream join would retain and join every duplicate response. Instead, a
    `PendingResponseStore` under ``root`` buffers only unmatched responses, with no expiry, and
    quarantines invalid ones.
    """
    spark = pages.sparkSession
    pending_store = PendingResponseStore(spark, root)
    ready_table = ready_activity_table(spark, root)

    def append_ready_activities(batch_df: DataFrame, _: int) -> None:
        new_pages = batch_df.filter("is_page").select(PAGES.reply.names)
        new_payloads = batch_df.filter("NOT is_page").select(PAYLOADS.reply.names)
        matched_df, laps = pending_store.take_in(new_pages, new_payloads, ledger)
        lap_counts = laps.groupBy(expr("activity AS id")).agg(expr("count(*) AS laps"))
        enriched_df = matched_df.join(lap_counts, "id", "left").withColumns(
            {
                "ready_at": greatest("fetched_at", "answered_at"),
                "distance": metres_to_km(),
                "laps": expr("coalesce(laps, 0)"),
            }
        )
        ready_df = scratch_table(enriched_df.select(READY_ACTIVITIES.names))
        ready_table.append(
            exclude_existing_keys(ready_df, ready_table.read(ready_df.select("id")))
        )

    responses = pages.withColumn("is_page", lit(True)).unionByName(
        payloads.withColumn("is_page", lit(False)), allowMissingColumns=True
    )
    return start(
        spark,
        for_each_batch(responses, append_ready_activities),
        root,
        trigger_interval,
    )
