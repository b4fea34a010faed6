"""Match listed activities to their laps across runs, reading each landed response only once."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lapwise.operators.keys import first_per_key, lookup, exclude_existing_keys
from lapwise.plans.landing import decode_and_quarantine
from lapwise.runtime import run_concurrently, scratch_table
from lapwise.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from lapwise.sources.replies import PAGES, PAYLOADS, Endpoint, read_landed_responses
from lapwise.sources.tables import Table

_LISTINGS_SCHEMA = build_schema(
    PAGES.fields, page_id=LONG, position=INT, fetched_at=TIMESTAMP
)
# One row per lap in a response; a response with no valid laps has one row with a null id.
_LAP_RESPONSES_SCHEMA = build_schema(
    PAYLOADS.fields, payload_id=LONG, position=INT, fetched_at=TIMESTAMP
)
_FILES_SCHEMA = build_schema(kind=STRING, name=STRING)


class PendingResponseStore:
    """Staging tables under ``root`` for unmatched activity listings and lap responses.

    Only ids missing from the ledger are staged. Ingesting the same responses again is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._rejects = f"{root}/rejected"
        self.listings = Table(
            spark, f"{root}/waiting/listings", _LISTINGS_SCHEMA, bucket_by=["id"]
        )
        self.answers = Table(
            spark,
            f"{root}/waiting/answers",
            _LAP_RESPONSES_SCHEMA,
            bucket_by=["activity"],
        )

    def take_in(
        self, pages: DataFrame, payloads: DataFrame, ledger: Table
    ) -> tuple[DataFrame, DataFrame]:
        """Ingest responses and return the matched activities not in the ledger, and their laps.

        The result covers activities that these responses complete or repeat. Each comes from its
        first listing, with the ``payload_id`` and fetch time (``answered_at``) of its first valid
        lap response. Invalid responses are quarantined in ``rejected``.
        """
        new_listings, new_responses = run_concurrently(
            self._spark,
            lambda: self._listed(pages, ledger),
            lambda: self._answered(payloads, ledger),
        )
        activity_ids = new_listings.select("id").union(new_responses.select("activity"))
        listings = new_listings.unionByName(self.listings.read(activity_ids))
        responses = new_responses.unionByName(
            self.answers.read(activity_ids.toDF("activity"))
        )
        first_responses = responses.groupBy("activity").agg(
            expr("min(payload_id) AS payload_id"),
            expr("min_by(fetched_at, payload_id) AS answered_at"),
        )
        unmatched_listings = exclude_existing_keys(
            new_listings, responses.selectExpr("activity AS id")
        )
        unmatched_responses = exclude_existing_keys(
            new_responses, listings.selectExpr("id AS activity"), key="activity"
        )
        run_concurrently(
            self._spark,
            lambda: _append_if_not_empty(self.listings, unmatched_listings),
            lambda: _append_if_not_empty(self.answers, unmatched_responses),
        )
        first_listings = first_per_key(listings, ["id"], ["page_id", "position"])
        laps = lookup(
            responses.filter("id IS NOT NULL"),
            first_responses,
            ["activity", "payload_id"],
            "left_semi",
        )
        return (
            first_listings.join(
                first_responses.withColumnRenamed("activity", "id"), "id"
            ),
            first_per_key(laps, ["activity", "id"], ["position"]),
        )

    def _listed(self, pages: DataFrame, ledger: Table) -> DataFrame:
        decoded = decode_and_quarantine(pages, PAGES, self._rejects, "fetched_at")
        records = decoded.filter("id IS NOT NULL").select(_LISTINGS_SCHEMA.names)
        first_listings = first_per_key(records, ["id"], ["page_id", "position"])
        return scratch_table(
            exclude_existing_keys(
                first_listings, ledger.read(records.select("id").distinct())
            )
        )

    def _answered(self, payloads: DataFrame, ledger: Table) -> DataFrame:
        decoded = decode_and_quarantine(
            payloads, PAYLOADS, self._rejects, "activity_id", "fetched_at"
        )
        valid = decoded.filter("is_good").withColumn("activity", col("activity_id"))
        synced_ids = ledger.read(valid.selectExpr("activity AS id").distinct()).toDF(
            "activity"
        )
        return scratch_table(
            exclude_existing_keys(
                valid.select(_LAP_RESPONSES_SCHEMA.names), synced_ids, key="activity"
            )
        )


def _append_if_not_empty(table: Table, df: DataFrame) -> None:
    if not df.isEmpty():
        table.append(df)


class LandingFileTracker:
    """Track which files in a landing directory have been processed, using a table at ``path``."""

    def __init__(self, spark: SparkSession, landing: str, path: str):
        self._table = Table(spark, path, _FILES_SCHEMA)
        self._landed = {
            endpoint.name: read_landed_responses(spark, landing, endpoint)
            for endpoint in (PAGES, PAYLOADS)
        }
        file_records = [
            {"kind": endpoint_name, "name": file_path.rpartition("/")[2]}
            for endpoint_name, responses in self._landed.items()
            for file_path in responses.inputFiles()
        ]
        arrow_schema = pa.schema(dict.fromkeys(_FILES_SCHEMA.names, pa.string()))
        landed_files = spark.createDataFrame(
            pa.Table.from_pylist(file_records, arrow_schema)
        )
        self._unread = landed_files.join(
            self._table.read(), _FILES_SCHEMA.names, "left_anti"
        )
        self._unread_names = self._unread.collect()

    def unread(self, endpoint: Endpoint) -> DataFrame:
        """Return responses from files that no completed run has read, without opening the rest."""
        file_names = [
            file.name for file in self._unread_names if file.kind == endpoint.name
        ]
        responses = self._landed[endpoint.name]
        if not file_names:
            return responses.limit(0)
        return responses.filter(col("_metadata.file_name").isin(file_names))

    def mark_read(self) -> None:
        """Mark all discovered files as processed."""
        if self._unread_names:
            self._table.append(self._unread.coalesce(1))
