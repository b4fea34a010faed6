"""The tables that persist between syncs."""

from pyspark.sql import DataFrame, SparkSession

from lapwise import schemas
from lapwise.sources.tables import Table


class Store:
    """Activities, their laps and the ledger of fetched ids, under one local or remote root.

    Activities are bucketed by plan week, because a sync rewrites whole plan weeks and the key
    avoids skew from large accounts. Laps and the ledger are bucketed by id, the sync's lookup key.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.activities = Table(
            spark,
            f"{self.root}/activities",
            schemas.ACTIVITIES,
            ["id"],
            schemas.PLAN_WEEK,
        )
        self.laps = Table(spark, f"{self.root}/laps", schemas.LAPS, ["id"], ["id"])
        self.ledger = Table(
            spark, f"{self.root}/ledger", schemas.LEDGER, ["id"], ["id"]
        )

    def record_fetched(self, new_ids_df: DataFrame) -> None:
        """Add fetched ids to the ledger. They must be distinct and not already recorded.

        An adopted ledger is also deduplicated.
        """
        if self.ledger.is_adopted():
            self.ledger.replace(
                self.ledger.read().union(new_ids_df.select("id")).distinct()
            )
        else:
            self.ledger.append(new_ids_df.select("id"))
