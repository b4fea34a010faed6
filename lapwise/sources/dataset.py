"""Loaders for a dataset directory, which holds one ``<table>.parquet`` table per input."""

from pyspark.sql import DataFrame, SparkSession

from lapwise import schemas
from lapwise.runtime import new_scratch_path
from lapwise.sources.store import Store

TABLES = {
    "activity_pages": schemas.ACTIVITY_PAGES,
    "lap_payloads": schemas.LAP_PAYLOADS,
    "activity_feed": schemas.ACTIVITY_FEED,
    "lap_feed": schemas.LAP_FEED,
    "stored_activities": schemas.BASE_ACTIVITIES,
    "stored_laps": schemas.LAP_FIELDS,
    "sync_ledger": schemas.LEDGER,
    "csv_archive": schemas.CSV_ARCHIVE,
    "device_listing": schemas.DEVICE_LISTING,
    "device_files": schemas.DEVICE_FILES,
    "activity_fixes": schemas.ACTIVITY_FIXES,
    "plan_aliases": schemas.PLAN_ALIASES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def load_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table of raw JSON or CSV text with enough partitions to parse it in parallel.

    The text compresses so well that a few Parquet row groups can take minutes to parse. If the scan
    would underuse the cores, the table is repartitioned by its key. Large tables are not shuffled.
    """
    df = load(spark, data_dir, name)
    if df.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(df.columns[0])


def load_stored_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's stored activities."""
    return load(spark, data_dir, "stored_activities")


def create_working_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store in a new scratch directory, seeded from the dataset's three stored tables."""
    store = Store(spark, new_scratch_path(spark, "store"))
    store.activities.adopt(table_path(data_dir, "stored_activities"))
    store.laps.adopt(table_path(data_dir, "stored_laps"))
    store.ledger.adopt(table_path(data_dir, "sync_ledger"))
    return store
