"""Versioned Parquet tables that support replace, append and upsert."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from lapwise.operators.columns import create_empty_dataframe
from lapwise.operators.keys import lookup
from lapwise.runtime import get_shuffle_partitions
from lapwise.sources.filesystem import FileSystem
from lapwise.sources.versions import (
    APPEND,
    MERGE,
    REPLACE,
    UPSERT,
    Version,
    VersionedFolder,
)

MAX_PENDING_UPSERTS = 24

_BUCKET = "_bucket"

# Maps each version, oldest first, to the buckets to read, or to None if it is not bucketed.
BucketsByVersion = dict[Version, set[int] | None]


class Table:
    """A merge-on-read Parquet table in a local or remote `VersionedFolder`.

    Appends and upserts write only the incoming rows. `read` returns a snapshot that is unaffected
    by later writes.

    With ``bucket_by``, rows are hash-bucketed on those columns, whose values an upsert must not
    change for an existing key. Lookups on those columns and upsert compaction then read only the
    affected buckets. Replacing the table resets the bucket count to the shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self.spark, self.schema = spark, schema
        self.key = list(key)
        self.bucket_by = list(bucket_by)
        self.folder = VersionedFolder(spark, path)
        self._origin = f"{self.folder.path}/_ORIGIN"

    def adopt(self, source: str) -> None:
        """Initialize this new table from existing Parquet data without copying or modifying it."""
        if self.versions():
            raise ValueError(f"{self.folder.path} already has content")
        source_uri = FileSystem(self.spark, source).qualified(source)
        self.folder.files.create_text(self._origin, source_uri)

    def versions(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first. Adopted data is version 0."""
        live_versions = self.folder.live()
        if (
            live_versions and live_versions[0].mode == REPLACE
        ) or not self.folder.files.exists(self._origin):
            return live_versions
        return [
            Version(0, self.folder.files.read_text(self._origin), REPLACE),
            *live_versions,
        ]

    def is_adopted(self) -> bool:
        """Return whether the table still references adopted external data."""
        return any(version.number == 0 for version in self.versions())

    def lacks_columns(self) -> bool:
        """Return whether the oldest data is missing schema columns, which are read as null."""
        oldest_paths = _data_paths(self._parts())[:1]
        return any(
            set(self.schema.names) - set(self.spark.read.parquet(path).columns)
            for path in oldest_paths
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. A missing table is empty; an unreadable one raises.

        If ``matching`` is given, the table is semi-joined to it on all of its columns. This happens
        before upserts are resolved, so only matching rows go through that join. Use this before an
        outer or anti join from a batch: Spark can broadcast the batch in the semi join if it knows
        it is small, whereas those joins would shuffle every key in the table.
        """
        if matching is None:
            return self._resolve(self._parts())
        filter_rows = partial(
            lookup, table=matching, keys=matching.columns, how="left_semi"
        )
        return self._resolve(self._parts_around(matching), filter_rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. The old data stays readable until the write commits."""
        self._write(rows, REPLACE)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows with new keys. An already committed streaming ``batch`` is skipped."""
        self._write(rows, APPEND, batch)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Update or insert one row per key. An already committed streaming ``batch`` is skipped."""
        self._write(rows, UPSERT, batch)
        since_last_merge = takewhile(
            lambda version: version.mode != MERGE, reversed(self.folder.live())
        )
        if (
            sum(version.mode == UPSERT for version in since_last_merge)
            >= MAX_PENDING_UPSERTS
        ):
            self._fold_upserts()

    def compact(self) -> None:
        """Compact all versions into one so that reads are a plain scan again.

        Skipped if the table `lacks_columns`, since a rewrite would persist the missing columns as
        if they were real null values.
        """
        if len(self.versions()) > 1 and not self.lacks_columns():
            self.replace(self.read())

    def _fold_upserts(self) -> None:
        """Compact the buckets with pending upserts, leaving the other buckets untouched."""
        parts = self._parts()
        if None in parts.values():
            return self.compact()
        changed_buckets = set().union(
            *(
                bucket_ids
                for version, bucket_ids in parts.items()
                if version.mode == UPSERT
            )
        )
        if changed_buckets == set().union(*parts.values()):
            return self.compact()
        return self._write(self._resolve(_prune_buckets(parts, changed_buckets)), MERGE)

    def _parts(self) -> BucketsByVersion:
        """Return each version's live buckets. A merge supersedes earlier copies of its buckets."""
        parts, merged_buckets = {}, set()
        for version in reversed(self.versions()):
            if version.buckets is None:
                parts[version] = None
                continue
            partition_specs = (
                name.partition("=") for name in self.folder.files.children(version.path)
            )
            if (
                bucket_ids := {
                    int(value)
                    for column, _, value in partition_specs
                    if column == _BUCKET
                }
                - merged_buckets
            ):
                parts[version] = bucket_ids
            if version.mode == MERGE:
                merged_buckets |= bucket_ids
        return dict(reversed(parts.items()))

    def _parts_around(self, rows: DataFrame) -> BucketsByVersion:
        parts = self._parts()
        if not self._can_bucket(rows) or not (num_buckets := _bucket_count(parts)):
            return parts
        bucket_rows = rows.select(self._bucket(num_buckets)).distinct().collect()
        return _prune_buckets(parts, {bucket for (bucket,) in bucket_rows})

    def _can_bucket(self, rows: DataFrame) -> bool:
        return bool(self.bucket_by) and set(self.bucket_by) <= set(rows.columns)

    def _bucket(self, num_buckets: int) -> Column:
        columns = (
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        )
        return pmod(xxhash64(*columns), num_buckets).alias(_BUCKET)

    def _write(self, rows: DataFrame, mode: str, batch: int | None = None) -> None:
        if batch is not None and self.folder.has_batch(batch):
            return
        writer, num_buckets = rows.write, None
        if self._can_bucket(rows):
            existing_num_buckets = (
                None if mode == REPLACE else _bucket_count(self.versions())
            )
            num_buckets = existing_num_buckets or get_shuffle_partitions(self.spark)
            bucketed_df = rows.select("*", self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET
            )
            writer = bucketed_df.write.partitionBy(_BUCKET)
        self.folder.write(writer.format("parquet"), mode, batch, num_buckets)

    def _resolve(
        self, parts: BucketsByVersion, filter_rows=lambda rows: rows
    ) -> DataFrame:
        base_parts = dict(takewhile(lambda part: part[0].mode != UPSERT, parts.items()))
        pending_parts = {
            version: bucket_ids
            for version, bucket_ids in parts.items()
            if version not in base_parts
        }
        base_df = filter_rows(self._scan(base_parts))
        if not pending_parts:
            return base_df
        unchanged_df = lookup(
            base_df, self._scan(pending_parts).select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.union(filter_rows(self._latest(pending_parts)))

    def _scan(self, parts: BucketsByVersion) -> DataFrame:
        if not parts:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*_data_paths(parts))

    def _latest(self, pending_parts: BucketsByVersion) -> DataFrame:
        """Return the latest row per key. Keys are unique within each of the few pending versions."""
        if len(pending_parts) == 1:
            return self._scan(pending_parts)
        versioned_dfs = (
            self._scan({version: bucket_ids}).withColumn(
                "_version", lit(version.number)
            )
            for version, bucket_ids in pending_parts.items()
        )
        latest_first_window = Window.partitionBy(*self.key).orderBy(desc("_version"))
        return (
            reduce(DataFrame.union, versioned_dfs)
            .withColumn("_age", row_number().over(latest_first_window))
            .filter("_age = 1")
            .drop("_version", "_age")
        )


def _bucket_count(versions: Iterable[Version]) -> int | None:
    return next((version.buckets for version in versions if version.buckets), None)


def _prune_buckets(
    parts: BucketsByVersion, target_buckets: set[int]
) -> BucketsByVersion:
    pruned_parts = {
        version: bucket_ids and bucket_ids & target_buckets
        for version, bucket_ids in parts.items()
    }
    return {
        version: bucket_ids
        for version, bucket_ids in pruned_parts.items()
        if bucket_ids != set()
    }


def _data_paths(parts: BucketsByVersion) -> list[str]:
    paths = []
    for version, bucket_ids in parts.items():
        paths += (
            [f"{version.path}/{_BUCKET}={n}" for n in sorted(bucket_ids)]
            if bucket_ids
            else [version.path]
        )
    return paths


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version that `publish` wrote to ``path``."""
    versions = VersionedFolder(spark, path).live()
    if not versions:
        raise FileNotFoundError(f"Nothing is published at {path}")
    return spark.read.parquet(versions[-1].path)
