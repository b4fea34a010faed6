"""Spark session setup, shared scratch storage and concurrent execution of independent actions."""

import os
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lapwise.sources.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
LOCAL_SCRATCH_ENV_VAR = "LAPWISE_LOCAL_SCRATCH"

_RUN_ID = uuid.uuid4().hex

_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The tables are wide, and the JVM does not JIT-compile generated methods above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


class _ThreadState(threading.local):
    """Thread-local holder of the innermost `ScratchScope`. Copies pickled for tasks are empty."""

    scope = None

    def __reduce__(self):
        return type(self), ()


_THREAD_STATE = _ThreadState()


def build_session(
    master: str | None = None, extra_conf: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("lapwise").config(
        map=_DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and scratch tables.

    On a cluster, the checkpoint directory must be configured. In local mode, it falls back to the
    ``LAPWISE_LOCAL_SCRATCH`` environment variable, then to the session's warehouse directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{get_shared_folder(spark)}/lapwise/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(
    df: DataFrame,
    options: Mapping[str, str] | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write ``df`` to a temporary Parquet directory with the given ``options`` and read it back.

    This is slightly slower to write than `materialize`, but enables column pruning and gives the
    planner accurate size statistics: it can broadcast a small batch when joining a large history,
    and its estimates do not compound across iterations. The directory is deleted when the enclosing
    `ScratchScope` exits, or otherwise on application exit. ``reader`` is the session to read with.
    """
    spark = df.sparkSession
    root = f"{get_shared_folder(spark)}/lapwise/scratch-{_RUN_ID}"
    path = f"{root}/{uuid.uuid4().hex}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.options(**options or {}).parquet(path)
    fs = FileSystem(spark, root)
    fs.delete_on_exit(root)
    table = (reader or spark).read.schema(df.schema).parquet(path)
    if scope := _THREAD_STATE.scope:
        scope.removals[table] = partial(fs.delete, path)
    return table


class ScratchScope:
    """Context manager that deletes its scratch tables on exit."""

    def __init__(self):
        self.removals: dict[DataFrame, Callable[[], None]] = {}
        self._outer = _THREAD_STATE.scope

    def __enter__(self) -> "ScratchScope":
        _THREAD_STATE.scope = self
        return self

    def __exit__(self, *_) -> None:
        _THREAD_STATE.scope = self._outer
        self.discard(*self.removals)

    def keep(self, table: DataFrame) -> DataFrame:
        """Keep a scratch table beyond this scope, deferring cleanup to the outer scope, if any."""
        cleanup = self.removals.pop(table)
        if self._outer:
            self._outer.removals[table] = cleanup
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables from this scope. They must not be read afterwards."""
        for table in tables:
            self.removals.pop(table)()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive execution cannot size from their input.

    Uses the session's shuffle partitions setting, or one partition per core if unset in local mode.
    """
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_scope = partial(setattr, _THREAD_STATE, "scope", _THREAD_STATE.scope)
    with ThreadPoolExecutor(len(actions), initializer=inherit_scope) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
