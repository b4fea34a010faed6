"""Test helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from lapwise.sources.dataset import TABLES, table_path

CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_arrow_table(schema, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def feed(spark, schema, rows):
    """Create a feed DataFrame with `make_df`, defaulting `arrival` to each row's index."""
    return make_df(spark, schema, [{"arrival": n} | row for n, row in enumerate(rows)])


def to_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def explain_plan(df) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def shuffled_folders(df) -> list[str]:
    """Return the paths of Parquet scans that are shuffled before a broadcast join filters them."""

    def find_shuffled_paths(node, is_shuffled: bool) -> list[str]:
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan parquet") and is_shuffled:
            return node.relation().location().rootPaths().mkString("\n").splitlines()
        is_shuffled = name == "Exchange" or (
            is_shuffled and name != "BroadcastHashJoin"
        )
        return [
            path
            for n in range(children.size())
            for path in find_shuffled_paths(children.apply(n), is_shuffled)
        ]

    plan = df._jdf.queryExecution().executedPlan()
    return find_shuffled_paths(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan, False
    )


def records(data_dir, table_name) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def get_file_mtimes(folder) -> dict:
    """Return the modification time of every file under `folder`, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(statement, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_rows(actual_df, expected: list[dict]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    assert_same_table(actual_df.toArrow(), make_arrow_table(actual_df.schema, expected))
