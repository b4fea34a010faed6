import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lapwise.llm import mixing, queries
from lapwise.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.support import documents, random_text, table
from tests.support import assert_same_table, to_sorted_tuples

WEIGHTS_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


def test_sizes_and_targets_match_reference_sql(spark, data_dir):
    plan_df = queries.source_mix(spark, data_dir).cache()
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries.SOURCE_TARGETS_SQL))
    assert_same_table(plan_df.select(expected.schema.names).toArrow(), expected)
    source_totals_df = plan_df.groupBy("source", "target").agg(
        F.sum("taken").alias("taken")
    )
    assert all(abs(row.taken - row.target) <= 0.5 for row in source_totals_df.collect())
    assert plan_df.filter("taken < 0 OR taken > 3 * size").isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [mixing.BROADCAST_BYTES, 0])
def test_excess_from_capped_sources_is_redistributed(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", broadcast_bytes)
    sizes = {"B": 10, "a": 100, "é": 800, None: 90}
    rows = [
        (n, "w " * 10, None, source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, [5, 2, 1]))
    assert to_sorted_tuples(
        plan_df.groupBy("source", "target").agg(F.sum("taken"))
    ) == [
        (None, 270, 270),
        ("B", 30, 30),
        ("a", 300, 300),
        ("é", 400, 400),
    ]


def test_downsampling_is_exact_and_independent_of_partitioning(spark, spread_out):
    weights_df = table(spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("cold", 2.0)])

    def collect_plan(n_partitions):
        docs_df = spark.range(0, 20_000, 1, n_partitions).selectExpr(
            "id AS doc_id",
            "repeat('w ', id % 7) AS text",
            "if(id % 4 = 0, 'cold', 'hot') AS source",
        )
        return to_sorted_tuples(
            plan_mix(docs_df, weights_df), "doc_id", "source", "size", "target", "taken"
        )

    rows = collect_plan(2)
    assert rows == collect_plan(7)
    hot_rows = [row[2:] for row in rows if row[1] == "hot"]
    assert sum(taken for _, _, taken in hot_rows) == round(hot_rows[0][1])
    assert sum(0 < taken < size for size, _, taken in hot_rows) <= 1


def test_edge_case_rows_are_upsampled_and_truncated_at_word_boundaries(spark):
    long_text = random_text(random.Random(1), 99_990)
    rows = [(1, " a  b\nc d ", "en", "x")] * 2 + [
        (None, "e f", None, None),
        (2, None, None, "x"),
    ]
    rows += [(3, "", None, "empty"), (4, long_text, None, "long")]
    docs_df = documents(spark, rows).withColumns(
        {c: lit(7) for c in ("row", "size", "_slice", "epoch")}
    )
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [("x", 11.0), (None, 4.0), ("long", 49_985.0), ("empty", 9.0)],
    )
    mixed_df = mix_sources(docs_df, weights_df, share=0.5)
    assert Counter(to_sorted_tuples(mixed_df, "doc_id", "text", "epoch", "size")) == {
        (1, " a  b\nc d ", 0, 7): 2,
        (1, " a  b\nc", 1, 7): 1,
        (None, "e f", 0, 7): 1,
        (None, "e f", 1, 7): 1,
        (4, " ".join(long_text.split()[:49_985]), 0, 7): 1,
    }


def test_empty_table_and_sources_without_weight(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "a b", None, "x")])
    assert mix_sources(empty_df, cyclic_weights(empty_df, [1])).isEmpty()
    assert to_sorted_tuples(
        plan_mix(docs_df, table(spark, WEIGHTS_SCHEMA, [])), "target", "taken"
    ) == [(0, 0)]
