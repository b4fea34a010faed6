"""Tests for generic operators: correctness and partition balance under key skew."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, map_keys, spark_partition_id

from lapwise.operators.columns import collect_distinct_keys, expand_map_column
from lapwise.operators.keys import first_per_key, lookup, salted_lookup_join
from lapwise.operators.ordering import (
    Descending,
    with_preceding_min,
    with_row_number,
    with_running_sum,
)
from lapwise.operators.quartiles import exact_quartiles, value_counts
from lapwise.schemas import LONG, build_schema
from tests.support import (
    assert_same_table,
    make_df,
    explain_plan,
    settings,
    to_sorted_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and some have a null key."""
    return spark.range(0, 40_000, 1, 8).selectExpr(
        "id",
        "nullif(if(id % 2 = 0, 0, id % 501), 7) AS key",
        "nullif(pmod(hash(id), 1000), 3) / 8 AS value",
    )


def test_running_sum_matches_window_function(spread_out, skewed):
    order_by = [Descending("value"), "id"]
    expected = skewed.selectExpr(
        "*",
        """coalesce(sum(value) OVER (PARTITION BY key ORDER BY value DESC NULLS LAST, id), 0)
           AS running""",
        "coalesce(sum(value) OVER (PARTITION BY key), 0) AS overall",
    )
    actual = with_running_sum(skewed, ["key"], order_by, "value", "running", "overall")
    assert_same_table(actual.toArrow(), expected.toArrow())


def test_preceding_min_matches_window_function(spread_out, skewed):
    window_spec = (
        "PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected = skewed.selectExpr("*", f"min(value) OVER ({window_spec}) AS least")
    actual = with_preceding_min(skewed, ["key"], ["id"], "value", "least")
    assert_same_table(actual.toArrow(), expected.toArrow())


@hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, suppress_health_check=HealthCheck
)
@given(keys=st.lists(st.sampled_from([None, 1, 1, 1, 2, 3]), max_size=40))
def test_row_numbers_are_contiguous(spark, spread_out, keys):
    rows = [{"id": n, "key": key} for n, key in enumerate(keys)]
    df = make_df(spark, build_schema(id=LONG, key=LONG), rows)
    expected = [(n, key, keys[:n].count(key)) for n, key in enumerate(keys)]
    assert (
        to_sorted_tuples(with_row_number(df, ["key"], ["id"], "position", start=0))
        == expected
    )


def test_row_number_distributes_hot_key_across_partitions(spark, spread_out, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        ranked_df = with_row_number(skewed, ["key"], ["id"], "position")
        partition_counts = ranked_df.groupBy(spark_partition_id()).agg(
            count("position").alias("rows")
        )
        assert (
            max(partition.rows for partition in partition_counts.collect()) < 40_000 / 4
        )


def test_lookup_uses_aqe_skew_join_for_hot_key(spark, spread_out, skewed):
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, low_threshold_conf):
        joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert all(row["count"] for row in joined_df.collect())
        assert "skew=true" in explain_plan(joined_df)


def test_first_per_key_preserves_nulls_and_uses_partial_aggregation(spark):
    rows = [(1, 5, "late"), (1, 2, None), (2, 9, "only")]
    df = spark.createDataFrame(rows, "id int, n int, text string")
    deduplicated_df = first_per_key(df, ["id"], ["n"])
    assert to_sorted_tuples(deduplicated_df) == [(1, 2, None), (2, 9, "only")]
    assert "partial_min_by" in explain_plan(deduplicated_df)


def test_quartile_interpolation_matches_numpy(spread_out, skewed):
    counts = value_counts(skewed, ["key"], "value")
    actual = exact_quartiles(counts, ["key"]).filter("key = 0").first()
    values = [row.value for row in skewed.filter("key = 0").dropna().collect()]
    assert actual["size"] == len(values)
    assert [actual.q1, actual.median, actual.q3] == list(
        np.quantile(values, [0.25, 0.5, 0.75])
    )


def test_expand_map_column_creates_unique_column_per_key(spark):
    rows = [(7, {"A": "1", "a": "2", "": "3"}), (8, {"ID": "4", "a_2": "5"})]
    df = spark.createDataFrame(rows, "id int, rest map<string, string>")
    expanded_df = expand_map_column(
        df, "rest", sorted(collect_distinct_keys(df, map_keys("rest"))), ["a"]
    )
    assert expanded_df.columns == ["id", "_2", "A_2", "ID_2", "a", "a_2_2"]
    assert to_sorted_tuples(expanded_df) == [
        (7, "3", "1", None, "2", None),
        (8, None, None, "4", None, "5"),
    ]


def test_salted_lookup_distributes_hot_key_without_aqe(spark, spread_out, skewed):
    key_counts = skewed.groupBy("key").count()
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, no_aqe_conf):
        joined_df = salted_lookup_join(skewed, key_counts, ["key"], "id")
        assert_same_table(
            joined_df.toArrow(), lookup(skewed, key_counts, ["key"]).toArrow()
        )
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(partition["count"] for partition in partition_counts) < 40_000 / 8
