"""Deduplication by key, and joins on keys that may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lapwise.runtime import get_shuffle_partitions


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, with optional ``aggregates`` over all its rows.

    Uses an aggregation instead of a window, so partial aggregation reduces each key to one row per
    task before the shuffle.
    """
    return _deduplicate_by_key("min_by", rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like `first_per_key`, but return each key's last row by ``order_by``."""
    return _deduplicate_by_key("max_by", rows, keys, order_by, aggregates)


def _deduplicate_by_key(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    selected_row = expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)})) AS _picked"
    )
    grouped_df = rows.groupBy(*keys).agg(selected_row, *aggregates)
    select_exprs = [
        name if name in keys else f"_picked.`{name}`" for name in rows.columns
    ]
    return grouped_df.selectExpr(*select_exprs, *grouped_df.columns[len(keys) + 1 :])


def exclude_existing_keys(
    rows: DataFrame, *existing_dfs: DataFrame, key: str = "id"
) -> DataFrame:
    """Anti-join ``rows`` on ``key`` against all ``existing_dfs``, which may have duplicate keys."""
    keys_df = existing_dfs[0].select(key)
    for df in existing_dfs[1:]:
        keys_df = keys_df.union(df.select(key))
    return rows.join(
        keys_df.distinct().toDF("_known"), expr(f"{key} = _known"), "left_anti"
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` of per-group attributes, using null-safe key equality.

    The table grows with the data, so it has no broadcast hint: Spark broadcasts it only while it is
    small enough. Otherwise, the null-safe keys force a dedicated shuffle on both sides, which is
    the plan shape adaptive query execution needs to split a skewed key across tasks.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a `lookup` salted by the hash of ``salt_by`` to spread skewed keys across all tasks.

    Each ``table`` row is replicated only for the salts that its key has in ``rows``, so rare keys
    are not needlessly replicated. ``rows`` is read twice.
    """
    n_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn("_salt", expr(f"pmod(xxhash64({salt_by}), {n_salts})"))
    replicated_df = lookup(
        salted_df.select(*keys, "_salt").distinct(), table, keys, "inner"
    )
    return lookup(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")
