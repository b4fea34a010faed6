"""Row numbers and running aggregates that scale to large or skewed groups.

A plain window sorts a whole group in one task. These operators range-partition on the group and
order columns using sampled bounds, so a large group spans many tasks. The rows are shuffled once,
then each range is aggregated independently and offset by the group's subtotals from earlier ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    from_json,
    get,
    least,
    lit,
    reduce,
    when,
)
from pyspark.sql.types import ArrayType

from lapwise.functions.numbers import total
from lapwise.operators.keys import lookup
from lapwise.runtime import scratch_table, get_shuffle_partitions

ROWS_PER_RANGE = 32_768
_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 32


class Descending(str):
    """A column name to sort descending. Plain names sort ascending; nulls always sort last."""


class RangePartitioner:
    """Split ``rows``, sorted by ``order``, into ranges of roughly equal size using sampled bounds.

    Targets a few ranges per shuffle partition. With AQE partition coalescing enabled, fewer are
    used if they would otherwise hold fewer than ``slice_rows`` rows.
    """

    def __init__(
        self, rows: DataFrame, order: Sequence[str], slice_rows: int = ROWS_PER_RANGE
    ):
        spark = rows.sparkSession
        keys_df = rows.select(*order)
        row_count = keys_df.count()
        max_ranges = (
            row_count // slice_rows
            if spark.conf.get(_COALESCE_PARTITIONS_KEY) == "true"
            else row_count
        )
        num_ranges = min(max_ranges, _RANGES_PER_TASK * get_shuffle_partitions(spark))
        json_bounds = []
        if num_ranges > 1:
            sample_size = min(row_count, num_ranges * _SAMPLES_PER_RANGE)
            sample_df = keys_df.sample(sample_size / row_count, seed=0).orderBy(
                *map(sort_key, order)
            )
            json_rows = (
                sample_df.limit(2 * sample_size)
                .selectExpr("to_json(struct(*))")
                .collect()
            )
            json_bounds = [
                json_rows[i * len(json_rows) // num_ranges][0]
                for i in range(1, num_ranges)
            ]
        distinct_bounds = list(dict.fromkeys(json_bounds))
        self.order = order
        self.count = len(distinct_bounds) + 1
        self.bounds = from_json(
            lit(f"[{','.join(distinct_bounds)}]"), ArrayType(keys_df.schema)
        )

    def number(self) -> Column:
        """Return each row's zero-based range index, found by binary search over the bounds."""
        if self.count == 1:
            return lit(0)
        steps = [1 << power for power in reversed(range((self.count - 1).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            candidate = least(index + step, lit(self.count - 1))
            return when(
                self._reaches(get(self.bounds, candidate - 1)), candidate
            ).otherwise(index)

        return reduce(lit(steps), lit(0), advance)

    def _reaches(self, bound: Column) -> Column:
        is_at_or_after = lit(True)
        for name in reversed(self.order):
            row_value, bound_value = col(name), bound[name]
            is_after = (
                row_value < bound_value
                if isinstance(name, Descending)
                else row_value > bound_value
            )
            is_after_nulls_last = coalesce(is_after, row_value.isNull())
            is_at_or_after = when(
                row_value.eqNullSafe(bound_value), is_at_or_after
            ).otherwise(is_after_nulls_last)
        return is_at_or_after


def sort_key(name: str) -> Column:
    """Convert a column name to a nulls-last sort expression for ``orderBy``."""
    return (
        desc_nulls_last(name) if isinstance(name, Descending) else asc_nulls_last(name)
    )


def _build_window_clause(
    group: Sequence[str], order: Sequence[str], frame_end: str
) -> str:
    """Build an OVER clause whose frame runs from each group's first row to ``frame_end``."""
    partition_clause = f"PARTITION BY {', '.join(group)}" if group else ""
    sort_keys = (
        f"{c} {'DESC' if isinstance(c, Descending) else 'ASC'} NULLS LAST"
        for c in order
    )
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"OVER ({partition_clause} ORDER BY {', '.join(sort_keys)} {frame})"


def with_running_sum(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    running: str,
    overall: str | None = None,
    slice_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add the per-group running sum of the SQL expression ``value`` as column ``running``.

    If given, ``overall`` names a column for the group total. Ties in ``order`` are accumulated one
    row at a time in arbitrary order. Nulls count as zero. An empty ``group`` means the whole table.
    """
    staged_df = scratch_table(rows.selectExpr("*", f"coalesce({value}, 0) AS _value"))
    partitioner = RangePartitioner(staged_df, [*group, *order], slice_rows)
    partitioned_df = staged_df.withColumn("_slice", partitioner.number())
    partition_keys = [*group, "_slice"]
    range_sums = {
        running: expr(
            f"sum(_value) {_build_window_clause(partition_keys, order, 'CURRENT ROW')}"
        )
    }
    group_sums = {running: expr(f"coalesce(_before, 0) + {running}")}
    if overall:
        range_sums[overall] = expr(
            f"sum(_value) {_build_window_clause(partition_keys, order, 'UNBOUNDED FOLLOWING')}"
        )
        group_sums[overall] = expr(f"coalesce(_overall, {overall})")

    summed_df = partitioned_df.withColumns(range_sums)
    if partitioner.count > 1:
        # Safe to broadcast: only a range's first and last groups can span ranges (two rows each).
        offsets_df = broadcast(_compute_range_offsets(partitioned_df, group))
        summed_df = lookup(summed_df, offsets_df, partition_keys).withColumns(
            group_sums
        )
    return summed_df.drop("_value", "_slice", "_before", "_overall")


def _compute_range_offsets(
    partitioned_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    """For groups that span several ranges, return the sum before each range and the group total."""
    group_window = _build_window_clause(group, ["_slice"], "UNBOUNDED FOLLOWING")
    return (
        partitioned_df.groupBy(*group, "_slice")
        .agg(total("_value", "_subtotal"))
        .selectExpr(
            *group,
            "_slice",
            f"sum(_subtotal) {_build_window_clause(group, ['_slice'], '1 PRECEDING')} AS _before",
            f"sum(_subtotal) {group_window} AS _overall",
            f"count(*) {group_window} AS _spanned",
        )
        .filter("_spanned > 1")
        .drop("_spanned")
    )


def with_preceding_min(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the minimum ``value`` over the preceding rows of each group (null for the first row)."""
    staged_df = scratch_table(rows)
    partitioned_df = staged_df.withColumn(
        "_slice", RangePartitioner(staged_df, [*group, *order]).number()
    )
    partition_keys = [*group, "_slice"]
    # At most one row per range, since only its first group can start in an earlier range.
    prior_min_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.min(value).alias("_least"))
        .selectExpr(
            *partition_keys,
            f"min(_least) {_build_window_clause(group, ['_slice'], '1 PRECEDING')} AS _before",
        )
        .filter("_before IS NOT NULL")
    )
    range_min_df = partitioned_df.withColumn(
        name,
        expr(
            f"min({value}) {_build_window_clause(partition_keys, order, '1 PRECEDING')}"
        ),
    )
    joined_df = lookup(range_min_df, broadcast(prior_min_df), partition_keys)
    return joined_df.withColumn(name, least(name, "_before")).drop("_slice", "_before")


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers per group, sorted by ``order`` and beginning at ``start``."""
    numbered_df = with_running_sum(rows, group, order, "1L", name)
    return numbered_df.withColumn(name, expr(f"{name} + {start - 1}"))
