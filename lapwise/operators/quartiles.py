"""Exact and approximate quartiles per group, without collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx

from lapwise.operators.ordering import with_running_sum

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SKETCH_ACCURACY = 1000


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences (``copies``) of each distinct non-null value per group."""
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    return non_null_df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        count("*").alias("copies")
    )


def exact_quartiles(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ``size`` and linearly interpolated quartiles from `value_counts`."""
    cumulative_df = with_running_sum(
        counts_df, group_cols, ["value"], "copies", running="seen", overall="size"
    )
    bound_exprs, quartile_exprs = [], []
    for name, quantile in QUARTILES.items():
        rank = f"({quantile}d * (size - 1))"
        bound_exprs += [
            expr(f"min(value) FILTER (WHERE seen > floor({rank})) AS below_{name}"),
            expr(f"min(value) FILTER (WHERE seen > ceil({rank})) AS above_{name}"),
        ]
        quartile_exprs.append(
            f"below_{name} + (above_{name} - below_{name}) * ({rank} - floor({rank})) AS {name}"
        )
    return (
        cumulative_df.groupBy(*group_cols, "size")
        .agg(*bound_exprs)
        .selectExpr(*group_cols, "size", *quartile_exprs)
    )


def approx_quartiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``size`` and quartiles, using observed values within 0.1% rank error."""
    percentiles = percentile_approx(
        value_col, list(QUARTILES.values()), SKETCH_ACCURACY
    )
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols)
        .agg(count("*").alias("size"), percentiles.alias("picks"))
        .selectExpr(
            *group_cols,
            "size",
            *(f"picks[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
        )
    )
