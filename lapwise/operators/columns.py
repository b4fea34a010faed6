"""Helpers for conforming a DataFrame to a schema and expanding map columns."""

from collections.abc import Collection, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to ``schema``, filling missing ones with null and dropping extras."""
    existing_cols = set(df.columns)
    expressions = []
    for field in schema:
        source = f"`{field.name}`" if field.name in existing_cols else "NULL"
        expressions.append(
            f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*expressions)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)


def collect_distinct_keys(df: DataFrame, keys: Column) -> list[str]:
    """Collect the distinct strings in the ``keys`` array, sorted by maximum position, then name."""
    positions_df = (
        df.select(posexplode(keys).alias("place", "key")).groupBy("key").max("place")
    )
    return [key for key, _ in sorted(positions_df.collect(), key=lambda row: row[::-1])]


def expand_map_column(
    df: DataFrame, map_col: str, keys: Sequence[str], declared: Collection[str] = ()
) -> DataFrame:
    """Replace a string map column with one column for each of the ``keys``.

    Column names are case-insensitive. A key that is empty or collides with another name gets a
    suffix such as ``_2``. The ``declared`` keys take priority when names are assigned.
    """
    other_cols = [name for name in df.columns if name != map_col]
    used_names = {"", *map(str.lower, other_cols)}
    aliases = {}
    for key in sorted(keys, key=lambda key: key not in declared):
        candidates = chain([key], (f"{key}_{suffix}" for suffix in count(2)))
        aliases[key] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(aliases[key].lower())
    return df.select(
        *other_cols, *(col(map_col)[key].alias(aliases[key]) for key in keys)
    )
