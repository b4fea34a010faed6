"""Skew-tolerant pairwise comparison within candidate buckets of any size.

*Queries* are rows that still need a match. They are compared with *candidates* in rounds of
increasing size. A query with many matches finds one early and skips later rounds, so a group of
near-duplicates never yields a quadratic number of pairs. A query that remains unmatched is compared
with every candidate exactly once.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_FIRST_ROUND_SIZE = 16
_ROUND_GROWTH_FACTOR = 32
_CANDIDATES_PER_CELL = 2048
_QUERIES_PER_CELL = 2048


def round_ranges(max_bucket_size: int) -> Iterator[range]:
    """Yield each round's range of candidate slots until ``max_bucket_size`` is covered."""
    slots = range(_FIRST_ROUND_SIZE)
    while slots.start < max_bucket_size:
        yield slots
        slots = range(slots.stop, slots.stop * _ROUND_GROWTH_FACTOR)


def join_within_buckets(
    queries: DataFrame, candidates: DataFrame, slots: range, condition: str
) -> DataFrame:
    """Join queries to this round's candidates in the same bucket on ``condition``.

    Queries are aliased as ``seeker`` and candidates as ``partner``. Both need ``bucket``, ``node``
    and the bucket's ``size``. Large buckets are salted into a grid of cells, each with a bounded
    number of queries and candidates.
    """
    n_salts = f"int(ceil(size / {_QUERIES_PER_CELL}))"
    last_block = f"(least(size, {slots.stop}) - 1) div {_CANDIDATES_PER_CELL}"
    salted_queries = queries.filter(f"size > {slots.start}").selectExpr(
        "*",
        f"pmod(hash(node), {n_salts}) AS lane",
        f"explode(sequence({slots.start // _CANDIDATES_PER_CELL}L, {last_block})) AS block",
    )
    slot = "pmod(xxhash64(node), size)"
    salted_candidates = candidates.filter(
        f"{slot} BETWEEN {slots.start} AND {slots.stop - 1}"
    ).selectExpr(
        "*",
        f"explode(sequence(0, {n_salts} - 1)) AS lane",
        f"{slot} div {_CANDIDATES_PER_CELL} AS block",
    )
    same_cell = " AND ".join(
        f"seeker.{key} = partner.{key}" for key in ("bucket", "lane", "block")
    )
    return salted_queries.alias("seeker").join(
        salted_candidates.alias("partner"), expr(f"{same_cell} AND {condition}")
    )
