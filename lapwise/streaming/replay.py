"""Replay recorded tables through streaming queries, for backfills and testing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from lapwise.runtime import run_concurrently
from lapwise.streaming.runner import await_all

MIN_DELIVERIES = 3
ROWS_PER_DELIVERY = 1_000_000_000


@dataclass(frozen=True)
class ReplaySource:
    """Rows to replay, a numeric SQL sort key, and a callback that writes to a stream's input."""

    rows: DataFrame
    order: str
    deliver: Callable[[DataFrame], None]

    def split(self, parts: int) -> list[DataFrame]:
        """Split the rows into consecutive sort key ranges of roughly equal size, nulls first."""
        sort_key = expr(self.order)
        percentiles = [n / parts for n in range(1, parts)]
        bounds = (
            self.rows.select(percentile_approx(sort_key, percentiles)).first()[0]
            if percentiles
            else None
        )
        above_bounds = (
            sort_key.isNotNull() & (sort_key > bound)
            for bound in bounds or [0] * len(percentiles)
        )
        predicates = [lit(True), *above_bounds, lit(False)]
        return [
            self.rows.filter(above_lower & ~above_upper)
            for above_lower, above_upper in pairwise(predicates)
        ]


def replay(
    sources: Sequence[ReplaySource], *query_factories: Callable[[], StreamingQuery]
) -> None:
    """Write the sources one range at a time; after each, resume the queries until they catch up."""
    spark = sources[0].rows.sparkSession
    max_row_count = max(source.rows.count() for source in sources)
    num_chunks = max(MIN_DELIVERIES, -(-max_row_count // ROWS_PER_DELIVERY))
    for chunks in zip(*(source.split(num_chunks) for source in sources)):
        run_concurrently(
            spark,
            *(partial(source.deliver, chunk) for source, chunk in zip(sources, chunks)),
        )
        await_all(*(start_query() for start_query in query_factories))
