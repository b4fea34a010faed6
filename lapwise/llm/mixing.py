"""Mix data sources according to target weights.

Each source's documents are sorted in a deterministic random order, with a running sum of their word
counts. The source's budget is filled with full epochs plus a partial epoch that is truncated at the
exact word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    split,
    struct,
    when,
    xxhash64,
)

from lapwise.llm.tables import stage, unwrap_row
from lapwise.operators.keys import lookup, salted_lookup_join
from lapwise.operators.ordering import with_row_number, with_running_sum

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_PLAN_COLUMNS = ("size", "source_size", "target", "taken")
_SLICE_DOCS = 2048
BROADCAST_BYTES = 8 << 20


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"{_NOT_SPACE}+")), lit(0)).cast("bigint")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    numbered = with_row_number(
        docs.select("source").distinct(), [], ["source"], "n", start=0
    )
    weight = get(
        lit([float(weight) for weight in cycle]), expr(f"int(n % {len(cycle)})")
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, ``source_size``, ``target`` and sampled words (``taken``).

    The total budget is ``share`` times the corpus word count, allocated in proportion to the
    ``weight`` of each ``source`` in ``weights``. Each source is capped at ``max_epochs`` times its
    size, and any excess is redistributed to the others by weight. For each source, ``taken`` sums
    to its target rounded to the nearest word.

    Null is treated as a regular source, and sources without a positive weight get no budget. Null
    and empty texts have size 0; long texts are counted in full. Null ids are allowed. Duplicate
    rows are counted separately and ordered consecutively. Existing columns with the output names
    are overwritten. Empty input produces empty output.
    """
    return unwrap_row(
        _build_plan(docs, weights, share, max_epochs, seed), *_PLAN_COLUMNS
    )


def plan_sizes(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Like `plan_mix`, but keep only ``doc_id``, ``source`` and the plan to avoid shuffling text."""
    plan = _build_plan(
        docs, weights, share, max_epochs, seed, carried=["doc_id", "source"]
    )
    return unwrap_row(plan, *_PLAN_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply `plan_mix`, returning one row per document for each ``epoch`` that samples it.

    The document that exhausts a source's budget is truncated after its last sampled word in that
    epoch. Documents with no words are dropped.
    """
    epoch_rows = (
        _build_plan(docs, weights, share, max_epochs, seed)
        .filter("taken > 0")
        .withColumn("epoch", expr("explode(sequence(0, int((taken - 1) div size)))"))
    )
    words = split("row.text", f"(?<={_NOT_SPACE})(?={_SPACE})")
    remaining = expr("taken - epoch * size")
    truncated = when(
        remaining < col("size"),
        array_join(F.slice(words, 1, remaining.cast("int")), ""),
    )
    row = col("row").withField("text", coalesce(truncated, "row.text"))
    return unwrap_row(epoch_rows.withColumn("row", row), "epoch")


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    seed: int,
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    doc_sizes = docs.select(
        struct(*carried).alias("row"),
        "source",
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        word_count("text").alias("size"),
    )
    running_totals = with_running_sum(
        doc_sizes, ["source"], ["draw"], "size", "through", slice_rows=_SLICE_DOCS
    )
    source_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    # The running totals use materialized sizes, so this avoids rescanning and recounting the text.
    source_sizes = running_totals.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources = stage(lookup(source_sizes, source_weights, ["source"]))
    total_words, table_bytes = sources.selectExpr(
        "coalesce(sum(source_size), 0)",
        "coalesce(sum(64 + nvl(octet_length(source), 0)), 0)",
    ).first()
    targets = _with_targets(sources, share * total_words, max_epochs)
    if table_bytes <= BROADCAST_BYTES:
        joined = lookup(running_totals, broadcast(targets), ["source"])
    else:
        joined = salted_lookup_join(running_totals, targets, ["source"], "draw")
    partial_epoch_sql = (
        "greatest(0, least(size, budget % source_size - (through - size)))"
    )
    sampled_words_sql = (
        f"if(size = 0, 0, (budget div source_size) * size + {partial_epoch_sql})"
    )
    with_budget = joined.withColumn("budget", expr("bigint(round(target))"))
    return with_budget.withColumn("taken", expr(sampled_words_sql))


def _with_targets(sources: DataFrame, words: float, max_epochs: int) -> DataFrame:
    """Allocate ``words`` by weight, redistributing excess from capped sources (water-filling)."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = (col("source_size") * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = least(cap, weight * scale)
            return sources.select("source", "source_size", target.alias("target"))
        scale = next_scale
