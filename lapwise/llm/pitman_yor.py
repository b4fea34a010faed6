"""Score documents with a hierarchical Pitman-Yor language model of the whole corpus (Teh, 2006).

Each context (the previous word) is modelled as a Chinese restaurant process whose customers are the
words that follow it. Each table contributes one customer to a parent restaurant shared by all
contexts. The parent's base distribution is uniform over the vocabulary plus one unknown word.

A Gibbs sweep has two steps. First, the partitions that own the words resample the parent's seating
and draw its word weights and one auxiliary gamma variable per context. Conditioned on those, all
dishes (context-word pairs) are independent, so the shards resample them in parallel. Predictive
probabilities are averaged over the post-burn-in samples.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from lapwise.llm.bigrams import (
    LOOKUP_RESULT_SCHEMA,
    Bigrams,
    Dishes,
    unpack_cells,
    build_lookup_results,
    iter_single_rows,
    table_schema,
    partition_by_owner,
)
from lapwise.llm.packed import LARGE_CELL_WRITE_OPTIONS, cell_lengths, pack, unpack
from lapwise.llm.seating import sample_table_counts
from lapwise.llm.tables import stage
from lapwise.runtime import ScratchScope

# Candidate (discount, strength) pairs for the contexts, selected by leave-one-out likelihood.
PARAMETER_GRID = list(
    product((0.3, 0.5, 0.7, 0.8, 0.9, 0.95), (0.3, 3.0, 30.0, 300.0, 3000.0))
)
_PARENT_DISCOUNT = 0.7
_PARENT_STRENGTH = 1.0
# Disk usage peaks during prediction, so shuffle only half of the shards at a time.
_SHARD_PARITY_FILTERS = ("shard % 2 = 0", "shard % 2 = 1")
_SHARD_PART_SORT_KEYS = [("shard", "ascending"), ("part", "ascending")]

_SEATING_SCHEMA = table_schema(
    "shard", "part_sizes tables tallies", fit=pa.list_(pa.float64())
)
_COUNTS_SCHEMA = table_schema("owner shard part", "tallies")
_TOTALS_SCHEMA = table_schema(
    "shard part n_words n_customers n_tables", "customers tables parent_tables noise"
)


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampler settings: burn-in sweeps, retained samples, seed and tokens per task."""

    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    task_tokens: int = 3_000_000

    def __post_init__(self):
        if min(self.burn_in, self.samples, self.task_tokens) < 1:
            raise ValueError("burn_in, samples and task_tokens must be at least 1")


@dataclass(frozen=True)
class _SamplerState:
    """State shared by all tasks in a sweep: context hyperparameters and parent counts."""

    seed: int
    sweep: int = 0
    discount: float = 0.8
    strength: float = 30.0
    n_words: int = 1
    n_customers: int = 1
    n_tables: int = 1

    def random(self, *stream: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries are reproducible."""
        return np.random.default_rng([self.seed, self.sweep, *stream])

    @property
    def base_pull(self) -> float:
        """The per-word weight of opening a new table in the parent restaurant."""
        return (_PARENT_STRENGTH + _PARENT_DISCOUNT * self.n_tables) / (
            self.n_words + 1
        )


def score_documents(
    docs: DataFrame, train: Column, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Train on the rows matching ``train`` and score the full ``text`` of every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The output
    has ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (unigram model with add-0.1 smoothing) and ``score`` (this model),
    and ``perplexity``.

    Null or empty text is a single end token. Null ids are preserved, and a null ``train`` is false.
    Duplicate rows are each counted and scored. Other columns are ignored. Empty input gives empty
    output. Without training rows, every token is the unknown word and has probability 1.
    """
    with ScratchScope() as scratch:
        corpus = Bigrams.count(docs, train, config.task_tokens)
        with ScratchScope() as sampler_scratch:
            states, seatings, totals = zip(
                *_run_sampler(corpus, config, sampler_scratch)
            )
            halves = (
                _compute_predictions(corpus, states, seatings, totals, cond)
                for cond in _SHARD_PARITY_FILTERS
            )
            predictions = DataFrame.union(
                *(
                    sampler_scratch.keep(stage(df, LARGE_CELL_WRITE_OPTIONS))
                    for df in halves
                )
            )
        scratch.discard(corpus.shards, corpus.slots)
        scores = scratch.keep(stage(corpus.scores(predictions, states[-1].n_words)))
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _run_sampler(
    corpus: Bigrams, config: SamplingConfig, scratch: ScratchScope
) -> Iterator[tuple[_SamplerState, DataFrame, DataFrame]]:
    """Run the Gibbs sampler and yield the state, seating and totals of each post-burn-in sweep."""
    dishes = corpus.shards.select(*Dishes.COLUMNS)
    seating = stage(
        dishes.mapInArrow(_init_seating, from_arrow_schema(_SEATING_SCHEMA)),
        LARGE_CELL_WRITE_OPTIONS,
    )
    state = _SamplerState(config.seed)
    while True:
        totals = stage(
            _compute_totals(corpus, seating, state), LARGE_CELL_WRITE_OPTIONS
        )
        sum_exprs = (
            expr(f"nvl(sum({col}), 0) AS {col}")
            for col in ("n_words", "n_customers", "n_tables")
        )
        state = replace(state, **totals.agg(*sum_exprs).first().asDict())
        if state.sweep >= config.burn_in:
            yield state, seating, totals
        if state.sweep + 1 == config.burn_in + config.samples:
            return
        joined = dishes.join(seating.select("shard", "tables").hint("merge"), "shard")
        resampled = joined.groupBy("shard").cogroup(totals.groupBy("shard"))
        resampled = resampled.applyInArrow(
            partial(_reseat, state), from_arrow_schema(_SEATING_SCHEMA)
        )
        prev_seating = seating
        seating = stage(resampled, LARGE_CELL_WRITE_OPTIONS)
        if state.sweep < config.burn_in:
            scratch.discard(prev_seating, totals)
        if state.sweep + 1 < config.burn_in:
            state = _with_best_parameters(state, seating)
        state = replace(state, sweep=state.sweep + 1)


def _with_best_parameters(state: _SamplerState, seating: DataFrame) -> _SamplerState:
    log_likelihoods = seating.agg(
        *(expr(f"nvl(sum(fit[{i}]), 0)") for i in range(len(PARAMETER_GRID)))
    ).first()
    discount, strength = PARAMETER_GRID[np.argmax(log_likelihoods)]
    return replace(state, discount=discount, strength=strength)


def _compute_totals(
    corpus: Bigrams, seating: DataFrame, state: _SamplerState
) -> DataFrame:
    table_counts = seating.select("shard", "part_sizes", "tallies").mapInArrow(
        partial(_emit_counts, corpus.side), from_arrow_schema(_COUNTS_SCHEMA)
    )
    by_owner = corpus.slots.groupBy("owner").cogroup(table_counts.groupBy("owner"))
    return by_owner.applyInArrow(
        partial(_reseat_parent, corpus.side, state), from_arrow_schema(_TOTALS_SCHEMA)
    )


def _compute_predictions(
    corpus: Bigrams, states: tuple, seatings: tuple, totals: tuple, shard_filter: str
) -> DataFrame:
    shards = corpus.shards.where(shard_filter).drop("symbols", *Dishes.COLUMNS[1:])
    for i, seating in enumerate(seatings):
        table_counts = seating.where(shard_filter).selectExpr(
            "shard", f"tables AS t{i}"
        )
        shards = shards.join(table_counts.hint("merge"), "shard")
    sample_totals = (
        df.drop("noise").withColumn("sample", lit(i)) for i, df in enumerate(totals)
    )
    parts = reduce(DataFrame.union, sample_totals).where(shard_filter)
    by_shard = shards.groupBy("shard").cogroup(parts.groupBy("shard"))
    return by_shard.applyInArrow(
        partial(_predict, states), from_arrow_schema(LOOKUP_RESULT_SCHEMA)
    )


def _seating_row(
    dishes: Dishes, table_counts: np.ndarray, log_likelihoods: list[float]
) -> pa.RecordBatch:
    packed = map(
        pack, [dishes.part_sizes, table_counts, dishes.by_symbol(table_counts)]
    )
    return pa.record_batch(
        [[dishes.shard], *packed, [log_likelihoods]], _SEATING_SCHEMA
    )


def _init_seating(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Initialize the table counts from their expected power law in the customer counts."""
    for dishes in map(Dishes, iter_single_rows(batches)):
        yield _seating_row(dishes, np.floor(dishes.customers**0.9), [])


def _emit_counts(
    side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_single_rows(batches):
        part_sizes = unpack(row["part_sizes"])
        table_counts = unpack(row["tallies"])
        yield partition_by_owner(
            side, row["shard"][0].as_py(), part_sizes, tallies=table_counts
        )


def _reseat_parent(
    side: int, state: _SamplerState, parts: pa.Table, tallies: pa.Table
) -> pa.Table:
    """Aggregate counts and resample the parent's seating for one owner partition.

    Customers and tables are summed per word, both as a context and as a dish. A dish's table count
    is its customer count in the parent. ``noise`` is each gamma sample divided by its mean. The
    partition's contribution to the parent totals is stored in the first row.
    """
    parts, tallies = parts.sort_by(_SHARD_PART_SORT_KEYS), tallies.sort_by(
        _SHARD_PART_SORT_KEYS
    )
    sizes = cell_lengths(parts["slots"])
    slots = 2 * unpack(parts["slots"]) + np.repeat(
        parts["part"].to_numpy() // side, sizes
    )
    customer_counts, table_counts = (
        np.bincount(slots, unpack(column), (slots.max(initial=0) | 1) + 1).astype(
            np.int64
        )
        for column in (parts["customers"], tallies["tallies"])
    )
    rng = state.random(0, parts["owner"][0].as_py())
    parent_tables = np.zeros_like(table_counts)
    new_table_weights = np.full(len(table_counts) // 2, state.base_pull)
    parent_tables[1::2] = sample_table_counts(
        table_counts[1::2], new_table_weights, _PARENT_DISCOUNT, rng
    )
    shapes = table_counts - _PARENT_DISCOUNT * parent_tables
    shapes[0::2] += state.strength / state.discount
    base_weights = np.resize([0, state.base_pull], len(shapes))
    noise = np.maximum(
        (rng.standard_gamma(shapes) + base_weights) / (shapes + base_weights), 1e-4
    )

    subtotals = (
        np.count_nonzero(customer_counts[1::2]),
        table_counts[1::2].sum(),
        parent_tables.sum(),
    )
    subtotal_columns = [
        subtotal * (np.arange(len(sizes)) == 0) for subtotal in subtotals
    ]
    word_stats = (
        customer_counts,
        table_counts,
        parent_tables,
        noise.astype(np.float16).view(np.uint16),
    )
    packed = [pack(values[slots], sizes) for values in word_stats]
    return pa.table(
        [parts["shard"], parts["part"], *subtotal_columns, *packed],
        schema=_TOTALS_SCHEMA,
    )


class _Totals:
    """Corpus-wide statistics for each symbol in a shard."""

    def __init__(self, parts: pa.Table, state: _SamplerState):
        self.parts = parts.sort_by("part")
        self.customers, self.tables = unpack(self.parts["customers"]), unpack(
            self.parts["tables"]
        )
        discounted_counts = self.tables - _PARENT_DISCOUNT * unpack(
            self.parts["parent_tables"]
        )
        self.parent = (discounted_counts + state.base_pull) / (
            _PARENT_STRENGTH + state.n_customers
        )


def _reseat(state: _SamplerState, shard: pa.Table, parts: pa.Table) -> pa.Table:
    dishes = Dishes(shard)
    totals = _Totals(parts, state)
    noise = unpack(totals.parts["noise"]).astype(np.uint16).view(np.float16)
    new_table_weights = ((state.strength + state.discount * totals.tables) * noise)[
        dishes.contexts
    ]
    new_table_weights *= (totals.parent * noise)[dishes.words]
    counts = sample_table_counts(
        dishes.customers,
        new_table_weights,
        state.discount,
        state.random(1, dishes.shard),
    )
    log_likelihoods = _leave_one_out_likelihoods(
        dishes, unpack(shard["tables"]), totals
    )
    return pa.Table.from_batches([_seating_row(dishes, counts, log_likelihoods)])


def _leave_one_out_likelihoods(
    dishes: Dishes, table_counts: np.ndarray, totals: _Totals
) -> list[float]:
    """Return the leave-one-out log likelihood, up to a constant, of each `PARAMETER_GRID` entry."""
    table_share = table_counts / dishes.customers
    parent_probs = totals.parent[dishes.words]
    discount_coeffs = (totals.tables[dishes.contexts] - table_share) * parent_probs - (
        table_counts - table_share
    )
    context_counts = dishes.by_symbol(dishes.customers)[: dishes.n_contexts]
    observed = np.flatnonzero(context_counts)
    other_tables = totals.tables[observed] - 1
    other_customers = totals.customers[observed] - 1
    customer_counts, singleton_counts, context_counts = (
        values.astype(float)
        for values in (
            dishes.customers,
            dishes.singles[observed],
            context_counts[observed],
        )
    )
    return [
        customer_counts
        @ np.log(
            customer_counts - 1 + discount * discount_coeffs + strength * parent_probs
        )
        + singleton_counts @ np.log(strength + discount * other_tables)
        - context_counts @ np.log(strength + other_customers)
        for discount, strength in PARAMETER_GRID
    ]


def _predict(
    states: tuple[_SamplerState, ...], shard: pa.Table, parts: pa.Table
) -> pa.Table:
    """Average each bigram's predictive probability over the retained samples."""
    contexts, words, counts = unpack_cells(shard)
    prob_sums = np.zeros(len(counts))
    table_counts = np.minimum(counts, 1)
    for i, state in enumerate(states):
        totals = _Totals(parts.filter(pc.equal(parts["sample"], i)), state)
        table_counts[counts > 1] = unpack(shard[f"t{i}"])
        backoff_weights = state.strength + state.discount * totals.tables
        backoff_mass = backoff_weights[contexts] * totals.parent[words]
        weight = counts - state.discount * table_counts + backoff_mass
        prob_sums += weight / (state.strength + totals.customers)[contexts]
    return build_lookup_results(shard, prob_sums / len(states), totals.customers[words])
