"""Count a corpus's bigrams on a grid of shards and look up probabilities to score its documents.

A *block* is a few megabytes of tokenized documents. A *cell* is one (context, word) bigram with its
count. Cells are hash-partitioned on a square grid, with rows keyed by context and columns by word,
so a frequent word is spread over a whole row or column. Each block emits each distinct bigram once,
which limits skew from frequent bigrams, and later receives one probability for each.

A shard's *symbols* are its distinct contexts followed by its distinct words. Symbol totals are
aggregated in the word's *owner* partition, a hash range. There are as many owners as shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from lapwise.llm.arrays import (
    bounds_of,
    sequence_indices,
    concat_ranges,
    run_starts,
    sum_by_sequence,
)
from lapwise.llm.packed import (
    LARGE_CELL_WRITE_OPTIONS,
    PACKED_TYPE,
    cell_lengths,
    pack,
    unpack,
)
from lapwise.llm.tables import stage
from lapwise.llm.text import Words, chunk_slices, text_or_empty

# Quantization step: a log10 probability is encoded as an integer multiple of -LOG_STEP.
LOG_STEP = 2.0**-19
_END_TOKEN = 0
_BASE_PSEUDO_COUNT = 0.1


def table_schema(
    int_columns: str, packed_columns: str, **other_columns: pa.DataType
) -> pa.Schema:
    """Build an Arrow schema from space-separated names of int64 columns and packed columns."""
    columns = dict.fromkeys(int_columns.split(), pa.int64()) | dict.fromkeys(
        packed_columns.split(), PACKED_TYPE
    )
    return pa.schema(columns | other_columns)


_BLOCK_SCHEMA = table_schema(
    "n_tokens train_tokens",
    "trains lengths vocabulary tokens",
    doc_ids=pa.list_(pa.int64()),
)
_PARTIAL_COUNTS_SCHEMA = table_schema(
    "shard block", "contexts fans words cell_words counts firsts"
)
_SHARDS = table_schema(
    "shard",
    "symbols part_sizes singles repeated_contexts repeated_words repeated_counts "
    "fans cell_words counts blocks block_sizes asked_steps firsts",
)
_SYMBOL_SCHEMA = table_schema("owner shard part", "hashes customers")
_SLOT_SCHEMA = table_schema("owner shard part", "slots customers")
LOOKUP_RESULT_SCHEMA = table_schema("block shard", "log_steps word_counts")
_SCORE_SCHEMA = table_schema(
    "doc_id n_tokens n_known train_tokens",
    "",
    base_score=pa.float64(),
    score=pa.float64(),
)


@dataclass(frozen=True)
class Bigrams:
    """Staged blocks and shards, plus each symbol's slot and total count in its owner partition."""

    side: int
    train_tokens: int
    blocks: DataFrame
    shards: DataFrame
    slots: DataFrame

    @classmethod
    def count(cls, docs: DataFrame, is_train: Column, task_tokens: int) -> "Bigrams":
        """Tokenize all documents and count bigrams in those where ``is_train`` is true."""
        texts = docs.select(
            col("doc_id").cast("bigint"),
            coalesce(is_train, lit(False)).alias("train"),
            text_or_empty("text").alias("text"),
        )
        blocks = texts.mapInArrow(
            partial(_tokenize, task_tokens), from_arrow_schema(_BLOCK_SCHEMA)
        )
        blocks = stage(
            blocks.withColumn("block", monotonically_increasing_id()),
            LARGE_CELL_WRITE_OPTIONS,
        )
        n_tokens, train_tokens = blocks.agg(
            F.sum("n_tokens"), F.sum("train_tokens")
        ).first()
        side = int(np.ceil(np.sqrt((n_tokens or 1) / task_tokens)))
        partial_counts = blocks.mapInArrow(
            partial(_emit_partial_counts, side),
            from_arrow_schema(_PARTIAL_COUNTS_SCHEMA),
        )

        def merge_counts(group: pa.Table) -> pa.Table:
            return _merge_partial_counts(side, group)

        shards = partial_counts.groupBy("shard").applyInArrow(
            merge_counts, from_arrow_schema(_SHARDS)
        )
        shards = stage(shards, LARGE_CELL_WRITE_OPTIONS)
        symbols = shards.select("symbols", *Dishes.COLUMNS).mapInArrow(
            partial(_list_symbols, side), from_arrow_schema(_SYMBOL_SCHEMA)
        )
        slots = symbols.groupBy("owner").applyInArrow(
            _assign_slots, from_arrow_schema(_SLOT_SCHEMA)
        )
        return cls(
            side,
            train_tokens or 0,
            blocks,
            shards,
            stage(slots, LARGE_CELL_WRITE_OPTIONS),
        )

    def scores(self, answers: DataFrame, n_words: int) -> DataFrame:
        """Aggregate the shards' `build_lookup_results` output into per-document scores."""
        cogrouped = self.blocks.groupBy("block").cogroup(answers.groupBy("block"))
        score_block = partial(_score_block, self.side, self.train_tokens, n_words)
        return cogrouped.applyInArrow(score_block, from_arrow_schema(_SCORE_SCHEMA))


class Dishes:
    """A shard's bigrams with a count greater than one.

    In Chinese restaurant process terms, a bigram is a dish and each occurrence is a customer.
    The remaining bigrams always have one table (count 1) or none (count 0).
    """

    COLUMNS = "shard part_sizes singles repeated_contexts repeated_words repeated_counts".split()

    def __init__(self, shard: pa.Table | pa.RecordBatch):
        self.shard = shard["shard"][0].as_py()
        self.contexts = unpack(shard["repeated_contexts"])
        self.words = unpack(shard["repeated_words"])
        self.customers = unpack(shard["repeated_counts"])
        self.singles = unpack(shard["singles"])
        self.part_sizes = unpack(shard["part_sizes"])
        self.n_contexts = int(self.part_sizes[: len(self.part_sizes) // 2].sum())

    def by_symbol(self, values: np.ndarray) -> np.ndarray:
        """Sum the repeated bigrams' ``values`` by symbol, adding 1 for each singleton bigram."""
        totals = (
            np.bincount(symbols, values, len(self.singles))
            for symbols in (self.contexts, self.words)
        )
        return self.singles + sum(totals).astype(np.int64)


def partition_by_owner(
    side: int, shard: int, part_sizes: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Split a shard's per-symbol values into one ``part`` per owner of its grid row and column."""
    grid_indices = np.repeat(divmod(shard, side), side)
    key_columns = {
        "owner": grid_indices * side + np.arange(2 * side) % side,
        "shard": np.full(2 * side, shard),
        "part": np.arange(2 * side),
    }
    return pa.record_batch(
        key_columns | {name: pack(array, part_sizes) for name, array in values.items()}
    )


def iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row batch."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def unpack_cells(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context symbol, word symbol and count of each cell in a shard."""
    cells_per_context = unpack(shard["fans"])
    return (
        sequence_indices(cells_per_context),
        len(cells_per_context) + unpack(shard["cell_words"]),
        unpack(shard["counts"]),
    )


def build_lookup_results(
    shard: pa.Table, probabilities: np.ndarray, word_counts: np.ndarray
) -> pa.Table:
    """Return the quantized bigram log probabilities and word counts requested by each block."""
    sizes = unpack(shard["block_sizes"])
    is_first_use = unpack(shard["firsts"]).astype(bool)
    requested_cells = np.cumsum(unpack(shard["asked_steps"])) % len(probabilities)
    log_steps = np.rint(np.log10(np.minimum(probabilities, 1)) / -LOG_STEP)
    columns = {
        "block": unpack(shard["blocks"]),
        "shard": np.full(len(sizes), shard["shard"][0].as_py()),
        "log_steps": pack(log_steps[requested_cells], sizes),
        "word_counts": pack(
            word_counts[requested_cells[is_first_use]],
            sum_by_sequence(is_first_use, bounds_of(sizes), np.int64),
        ),
    }
    return pa.table(columns, LOOKUP_RESULT_SCHEMA)


def _hash_partition(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    return ((hashes.view(np.uint64) >> 32) * n_partitions >> 32).view(np.int64)


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending unsigned order, and each input's index into them."""
    encoded = pa.array(hashes.view(np.uint64)).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary, return_inverse=True)
    return distinct, ranks[encoded.indices]


def _tokenize(
    task_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into blocks of ASCII-lowercased words.

    Each document is followed by an end token, which is also the next word's context.
    """
    buffer, buffered_tokens = [], 0
    for docs in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        words = Words.spaced(pc.ascii_lower(docs["text"]))
        hashes = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
        buffer.append(
            (
                docs["doc_id"].to_pylist(),
                np.array(docs["train"]),
                words.counts + 1,
                hashes,
            )
        )
        buffered_tokens += len(hashes)
        if buffered_tokens >= task_tokens:
            yield _build_block(*zip(*buffer))
            buffer, buffered_tokens = [], 0
    if buffer:
        yield _build_block(*zip(*buffer))


def _build_block(doc_ids: tuple, *arrays: tuple) -> pa.RecordBatch:
    is_train, lengths, hashes = map(np.concatenate, arrays)
    vocabulary, tokens = _factorize_hashes(hashes)
    token_counts = [[len(tokens)], [lengths[is_train].sum()]]
    packed = map(pack, [is_train, lengths, vocabulary, tokens])
    return pa.record_batch(
        [*token_counts, *packed, [[doc_id for chunk in doc_ids for doc_id in chunk]]],
        _BLOCK_SCHEMA,
    )


class _BlockBigrams:
    """A block's bigrams, each encoded as a key that sorts by shard, then context, then word."""

    def __init__(self, side: int, block: pa.Table | pa.RecordBatch):
        self.vocabulary = unpack(block["vocabulary"])
        self.tokens = unpack(block["tokens"])
        self._side, grid_indices = side, _hash_partition(self.vocabulary, side)
        sizes = np.bincount(grid_indices, minlength=side)
        self._firsts = bounds_of(sizes)
        self._base = int(sizes.max())
        local_indices = concat_ranges(0, sizes)
        context_keys = (grid_indices * side * self._base + local_indices) * self._base
        self.keys = (grid_indices * self._base**2 + local_indices)[self.tokens]
        self.keys += context_keys[np.roll(self.tokens, 1)]

    def decode(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode each key into its shard and the vocabulary indices of its context and word."""
        shards, words = np.divmod(keys, self._base)
        shards, contexts = np.divmod(shards, self._base)
        contexts += self._firsts[shards // self._side]
        words += self._firsts[shards % self._side]
        return shards, contexts, words

    def first_uses(self, words: np.ndarray) -> np.ndarray:
        """Return a mask of each word's first bigram, whose lookup also returns the word's count."""
        first_indices = np.full(len(self.vocabulary), len(words))
        np.minimum.at(first_indices, words, np.arange(len(words)))
        return np.bincount(first_indices, minlength=len(words)) > 0


def _emit_partial_counts(
    side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (_pieces(side, block) for block in iter_single_rows(batches))


def _pieces(side: int, block: pa.RecordBatch) -> pa.RecordBatch:
    """Pre-aggregate a block's bigram counts by shard; ``fans`` is the cell count per context."""
    bigrams = _BlockBigrams(side, block)
    flagged_keys = np.sort(
        bigrams.keys * 2 + np.repeat(unpack(block["trains"]), unpack(block["lengths"]))
    )
    starts = np.flatnonzero(run_starts(flagged_keys >> 1))
    counts = np.add.reduceat(flagged_keys & 1, starts)
    shards, contexts, words = bigrams.decode(flagged_keys[starts] >> 1)
    is_shard_start = run_starts(shards)
    group_ids = np.cumsum(is_shard_start) - 1
    context_starts = np.flatnonzero(is_shard_start | run_starts(contexts))
    word_keys, cell_words = np.unique(
        group_ids * len(bigrams.vocabulary) + words, return_inverse=True
    )
    word_group_ids, distinct_words = np.divmod(word_keys, len(bigrams.vocabulary))
    n_cells, n_contexts, n_words = map(
        np.bincount, [group_ids, group_ids[context_starts], word_group_ids]
    )
    columns = {
        "shard": shards[is_shard_start],
        "block": np.full(len(n_cells), block["block"][0].as_py()),
        "contexts": pack(bigrams.vocabulary[contexts[context_starts]], n_contexts),
        "fans": pack(np.diff(context_starts, append=len(group_ids)), n_contexts),
        "words": pack(bigrams.vocabulary[distinct_words], n_words),
        "cell_words": pack(cell_words - bounds_of(n_words)[group_ids], n_cells),
        "counts": pack(counts, n_cells),
        "firsts": pack(bigrams.first_uses(words), n_cells),
    }
    return pa.record_batch(columns, _PARTIAL_COUNTS_SCHEMA)


def _merge_partial_counts(side: int, partial_counts: pa.Table) -> pa.Table:
    """Merge a shard's partial counts and record which cells each block requested."""
    contexts, context_indices = _factorize_hashes(unpack(partial_counts["contexts"]))
    words, word_indices = _factorize_hashes(unpack(partial_counts["words"]))
    sizes = cell_lengths(partial_counts["counts"])
    word_offsets = bounds_of(cell_lengths(partial_counts["words"]))[:-1]
    keys = word_indices[
        unpack(partial_counts["cell_words"]) + np.repeat(word_offsets, sizes)
    ]
    keys += np.repeat(context_indices * len(words), unpack(partial_counts["fans"]))
    keys, requested_cells = np.unique(keys, return_inverse=True)
    counts = np.bincount(requested_cells, unpack(partial_counts["counts"])).astype(
        np.int64
    )
    cell_contexts, cell_words = np.divmod(keys, len(words))
    is_repeated = counts > 1
    is_singleton = counts == 1
    singleton_symbols = np.append(
        cell_contexts[is_singleton], len(contexts) + cell_words[is_singleton]
    )
    parts = np.append(
        _hash_partition(contexts, side**2) % side,
        _hash_partition(words, side**2) % side + side,
    )
    columns = {
        "symbols": np.append(contexts, words),
        "part_sizes": np.bincount(parts, minlength=2 * side),
        "singles": np.bincount(singleton_symbols, minlength=len(parts)),
        "repeated_contexts": cell_contexts[is_repeated],
        "repeated_words": len(contexts) + cell_words[is_repeated],
        "repeated_counts": counts[is_repeated],
        "fans": np.bincount(cell_contexts),
        "cell_words": cell_words,
        "counts": counts,
        "blocks": partial_counts["block"].to_numpy(),
        "block_sizes": sizes,
        "asked_steps": np.diff(requested_cells, prepend=0) % len(keys),
        "firsts": unpack(partial_counts["firsts"]),
    }
    packed = {name: pack(values) for name, values in columns.items()}
    return pa.table({"shard": partial_counts["shard"][:1], **packed}, _SHARDS)


def _list_symbols(
    side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in iter_single_rows(batches):
        repeated = Dishes(shard)
        hashes = unpack(shard["symbols"])
        symbol_counts = repeated.by_symbol(repeated.customers)
        yield partition_by_owner(
            side,
            repeated.shard,
            repeated.part_sizes,
            hashes=hashes,
            customers=symbol_counts,
        )


def _assign_slots(parts: pa.Table) -> pa.Table:
    """Assign an index to each of an owner's words once, so later shuffles can omit the hashes."""
    _, slots = _factorize_hashes(unpack(parts["hashes"]))
    return parts.set_column(3, "slots", pack(slots, cell_lengths(parts["hashes"])))


def _score_block(
    side: int, train_tokens: int, n_words: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    answers = answers.sort_by("shard")
    bigrams = _BlockBigrams(side, block)
    keys, bigram_indices = np.unique(bigrams.keys, return_inverse=True)
    words = bigrams.decode(keys)[2]
    counts = np.zeros(len(bigrams.vocabulary), np.int64)
    counts[words[bigrams.first_uses(words)]] = unpack(answers["word_counts"])
    unigram_probs = (counts + _BASE_PSEUDO_COUNT) / (
        train_tokens + _BASE_PSEUDO_COUNT * (n_words + 1)
    )
    lengths = unpack(block["lengths"])
    bounds = bounds_of(lengths)
    columns = {
        "doc_id": block["doc_ids"][0].values,
        "n_tokens": lengths,
        "n_known": sum_by_sequence((counts > 0)[bigrams.tokens], bounds, np.int64),
        "train_tokens": np.full(len(lengths), train_tokens),
        "base_score": sum_by_sequence(np.log10(unigram_probs)[bigrams.tokens], bounds),
        "score": sum_by_sequence(unpack(answers["log_steps"])[bigram_indices], bounds)
        * -LOG_STEP,
    }
    return pa.table(columns, _SCORE_SCHEMA)
