"""Benchmark decontamination: detect benchmark items in documents using SimHash.

Items are bucketed into a few window sizes, each slightly below the item's length, and every window
of an item is fingerprinted. Documents are fingerprinted at the same sizes with a stride of a few
words, so a verbatim copy always has a window identical to one of the item's, and an edited copy
has a similar one. A document shorter than a window is fingerprinted in full. All fingerprints within
the Hamming radius are retrieved, and each candidate is verified by exact weighted-shingle similarity.

A small benchmark is indexed and sent to every task, which avoids shuffling the documents. A larger
benchmark is fingerprinted on the executors, and its windows are joined to the document windows.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
)

from lapwise.llm.arrays import bounds_of, sequence_indices, concat_ranges
from lapwise.llm.simhash import (
    HammingIndex,
    hamming_join,
    cumulative_votes,
    text_fingerprints,
    window_fingerprints,
)
from lapwise.llm.tables import stage, unwrap_row
from lapwise.llm.text import Words, chunk_slices, map_texts, shingles, text_or_empty
from lapwise.operators.keys import lookup
from lapwise.runtime import ScratchScope, get_shuffle_partitions

_STRIDE = 4
_MIN_STRIDED_WIDTH = 8
_MAX_WORD_WEIGHT = 8
_WORDS_PER_BATCH = 1 << 15
_MATCH_SCHEMA = "struct<item_ids: array<bigint>, similarity: double>"
_WINDOW_SCHEMA = (
    "node bigint, stride bigint, width bigint, place bigint, fingerprint bigint"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds for detecting benchmark leaks.

    A window is a candidate if its 64-bit SimHash is within Hamming distance ``radius`` of an item
    window's. It is a leak if the surrounding passage contains at least ``threshold`` of the weight
    of the item's distinct shingles. Words are weighted by length, since long words are rarer, and a
    shingle's weight is the sum of its word weights. Items shorter than ``min_words`` are skipped
    because they would match by chance. A benchmark of up to ``block_chars`` characters is sent to
    every task and a larger one is joined; both strategies give the same result.
    """

    radius: int = 11
    shingle_words: int = 3
    threshold: float = 0.7
    min_words: int = 5
    block_chars: int = 1 << 19

    def __post_init__(self):
        if self.min_words < self.shingle_words:
            raise ValueError("min_words must be at least shingle_words")


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` found in ``text``, and their max ``similarity``.

    Case, punctuation and line breaks are ignored, and texts are never truncated. A clean, null or
    empty text has no items and similarity 0. All rows are kept, including duplicates, and existing
    columns with the output names are replaced. Null and empty items match nothing. A null item id
    is reported as null, and duplicate ids are reported once. Either table may be empty.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    items = items.filter("text != ''")
    rows = docs.selectExpr("struct(*) AS row")
    if (items.agg(F.sum(length("text"))).first()[0] or 0) <= search.block_chars:
        index = _ItemIndex(items.collect(), search)
        rows = rows.withColumn(
            "found", map_texts(index.find, _MATCH_SCHEMA, "row.text")
        )
    else:
        rows = _with_matches_by_join(rows, items, search)
    rows = rows.selectExpr(
        "row",
        "array_sort(array_distinct(nvl(found.item_ids, array()))) AS item_ids",
        "coalesce(found.similarity, 0D) AS similarity",
    )
    flagged = rows.withColumn("contaminated", size("item_ids") > 0)
    return unwrap_row(flagged, "contaminated", "item_ids", "similarity")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that `with_leaks` flags as contaminated, leaving the rest unchanged."""
    flagged = with_leaks(docs.selectExpr("struct(*) AS doc", "text"), benchmark, search)
    return flagged.filter("NOT contaminated").select("doc.*")


def _with_matches_by_join(
    rows: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Add each row's matches as ``found`` using a join. Each distinct text is fingerprinted once."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    node_id = monotonically_increasing_id()
    text = text_or_empty("row.text")
    with ScratchScope() as scratch:
        items = stage(items.repartition(num_partitions).withColumn("node", node_id))
        item_windows = stage(
            items.mapInArrow(
                partial(_item_window_rows, min_words=search.min_words), _WINDOW_SCHEMA
            )
        )
        # Widths grow geometrically, so this collects a few dozen rows at most.
        shapes = [
            tuple(row)
            for row in item_windows.select("stride", "width").distinct().collect()
        ]
        texts = stage(
            rows.select(text.alias("text")).distinct().withColumn("node", node_id)
        )
        text_windows = texts.mapInArrow(
            partial(_text_window_rows, shapes=shapes), _WINDOW_SCHEMA
        )
        item_windows = item_windows.withColumnsRenamed(
            {"node": "item", "place": "offset"}
        )
        candidates = stage(
            hamming_join(text_windows, item_windows, ["stride", "width"], search.radius)
            .groupBy("node", "item")
            .agg(expr("collect_set(place - offset) AS starts"))
        )
        matches = (
            candidates.join(
                items.selectExpr("node AS item", "item_id", "text AS wanted"), "item"
            )
            .groupBy("node")
            .agg(expr("collect_list(struct(item_id, wanted, starts)) AS items"))
            .join(texts.withColumn("digest", sha2("text", 256)), "node")
            .mapInArrow(
                partial(_verify_candidates, search=search),
                "digest string, item_id bigint, similarity double",
            )
            .groupBy("digest")
            .agg(
                struct(
                    expr("flatten(collect_set(array(item_id))) AS item_ids"),
                    expr("max(similarity) AS similarity"),
                ).alias("found")
            )
        )
        matches = scratch.keep(stage(matches))
    return lookup(rows.withColumn("digest", sha2(text, 256)), matches, ["digest"])


def _item_window_rows(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    return _window_rows(batches, partial(_item_windows, min_words=min_words))


def _text_window_rows(
    batches: Iterator[pa.RecordBatch], shapes: list[tuple]
) -> Iterator[pa.RecordBatch]:
    return _window_rows(batches, partial(_text_windows, shapes=shapes))


def _window_rows(
    batches: Iterator[pa.RecordBatch], generate_windows: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per window that ``generate_windows`` produces for each ``text``."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            node_ids = batch["node"][chunk].to_numpy()
            for shape, text_indices, offsets, fingerprints in generate_windows(
                *_hash_and_weight_words(batch["text"][chunk])
            ):
                strides, widths = (np.full(len(text_indices), value) for value in shape)
                columns = [
                    node_ids[text_indices],
                    strides,
                    widths,
                    offsets,
                    fingerprints.view(np.int64),
                ]
                yield pa.record_batch(
                    columns, ["node", "stride", "width", "place", "fingerprint"]
                )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], search: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate ``items`` of each text that meet the similarity threshold."""
    schema = pa.schema(
        {"digest": pa.string(), "item_id": pa.int64(), "similarity": pa.float64()}
    )
    for sub_batch in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        hashes, _, bounds = _hash_and_weight_words(sub_batch["text"])
        leaks = []
        for digest, items, text_hashes in zip(
            sub_batch["digest"], sub_batch["items"], _split_by_bounds(hashes, bounds)
        ):
            item_hashes, item_weights, item_bounds = _hash_and_weight_words(
                items.values.field("wanted")
            )
            for item, *words in zip(
                items.as_py(),
                _split_by_bounds(item_hashes, item_bounds),
                _split_by_bounds(item_weights, item_bounds),
            ):
                max_similarity = max(
                    _shingle_containment(*words, text_hashes, start, search)
                    for start in item["starts"]
                )
                if max_similarity >= search.threshold:
                    leaks.append(
                        item | {"digest": digest.as_py(), "similarity": max_similarity}
                    )
        yield pa.RecordBatch.from_pylist(leaks, schema)


def _split_by_bounds(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return np.split(values, bounds[1:-1])


def _choose_window_shape(n_words: int) -> tuple[int, int]:
    """Return a stride and width such that some window always fits inside an item of this length."""
    max_width = n_words - _STRIDE + 1
    if max_width < _MIN_STRIDED_WIDTH:
        return 1, n_words
    granularity = 1 << (max_width.bit_length() - 2)
    return _STRIDE, max_width - max_width % granularity


def _hash_and_weight_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words.folded(texts)
    return words.hashes(), np.minimum(words.lengths, _MAX_WORD_WEIGHT), words.bounds


def _text_windows(
    hashes: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
    shapes: Collection[tuple[int, int]],
) -> Iterator[tuple]:
    """Yield batches of (shape, text indices, word offsets, fingerprints) per (stride, width)."""
    word_counts = np.diff(bounds)
    for stride in {stride for stride, _ in shapes}:
        widths = [width for shape_stride, width in shapes if shape_stride == stride]
        # Zero-weight padding aligns every text to the stride, regardless of the rest of the batch.
        pad_positions = np.repeat(bounds[1:], -word_counts % stride)
        padded = np.insert(hashes, pad_positions, 0), np.insert(
            weights, pad_positions, 0
        )
        stride_counts = -(-word_counts // stride)
        text_indices = sequence_indices(stride_counts)
        offsets = stride * concat_ranges(0, stride_counts)
        remaining_words = word_counts[text_indices] - offsets
        for chunk_start in range(0, len(padded[0]), _WORDS_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + _WORDS_PER_BATCH + max(widths))
            vote_sums = cumulative_votes(padded[0][chunk], padded[1][chunk], stride)
            for width in widths:
                fingerprints = window_fingerprints(vote_sums, width // stride)[
                    : _WORDS_PER_BATCH // stride
                ]
                window_slice = slice(
                    chunk_start // stride, chunk_start // stride + len(fingerprints)
                )
                in_bounds = remaining_words[window_slice] >= width
                yield (stride, width), text_indices[window_slice][in_bounds], offsets[
                    window_slice
                ][in_bounds], fingerprints[in_bounds]
    short_indices = np.flatnonzero(
        (word_counts > 0)
        & (word_counts < max((width for _, width in shapes), default=0))
    )
    word_indices = concat_ranges(bounds[short_indices], word_counts[short_indices])
    short_fingerprints = text_fingerprints(
        hashes[word_indices],
        weights[word_indices],
        bounds_of(word_counts[short_indices]),
    )
    for stride, width in shapes:
        below_width = word_counts[short_indices] < width
        yield (stride, width), short_indices[below_width], np.zeros_like(
            short_indices[below_width]
        ), short_fingerprints[below_width]


def _item_windows(
    hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray, min_words: int
) -> Iterator[tuple]:
    """Yield (shape, item indices, word offsets, fingerprints) for item windows, grouped by shape."""
    windows_by_shape = defaultdict(dict)
    for item_idx, words in enumerate(
        zip(_split_by_bounds(hashes, bounds), _split_by_bounds(weights, bounds))
    ):
        if len(words[0]) >= min_words:
            stride, width = _choose_window_shape(len(words[0]))
            windows_by_shape[stride, width][item_idx] = window_fingerprints(
                cumulative_votes(*words, 1), width
            )
    for shape, windows in windows_by_shape.items():
        window_counts = np.array(
            [len(fingerprints) for fingerprints in windows.values()]
        )
        item_indices = np.repeat(list(windows), window_counts)
        yield shape, item_indices, concat_ranges(0, window_counts), np.concatenate(
            list(windows.values())
        )


class _ItemIndex:
    """In-memory SimHash index over the items of a small benchmark."""

    def __init__(self, items: list[Row], search: LeakSearchConfig):
        self._search = search
        self._ids = [item.item_id for item in items]
        texts = pa.array([item.text for item in items], pa.string())
        self._hashes, self._weights, self._bounds = _hash_and_weight_words(texts)
        windows = _item_windows(
            self._hashes, self._weights, self._bounds, search.min_words
        )
        self._windows = {
            shape: (HammingIndex(fingerprints, search.radius), item_indices, offsets)
            for shape, item_indices, offsets, fingerprints in windows
        }

    def _words_of(self, item_idx: int) -> tuple[np.ndarray, np.ndarray]:
        word_slice = slice(self._bounds[item_idx], self._bounds[item_idx + 1])
        return self._hashes[word_slice], self._weights[word_slice]

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the matching item ids and their highest similarity for each text."""
        hashes, weights, bounds = _hash_and_weight_words(texts)
        max_similarity = defaultdict(float)
        for text_idx, item_idx, start in self._candidates(hashes, weights, bounds):
            if max_similarity[text_idx, item_idx] < 1:
                text_hashes = hashes[bounds[text_idx] : bounds[text_idx + 1]]
                similarity = _shingle_containment(
                    *self._words_of(item_idx), text_hashes, start, self._search
                )
                max_similarity[text_idx, item_idx] = max(
                    max_similarity[text_idx, item_idx], similarity
                )
        item_ids = [[] for _ in range(len(texts))]
        similarities = np.zeros(len(texts))
        for (text_idx, item_idx), similarity in max_similarity.items():
            if similarity >= self._search.threshold:
                item_ids[text_idx].append(self._ids[item_idx])
                similarities[text_idx] = max(similarities[text_idx], similarity)
        fields = [pa.array(item_ids, pa.list_(pa.int64())), pa.array(similarities)]
        return pa.StructArray.from_arrays(fields, ["item_ids", "similarity"])

    def _candidates(
        self, hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, item's word offset in the text) for candidate windows."""
        for shape, text_indices, text_offsets, fingerprints in _text_windows(
            hashes, weights, bounds, self._windows
        ):
            index, item_indices, item_offsets = self._windows[shape]
            for text_hits, item_hits in index.search(fingerprints):
                candidates = (
                    text_indices[text_hits],
                    item_indices[item_hits],
                    text_offsets[text_hits] - item_offsets[item_hits],
                )
                yield from set(zip(*(column.tolist() for column in candidates)))


def _shingle_containment(
    hashes: np.ndarray,
    weights: np.ndarray,
    text_hashes: np.ndarray,
    start: int,
    search: LeakSearchConfig,
) -> float:
    """Return the fraction of an item's shingle weight that occurs around ``start`` in the text."""
    shingle_size = search.shingle_words
    margin = len(hashes) // 4
    passage = text_hashes[max(start - margin, 0) : start + len(hashes) + margin]
    combined = np.concatenate([hashes, passage])
    shingle_hashes, bounds = shingles(
        combined, np.array([0, len(hashes), len(combined)]), shingle_size
    )
    shingle_weights = np.convolve(weights, np.ones(shingle_size, int), "valid")
    weight_by_shingle = dict(
        zip(shingle_hashes[: bounds[1]].tolist(), shingle_weights.tolist())
    )
    matched = weight_by_shingle.keys() & shingle_hashes[bounds[1] :].tolist()
    return sum(weight_by_shingle[shingle] for shingle in matched) / sum(
        weight_by_shingle.values()
    )
