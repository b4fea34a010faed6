"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. Each window
of a few words is compressed with both, and its *saving* is the number of bytes saved by using the
toxic dictionary. A window is flagged when its saving reaches a calibrated threshold, and the peak
density of flagged windows is converted to a probability.

Toxic text consists mostly of ordinary words, so dictionaries of each class's most frequent
substrings would differ mainly by chance. They are trained contrastively instead: the toxic
dictionary holds the words whose prefixes are significantly more common in toxic text, and the
ordinary dictionary holds, at the same offsets, the longest prefix each shares with an ordinary
word. A window without toxic words therefore has no saving.
"""

from bisect import bisect
from dataclasses import dataclass, replace
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapwise.llm.arrays import (
    bounds_of,
    mix64,
    sequence_indices,
    concat_ranges,
    sigmoid,
)
from lapwise.llm.learning import Sample, SampleLimits, fit_on_sample, minimize
from lapwise.llm.text import Words, chunk_slices, map_texts

WINDOW_WORDS = 8
WINDOWS_PER_SPAN = 64
DICTIONARY_WORDS = 4096
_STEM_BYTES = range(3, 17)
_MIN_RATE_RATIO = 6
_ENTRY_BYTES = 24
_CANDIDATE_SAVING_THRESHOLDS = (1, 2, 3, 4)
# Zstandard leaves a short window uncompressed if the gain is small, and skips matches near its end.
_PADDING = bytes(16)


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw-content dictionaries, a per-window saving threshold, and logistic coefficients."""

    toxic: bytes
    ordinary: bytes
    min_saving: int = 1
    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def fit(cls, sample: Sample) -> "ToxicityModel":
        """Train the dictionaries and select the threshold and coefficients with the lowest loss."""
        model = cls(*_train_compression_dictionaries(sample))
        chunk_savings = [
            model.savings(sample.texts[chunk]) for chunk in chunk_slices(sample.texts)
        ]
        fits = []
        for threshold in _CANDIDATE_SAVING_THRESHOLDS:
            densities = [
                _peak_density(savings >= threshold, bounds)
                for savings, bounds in chunk_savings
            ]
            loss, intercept, slope = _fit_logistic(
                np.concatenate([[], *densities]), sample
            )
            fits.append((loss, threshold, intercept, slope))
        _, threshold, intercept, slope = min(fits)
        return replace(model, min_saving=threshold, intercept=intercept, slope=slope)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        savings, bounds = self.savings(texts)
        density = _peak_density(savings >= self.min_saving, bounds)
        return pa.array(sigmoid(self.intercept + self.slope * density))

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary, and per-text offsets."""
        words = Words.folded(texts)
        encoded, word_bounds = _encode_prefix_hashes(words)
        counts = -(-words.counts // WINDOW_WORDS)
        first_words = np.repeat(
            words.bounds[:-1], counts
        ) + WINDOW_WORDS * concat_ranges(0, counts)
        offsets = [*word_bounds[first_words].tolist(), len(encoded)]
        windows = [
            _PADDING + encoded[start:end] + _PADDING for start, end in pairwise(offsets)
        ]
        return _compressed_lengths(self.ordinary, windows) - _compressed_lengths(
            self.toxic, windows
        ), bounds_of(counts)


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model to ``labels_df.toxic`` on a bounded sample (see `draw_labelled_sample`).

    Without labels, the model predicts every text as non-toxic.
    """
    return fit_on_sample(ToxicityModel, docs_df, labels_df, "toxic", limits)


def with_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` for each full ``text``, and ``predicted`` (1 if ``>= threshold``, else 0).

    Null and empty texts get the model's baseline score. A toxic span counts regardless of text
    length. All rows are kept, including duplicates, and no other column is read. Existing ``score``
    and ``predicted`` columns are replaced. Empty input produces empty output.
    """
    scored_df = docs_df.withColumn("score", map_texts(model.scores, "double", "text"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `with_toxicity` predicts as toxic, leaving the rest unchanged."""
    return docs_df.filter(map_texts(model.scores, "double", "text") < threshold)


def _encode_prefix_hashes(words: Words) -> tuple[bytes, np.ndarray]:
    """Wrap each word in spaces and replace each byte with a hash of the prefix ending there.

    This anchors compressor matches to the start of a word, so "rat" does not match in "operate".
    """
    bounds = bounds_of(words.lengths + 2)
    word_bytes = words.data[concat_ranges(words.starts - 1, words.lengths + 2)]
    word_bytes[bounds[:-1]] = word_bytes[bounds[1:] - 1] = 0x20
    byte_hashes = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)
    prefix_sums = np.cumsum(byte_hashes.take(word_bytes), dtype=np.uint32)
    prefix_sums -= np.repeat(
        prefix_sums[bounds[:-1]] - byte_hashes[0], words.lengths + 2
    )
    return (prefix_sums * prefix_sums >> 24).astype(np.uint8).tobytes(), bounds


def _compressed_lengths(dictionary: bytes, windows: list[bytes]) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        window_log=17,
        hash_log=17,
        search_log=6,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict)
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _peak_density(flagged: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's peak flagged-window count per span, normalized by the expected spread."""
    counts = np.diff(bounds)
    prefix_sums = bounds_of(flagged)
    ends = np.minimum(
        np.arange(len(flagged)) + WINDOWS_PER_SPAN, np.repeat(bounds[1:], counts)
    )
    max_flagged = np.zeros(len(counts), np.int64)
    np.maximum.at(
        max_flagged, sequence_indices(counts), prefix_sums[ends] - prefix_sums[:-1]
    )
    return max_flagged / np.sqrt(np.minimum(counts, WINDOWS_PER_SPAN) + WINDOW_WORDS)


def _fit_logistic(density: np.ndarray, sample: Sample) -> tuple[float, float, float]:
    """Fit a logistic regression and return its loss, intercept and slope.

    One extra non-toxic example with zero density acts as a prior.
    """
    features = np.column_stack([np.ones(len(density) + 1), np.append(density, 0)])
    labels = np.append(sample.labels, 0)
    weights = np.append(sample.weights, 1)

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefs
        loss = (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + 0.005 * coefs @ coefs
        )
        return loss, features.T @ (weights * (sigmoid(logits) - labels)) + 0.01 * coefs

    coefs = minimize(loss_and_gradient, 2)
    return loss_and_gradient(coefs)[0], *coefs.tolist()


def _train_compression_dictionaries(sample: Sample) -> tuple[bytes, bytes]:
    vocabulary, context_counts = _count_word_contexts(sample)
    is_toxic = _has_toxic_stem(vocabulary, context_counts)
    top_indices = np.argsort(-context_counts[1, is_toxic], kind="stable")[
        :DICTIONARY_WORDS
    ]
    toxic_words = vocabulary.filter(is_toxic).take(top_indices)
    encoded, bounds = _encode_prefix_hashes(Words.spaced(toxic_words))
    ordinary_words = (
        vocabulary.filter(~is_toxic & (context_counts[0] > 0))
        .cast(pa.large_binary())
        .to_pylist()
    )
    toxic_entries, ordinary_entries = [b""], [b""]
    for word, start in zip(toxic_words.cast(pa.large_binary()).to_pylist(), bounds):
        position = bisect(ordinary_words, word)
        neighbours = ordinary_words[max(position - 1, 0) : position + 1]
        prefix_length = max(
            (len(commonprefix([word, other])) for other in neighbours), default=0
        )
        toxic_entries.append(encoded[start : start + len(word) + 2])
        ordinary_entries.append(encoded[start : start + prefix_length + 1])
    return _serialize_dictionary(toxic_entries), _serialize_dictionary(ordinary_entries)


def _serialize_dictionary(entries: list[bytes]) -> bytes:
    slots = (
        entry[:_ENTRY_BYTES].ljust(_ENTRY_BYTES, b"\xff") for entry in [*entries, b""]
    )
    return b"".join(slots)


def _count_word_contexts(sample: Sample) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted vocabulary and each word's count of distinct preceding words per class.

    Row 0 of the counts is for ordinary text and row 1 for toxic text. Unlike raw frequencies, these
    counts are not inflated by duplicate documents or passages.
    """
    chunk_tables = []
    for chunk in [slice(0), *chunk_slices(sample.texts)]:
        words = Words.folded(sample.texts[chunk])
        labels = np.repeat(sample.labels[chunk], words.counts)
        hashes = words.hashes()
        bigram_hashes = mix64(np.roll(hashes, 1) + labels.view(np.uint64)) + hashes
        buffers = (
            bounds_of(words.lengths),
            words.data[concat_ranges(words.starts, words.lengths)],
        )
        word_strings = pa.LargeStringArray.from_buffers(
            len(bigram_hashes), *map(pa.py_buffer, buffers)
        )
        chunk_tables.append(
            pa.table(
                {
                    "pair": bigram_hashes,
                    "word": word_strings,
                    "toxic": labels.astype(np.int8),
                }
            )
        )
    bigrams = pa.concat_tables(chunk_tables)
    bigrams = bigrams.take(np.unique(bigrams["pair"], return_index=True)[1])
    by_word = bigrams.group_by("word", use_threads=False)
    stats = by_word.aggregate([("toxic", "count"), ("toxic", "sum")]).sort_by("word")
    total_counts = stats["toxic_count"].to_numpy()
    toxic_counts = stats["toxic_sum"].to_numpy()
    return stats["word"].combine_chunks(), np.array(
        [total_counts - toxic_counts, toxic_counts]
    )


def _has_toxic_stem(vocabulary: pa.Array, context_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the words that indicate toxic text, alone or through a shared stem.

    Longer stems are tested first, and words already flagged are excluded from the counts for
    shorter stems. The log-likelihood ratio threshold grows with the vocabulary size to account for
    multiple testing.
    """
    totals = context_counts.sum(axis=1, keepdims=True)
    is_toxic = np.zeros(len(vocabulary), bool)
    if not totals.all():
        return is_toxic
    words = Words.spaced(vocabulary)
    for size in reversed(_STEM_BYTES):
        stem_hashes = replace(
            words, lengths=np.minimum(words.lengths + 1, size)
        ).hashes()
        _, stem_idx = np.unique(stem_hashes, return_inverse=True)
        observed = np.array(
            [np.bincount(stem_idx, counts * ~is_toxic) for counts in context_counts]
        )
        expected = np.maximum(observed.sum(axis=0), 1) * totals / totals.sum()
        log_likelihood_ratio = (
            observed * np.log(np.maximum(observed, 1) / expected)
        ).sum(axis=0)
        ordinary_rate, toxic_rate = observed / totals
        significant = log_likelihood_ratio >= 0.8 * np.log(len(vocabulary))
        is_toxic |= (significant & (toxic_rate >= _MIN_RATE_RATIO * ordinary_rate))[
            stem_idx
        ]
    return is_toxic
