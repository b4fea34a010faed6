"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its unary score is a weighted sum of its own features and those
of the previous and next lines, and a pairwise term rewards adjacent lines with the same label
(Lafferty, McCallum and Pereira, 2001). A document's quality is the length-weighted mean of its
lines' forward-backward marginals.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapwise.llm.arrays import (
    bounds_of,
    mix64,
    sequence_indices,
    concat_ranges,
    run_starts,
    sum_by_sequence,
)
from lapwise.llm.chain import forward_backward
from lapwise.llm.learning import Sample, SampleLimits, fit_on_sample, minimize
from lapwise.llm.tables import with_struct_fields
from lapwise.llm.text import Words, among, chunk_slices, map_texts

_SENTENCE_PUNCTUATION = b".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_PUNCTUATION,
    b"!?",
    b"|/\\<>{}[]=_~^`",
    b"#$%&*+@",
)
_DOCS_PER_CHAIN = 3
_PENALTY = 1.0
_SCORE_SCHEMA = "struct<score: double, line_scores: array<double>>"


@dataclass(frozen=True)
class Lines:
    """Features and lengths of non-blank lines, with each text's offsets into them."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split texts on newlines and extract features for each non-blank line."""
        split = pc.split_pattern(texts, "\n")
        lines = pc.ascii_trim_whitespace(split.flatten())
        non_blank = pc.binary_length(lines).to_numpy() > 0
        lines = lines.filter(non_blank)
        offsets = bounds_of(non_blank)[split.offsets.to_numpy()]
        return cls(_line_features(lines), pc.utf8_length(lines).to_numpy(), offsets)


def _line_features(lines: pa.Array) -> np.ndarray:
    words = Words.spaced(lines)
    line_starts = words.starts[words.bounds[:-1]]
    byte_offsets = np.append(line_starts, len(words.data))
    byte_lengths = np.diff(byte_offsets)
    word_counts = words.counts
    word_keys = words.hashes() + sequence_indices(word_counts).view(np.uint64)
    bigram_keys = mix64(word_keys) + np.roll(word_keys, 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return sum_by_sequence(mask, words.bounds, np.int32) / word_counts

    def is_duplicate(hashes: np.ndarray) -> np.ndarray:
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        return ~run_starts(np.maximum.accumulate(codes))

    class_counts = (
        sum_by_sequence(among(words.data, chars), byte_offsets, np.int32)
        for chars in _BYTE_CLASSES
    )
    return np.column_stack(
        [
            *(np.sqrt(counts / byte_lengths) for counts in class_counts),
            word_fraction(~run_starts(word_keys)),
            word_fraction(is_duplicate(word_keys)),
            word_fraction(is_duplicate(bigram_keys)),
            word_fraction(words.lengths == 1),
            word_fraction(words.lengths <= 3),
            np.log(byte_lengths / word_counts),
            np.log(word_counts),
            among(words.data[line_starts], string.ascii_lowercase.encode()),
            among(words.data[byte_offsets[1:] - 2], b".!?\"'"),
        ]
    )


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add an intercept and the previous and next lines' features (zero at chain boundaries)."""
    left = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 1, 0))
    prev_features = np.zeros_like(features)
    next_features = np.zeros_like(features)
    prev_features[left + 1], next_features[left] = features[left], features[left + 1]
    return np.column_stack(
        [np.ones(len(features)), features, prev_features, next_features]
    )


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters: feature standardization, feature weights and adjacent-label coupling."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(cls, sample: Sample) -> "QualityModel":
        """Maximize the L2-regularized likelihood, with each line inheriting its document's label.

        Each training chain concatenates a few documents, so that the model also sees transitions
        between good and bad text.
        """
        batches = [
            Lines.of(sample.texts[chunk])
            for chunk in [slice(0), *chunk_slices(sample.texts)]
        ]
        features = np.concatenate([batch.features for batch in batches])
        line_counts = np.concatenate([np.diff(batch.bounds) for batch in batches])
        labels = np.repeat(sample.labels, line_counts)
        offsets = np.append(bounds_of(line_counts)[:-1:_DOCS_PER_CHAIN], len(labels))
        mean = features.sum(axis=0) / max(len(features), 1)
        scale = np.sqrt(
            ((features - mean) ** 2).sum(axis=0) / max(len(features), 1) + 0.01
        )
        inputs = _add_neighbour_features((features - mean) / scale, offsets)
        left = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 1, 0))
        agreements = np.count_nonzero(labels[left] == labels[left + 1])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            coupling = params[0]
            unary_scores = inputs @ params[1:]
            posterior = forward_backward(unary_scores, coupling, offsets)
            loss = (
                posterior.log_partition - unary_scores @ labels - coupling * agreements
            )
            gradient = np.append(
                posterior.expected_agreements - agreements,
                (posterior.marginals - labels) @ inputs,
            )
            return loss + _PENALTY / 2 * params @ params, gradient + _PENALTY * params

        best_params = minimize(loss_and_gradient, 1 + inputs.shape[1])
        return cls(mean, scale, best_params[1:], float(best_params[0]))

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's quality score and the probability that each of its lines is good."""
        lines = Lines.of(texts)
        inputs = _add_neighbour_features(
            (lines.features - self.centre) / self.scale, lines.bounds
        )
        marginals = forward_backward(
            inputs @ self.weights, self.coupling, lines.bounds
        ).marginals
        lengths = sum_by_sequence(lines.lengths, lines.bounds, np.float64)
        quality = sum_by_sequence(marginals * lines.lengths, lines.bounds) / np.maximum(
            lengths, 1
        )
        line_scores = pa.ListArray.from_arrays(lines.bounds.astype(np.int32), marginals)
        return pa.StructArray.from_arrays(
            [pa.array(quality), line_scores], ["score", "line_scores"]
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Fit the model to ``labels.quality`` on a bounded sample (see `draw_labelled_sample`).

    Without labels, every line scores 0.5.
    """
    return fit_on_sample(QualityModel, docs, labels, "quality", limits)


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Score the full ``text`` and add ``score``, ``line_scores`` and ``predicted`` (1 is good).

    Blank lines are skipped. Null, empty or blank text has no lines and scores 0. All rows are kept,
    including duplicates, and no other column is read. Existing columns with the output names are
    overwritten. Empty input gives empty output.
    """
    scored = with_struct_fields(docs, map_texts(model.scores, _SCORE_SCHEMA, "text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
