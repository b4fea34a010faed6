"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal densification", 2017). Only the low bits of each bin are stored, and the
estimate is corrected for the resulting random collisions (Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lapwise.llm.arrays import GOLDEN_GAMMA, mix64, sequence_indices
from lapwise.llm.text import map_texts, utf8_buffers, word_shingles

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes MinHash fingerprints of ``bins * bits / 8`` bytes to estimate Jaccard similarity."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if not 1 <= self.bits <= 8 or self.bins < 8 or self.bins % 8:
            raise ValueError(
                "bits must be from 1 to 8, and bins a positive multiple of 8"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the binary fingerprint of the full text."""
        return map_texts(self._fingerprints, "binary", text)

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Estimate Jaccard similarity, from 0 to 1; null if either fingerprint is null."""

        @arrow_udf("double")
        def estimate(left: pa.Array, right: pa.Array) -> pa.Array:
            match_rate = (
                (self._unpack(left) == self._unpack(right)).all(axis=1).mean(axis=1)
            )
            collision_prob = 0.5**self.bits
            null_mask = np.asarray(left.is_null()) | np.asarray(right.is_null())
            return pa.array(
                np.maximum(match_rate - collision_prob, 0) / (1 - collision_prob),
                mask=null_mask,
            )

        return estimate(first, second)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        hashes, bounds = word_shingles(texts, self.shingle_words)
        bin_indices = ((hashes >> 32) * self.bins >> 32).view(np.int64)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes,
            sequence_indices(np.diff(bounds)) * self.bins + bin_indices,
            hashes >> 1,
        )
        min_hashes = min_hashes.reshape(-1, self.bins)
        self._densify(min_hashes)
        # Rehash with the bin index so that bins copied from the same source collide independently.
        low_bytes = mix64(
            min_hashes + np.arange(self.bins, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint8)
        bit_planes = np.hstack(
            [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)]
        )
        return pa.array([row.tobytes() for row in bit_planes], pa.binary())

    def _densify(self, min_hashes: np.ndarray) -> None:
        """Fill empty bins in place; bin ``i`` probes bins ``j`` by ascending ``probe_rank[j, i]``."""
        probe_rank = mix64(np.arange(self.bins**2, dtype=np.uint64)).reshape(
            self.bins, self.bins
        )
        is_filled = min_hashes != _EMPTY_BIN
        for text_idx in np.flatnonzero(~is_filled.all(axis=1)):
            filled_bins = np.flatnonzero(is_filled[text_idx])
            empty_bins = np.flatnonzero(~is_filled[text_idx])
            min_hashes[text_idx, empty_bins] = min_hashes[
                text_idx,
                filled_bins[probe_rank[filled_bins][:, empty_bins].argmin(axis=0)],
            ]

    def _unpack(self, fingerprints: pa.Array) -> np.ndarray:
        data, _ = utf8_buffers(
            fingerprints.fill_null(bytes(self.bins * self.bits // 8))
        )
        return np.unpackbits(data).reshape(len(fingerprints), self.bits, self.bins)


def with_fingerprint(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text``, in one pass and without a shuffle.

    All rows are kept, including duplicates, and no other column is read. An existing ``fingerprint``
    column is replaced. Case and punctuation are ignored. A text shorter than a shingle counts as one
    shingle, so null, empty and wordless texts share a fingerprint. Long texts are not truncated.
    Empty input gives empty output.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint("text"))
