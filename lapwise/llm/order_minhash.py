"""Order MinHash sketches, with banded edit distance to verify candidate pairs.

A text is represented as a sequence of word shingles (k-mers), each labelled with its occurrence
index. A sketch selects the few k-mers with the smallest values under one hash function and lists
them in text order, so two sketches match only if both content and order agree (Marçais, DeBlasio,
Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lapwise.llm.arrays import GOLDEN_GAMMA, mix64, run_starts
from lapwise.llm.text import chunk_slices, word_shingles

SKETCH_SCHEMA = "struct<length: bigint, sketches: array<bigint>>"
ROUNDING_TOLERANCE = 1e-9
_CELLS_PER_BATCH = 1 << 20
_INITIAL_BAND = 14


@dataclass(frozen=True)
class OrderMinHash:
    """Detects near-duplicates: texts that share a sketch and have similarity >= ``threshold``.

    Similarity is one minus the edit distance of the k-mer sequences divided by the longer length.
    With the defaults, two texts at the threshold share a sketch with a probability above 0.999.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 3
    sketches: int = 24

    def kmers(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the ordered k-mer hashes of each text."""
        hashes, offsets = word_shingles(texts, self.shingle_words)
        return np.split(hashes, offsets[1:-1])

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's k-mer count and one hash per sketch."""
        sequences = self.kmers(texts)
        multipliers = mix64(np.arange(self.sketches, dtype=np.uint64)) | np.uint64(1)
        min_kmers = np.zeros((len(texts), self.sketches, self.minima), np.uint64)
        for text_minima, sequence in zip(min_kmers, sequences):
            labelled = label_occurrences(sequence)
            k = min(self.minima, len(labelled))
            batch_size = 1 + _CELLS_PER_BATCH // len(labelled)
            for start in range(0, self.sketches, batch_size):
                ranks = multipliers[start : start + batch_size, None] * labelled
                text_minima[start : start + batch_size, :k] = labelled[
                    _bottom_k_positions(ranks, k)
                ]
        keys = multipliers
        for i in range(self.minima):
            keys = mix64(keys ^ min_kmers[:, :, i])
        lengths = pa.array(map(len, sequences), pa.int64())
        sketches = pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([lengths, sketches], ["length", "sketches"])

    def verify(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the similarity threshold."""
        matches = []
        for chunk in chunk_slices(left_texts):
            for left, right in zip(
                self.kmers(left_texts[chunk]), self.kmers(right_texts[chunk])
            ):
                max_edits = int(
                    (1 - self.threshold) * max(len(left), len(right))
                    + ROUNDING_TOLERANCE
                )
                matches.append(within_edit_distance(left, right, max_edits))
        return pa.array(matches, pa.bool_())


def _bottom_k_positions(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted positions of each row's ``k`` smallest values. Mutates ``ranks``."""
    rows = np.arange(len(ranks))
    positions = np.empty((len(ranks), k), np.int64)
    for i in range(k):
        positions[:, i] = min_positions = ranks.argmin(axis=1)
        ranks[rows, min_positions] = np.iinfo(np.uint64).max
    positions.sort(axis=1)
    return positions


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Make repeated k-mers distinct, giving the n-th occurrence the same hash in every text."""
    if run_starts(np.sort(kmers)).all():
        return kmers
    order = np.argsort(kmers, kind="stable")
    positions = np.arange(len(kmers), dtype=np.uint64)
    prior_counts = np.empty_like(positions)
    prior_counts[order] = positions - np.maximum.accumulate(
        positions * run_starts(kmers[order])
    )
    return np.where(
        prior_counts == 0, kmers, mix64(kmers + prior_counts * GOLDEN_GAMMA)
    )


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the edit distance between two sequences is at most ``max_edits``.

    Pairs with too few symbols in common are rejected early. Otherwise the common prefix and suffix
    are stripped and the remainder is aligned. The band starts narrow, which suffices unless the
    alignment is far from the diagonal, and widens until it covers every allowed path.
    """
    combined = np.concatenate([label_occurrences(left), label_occurrences(right)])
    n_common = len(combined) - np.count_nonzero(run_starts(np.sort(combined)))
    if max(len(left), len(right)) - n_common > max_edits:
        return False
    shorter, longer = sorted(_strip_common_affixes(left, right), key=len)
    max_margin = (max_edits - len(longer) + len(shorter)) // 2
    margin = min(_INITIAL_BAND, max_margin)
    while _banded_distance(longer, shorter, margin, max_edits) > max_edits:
        if margin == max_margin:
            return False
        margin = min(8 * margin, max_margin)
    return True


def _strip_common_affixes(left: np.ndarray, right: np.ndarray) -> list[list[int]]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    return [seq[prefix_len : len(seq) - suffix_len].tolist() for seq in (left, right)]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _banded_distance(
    longer: list[int], shorter: list[int], margin: int, max_edits: int
) -> int:
    """Compute the edit distance in a band extending ``margin`` beyond the two corner diagonals.

    The band is a bit vector that slides along the longer sequence (Hyyrö, 2003). Each symbol in the
    band has a bitmask of the rows where it occurred, shifted lazily on its next use. Symbols that
    occur only once in the band share one mask, which keeps memory usage low for wide bands.
    Stops early once the distance exceeds ``max_edits``.
    """
    distance = length_diff = len(longer) - len(shorter)
    lookahead = margin + length_diff
    width = lookahead + margin + 1
    top_bit = 1 << (width - 1)
    diagonal_bit = 1 << lookahead
    band_mask = 2 * top_bit - 1
    vn = (1 << margin) - 1
    vp = band_mask ^ vn
    symbol_masks, default_entry = {}, (0, 0)
    for row in range(len(shorter) + lookahead):
        if row < len(longer):
            last_row, mask = symbol_masks.get(longer[row], default_entry)
            shifted_mask = mask >> (row - last_row)
            symbol_masks[longer[row]] = row, (
                shifted_mask | top_bit if shifted_mask else top_bit
            )
            if row >= width and symbol_masks[longer[row - width]][0] == row - width:
                del symbol_masks[longer[row - width]]
        if row < lookahead:
            continue
        last_row, mask = symbol_masks.get(shorter[row - lookahead], default_entry)
        match_mask = mask >> (row - last_row)
        d0 = (((match_mask & vp) + vp) ^ vp | match_mask | vn) & band_mask
        if not d0 & diagonal_bit:
            distance += 1
            if distance > max_edits:
                break
        hp = vn | band_mask ^ (d0 | vp)
        vp = d0 & vp | band_mask ^ (d0 >> 1 | hp)
        vn = d0 >> 1 & hp
    return distance
