"""SimHash fingerprints of sliding word windows, and exact search within a Hamming radius."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from lapwise.llm.arrays import bounds_of, sequence_indices, batch_slices, concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_CANDIDATES_PER_BATCH = 1 << 20


def cumulative_votes(
    hashes: np.ndarray, weights: np.ndarray, stride: int
) -> np.ndarray:
    """Return per-bit prefix sums of the weighted +1/-1 votes, sampled every ``stride`` words."""
    steps = len(hashes) // stride
    votes = (
        np.unpackbits(hashes[: steps * stride].view(np.uint8))
        .view(np.int8)
        .reshape(-1, 64)
    )
    votes += votes - 1
    votes *= weights[: steps * stride, None].astype(np.int8)
    vote_sums = np.zeros((steps + 1, 64), np.int32)
    for offset in range(stride):
        vote_sums[1:] += votes[offset::stride]
    return np.cumsum(vote_sums, axis=0, out=vote_sums)


def window_fingerprints(vote_sums: np.ndarray, steps: int) -> np.ndarray:
    """Return the SimHash (Charikar, 2002) of each ``steps``-long window of `cumulative_votes`."""
    return np.packbits(vote_sums[steps:] > vote_sums[:-steps]).view(np.uint64)


def text_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the SimHash of each full text."""
    fingerprints = np.zeros((len(bounds) - 1, 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        signs = 2 * np.unpackbits(values).view(np.int8).reshape(-1, 8) - 1
        vote_sums = np.zeros((len(hashes) + 1, 8), np.int32)
        np.cumsum(signs * weights[:, None].astype(np.int8), 0, np.int32, vote_sums[1:])
        fingerprints[:, byte_index] = np.packbits(
            vote_sums[bounds[1:]] > vote_sums[bounds[:-1]]
        )
    return fingerprints.view(np.uint64).ravel()


class HammingIndex:
    """Index that finds every stored 64-bit fingerprint within ``radius`` bits of a query.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). Fingerprints are split into four
    blocks, and any matching pair differs by at most ``radius // 4`` bits in at least one of them.
    Each block has a table that indexes a fingerprint under all values within that distance of its
    own, so a query needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = _bit_flip_masks(radius)
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            postings = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            sizes = np.bincount(bucket_keys, minlength=_BLOCK_VALUES).astype(np.int32)
            self._tables.append((bounds_of(sizes).astype(np.int32), sizes, postings))

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, stored index); a pair appears once per matching block."""
        for block, (starts, sizes, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            candidate_counts = sizes.take(block)
            active_queries = np.flatnonzero(candidate_counts)
            for batch_slice in batch_slices(
                candidate_counts[active_queries], _CANDIDATES_PER_BATCH
            ):
                batch = active_queries[batch_slice]
                stored_idx = postings[
                    concat_ranges(starts[block[batch]], candidate_counts[batch])
                ]
                query_idx = batch[sequence_indices(candidate_counts[batch])]
                is_match = (
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints[stored_idx]
                    )
                    <= self._radius
                )
                yield query_idx[is_match], stored_idx[is_match]


def hamming_join(
    query_df: DataFrame, stored_df: DataFrame, keys: list[str], radius: int
) -> DataFrame:
    """Join on equal ``keys`` and a ``fingerprint`` within ``radius`` bits, like `HammingIndex`."""

    def explode_blocks(df: DataFrame, name: str) -> DataFrame:
        block_exprs = ", ".join(
            f"int(shiftright({name}, {64 // _BLOCKS * block}) & {_BLOCK_VALUES - 1})"
            for block in range(_BLOCKS)
        )
        renamed_df = df.withColumnRenamed("fingerprint", name)
        return renamed_df.selectExpr(
            "*", f"posexplode(array({block_exprs})) AS (block, value)"
        )

    index_df = (
        explode_blocks(stored_df, "stored")
        .withColumn("flip", explode(lit(_bit_flip_masks(radius).tolist())))
        .withColumn("value", expr("value ^ flip"))
    )
    candidates_df = explode_blocks(query_df, "asked").join(
        index_df.hint("merge"), [*keys, "block", "value"]
    )
    matches_df = candidates_df.filter(f"bit_count(asked ^ stored) <= {radius}")
    return matches_df.drop("block", "value", "flip", "asked", "stored")


def _bit_flip_masks(radius: int) -> np.ndarray:
    values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return values[np.bitwise_count(values) <= radius // _BLOCKS]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
