"""Suffix array construction and grouping of long substrings over concatenated token streams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lapwise.llm.arrays import bounds_of, sequence_indices, run_starts


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array by prefix doubling, sorted by at least the first ``depth`` tokens.

    Also returns the longest common prefix (LCP) array: the number of leading tokens each suffix
    shares with the previous one, capped at ``depth``.
    """
    size = len(tokens)
    levels = [np.unique(tokens, return_inverse=True)[1] + 1]
    while (width := 1 << (len(levels) - 1)) < depth:
        next_ranks = np.pad(levels[-1], (0, width))[width:]
        levels.append(
            np.unique(levels[-1] * (size + 1) + next_ranks, return_inverse=True)[1] + 1
        )
    starts = np.argsort(levels[-1], kind="stable")
    lcp = np.zeros(size, np.int64)
    for power, ranks in reversed(list(enumerate(levels))):
        ranks = np.append(ranks, 0)
        lcp[1:] += (
            ranks[starts[1:] + lcp[1:]] == ranks[starts[:-1] + lcp[1:]]
        ) << power
    return starts, np.minimum(lcp, depth)


@dataclass(frozen=True)
class Substrings:
    """Substrings of one ``length``; ``bounds`` groups the occurrence ``starts`` by substring."""

    length: int
    starts: np.ndarray
    bounds: np.ndarray


def find_long_substrings(
    tokens: np.ndarray, weights: np.ndarray, bounds: np.ndarray, min_weight: int
) -> Iterator[Substrings]:
    """Group each stream's shortest substrings that reach ``min_weight`` from or up to each token.

    These cover every longer substring, so they are sufficient to detect all long repeats.
    Identical substrings are adjacent in the suffix array.
    """
    cum_weights = bounds_of(weights)
    stream_idx = sequence_indices(np.diff(bounds))
    positions = np.arange(len(tokens))
    ends = np.searchsorted(cum_weights, cum_weights[:-1] + min_weight)
    begins = np.searchsorted(cum_weights, cum_weights[1:] - min_weight, "right") - 1
    fits_forward = ends <= bounds[stream_idx + 1]
    fits_backward = begins >= bounds[stream_idx]
    starts = np.append(positions[fits_forward], begins[fits_backward])
    lengths = np.append(ends[fits_forward], positions[fits_backward] + 1) - starts
    suffixes, lcp = suffix_array(tokens, lengths.max(initial=1))
    for length in np.unique(lengths).tolist():
        is_selected = np.isin(suffixes, starts[lengths == length], kind="table")
        interval_ids = np.cumsum(lcp < length)[is_selected]
        group_bounds = np.append(
            np.flatnonzero(run_starts(interval_ids)), len(interval_ids)
        )
        yield Substrings(length, suffixes[is_selected], group_bounds)
