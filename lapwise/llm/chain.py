"""Vectorized forward-backward inference for linear chains with binary labels.

With binary labels each message is a single log-odds value. A chain's score is the sum of its
``unary_scores`` at positions labelled 1, plus ``coupling`` for each adjacent pair of equal labels.
"""

from dataclasses import dataclass

import numpy as np

from lapwise.llm.arrays import concat_ranges, sigmoid


@dataclass(frozen=True)
class Posterior:
    """Marginals for label 1, plus the log partition and expected agreements summed over chains."""

    marginals: np.ndarray
    log_partition: float
    expected_agreements: float


def forward_backward(
    unary_scores: np.ndarray, coupling: float, bounds: np.ndarray
) -> Posterior:
    """Run exact inference on the chains delimited by ``bounds``."""
    lengths = np.diff(bounds)
    forward = _pass_messages(unary_scores, coupling, bounds[:-1], lengths, 1)
    backward = _pass_messages(unary_scores, coupling, bounds[1:] - 1, lengths, -1)
    left_indices = concat_ranges(bounds[:-1], np.maximum(lengths - 1, 0))
    alpha = forward[left_indices]
    beta = backward[left_indices + 1]
    agreement_log_odds = (
        coupling + np.logaddexp(0, alpha + beta) - np.logaddexp(alpha, beta)
    )
    final_log_norms = np.logaddexp(0, forward[bounds[1:][lengths > 0] - 1])
    return Posterior(
        sigmoid(forward + backward - unary_scores),
        np.logaddexp(coupling, alpha).sum() + final_log_norms.sum(),
        sigmoid(agreement_log_odds).sum(),
    )


def _pass_messages(
    unary_scores: np.ndarray,
    coupling: float,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Compute each position's forward or backward log odds, vectorized across chains."""
    longest_first = np.argsort(-lengths)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    log_odds = unary_scores.copy()
    positions = starts[longest_first]
    for n_active in active_counts:
        previous = log_odds[positions[:n_active]]
        positions = positions[:n_active] + step
        log_odds[positions] += np.logaddexp(previous + coupling, 0) - np.logaddexp(
            previous, coupling
        )
    return log_odds
