"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

The table count ``t`` is a sufficient statistic for the seating of a dish's ``c`` customers.
Conditioned on the rest of the model, its probability is proportional to ``S(c, t) * w ** t``, where
``S`` is the generalized Stirling number for the discount and ``w`` is the dish's new-table weight
(Teh, 2006; Buntine and Hutter, 2010). Each dish can therefore be resampled in a single draw.
"""

from itertools import pairwise

import numpy as np

from lapwise.llm.arrays import run_starts, sigmoid

MAX_TABULATED_CUSTOMERS = 256


def sample_table_counts(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, using a saddle-point approximation for untabulated sizes."""
    table_counts = np.minimum(customer_counts, 1)
    log_weights = np.log(new_table_weights)
    small = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= MAX_TABULATED_CUSTOMERS)
    )
    small = small[np.argsort(customer_counts[small].astype(np.uint16), kind="stable")]
    stirling = log_stirling(int(customer_counts[small].max(initial=1)), discount)
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(customer_counts[small])), len(small)]
    ):
        dishes = small[start:end]
        n_customers = customer_counts[small[start]]
        n_tables = np.arange(1, n_customers + 1)
        logits = (
            stirling[n_customers, n_tables, None]
            + n_tables[:, None] * log_weights[dishes]
        )
        cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        table_counts[dishes] += (
            cum_weights < rng.random(len(dishes)) * cum_weights[-1]
        ).sum(axis=0)
    large = customer_counts > MAX_TABULATED_CUSTOMERS
    table_counts[large] += _sample_extra_tables(
        customer_counts[large] - 1, log_weights[large], discount, rng
    )
    return table_counts


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)``, the log total weight of seating ``c`` customers at ``t`` tables."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0.0
    for n_customers in range(1, max_customers):
        n_tables = np.arange(1, n_customers + 1)
        existing_table_term = log_s[n_customers, n_tables] + np.log(
            n_customers - discount * n_tables
        )
        log_s[n_customers + 1, n_tables] = np.logaddexp(
            existing_table_term, log_s[n_customers, n_tables - 1]
        )
        log_s[n_customers + 1, n_customers + 1] = 0.0
    return log_s


def _sample_extra_tables(
    extra_customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first, using a binomial approximation.

    The binomial matches the distribution's asymptotic mean and variance. The generating function of
    the seatings is ``exp(w * (1 - (1 - z) ** d) / d)``. Newton's method finds the log odds of the
    ``z`` at which the expected number of customers equals ``extra_customers``.
    """
    log_odds = np.zeros(len(extra_customers))
    for _ in range(40):
        residual = (
            log_weights
            + log_odds
            - discount * np.logaddexp(0, log_odds)
            - np.log(extra_customers)
        )
        log_odds -= residual / (1 - discount * sigmoid(log_odds))
    mean = (
        -np.exp(log_weights)
        * np.expm1(-discount * np.logaddexp(0, log_odds))
        / discount
    )
    success_prob = extra_customers * sigmoid(-log_odds - np.log1p(-discount)) / mean
    trials = np.maximum(
        np.rint(mean / np.maximum(success_prob, 1e-3)), np.ceil(mean)
    ).astype(np.int64)
    return np.minimum(rng.binomial(trials, mean / trials), extra_customers)
