import random
import re
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lapwise.llm import queries
from lapwise.llm.pitman_yor import SamplingConfig, score_documents
from lapwise.llm.seating import sample_table_counts, log_stirling
from tests.llm.support import documents, random_text
from tests.support import to_sorted_tuples

FAST_SAMPLING = SamplingConfig(burn_in=1, samples=1)


def enumerate_seatings(
    num_customers: int, discount: float
) -> list[tuple[tuple, float]]:
    """Return all Chinese restaurant process seatings as (table sizes, weight) pairs."""
    seatings = [((1,), 1.0)]
    for _ in range(num_customers - 1):
        existing_table_seatings = [
            (sizes[:n] + (size + 1,) + sizes[n + 1 :], weight * (size - discount))
            for sizes, weight in seatings
            for n, size in enumerate(sizes)
        ]
        seatings = existing_table_seatings + [
            ((*sizes, 1), weight) for sizes, weight in seatings
        ]
    return seatings


def test_table_counts_follow_chinese_restaurant_process():
    weights = np.zeros(7)
    for sizes, weight in enumerate_seatings(6, 0.6):
        weights[len(sizes)] += weight * 1.7 ** len(sizes)
    samples = sample_table_counts(
        np.full(50_000, 6), np.full(50_000, 1.7), 0.6, np.random.default_rng(1)
    )
    np.testing.assert_allclose(
        np.bincount(samples) / 50_000, weights / weights.sum(), atol=0.01
    )


@pytest.mark.parametrize("discount", [0.3, 0.9])
@pytest.mark.parametrize("pull", [1e-9, 0.5, 20, 400, 1e5])
def test_table_counts_approximate_exact_distribution_for_many_customers(discount, pull):
    counts = np.arange(1, 601)
    log_weights = log_stirling(600, discount)[600, 1:] + counts * np.log(pull)
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = pmf @ counts
    std = np.sqrt(max(pmf @ counts**2 - (pmf @ counts) ** 2, 0))
    samples = sample_table_counts(
        np.full(20_000, 600), np.full(20_000, pull), discount, np.random.default_rng(2)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.05)
    assert samples.std() == pytest.approx(std, rel=0.15, abs=0.01)


def test_counts_and_base_scores_match_brute_force_on_edge_cases(spark, spread_out):
    rng = random.Random(3)
    rows = [(n, random_text(rng, 60)) for n in range(10, 60)]
    rows += [(1, None), (2, ""), (4, "Ab aB\tÉ é\x0bx y"), (4, "Ab aB\tÉ é\x0bx y")]
    rows += [(None, "never learnt"), (5, "to be " * 20_000)]
    docs = documents(spark, rows, 4).withColumns(
        {c: lit(7) for c in ("train", "score", "block")}
    )
    scored_df = score_documents(
        docs, expr("doc_id % 3 != 0"), SamplingConfig(1, 1, task_tokens=5000)
    )

    def tokenize(text):
        return [
            *re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()),
            "end",
        ]

    counts = Counter(
        token for n, text in rows if n and n % 3 for token in tokenize(text)
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    scored_rows = scored_df.collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(n for n, _ in rows)
    for row in scored_rows:
        tokens = tokenize(dict(rows)[row.doc_id])
        assert row[1:4] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[t] + 0.1) / denominator) for t in tokens)
        )
        assert row.score < 0 and row.perplexity == pytest.approx(
            10 ** (-row.score / len(tokens))
        )


def test_probabilities_of_all_short_texts_sum_to_one(spark):
    train_rows = [(-n, ["a", "a b", "", "b"][n % 4]) for n in range(1, 400)]
    texts = [
        " ".join(tokens)
        for size in range(8)
        for tokens in product(["a", "b", "?"], repeat=size)
    ]
    docs = documents(spark, [*train_rows, *enumerate(texts)])
    scored_df = score_documents(
        docs, expr("doc_id < 0"), SamplingConfig(2, 2, task_tokens=8000)
    )
    scores = dict(to_sorted_tuples(scored_df.filter("doc_id >= 0"), "doc_id", "score"))
    assert sum(10**score for score in scores.values()) == pytest.approx(1, abs=1e-4)
    assert scores[texts.index("a b")] > scores[texts.index("b a")] + 1


def test_held_out_documents_score_above_unigram_baseline(spark, data_dir):
    scored_df = queries.language_model_scores(spark, data_dir)
    assert scored_df.columns[:5] == [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
    ]
    score, base_score = (
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > base_score


def test_scoring_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(
        documents(spark, [(1, "a b")]), lit(False), FAST_SAMPLING
    )
    assert to_sorted_tuples(untrained_df) == [(1, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(documents(spark, []), lit(True), FAST_SAMPLING).isEmpty()
