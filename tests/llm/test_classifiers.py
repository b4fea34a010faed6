"""Tests for the quality and toxicity classifiers. All toxic and low-quality text is synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lapwise.llm import queries
from lapwise.llm.chain import forward_backward
from lapwise.llm.learning import Sample, SampleLimits, draw_labelled_sample
from lapwise.llm.quality import QualityModel, fit_quality, with_quality
from lapwise.llm.tables import load
from lapwise.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, with_toxicity
from tests.llm.support import documents, random_text, table, words
from tests.support import to_sorted_tuples

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
TOXIC_WORDS = ["grommel", "snarp", "yuckwit"]


def random_toxic_text(rng, count):
    tokens = words(rng, count) + rng.choices(TOXIC_WORDS, k=3 + count // 40)
    return " ".join(rng.sample(tokens, len(tokens)))


def random_high_quality_lines(rng, count):
    return "\n".join(random_text(rng, 25).capitalize() + "." for _ in range(count))


def random_low_quality_lines(rng, count):
    return "\n".join("### ".join(words(rng, 25)) for _ in range(count))


def make_sample(negatives, positives):
    texts = [text for pair in zip(negatives, positives) for text in pair]
    return Sample(pa.array(texts), np.arange(len(texts)) % 2, np.ones(len(texts)))


@pytest.fixture(scope="module")
def toxicity_model():
    rng, sizes = random.Random(1), [20, 80, 300] * 20
    return ToxicityModel.fit(
        make_sample(
            [random_text(rng, n) for n in sizes],
            [random_toxic_text(rng, n) for n in sizes],
        )
    )


@pytest.fixture(scope="module")
def quality_model():
    rng, sizes = random.Random(2), [1, 4, 9] * 15
    return QualityModel.fit(
        make_sample(
            [random_low_quality_lines(rng, n) for n in sizes],
            [random_high_quality_lines(rng, n) for n in sizes],
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    unary_scores = np.random.default_rng(3).normal(size=9)
    bounds = np.array([0, 1, 1, 6, 9])
    labellings = np.array(list(product([0, 1], repeat=9)))
    left = np.array([1, 2, 3, 4, 6, 7])
    agreements = (labellings[:, left] == labellings[:, left + 1]).sum(axis=1)
    weights = np.exp(labellings @ unary_scores + 0.8 * agreements)
    posterior = forward_backward(unary_scores, 0.8, bounds)
    np.testing.assert_allclose(
        posterior.marginals, weights @ labellings / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))
    assert posterior.expected_agreements == pytest.approx(
        weights @ agreements / weights.sum()
    )


def test_quality_score_is_length_weighted_mean_of_line_scores(quality_model):
    rng = random.Random(4)
    text = "\n".join(
        [
            random_high_quality_lines(rng, 3),
            random_low_quality_lines(rng, 2),
            " ",
            random_high_quality_lines(rng, 2),
        ]
    )
    [result] = quality_model.scores(pa.array([text])).to_pylist()
    assert np.round(result["line_scores"]).tolist() == [1, 1, 1, 0, 0, 1, 1]
    lengths = [len(line) for line in text.split("\n") if line.strip()]
    assert result["score"] == pytest.approx(
        np.average(result["line_scores"], weights=lengths)
    )


def test_only_windows_with_toxic_words_have_compression_savings(toxicity_model):
    clean_text = random_text(random.Random(5), 7)
    texts = [f"{clean_text} ba", f"{clean_text} Snarp!", f"{clean_text} basnarp"]
    savings, _ = toxicity_model.savings(pa.array(texts))
    assert savings[0] == savings[2] == 0 < savings[1]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy(spark, data_dir, query, label):
    scored_rows = (
        query(spark, data_dir)
        .join(load(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(scored_rows) == 1000 and all(0 <= row.score <= 1 for row in scored_rows)
    for value in (0, 1):
        predictions = [
            row.predicted for row in scored_rows if row.held_out and row[label] == value
        ]
        assert predictions.count(value) >= 0.8 * len(predictions) > 0


def test_quality_scoring_handles_edge_cases(spark, quality_model):
    rng = random.Random(6)
    good_text = random_high_quality_lines(rng, 2)
    long_text = (
        random_high_quality_lines(rng, 200) + "\n" + random_low_quality_lines(rng, 3000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, good_text),
        (4, good_text),
        (None, good_text),
        (5, long_text),
    ]
    scored_df = with_quality(
        documents(spark, rows).withColumn("score", lit("x")), quality_model
    )
    assert to_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (4, 1),
        (5, 0),
    ]
    assert with_quality(documents(spark, []), quality_model).isEmpty()


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    rng = random.Random(7)
    toxic_text = random_toxic_text(rng, 200)
    long_text = random_text(rng, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, toxic_text),
        (3, toxic_text),
        (None, toxic_text),
        (4, long_text),
        (5, f"{long_text} {toxic_text}"),
    ]
    docs = documents(spark, rows).withColumn("score", lit("x"))
    scored_df = with_toxicity(docs, toxicity_model)
    assert to_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (5, 1),
    ]
    assert to_sorted_tuples(drop_toxic(docs, toxicity_model), "doc_id", "score") == [
        (n, "x") for n in (1, 2, 4)
    ]
    assert with_toxicity(documents(spark, []), toxicity_model).isEmpty()


def test_sample_respects_limits_and_skips_invalid_labels(spark):
    rows = [(n, "x" * 10) for n in range(40)] + [
        (1, "x" * 10),
        (41, "y" * 999),
        (None, "z"),
        (42, None),
    ]
    labels = [(n, None, n % 2) for n in range(42)] + [
        (None, 1, 1),
        (42, 1, None),
        (99, 1, 1),
    ]
    sample = draw_labelled_sample(
        documents(spark, rows),
        table(spark, LABELS_SCHEMA, labels),
        "toxic",
        SampleLimits(30, 55),
    )
    assert (
        to_sorted_tuples(sample, "label", "text")
        == [(0, "x" * 10)] * 5 + [(1, "x" * 10)] * 5
    )


def test_models_fitted_without_labels_accept_non_empty_text(spark):
    docs = documents(spark, [(1, "some text")])
    labels = table(spark, LABELS_SCHEMA, [])
    assert to_sorted_tuples(
        with_toxicity(docs, fit_toxicity(docs, labels)), "predicted"
    ) == [(0,)]
    assert to_sorted_tuples(with_quality(docs, fit_quality(docs, labels)), "score") == [
        (0.5,)
    ]
