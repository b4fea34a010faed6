"""Build session feature vectors from ten standardized metrics and the TF-IDF of the session type.

A vector is stored in three columns: ``dense`` holds the metrics, while ``indices`` and ``weights``
hold the sparse TF-IDF entries. Its size therefore does not grow with the vocabulary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
)

from lapwise.functions.titles import lower_case, title_part
from lapwise.operators.keys import lookup
from lapwise.operators.ordering import with_row_number
from lapwise.runtime import run_concurrently, scratch_table
from lapwise.sources.tables import publish, read_published

# The metrics that describe a session, in vector order.
METRICS = [
    "distance",
    "moving_time",
    "max_speed",
    "average_cadence",
    "average_watts",
    "max_watts",
    "weighted_average_watts",
    "average_heartrate",
    "max_heartrate",
    "suffer_score",
]

# The tokenizer regex, and the placeholder text for sessions without a type.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MISSING_TYPE = "none"


def metric_statistics(activities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a ``statistics`` struct per group: session count, means and standard deviations.

    Each metric's population standard deviation is the value after mean imputation, computed in the
    same pass. It is exactly 0 for a constant or all-null metric.
    """
    means = ", ".join(f"coalesce(avg({metric}), 0)" for metric in METRICS)
    stddevs = ", ".join(
        f"if(min({m}) < max({m}), sqrt(var_pop({m}) * count({m}) / count(*)), 0)"
        for m in METRICS
    )
    fields = (
        f"count(*) AS sessions, array({means}) AS means, array({stddevs}) AS deviations"
    )
    statistics = activities.groupBy(*by).agg(expr(f"struct({fields}) AS statistics"))
    if by:
        return scratch_table(statistics)
    return activities.sparkSession.createDataFrame(statistics.toArrow())


def _with_statistics(
    df: DataFrame, statistics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    if by:
        return lookup(df, statistics, by)
    session_count, *vectors = statistics.first().statistics
    means, stddevs = (
        ", ".join(f"{value!r}d" for value in vector) for vector in vectors
    )
    fields = f"{session_count}L AS sessions, array({means}) AS means, array({stddevs}) AS deviations"
    return df.withColumn("statistics", expr(f"struct({fields})"))


def _z_scores() -> list[str]:
    return [
        f"coalesce(try_divide({metric} - statistics.means[{i}], statistics.deviations[{i}]), 0)"
        for i, metric in enumerate(METRICS)
    ]


def impute(activities: DataFrame) -> DataFrame:
    """Fill nulls in each metric with its mean, and nulls in ``workout_type`` with 0."""
    imputed = [
        f"coalesce({m}, statistics.means[{i}]) AS {m}" for i, m in enumerate(METRICS)
    ]
    with_stats = _with_statistics(activities, metric_statistics(activities))
    return with_stats.selectExpr(
        "id", *imputed, "coalesce(workout_type, 0) AS workout_type"
    )


def standardize(activities: DataFrame) -> DataFrame:
    """Convert each metric to a z-score. Nulls and constant metrics become 0."""
    scores = [f"{score} AS {metric}" for score, metric in zip(_z_scores(), METRICS)]
    return _with_statistics(activities, metric_statistics(activities)).selectExpr(
        "id", *scores
    )


def _with_text(activities: DataFrame) -> DataFrame:
    return activities.withColumn(
        "text", coalesce(title_part("type_seance"), lit(MISSING_TYPE))
    )


def _term_counts(activities: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count terms per distinct text. Session types repeat often, so each is tokenized only once."""
    tokens = regexp_extract_all(lower_case(col("text")), lit(TOKEN_PATTERN), 0)
    return (
        _with_text(activities)
        .groupBy(*by, "text")
        .agg(expr("count(*) AS sessions"))
        .withColumn("token", explode(tokens))
        .groupBy(*by, "text", "sessions", "token")
        .agg(expr("int(count(*)) AS tf"))
    )


@dataclass(frozen=True)
class FeatureModel:
    """Statistics and vocabulary for vectorizing sessions, fitted globally or per ``by`` group."""

    statistics: DataFrame
    vocabulary: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def fit(cls, activities: DataFrame, by: Sequence[str] = ()) -> "FeatureModel":
        """Fit the metric scaling statistics and the sorted vocabulary with smoothed IDF."""
        tokens = _term_counts(activities, by).groupBy(*by, "token")
        doc_frequencies = tokens.agg(expr("sum(sessions) AS df"))
        statistics, indexed_tokens = run_concurrently(
            activities.sparkSession,
            lambda: metric_statistics(activities, by),
            lambda: with_row_number(
                doc_frequencies, by, ["token"], "token_index", start=0
            ),
        )
        vocabulary = _with_statistics(indexed_tokens, statistics, by).selectExpr(
            *by,
            "token",
            "int(token_index) AS token_index",
            "ln((1 + statistics.sessions) / (1 + df)) + 1 AS idf",
        )
        return cls(statistics, vocabulary, tuple(by))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        """Load a model written by `save`."""
        statistics = read_published(spark, f"{path}/statistics")
        vocabulary = read_published(spark, f"{path}/vocabulary")
        return cls(statistics, vocabulary, tuple(statistics.columns[:-1]))

    def save(self, path: str) -> None:
        """Write the means, standard deviations, vocabulary and IDF weights under ``path``."""
        run_concurrently(
            self.statistics.sparkSession,
            lambda: publish(self.statistics, f"{path}/statistics"),
            lambda: publish(self.vocabulary, f"{path}/vocabulary"),
        )

    def with_terms(self, activities: DataFrame) -> DataFrame:
        """Add ``terms``: in-vocabulary tokens with L2-normalized TF-IDF weights (null if none)."""
        known_terms = lookup(
            _term_counts(activities, self.by),
            self.vocabulary,
            [*self.by, "token"],
            "inner",
        )
        texts = (
            known_terms.groupBy(*self.by, "text")
            .agg(
                expr(
                    "sort_array(collect_list(struct(token_index, token, tf, idf))) AS terms"
                )
            )
            .selectExpr(
                "*",
                "reduce(terms, 0d, (sum, t) -> sum + pow(t.tf * t.idf, 2)) AS squares",
            )
            .selectExpr(
                *self.by,
                "text",
                """transform(terms, t -> struct(
                       t.token AS token, t.token_index AS token_index, t.tf AS tf, t.idf AS idf,
                       t.tf * t.idf / sqrt(squares) AS weight)) AS terms""",
            )
        )
        return lookup(
            _with_text(activities), scratch_table(texts), [*self.by, "text"]
        ).drop("text")

    def vectorize(self, activities: DataFrame, *extra_columns: str) -> DataFrame:
        """Return each session's ``id``, ``athlete``, ``extra_columns`` and feature vector."""
        return _with_statistics(
            self.with_terms(activities), self.statistics, self.by
        ).selectExpr(
            "id",
            "athlete",
            *extra_columns,
            f"array({', '.join(_z_scores())}) AS dense",
            "coalesce(terms.token_index, array()) AS indices",
            "coalesce(terms.weight, array()) AS weights",
        )

    def dimensions(self) -> DataFrame:
        """Map each ``dimension`` of a global model to its feature name and index (tokens first)."""
        tokens = self.vocabulary.selectExpr(
            "token_index AS dimension",
            "token_index AS feature_index",
            "'token' AS kind",
            "token AS feature",
        )
        metrics = (
            self.vocabulary.agg(expr("int(count(*)) AS tokens"))
            .select("tokens", posexplode(lit(METRICS)))
            .selectExpr(f"pos - {len(METRICS)}", "tokens + pos", "'metric'", "col")
        )
        return tokens.union(metrics)
