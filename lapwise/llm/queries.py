"""Queries that run each corpus operator with production parameters on a dataset's full tables.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function holds the DuckDB
equivalent.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lapwise.llm import (
    decontamination,
    extraction,
    line_dedup,
    mixing,
    near_dedup,
    pitman_yor,
    quality,
    token_files,
    toxicity,
)
from lapwise.llm.tables import load
from lapwise.runtime import new_scratch_path

WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` document ids as held out from training. Null ids give false."""
    fold = crc32(col("doc_id").cast("string")) % n_folds
    return fold.eqNullSafe(0).alias("held_out")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the classifier labels, excluding the held-out fold."""
    return load(spark, data_dir, "labels").filter(~held_out(CLASSIFIER_FOLDS))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within 5% or two edits of an earlier line."""
    deduplicated = line_dedup.dedup_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_exact", "n_near")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 90% of the documents."""
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    scores = pitman_yor.score_documents(
        load(spark, data_dir, "documents"), train=~is_held_out
    )
    return scores.select("doc_id", is_held_out, *scores.columns[1:])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near-duplicates."""
    return near_dedup.duplicate_group_ids(load(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score each document."""
    docs = load(spark, data_dir, "documents")
    scored = quality.with_quality(
        docs, quality.fit_quality(docs, load_training_labels(spark, data_dir))
    )
    return scored.select("doc_id", held_out(CLASSIFIER_FOLDS), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier and score each document."""
    docs = load(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", held_out(CLASSIFIER_FOLDS), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for source weights 5, 2, 1, 5, ..."""
    docs = load(spark, data_dir, "documents")
    plan = mixing.plan_sizes(docs, mixing.cyclic_weights(docs, WEIGHT_CYCLE))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER capped - source_size))
        / (sum(weight) OVER () - sum(weight) OVER capped + weight) AS level
    FROM sources WINDOW capped AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back each document's offset and checksum."""
    return encode_and_read_offsets(
        load(spark, data_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def encode_and_read_offsets(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files in ``folder`` and read back their offsets and checksums."""
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}"
    token_files.write_tokens(docs, folder, tokenizer_path, END_ID)
    tokenized = token_files.read_tokens(docs.sparkSession, folder)
    return tokenized.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching item ids."""
    docs = load(spark, data_dir, "documents")
    flagged = decontamination.with_leaks(docs, load(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "similarity", "item_ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extraction.extract_main_text(load(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_repeated",
    )
