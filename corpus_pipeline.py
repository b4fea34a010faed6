"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory containing
the labels and the benchmark. All stages except the last return only ``DOCUMENT_COLUMNS``. See each
operator's docstring for how it handles nulls, duplicate rows and very long texts. Every stage
accepts an empty DataFrame.

Run it as ``spark-submit corpus_pipeline.py DATASET_FOLDER NEW_OUTPUT_FOLDER``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lapwise.llm import decontamination, mixing, near_dedup, queries, toxicity
from lapwise.llm.tables import load
from lapwise.runtime import build_session, new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the dataset's labels. Null texts are kept."""
    training_data = load(spark, sf_dir, "documents"), queries.load_training_labels(
        spark, sf_dir
    )
    return toxicity.drop_toxic(
        docs.select(DOCUMENT_COLUMNS), toxicity.fit_toxicity(*training_data)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return near_dedup.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts are kept."""
    benchmark = load(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents to fit each source's budget.

    Documents with no words are dropped.
    """
    weights = mixing.cyclic_weights(docs, queries.WEIGHT_CYCLE)
    mixed = mixing.mix_sources(docs.select(DOCUMENT_COLUMNS), weights)
    return mixed.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Encode every row to token files and return the row offsets read back from those files."""
    return queries.encode_and_read_offsets(
        docs, folder or new_scratch_path(spark, "tokens")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents and return the final stage's output.

    Each stage's output is written to ``<output_dir>/<stage_name>`` and read back as input to the
    next stage. Token files are written to ``<output_dir>/tokens``. ``output_dir`` defaults to a
    new scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        if stage is encode:
            stage = partial(encode, folder=f"{output_dir}/tokens")
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "out", help="new folder for the stages' results and the token files"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)
