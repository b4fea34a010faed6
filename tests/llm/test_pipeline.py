import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lapwise.runtime import scratch_table
from tests.llm.support import DOCUMENTS_SCHEMA, documents, folded, random_text
from tests.support import records, to_sorted_tuples


def test_pipeline_applies_every_stage(spark, data_dir, tmp_path):
    token_index = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).orderBy("start").collect()
    )
    stage_dirs = [f"{tmp_path}/{name}" for name, _ in corpus_pipeline.STAGES[:-1]]
    non_toxic, deduped, decontaminated, mixed = (
        spark.read.parquet(path).collect() for path in stage_dirs
    )
    retained_ids = {row.doc_id for row in non_toxic}
    for toxic, min_retention, max_retention in [(0, 0.98, 1), (1, 0, 0.15)]:
        ids = {
            row["doc_id"]
            for row in records(data_dir, "labels")
            if row["toxic"] == toxic
        }
        assert min_retention <= len(ids & retained_ids) / len(ids) <= max_retention
    assert set(decontaminated) < set(deduped) < set(non_toxic)
    assert len({tuple(folded(row.text)) for row in deduped}) == len(deduped)
    benchmark_texts = [item["text"] for item in records(data_dir, "benchmark")]
    assert not any(
        text in row.text for row in decontaminated for text in benchmark_texts
    )
    words_in, words_out = (
        sum(len(row.text.split()) for row in rows) for rows in (decontaminated, mixed)
    )
    assert words_out == pytest.approx(words_in, abs=10)
    assert all(
        list(row.asDict()) == DOCUMENTS_SCHEMA.names and row.n_chars == len(row.text)
        for row in mixed
    )
    assert [row.doc_id for row in token_index] == sorted(row.doc_id for row in mixed)
    assert [row.start for row in token_index] == [
        0,
        *(row.start + row.n_tokens for row in token_index[:-1]),
    ]


def test_all_stages_handle_edge_case_rows(spark, data_dir):
    rng = random.Random(1)
    text = random_text(rng, 40)
    long_text = random_text(rng, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, "no id at all"),
        (4, long_text),
    ]
    docs_df, ids_per_stage = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        input_df = docs_df.withColumns(
            {name: lit(7) for name in ("row", "score", "size", "digest")}
        )
        docs_df = scratch_table(stage(spark, input_df, data_dir))
        ids_per_stage.append(
            [doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")]
        )
    assert ids_per_stage == [
        [None, 1, 2, 3, 3, 4],
        *[[None, 1, 3, 4]] * 2,
        *[[None, 3, 4]] * 2,
    ]


def test_all_stages_handle_empty_table(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), data_dir).isEmpty()
