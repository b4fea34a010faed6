import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lapwise.llm import queries
from lapwise.llm.decontamination import LeakSearchConfig, drop_contaminated, with_leaks
from lapwise.llm.simhash import HammingIndex
from tests.llm.support import (
    documents,
    folded,
    random_cjk_text,
    random_text,
    table,
    words,
)
from tests.support import explain_plan, records, to_sorted_tuples

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(1)
    indexed_hashes = rng.integers(0, 2**64, 200, np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    query_hashes = rng.choice(indexed_hashes, 3000) ^ noise
    matches = {
        pair
        for batch in HammingIndex(indexed_hashes, radius).search(query_hashes)
        for pair in zip(*batch)
    }
    assert matches == set(
        zip(
            *np.nonzero(
                np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
            )
        )
    )


@pytest.mark.parametrize(
    "block_chars", [1 << 19, 8000], ids=["one block", "several blocks"]
)
def test_detects_items_of_any_length_at_any_offset(spark, block_chars):
    rng = random.Random(2)
    items = [(size, random_text(rng, size)) for size in [*range(5, 70), 400]]
    rows = [
        (
            size,
            f"{random_text(rng, offset)} {text.upper()} {random_text(rng, rng.choice([0, 9]))}",
        )
        for size, text in items
        for offset in range(5)
    ]
    rows += [(0, random_text(rng, 300)) for _ in range(100)] + [(0, items[-1][1][:900])]
    config = LeakSearchConfig(block_chars=block_chars)
    leaks_df = with_leaks(
        documents(spark, rows), table(spark, ITEMS_SCHEMA, items), config
    )
    expected = sorted((n, [n] if n else [], float(n > 0)) for n, _ in rows)
    assert to_sorted_tuples(leaks_df, "doc_id", "item_ids", "similarity") == expected
    assert ("Exchange" in explain_plan(leaks_df)) == (block_chars == 8000)


def test_detects_most_near_duplicate_items(spark):
    rng = random.Random(3)
    items = [words(rng, rng.randint(25, 60)) for _ in range(100)]
    rows = [
        (n, " ".join([*words(rng, n), *tokens[:12], "other", *tokens[13:]]))
        for n, tokens in enumerate(items)
    ]
    benchmark = table(
        spark, ITEMS_SCHEMA, [(n, " ".join(tokens)) for n, tokens in enumerate(items)]
    )
    leaks_df = with_leaks(documents(spark, rows), benchmark)
    matches = leaks_df.filter("item_ids = array(doc_id)").collect()
    assert len(matches) >= 95 and all(0.7 <= row.similarity < 1 for row in matches)


@pytest.mark.parametrize(
    "block_chars", [1 << 19, 100], ids=["one block", "several blocks"]
)
def test_text_shorter_than_window_is_compared_in_full(spark, block_chars):
    rng = random.Random(6)
    item = words(rng, 51)
    doc_tokens = [item[:47], item[4:], item[2:46], item[:25], words(rng, 47), []]
    docs = documents(
        spark, [(n, " ".join(tokens)) for n, tokens in enumerate(doc_tokens)]
    )
    benchmark = table(spark, ITEMS_SCHEMA, [(7, " ".join(item))])
    leaks_df = with_leaks(docs, benchmark, LeakSearchConfig(block_chars=block_chars))
    assert to_sorted_tuples(leaks_df, "doc_id", "item_ids") == [
        (n, [7] if n < 3 else []) for n in range(6)
    ]


def test_large_benchmark_yields_same_leaks_without_collecting_to_driver(
    spark, spread_out, monkeypatch
):
    rng = random.Random(7)
    items = [(n or None, random_text(rng, rng.randint(3, 70))) for n in range(40)]
    rows = [
        (n, f"{random_text(rng, rng.randint(0, 5))} {text[9:]}") for n, text in items
    ]
    docs = documents(spark, [*rows, *rows[:3], items[0], (50, None), (51, "")])
    benchmark = table(spark, ITEMS_SCHEMA, [*items, items[1], (60, None)])
    columns = "doc_id", "text", "item_ids", "similarity"
    expected = sorted(map(repr, with_leaks(docs, benchmark).select(*columns).collect()))

    def forbid_text_collection(collect_method):
        def wrapper(df):
            assert not {"text", "fingerprint"} & set(df.columns)
            return collect_method(df)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "toLocalIterator"):
            patch.setattr(
                type(docs), name, forbid_text_collection(getattr(type(docs), name))
            )
        leaks_df = with_leaks(docs, benchmark, LeakSearchConfig(block_chars=500))
    assert sorted(map(repr, leaks_df.select(*columns).collect())) == expected
    assert leaks_df.filter("contaminated").count() > 30


def test_corpus_leaks_match_substring_search(spark, data_dir):
    def load_normalized(table_name):
        return [
            (row, f" {' '.join(folded(row['text']))} ")
            for row in records(data_dir, table_name)
        ]

    items = load_normalized("benchmark")
    expected = [
        (
            doc["doc_id"],
            sorted(item["item_id"] for item, passage in items if passage in text),
        )
        for doc, text in load_normalized("documents")
    ]
    assert any(item_ids for _, item_ids in expected)
    leaks_df = queries.benchmark_leaks(spark, data_dir)
    assert to_sorted_tuples(leaks_df, "doc_id", "item_ids") == sorted(expected)


def test_detects_items_in_cjk_text(spark):
    rng = random.Random(5)
    prefix, item, suffix = (random_cjk_text(rng, 30) for _ in range(3))
    docs = documents(
        spark, [(1, f"{prefix}{item[:9]}，{item[9:]}{suffix}"), (2, prefix + suffix)]
    )
    leaks_df = with_leaks(docs, table(spark, ITEMS_SCHEMA, [(7, item)]))
    assert to_sorted_tuples(leaks_df, "doc_id", "item_ids") == [(1, [7]), (2, [])]


def test_decontamination_handles_edge_cases(spark):
    rng = random.Random(4)
    item = random_text(rng, 30)
    null_id_item = random_text(rng, 20)
    long_text = random_text(rng, 150_000)
    benchmark = table(
        spark,
        ITEMS_SCHEMA,
        [(1, item), (1, item), (None, null_id_item), (2, None), (3, ""), (4, "ba")],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, null_id_item),
        (4, long_text),
        (5, f"{long_text} {item}"),
    ]
    docs = documents(spark, rows).withColumns(
        {c: lit(7) for c in ("row", "found", "item_ids")}
    )
    assert to_sorted_tuples(with_leaks(docs, benchmark), "doc_id", "item_ids") == [
        *[(None, [None]), (1, []), (2, []), (3, [1]), (3, [1]), (4, []), (5, [1])]
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert to_sorted_tuples(clean_df, "doc_id", "item_ids") == [(1, 7), (2, 7), (4, 7)]
    assert drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [])).count() == len(rows)
    assert drop_contaminated(documents(spark, []), benchmark).isEmpty()
