import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from lapwise.llm.near_dedup import (
    drop_near_duplicates,
    duplicate_group_ids,
    with_duplicate_groups,
)
from lapwise.llm.order_minhash import OrderMinHash, within_edit_distance
from tests.llm.support import (
    documents,
    edit_distance,
    edited,
    random_cjk_text,
    random_text,
    words,
)
from tests.support import to_sorted_tuples


def test_banded_alignment_matches_full_edit_distance():
    rng = random.Random(1)
    for _ in range(300):
        alphabet = range(1, rng.choice([3, 500]))
        original = rng.choices(alphabet, k=rng.choice([1, 5, 40, 120]))
        rotation = rng.choice([0, 0, 25])
        variant = edited(
            rng, original[rotation:] + original[:rotation], rng.randint(0, 12), alphabet
        )
        distance = edit_distance(original, variant)
        pair = np.array(original, np.uint64), np.array(variant, np.uint64)
        assert within_edit_distance(*pair, distance) and not within_edit_distance(
            *pair, distance - 1
        )


def test_wide_band_alignment_uses_linear_memory():
    original = np.arange(10, 40_010, dtype=np.uint64)
    shortened = np.delete(original, slice(15_000, 22_000))
    shortened[[0, -1]] = 1, 2
    tracemalloc.start()
    results = [
        within_edit_distance(original, shortened, max_edits)
        for max_edits in (7001, 7002)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert results == [False, True] and peak_bytes < 300 * len(original)


def test_long_text_aligns_with_its_prefix_and_suffix():
    original = np.arange(1_000_000, dtype=np.uint64)
    for part in (original[:800_000], original[200_000:]):
        assert within_edit_distance(
            original, part, 200_000
        ) and not within_edit_distance(part, original, 199_999)


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(2)
    minhash = OrderMinHash(sketches=400)
    parts = [random_text(rng, 200) for _ in range(8)]
    texts = [
        " ".join(variant) for variant in (parts, parts[:-1], parts[::-1], parts + parts)
    ]
    base_sketch, *variant_sketches = np.array(
        minhash.sketch(pa.array(texts)).field("sketches").to_pylist()
    )
    shortened, reordered, doubled = (
        (base_sketch == sketch).mean() for sketch in variant_sketches
    )
    assert shortened > 0.55 and reordered < 0.1 and doubled < 0.25


def test_groups_match_connected_components_of_verified_candidate_pairs(
    spark, spread_out
):
    rng, minhash = random.Random(3), OrderMinHash()
    vocabulary = words(rng, 6)
    base = words(rng, 100)
    shared_prefix = random_text(rng, 60)
    edit_chain = [words(rng, 90)]
    for _ in range(25):
        edit_chain.append(edited(rng, edit_chain[-1], 2, vocabulary))
    texts = [
        " ".join(edited(rng, base, rng.randint(2, 6), vocabulary)) for _ in range(120)
    ]
    texts += [" ".join(variant) for variant in edit_chain]
    suffixes = [words(rng, 30) for _ in range(40)]
    texts += [
        f"{shared_prefix} {' '.join(edited(rng, suffix, 1, vocabulary))}"
        for suffix in suffixes * 2
    ]
    sketches = [
        set(sketch)
        for sketch in minhash.sketch(pa.array(texts)).field("sketches").to_pylist()
    ]
    kmers, labels = minhash.kmers(pa.array(texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        max_edits = max(len(kmers[a]), len(kmers[b])) // 5
        is_candidate = labels[a] != labels[b] and sketches[a] & sketches[b]
        if is_candidate and within_edit_distance(kmers[a], kmers[b], max_edits):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    assert len(set(labels[120:146])) == 1 and len(set(labels[146:])) == 40
    groups_df = duplicate_group_ids(documents(spark, list(enumerate(texts))), minhash)
    assert to_sorted_tuples(groups_df) == [
        (n, label, labels.count(label)) for n, label in enumerate(labels)
    ]


def test_detects_near_duplicates_in_cjk_text(spark):
    rng = random.Random(5)
    text = random_cjk_text(rng, 300)
    rows = [
        (1, text),
        (2, text[:150] + text[152:]),
        (3, text[:100] + random_cjk_text(rng, 200)),
    ]
    assert to_sorted_tuples(duplicate_group_ids(documents(spark, rows))) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
    ]


def edge_case_documents(spark):
    rng = random.Random(4)
    text = random_text(rng, 80)
    long_doc_words = words(rng, 60_000)
    rows = [
        (1, text, "de"),
        (1, text, "de"),
        (1, text, "en"),
        (None, text.upper().replace(" ", ", ")),
        (2, None),
        (3, ""),
        (4, "two words"),
        (5, "two others"),
        (6, " ".join(long_doc_words)),
        (7, " ".join(edited(rng, long_doc_words, 300, ["x"]))),
        (8, " ".join(long_doc_words[:30_000] + words(rng, 30_000))),
        (None, "a text without an id"),
    ]
    return documents(spark, rows).withColumns(
        {c: lit(7) for c in ("digest", "row", "class_id")}
    )


def test_assigns_duplicate_groups_to_edge_case_rows(spark):
    assert to_sorted_tuples(
        with_duplicate_groups(edge_case_documents(spark)),
        "doc_id",
        "class_id",
        "class_size",
    ) == [
        *[
            (None, None, 1),
            (None, 1, 4),
            (1, 1, 4),
            (1, 1, 4),
            (1, 1, 4),
            (2, 2, 2),
            (3, 2, 2),
        ],
        *[(4, 4, 1), (5, 5, 1), (6, 6, 2), (7, 6, 2), (8, 8, 1)],
    ]


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    docs_df = edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "class_id") == [
        (n, 7) for n in (None, 1, 2, 4, 5, 6, 8)
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
