import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lapwise.llm.fingerprints import Fingerprinter, with_fingerprint
from tests.llm.support import documents, random_text, shingled, table, words
from tests.support import explain_plan, to_sorted_tuples

PAIRS_SCHEMA = pa.schema({"jaccard": pa.float64(), "a": pa.string(), "b": pa.string()})


@pytest.mark.parametrize("printer", [Fingerprinter(), Fingerprinter(bins=512, bits=1)])
def test_jaccard_estimate_is_unbiased_regardless_of_empty_bins(spark, printer):
    rng, rows = random.Random(1), []
    for size in [8, 20, 100, 3000] * 40:
        tokens = words(rng, size)
        a = " ".join(tokens)
        b = " ".join(tokens[: rng.randint(size * 3 // 4, size)] + words(rng, 2))
        shingles_a = set(shingled(a))
        shingles_b = set(shingled(b))
        rows.append((len(shingles_a & shingles_b) / len(shingles_a | shingles_b), a, b))
    similarity = printer.likeness(printer.fingerprint("a"), printer.fingerprint("b"))
    errors = np.array(
        table(spark, PAIRS_SCHEMA, rows).select(similarity - col("jaccard")).collect()
    )
    assert abs(errors.mean()) < 0.01 and np.abs(errors).max() < 0.15


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    fingerprinter = Fingerprinter()
    rows = [(0.0, f"a{n}", f"b{n}") for n in range(200)]
    fingerprints_df = table(spark, PAIRS_SCHEMA, rows).select(
        *(fingerprinter.fingerprint(c).alias(c) for c in "ab")
    )
    null_fingerprint = lit(None).cast("binary")
    similarities = fingerprints_df.select(
        fingerprinter.likeness("a", "b"), fingerprinter.likeness("a", null_fingerprint)
    ).collect()
    assert max(row[0] for row in similarities) < 0.1 and {
        row[1] for row in similarities
    } == {None}


def test_fingerprinting_handles_edge_cases(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "One, two"),
        (3, "One, two"),
        (None, "one TWO"),
        (4, long_text),
    ]
    rows.append((5, f"{long_text} {random_text(rng, 50_000)}"))
    fingerprints_df = with_fingerprint(
        documents(spark, rows).withColumn("fingerprint", lit(1))
    )
    fingerprints = [
        bytes(row[1])
        for row in to_sorted_tuples(fingerprints_df, "doc_id", "fingerprint")
    ]
    assert [fingerprints.index(fp) for fp in fingerprints] == [0, 1, 1, 0, 0, 5, 6]
    assert {len(fp) for fp in fingerprints} == {128} and "Exchange" not in explain_plan(
        fingerprints_df
    )
    assert with_fingerprint(documents(spark, [])).isEmpty()
