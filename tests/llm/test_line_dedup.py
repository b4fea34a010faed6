import random
import time
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from lapwise.llm import line_dedup, segments
from lapwise.llm.buckets import join_within_buckets, round_ranges
from lapwise.llm.edit_distance import pair_parities, within_edits, within_many_edits
from lapwise.llm.line_dedup import LineDedupRules, dedup_lines
from tests.llm.support import documents, edit_distance, edited, random_text, table
from tests.support import explain_plan, settings, to_sorted_tuples


def max_allowed_edits(line, other, rules) -> int:
    return max(rules.max_edits, max(len(line), len(other)) * rules.edit_percent // 100)


def brute_force_dedup(rows, rules) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        unique_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            near_matches = (
                min(len(line), len(other)) >= rules.min_chars
                and abs(len(line) - len(other)) <= max_allowed_edits(line, other, rules)
                and edit_distance(line, other) <= max_allowed_edits(line, other, rules)
                for other in seen
            )
            if line in seen:
                n_exact += 1
            elif any(near_matches):
                n_near += 1
            else:
                unique_lines.append(line)
            seen.add(line)
        results.append((doc_id, "\n".join(unique_lines), n_exact, n_near))
    return results


def test_bit_parallel_edit_distance_matches_levenshtein(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abé🙂", k=rng.choice([0, 1, 3, 8, 90])))
        for _ in range(3000)
    ]
    rows = [
        (text, "".join(edited(rng, text, rng.randint(0, 7), "abé🙂"))) for text in texts
    ]
    pairs_df = table(spark, pa.schema({"a": pa.string(), "b": pa.string()}), rows)
    mismatch_exprs = (
        f"count_if({within_edits('a', 'b', n)} != (levenshtein(a, b) <= {n}))"
        for n in (0, 2, 5)
    )
    hamming_expr = f"bit_count({pair_parities('a')} ^ {pair_parities('b')})"
    assert to_sorted_tuples(
        pairs_df.selectExpr(
            *mismatch_exprs, f"count_if({hamming_expr} > 4 * levenshtein(a, b))"
        )
    ) == [(0,) * 4]


def test_within_many_edits_is_exact_at_threshold(spark):
    rng, rows = random.Random(9), []
    # Synthetic text with byte order marks and NUL bytes, which must count like any code point.
    for alphabet in ("ab", "a\ufeff\0🙂", ascii_lowercase + "é中\ufeff"):
        for _ in range(400):
            text = "".join(
                rng.choices(alphabet, k=rng.choice([0, 5, 31, 42, 64, 150, 400]))
            )
            variant = edited(rng, text, rng.randint(0, 12), alphabet)
            gap_start = rng.randint(0, len(text))
            variant = "".join(
                variant[:gap_start] + variant[gap_start + rng.choice([0, 0, 9, 40]) :]
            )
            rows.append((text, variant)[:: rng.choice([1, -1])])
    pairs_df = table(spark, pa.schema({"a": pa.string(), "b": pa.string()}), rows)
    thresholds_df = pairs_df.selectExpr(
        "*", "levenshtein(a, b) AS d", "explode(array(-1, 0, 3)) AS spare"
    )
    mismatch_expr = f"{within_many_edits('a', 'b', 'greatest(d + spare, 0)')} != (spare >= 0 OR d = 0)"
    assert thresholds_df.filter(mismatch_expr).count() == 0


def test_very_long_near_duplicate_is_verified_within_time_limit(spark):
    line = "".join(random.Random(10).choices(ascii_lowercase, k=300_000))
    variant = "#".join(line[start : start + 498] for start in range(1, len(line), 500))
    pair_df = table(
        spark, pa.schema({"a": pa.string(), "b": pa.string()}), [(line, variant)]
    )
    start_time = time.monotonic()
    assert pair_df.filter(within_many_edits("a", "b", "15000")).count() == 1
    assert time.monotonic() - start_time < 60


def test_bucket_count_is_bounded_for_long_near_duplicates(spark):
    line = "".join(random.Random(11).choices(ascii_lowercase, k=5000))
    rows = [(0, line), (1, line[1:])]
    lines_df = table(spark, pa.schema({"node": pa.int64(), "line": pa.string()}), rows)
    assert 2 <= segments.find_shared_segments(lines_df, 5, 3, 1000).count() <= 12


def test_any_two_unchanged_segments_match_regardless_of_shift(spark):
    rng, rows = random.Random(12), []
    for length, segment_width in ((60, 12), (100, 14), (179, 16), (420, 18), (659, 18)):
        for edit_ops in ("dd", "id", "di", "ss", "sd", "is") * 12:
            line = "".join(rng.choices(ascii_lowercase, k=length))
            edited_segments = sorted(rng.sample(range(length // 20 + 2), length // 20))
            variant = list(line)
            for n, segment in enumerate(edited_segments):
                pos = segment * segment_width + 5
                edit_op = edit_ops[2 * n + 1 >= len(edited_segments)]
                variant[pos] = {"d": "", "i": f"#{line[pos]}", "s": "#"}[edit_op]
            rows.append(
                (len(rows), "\n".join([line, "".join(variant)][:: rng.choice([1, -1])]))
            )
    deduped_df = dedup_lines(documents(spark, rows))
    assert to_sorted_tuples(deduped_df, "doc_id", "n_near") == [
        (n, 1) for n in range(len(rows))
    ]


@pytest.mark.parametrize(
    "rules",
    [
        LineDedupRules(),
        LineDedupRules(max_edits=3, min_chars=4, bucket_lines=8, max_recuts=2),
    ],
    ids=["two edits", "three edits and recut buckets"],
)
def test_dedup_lines_matches_brute_force(spark, spread_out, rules):
    rng = random.Random(2)
    base_lines = [
        "".join(rng.choices("abcé", k=length)) for length in (8, 13, 25, 40, 41)
    ]

    def make_line():
        return "".join(edited(rng, rng.choice(base_lines), rng.randint(0, 5), "abcé"))

    rows = [
        (n, "\n".join(make_line() for _ in range(5)))
        for n in rng.sample(range(999), 50)
    ]
    deduped_df = dedup_lines(documents(spark, rows), rules)
    assert to_sorted_tuples(
        deduped_df, "doc_id", "text", "n_exact", "n_near"
    ) == brute_force_dedup(rows, rules)


def test_edit_threshold_scales_with_line_length(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for length in (59, 60, 79, 80, 162, 319, 320, 919, 5000):
        for n_edits in (length // 20, length // 20 + 1):
            for replacement, order in (("#", 1), ("", 1), ("", -1)):
                line = "".join(rng.choices(ascii_lowercase + "é🙂", k=length))
                edit_positions = range(3, 18 * n_edits, 18)
                variant = "".join(
                    replacement if n in edit_positions else char
                    for n, char in enumerate(line)
                )
                expected.append((len(rows), int(n_edits == length // 20)))
                rows.append((len(rows), "\n".join([line, variant][::order])))
    assert (
        to_sorted_tuples(dedup_lines(documents(spark, rows)), "doc_id", "n_near")
        == expected
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"edit_percent": 12, "task_segments": 0}],
    ids=["pieces", "shuffled probes"],
)
def test_long_line_dedup_matches_all_pairs_comparison(spark, spread_out, options):
    rng = random.Random(6)
    rules = LineDedupRules(**options)
    lines = {
        "".join(
            edited(
                rng, base, rng.randint(0, len(base) * rules.edit_percent // 60), "abcé"
            )
        ): 0
        for base in (
            rng.choices("abcé", k=length) for length in (25, 58, 61, 80, 159, 200, 322)
        )
        for _ in range(40)
    }
    docs_df = documents(spark, list(enumerate(lines)))
    threshold_expr = (
        f"greatest(length(a.text), length(b.text)) * {rules.edit_percent} div 100"
    )
    join_condition = f"b.doc_id < a.doc_id AND levenshtein(a.text, b.text) <= greatest(2, {threshold_expr})"
    expected = to_sorted_tuples(
        docs_df.alias("a").join(docs_df.alias("b"), expr(join_condition), "semi"),
        "doc_id",
    )
    assert 0 < len(expected) < len(lines) - 20
    assert (
        to_sorted_tuples(dedup_lines(docs_df, rules).filter("n_near = 1"), "doc_id")
        == expected
    )


def test_common_phrase_materializes_no_pairs_and_two_shared_segments_match(
    spark, monkeypatch
):
    row_counts = []
    original_stage = line_dedup.stage
    rng = random.Random(7)

    def stage_and_count(df):
        staged_df = original_stage(df)
        row_counts.append(staged_df.count())
        return staged_df

    def make_letters(count):
        return "".join(rng.choices(ascii_lowercase, k=count))

    texts = ["as we all know" + make_letters(56) for _ in range(300)]
    for length_deltas in (
        [0, 0, -1, -1, -1, -1],
        [-1, -1, -1, -1, 0, 0],
        [1, 1, 0, 0, -1, -1],
    ):
        for repeated_part in (make_letters(13), None):
            parts = [
                make_letters(13) if delta else repeated_part or make_letters(13)
                for delta in length_deltas
            ]
            edited_parts = (
                {-1: part[:6] + part[7:], 0: part, 1: f"{part[:6]}#{part[6:]}"}[delta]
                for part, delta in zip(parts, length_deltas)
            )
            texts += ["".join(parts) + "..", "".join(edited_parts) + ".."]
    monkeypatch.setattr(line_dedup, "stage", stage_and_count)
    deduped_df = dedup_lines(documents(spark, list(enumerate(texts))))
    assert to_sorted_tuples(deduped_df.filter("n_near = 1"), "doc_id") == [
        (n,) for n in range(301, 312, 2)
    ]
    assert max(row_counts) <= len(texts)


def test_segments_and_probes_reuse_text_shuffle(spark, monkeypatch):
    plans = []
    rows = [(0, random_text(random.Random(8), 50))]
    lines_df = segments.stage(
        table(spark, pa.schema({"node": pa.int64(), "line": pa.string()}), rows)
    )
    monkeypatch.setattr(
        segments, "stage", lambda df: plans.append(explain_plan(df)) or df
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        segments.find_shared_segments(lines_df, 5, 3, 1000)
    assert plans and all("ReusedExchange" in plan for plan in plans)


def test_handles_edge_cases_without_python_udfs_or_cross_joins(spark, monkeypatch):
    plans, original_stage = [], line_dedup.stage
    monkeypatch.setattr(
        line_dedup,
        "stage",
        lambda df: plans.append(explain_plan(df)) or original_stage(df),
    )
    long_text = random_text(random.Random(3), 40_000)
    rows = [
        (1, "a first line of text\n\n \nok"),
        (2, "a first line of text\r\n\nko\na first lime of tex"),
        (2, "a first line of text\r\n\nko\na first lime of tex"),
        (3, None),
        (4, ""),
        (None, "ok\nlast"),
        (5, long_text),
        (6, f"X{long_text[1:]}X"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: lit(7) for name in ("row", "doc", "n_near")}
    )
    deduped_df = dedup_lines(docs_df)
    assert to_sorted_tuples(
        deduped_df, "doc_id", "text", "n_lines", "n_exact", "n_near", "row"
    ) == [
        (None, "last", 2, 1, 0, 7),
        (1, "a first line of text\n\n \nok", 2, 0, 0, 7),
        (2, "\nko", 3, 1, 1, 7),
        (2, "\nko", 3, 1, 1, 7),
        (3, None, 0, 0, 0, 7),
        (4, "", 0, 0, 0, 7),
        (5, long_text, 1, 0, 0, 7),
        (6, "", 1, 0, 1, 7),
    ]
    for plan in [*plans, explain_plan(deduped_df)]:
        assert not any(
            node in plan for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
        )


def test_lines_with_shared_template_are_split_into_small_buckets(spark):
    rng = random.Random(4)
    rows = [
        (
            n,
            "posted in the forum by member "
            + "".join(rng.choices(ascii_lowercase, k=24)),
        )
        for n in range(600)
    ]
    lines_df = table(spark, pa.schema({"node": pa.int64(), "line": pa.string()}), rows)
    members_df = line_dedup._bucket_members(lines_df, LineDedupRules(bucket_lines=50))
    assert members_df.filter("size > 50").isEmpty()


def test_bucket_join_emits_each_pair_once_across_rounds(spark):
    members_df = spark.range(9000).selectExpr(
        "id AS node", "0 AS bucket", "9000L AS size"
    )
    round_dfs = [
        join_within_buckets(
            members_df.filter("node < 3"), members_df, round_range, "true"
        )
        for round_range in round_ranges(9000)
    ]
    pairs = [
        pair
        for round_df in round_dfs
        for pair in to_sorted_tuples(round_df, "seeker.node", "partner.node")
    ]
    assert len(round_dfs) == 3 and len(pairs) == len(set(pairs)) == 27_000


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
