"""Tests for API response validation and partial parsing of malformed records."""

import json

from lapwise.plans.landing import (
    export_raw_snapshot,
    compute_listing_progress,
    quarantine,
    extract_snapshot_locations,
)
from lapwise.sources.replies import PAGES, PAYLOADS, get_valid_records, decode
from lapwise.sources.tables import read_published
from tests.support import make_df, to_sorted_tuples

# Synthetic response bodies that are deliberately not a single valid JSON array.
INVALID_ARRAY_BODIES = [
    '{"id": 1}',
    '[{"id": 1}] and more',
    '[{"id": 1}][]',
    '[{"id": 1}]}',
    '[{"id":1}],"x":1',
    '[],"records":[{"id":5}]',
    '[]},"parts":{"x":[{"id":5}]',
    '[{"id": 1}]}}',
    '[{"id": 1},]',
    '[{"id": 1}, {"id": 2}',
    "[{'id': 1}]",
    '[{"id": NaN}]',
    '"[]"',
    "null",
]


def pages(spark, bodies, **overrides):
    responses = [
        {"page_id": n, "status": 200, "body": body} for n, body in enumerate(bodies)
    ]
    return make_df(spark, PAGES.reply, [response | overrides for response in responses])


def test_invalid_json_array_bodies_are_quarantined(spark, tmp_path):
    invalid_df = pages(spark, INVALID_ARRAY_BODIES)
    assert get_valid_records(decode(invalid_df, PAGES), PAGES).isEmpty()
    quarantine(invalid_df, make_df(spark, PAYLOADS.reply, []), tmp_path)
    quarantined_rows = to_sorted_tuples(
        read_published(spark, tmp_path), "reply_id", "reason", "body"
    )
    assert quarantined_rows == [
        (n, "bad_body", body) for n, body in enumerate(INVALID_ARRAY_BODIES)
    ]


def test_type_mismatch_only_discards_invalid_value(spark):
    body = """[{"id": 1, "athlete": 5, "distance": [1, {"id": 9}], "kudos_count": 3},
               null, 7, [{"id": 8}],
               {"kudos_count": 99999999999, "id": 2, "athlete": {"id": 6}, "distance": 4}]"""
    valid_df = get_valid_records(decode(pages(spark, [body]), PAGES), PAGES)
    assert to_sorted_tuples(
        valid_df, "position", "id", "athlete", "distance", "kudos_count"
    ) == [
        (0, 1, None, None, 3),
        (4, 2, 6, 4.0, None),
    ]


def test_pagination_resumes_at_missing_first_page(spark):
    progress = compute_listing_progress(
        pages(spark, ['[{"id": 1}]'], athlete=1, run_id=2, page_no=0)
    )
    assert to_sorted_tuples(progress) == [(1, 2, False, 1, 0, 0, 0)]


def test_snapshot_preserves_fields_with_wide_schema_and_name_collisions(
    spark, tmp_path
):
    extra_fields = {f"extra{n}": n for n in range(600)}
    first = {
        "Name": "stray",
        **extra_fields,
        "id": 1,
        "name": " a\\\n",
        "start_latlng": [1.5, 2],
    }
    second = {
        **extra_fields,
        "id": 2,
        "name": "b",
        "distance": 9,
        "athlete": {"id": 4},
        "row_index": 77,
    }
    snapshot = export_raw_snapshot(
        pages(spark, [json.dumps([first, second])]), tmp_path
    )
    assert (
        to_sorted_tuples(snapshot, *extra_fields) == [tuple(map(str, range(600)))] * 2
    )
    assert to_sorted_tuples(snapshot, "row_index", "Name_2", "row_index_2") == [
        (0, "stray", None),
        (1, None, "77"),
    ]
    assert to_sorted_tuples(extract_snapshot_locations(snapshot)) == [
        (0, 1, None, " a\\\n", None, None, 1.5, 2),
        (1, 2, 4, "b", 9, None, None, None),
    ]
