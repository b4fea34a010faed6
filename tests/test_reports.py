"""Tests for title parsing, published dashboard tables, alerts and approximate reports."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from lapwise import schemas
from lapwise.functions.titles import lower_case, with_title_parts
from lapwise.plans import audits, bests, dashboard, devices, landing, training, volumes
from lapwise.plans.sessions import find_heartrate_outliers
from lapwise.queries import discover_queries
from lapwise.sources.dataset import load_stored_activities
from lapwise.sources.tables import read_published
from tests.brute_force import group_by, title_part
from tests.support import feed, make_df, explain_plan, records, to_sorted_tuples

QUERIES = discover_queries()
JANUARY = date(2024, 1, 1), date(2024, 1, 31)


def sessions(spark, *rows):
    """Build one athlete's activities DataFrame from (title, km[, overrides]) tuples."""
    defaults = {"athlete": 1, "prepa_id": 1, "start_date_local": "2024-01-15T08:00:00Z"}
    activity_rows = [
        defaults | {"id": n, "name": title, "distance": km} | dict(*overrides)
        for n, (title, km, *overrides) in enumerate(rows)
    ]
    return make_df(spark, schemas.BASE_ACTIVITIES, activity_rows)


def test_parses_title_parts(spark):
    expected = {
        "S3/12 - 2/4 - Prépa Lac - Footing": (3, 12, 2, 4, "Prépa Lac", "Footing"),
        "Course matinale": (0, 0, 0, 0, None, None),
        "S3/12 - 2/4": (3, 12, 2, 4, None, None),
        "S3/12-2/4-Plan": (3, 12, 0, 0, None, None),
        "s3/12 - 2/4 - Plan - Seuil - piste": (0, 0, 2, 4, "Plan", "Seuil"),
        "S2147483648/12 - 02/4 -  - ": (0, 12, 2, 4, "", ""),
        None: (0, 0, 0, 0, None, None),
    }
    parsed_df = with_title_parts(sessions(spark, *((title, 1.0) for title in expected)))
    columns = ("name", *schemas.TITLE_COUNTERS.names, "prepa_name", "type_seance")
    assert {
        title: tuple(parts) for title, *parts in to_sorted_tuples(parsed_df, *columns)
    } == expected


def test_lower_case_handles_unicode(spark):
    texts = ["FRACTIONNÉ", "İI", "ΔΡΟΜΟΣ", "ẞ Ǆ"]
    actual = spark.range(1).select(*(lower_case(lit(text)) for text in texts)).first()
    assert list(actual) == [text.lower() for text in texts]


def test_dashboard_refresh_publishes_all_tables(spark, tmp_path):
    activities = sessions(
        spark,
        (
            "S1/8 - 1/3 - A - Footing",
            10.0,
            {"start_date_local": "2023-12-31T08:00:00Z"},
        ),
        ("S1/8 - 2/3 - A - Footing", 10.0),
        ("S1/8 - 3/3 - A - Seuil", 10.0),
        ("S2/8 - 1/3 - A - Footing", 10.0),
    )
    kpis = dashboard.refresh_dashboard(activities, ["A"], *JANUARY, tmp_path)
    assert to_sorted_tuples(kpis) == [(1, 3, 30, 70 / 3, 20)]

    def read_rows(table_name, *columns):
        return to_sorted_tuples(read_published(spark, tmp_path / table_name), *columns)

    assert read_rows("key_figures") == [(1, 3, 30, 23.33, 20)]
    assert read_rows("activities", "id") == [(1,), (2,), (3,)]
    assert read_rows("weekly_summary", "week_no", "total_weekly_volume") == [
        (1, 20),
        (2, 10),
    ]
    assert read_rows("session_type_share", "type_seance", "sessions") == [
        ("Footing", 2),
        ("Seuil", 1),
    ]
    assert read_rows("speed_trend", "id", "position") == [(1, 1), (2, 2), (3, 3)]
    assert dashboard.refresh_dashboard(activities, [], *JANUARY, tmp_path).isEmpty()
    assert read_rows("activities") == []


def make_watch_activities(spark, *rows):
    """Build a device listing for one athlete and day, with each (time, CSV export) duplicated."""
    listing_rows = [
        {
            "activity_id": n,
            "athlete": 1,
            "start_time_local": f"2024-01-15 {time}",
            "export_csv": export_csv,
        }
        for n, (time, export_csv) in enumerate(rows, 10)
    ]
    return make_df(spark, schemas.DEVICE_LISTING, listing_rows * 2)


def test_device_match_uses_60s_tolerance_and_breaks_ties_by_lowest_id(spark):
    start_times = ["2024-01-15T08:02:00Z", "2024-01-15T08:00:00Z", None]
    activities = sessions(
        spark, *(("", 1, {"start_date_local": start}) for start in start_times)
    )
    listing = make_watch_activities(
        spark, ("08:01:00", None), ("08:03:01", None), ("25:00:00", None)
    )
    assert to_sorted_tuples(
        devices.build_unified_view(activities, listing),
        "id",
        "device_id",
        "source",
        "gap_seconds",
    ) == [
        (None, 11, "device", None),
        (None, 12, "device", None),
        (0, 10, "both", -60),
        (1, None, "service", None),
        (2, None, "service", None),
    ]


def test_monthly_totals_deduplicate_sessions_across_sources(spark):
    activities = sessions(
        spark, ("", 10, {"moving_time": 3000}), ("", 99, {"start_date_local": ""})
    )
    export_csv = '\ufeffnote,duration,distance_km\r\n"a,\nb",100:05,1.5\r\nx,1:75,--\r\n,0:10,2\r\n'
    listing = make_watch_activities(
        spark, ("08:01:00", export_csv), ("08:01:01", export_csv), ("09:00:00", None)
    )
    totals = devices.compute_monthly_totals(activities, listing)
    assert to_sorted_tuples(totals) == [(1, date(2024, 1, 1), 3, 13.5, 9015, 2, 3.5)]


def test_personal_best_requires_consecutive_valid_laps_and_faster_time(spark):
    laps_by_run = [
        [(600, 180), (600, 240), (400, 100)],
        [(1000, 340)],
        [(900, 90), (0, 5), (900, 90), (500, None), (999, 99)],
        [(5e9, 1e9)],
        [(1000, 1)],
    ]
    laps = [
        {
            "id": 10 * run + n,
            "activity": run,
            "distance": metres,
            "moving_time": time and int(time),
        }
        for run, run_laps in enumerate(laps_by_run)
        for n, (metres, time) in enumerate(run_laps)
    ]
    activities = sessions(
        spark,
        *(("", 1, {"type": activity_type}) for activity_type in [*["Run"] * 4, "Ride"]),
    )
    actual = bests.find_personal_bests(
        activities, make_df(spark, schemas.LAP_FIELDS, laps), [1000]
    )
    assert to_sorted_tuples(actual, "id", "seconds", "previous_best") == [
        (0, 340, None),
        (3, 200, 340),
    ]


def test_outliers_exceed_iqr_bounds_by_more_than_rounding_tolerance(spark):
    heart_rates = [99.999, 100 - 5e-10, 130, 130, 140, 150, 150, 180, 180.001]
    activities = sessions(
        spark, *((" -  -  - Footing", 1, {"average_heartrate": r}) for r in heart_rates)
    )
    outliers = to_sorted_tuples(
        find_heartrate_outliers(activities), "average_heartrate", "q1", "q3", "side"
    )
    assert outliers == [(99.999, 130, 150, "low"), (180.001, 130, 150, "high")]


def test_plan_reports_handle_skipped_and_unnumbered_weeks(spark):
    weeks = [
        ("S1/9", None),
        ("S2/9", 4),
        ("S2/9", 6),
        ("S3/9", 15),
        ("S5/9", 5),
        ("race", 42),
    ]
    activities = sessions(spark, *((f"{week} - 1/3 - A", km) for week, km in weeks))
    day = date(2024, 1, 15)
    assert to_sorted_tuples(training.summarize_plans(activities)) == [
        (1, "A", day, day, 6, 4, 72, 15)
    ]
    assert to_sorted_tuples(
        training.compute_volume_change(activities).drop("athlete", "prepa_name")
    ) == [
        (1, 0, None, None, 0),
        (2, 10, 0, None, 10),
        (3, 15, 10, 1.5, 25),
        (5, 5, None, None, 30),
    ]


def test_edit_detection_uses_latest_feed_record(spark):
    activities = sessions(spark, ("a", 5), ("b", 5), (None, None), ("d", 5))
    feed_rows = [
        (0, "x", 1),
        (0, "a", 5000.0005),
        (1, "B", 5000.002),
        (2, None, None),
        (3, "d", None),
    ]
    feed_df = feed(
        spark,
        schemas.ACTIVITY_FEED,
        [dict(id=n, name=t, distance=m) for n, t, m in feed_rows],
    )
    edits = to_sorted_tuples(
        audits.find_source_edits(activities, feed_df),
        "id",
        "name_changed",
        "distance_changed",
    )
    assert edits == [(1, True, True), (3, False, True)]


def test_activity_awaits_laps_until_valid_response_even_if_empty(spark):
    body = '[{"id": 1}, {"id": 2}, {"id": 3}, {"id": 4}, {}]'
    pages = [
        dict(page_id=n, athlete=9, status=s, body=body)
        for n, s in [(5, 500), (6, 200), (7, 200)]
    ]
    responses = [(1, 200, "[]"), (1, 429, ""), (2, 200, "["), (2, 503, "[]")]
    payloads = [
        dict(payload_id=n, activity_id=a, status=s, body=b)
        for n, (a, s, b) in enumerate(responses)
    ]
    pending_df = landing.find_activities_awaiting_laps(
        make_df(spark, schemas.ACTIVITY_PAGES, pages),
        make_df(spark, schemas.LAP_PAYLOADS, payloads),
        make_df(spark, schemas.LEDGER, [{"id": 4}]),
    )
    assert to_sorted_tuples(pending_df) == [(2, 9, 6, 2, 503), (3, 9, 6, 0, None)]


def test_weekly_alerts_flag_anomalous_weeks(spark):
    activities = sessions(
        spark,
        ("S1/9 - 1/1 - A", 20.0, {"suffer_score": 50.0}),
        ("S2/9 - 1/1 - A", 25.0, {"suffer_score": 90.0}),
        ("S3/9 - 1/1 - A", 40.0),
        ("S4/9 - 1/4 - A", 4.0, {"suffer_score": 10.0}),
        ("S4/9 - 1/4 - A", 4.0),
        ("S7/9 - 1/1 - A", 90.0),
        ("S8/9 - 1/1 - B", 500.0),
        ("no plan", None),
    )
    alerts = training.generate_weekly_alerts(activities)
    assert to_sorted_tuples(alerts, "week_no", "alert", "value", "baseline") == [
        (2, "intensity_spike", 90, 50),
        (3, "volume_spike", 40, 25),
        (4, "missed_sessions", 1, 4),
        (4, "volume_drop", 8, 40),
        (7, "skipped_weeks", 7, 4),
    ]
    assert ("Only 1 of 4 planned sessions were done",) in to_sorted_tuples(
        alerts, "message"
    )


def assert_quartiles(result, groups: dict):
    actual = {row[:-4]: row[-4:] for row in to_sorted_tuples(result)}
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        size, *quartiles = actual[key]
        assert size == len(values) and quartiles == sorted(quartiles)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            ranks = [
                n
                for n, value in enumerate(sorted(values), 1)
                if abs(value - quartile) < 1e-9
            ]
            assert (
                min(abs(rank - probability * size) for rank in ranks)
                <= 0.001 * size + 1
            )


def test_approx_heartrate_quartiles_are_within_tolerance(spark, any_dir):
    rows = records(any_dir, "stored_activities")
    valid_rows = [
        r
        for r in rows
        if r["average_heartrate"] is not None and title_part(r, 3) is not None
    ]
    rows_by_type = group_by(valid_rows, lambda row: (title_part(row, 3),))
    heart_rates = {
        key: [row["average_heartrate"] for row in group]
        for key, group in rows_by_type.items()
    }
    assert_quartiles(QUERIES["approx_heartrate_quartiles"](spark, any_dir), heart_rates)


def test_approx_weekly_volume_quartiles_are_within_tolerance(spark, any_dir):
    weeks = (
        volumes.aggregate_volume_by_plan_name(load_stored_activities(spark, any_dir))
        .filter("week_no > 0")
        .collect()
    )
    rows_by_plan_week = group_by(weeks, lambda week: (week.prepa_name, week.week_no))
    distances = {
        key: [w.total_weekly_volume for w in group]
        for key, group in rows_by_plan_week.items()
    }
    assert_quartiles(
        QUERIES["approx_weekly_volume_quartiles"](spark, any_dir), distances
    )


def test_feed_cardinality_estimates_are_within_tolerance(spark, any_dir):
    rows_by_feed_period = group_by(
        (
            (feed_name, period, row)
            for feed_name in ("activity_feed", "lap_feed")
            for row in records(any_dir, feed_name)
            for period in ("all", row["fetched_at"].date().isoformat())
        ),
        lambda entry: entry[:2],
    )
    actual = QUERIES["approx_feed_id_audit"](spark, any_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(rows_by_feed_period)
    for audit in actual:
        rows = [row for *_, row in rows_by_feed_period[audit[:2]]]
        assert audit.row_count == len(rows)
        for estimate, key in (
            (audit.distinct_ids, "id"),
            (audit.distinct_athletes, "athlete"),
        ):
            assert estimate == pytest.approx(
                len({row[key] for row in rows}), rel=0.05, abs=2
            )


def test_cardinality_estimates_are_invariant_to_duplicates_and_partitioning(spark):
    ids = spark.range(0, 60_000, 1, 1)
    feed_df = ids.selectExpr("id", "id AS athlete", "timestamp(0) AS fetched_at")
    expected, actual = (
        to_sorted_tuples(
            audits.estimate_feed_cardinalities({"feed": df}).drop("row_count")
        )
        for df in (feed_df, feed_df.union(feed_df).repartition(5))
    )
    assert expected == actual


def test_reports_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    read_schema = (
        "ReadSchema: struct<athlete:bigint,name:string,distance:double,prepa_id:bigint>"
    )
    assert read_schema in explain_plan(QUERIES["weekly_volume"](spark, data_dir))
    pushed_filter = "GreaterThanOrEqual(start_date_local,2024-01-10)"
    assert pushed_filter in explain_plan(QUERIES["filter_plan_period"](spark, data_dir))
