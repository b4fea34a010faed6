"""Tests for sync output, idempotency, recovery from interruption and corrupt store handling."""

import json
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import expr

from lapwise import schemas
from lapwise.operators.columns import conform_to_schema
from lapwise.plans import sync
from lapwise.plans.activities import rebuild_activities, transform_activities
from lapwise.plans.plan_ids import PER_NAME, SHARED
from lapwise.queries import sync as queries
from lapwise.runtime import scratch_table
from lapwise.schemas import DOUBLE, LONG, STRING, build_schema
from lapwise.sources.dataset import create_working_store
from lapwise.sources.replies import PAGES, PAYLOADS, land
from lapwise.sources.store import Store
from lapwise.sources.tables import read_published
from tests import brute_force
from tests.support import (
    assert_same_table,
    feed,
    get_file_mtimes,
    make_df,
    records,
    settings,
    shuffled_folders,
    to_sorted_tuples,
)


def make_activity(
    activity_id: int, title: str, km: float | None = 5, day: int = 1
) -> dict:
    start = f"2024-01-{day:02d}T08:00:00Z"
    metres = km and km * 1000.0
    return dict(
        id=activity_id, athlete=1, name=title, distance=metres, start_date_local=start
    )


def sync_rows(store, activities, laps=(), **options):
    activity_feed = feed(store.spark, schemas.ACTIVITY_FEED, activities)
    lap_feed = feed(store.spark, schemas.LAP_FEED, laps)
    return sync.sync_feeds(store, activity_feed, lap_feed, **options)


def snapshot_store(store) -> list:
    return [
        table.read().toArrow() for table in (store.activities, store.laps, store.ledger)
    ]


def test_transform_handles_units_zone_shares_and_missing_fields(spark):
    activities = [
        {
            "id": 1,
            "distance": 1e4,
            "moving_time": 3600,
            "average_speed": 2.778,
            "gear": "x",
        }
    ]
    schema = build_schema(
        id=LONG, distance=DOUBLE, moving_time=LONG, average_speed=DOUBLE, gear=STRING
    )
    laps = [
        {"activity": 1, "distance": metres, "pace_zone": zone}
        for metres, zone in [(1000.0, 1), (500.0, 2), (250.0, 6), (250.0, None)]
    ]
    result_df = transform_activities(
        make_df(spark, schema, activities), make_df(spark, schemas.LAP_FIELDS, laps)
    )
    assert result_df.columns == schemas.TRANSFORMED_ACTIVITIES.names
    row = result_df.first()
    assert (row.distance, row.average_speed, row.average_pace) == (10, 10, 6)
    assert (row.moving_time_minute, row.moving_time_hour) == (60, 1)
    assert [row[share] for share in schemas.ZONE_SHARE_COLUMNS] == [50, 25, 0, 0, 0]
    assert (row["name"], row.prepa_name, row.week_no, row.prepa_id) == (
        None,
        None,
        0,
        1,
    )


def test_late_activity_rewrites_only_its_week_and_ignores_edits_to_stored_rows(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    sync_rows(
        store,
        [make_activity(1, "S1/8 - 2/3 - A", 10), make_activity(2, "S2/8 - 1/3 - A", 7)],
    )
    second_batch = [
        make_activity(1, "edited", 99),
        make_activity(3, "S1/8 - 1/3 - A", 5),
        make_activity(4, "S1/8 - 3/3 - A", None),
    ]
    sync_rows(store, second_batch)
    weekly_volumes = to_sorted_tuples(
        store.activities.read(), "id", "cumul_weekly_volume", "total_weekly_volume"
    )
    assert weekly_volumes == [(1, 15, 15), (2, 7, 7), (3, 5, 15), (4, None, 15)]
    rewritten_df = spark.read.parquet(store.activities.versions()[-1].path)
    assert to_sorted_tuples(rewritten_df, "id") == [(1,), (3,), (4,)]


@pytest.mark.parametrize(
    "rule, expected", [(PER_NAME, [1, 1, 2, 3]), (SHARED, [1, 1, 2, 2])]
)
def test_plan_id_assignment_rules(spark, tmp_path, rule, expected):
    store = Store(spark, tmp_path)
    sync_rows(store, [make_activity(1, " -  - B")], rule=rule)
    second_batch = [
        make_activity(2, " -  - B"),
        make_activity(3, " -  - D", day=2),
        make_activity(4, " -  - C", day=3),
    ]
    sync_rows(store, second_batch, rule=rule)
    assert [
        plan_id
        for _, plan_id in to_sorted_tuples(store.activities.read(), "id", "prepa_id")
    ] == expected


def test_sync_is_resumable_and_idempotent(spark, odd_dir):
    feeds = queries.load_feeds(spark, odd_dir)
    reference_store = create_working_store(spark, odd_dir)
    resumed_store = create_working_store(spark, odd_dir)
    sync.sync_feeds(reference_store, *feeds)
    before = snapshot_store(resumed_store)
    after = snapshot_store(reference_store)
    for tables_written, stop_after in enumerate(["activities", "laps", None], start=1):
        sync.sync_feeds(Store(spark, resumed_store.root), *feeds, stop_after=stop_after)
        for actual, expected in zip(
            snapshot_store(resumed_store),
            after[:tables_written] + before[tables_written:],
        ):
            assert_same_table(actual, expected)
    mtimes_before = get_file_mtimes(resumed_store.root)
    assert sync.sync_feeds(resumed_store, *feeds).added.isEmpty()
    assert mtimes_before and get_file_mtimes(resumed_store.root) == mtimes_before


def test_full_rows_are_read_only_by_the_run_that_writes_them(spark, tmp_path):
    store = Store(spark, tmp_path)
    lap = {"id": 5, "activity": 1, "distance": 400.0, "pace_zone": 1, "max_speed": 4.0}
    activities_df = scratch_table(
        feed(spark, schemas.ACTIVITY_FEED, [make_activity(1, "S1/8 - 1/3 - A")])
    )
    laps_df = scratch_table(
        feed(spark, schemas.LAP_FEED, [lap, lap | {"max_speed": 9.0}])
    )

    def fail_on_full_read(df):
        return df.withColumn("max_speed", expr("double(raise_error('read in full'))"))

    sync.sync_feeds(
        store, activities_df, fail_on_full_read(laps_df), stop_after="activities"
    )
    sync.sync_feeds(store, fail_on_full_read(activities_df), laps_df, stop_after="laps")
    sync.sync_feeds(store, fail_on_full_read(activities_df), fail_on_full_read(laps_df))
    assert to_sorted_tuples(store.activities.read(), "id", "z1") == [(1, 400)]
    assert to_sorted_tuples(store.laps.read(), "id", "max_speed") == [(5, 4)]
    assert to_sorted_tuples(store.ledger.read()) == [(1,)]


def test_lap_dedup_stores_and_aggregates_same_row_on_arrival_tie(spark, tmp_path):
    store = Store(spark, tmp_path)
    lap = {"id": 5, "activity": 1, "arrival": 0, "pace_zone": 1}
    sync_rows(
        store,
        [make_activity(1, "x")],
        [lap | {"distance": metres} for metres in (2.0, 1.0, 3.0)],
    )
    assert to_sorted_tuples(store.activities.read(), "z1") == to_sorted_tuples(
        store.laps.read(), "distance"
    )


def test_incremental_syncs_match_full_rebuild(spark, data_dir, tmp_path):
    activities_df, laps_df = queries.load_feeds(spark, data_dir)
    store = Store(spark, tmp_path)
    for month in (3, 5, 12):
        sync.sync_feeds(
            store, activities_df.filter(f"month(fetched_at) <= {month}"), laps_df
        )
    stored_df = store.activities.read()
    assert stored_df.count() == activities_df.select("id").distinct().count()
    assert_same_table(
        stored_df.toArrow(), rebuild_activities(stored_df, store.laps.read()).toArrow()
    )


def test_history_backfill_includes_laps_added_by_same_sync(spark, odd_dir):
    store = create_working_store(spark, odd_dir)
    existing_ids_df = store.activities.read().select("id")
    sync.sync_feeds(store, *queries.load_feeds(spark, odd_dir))
    stored_df = store.activities.read()
    rebuilt_df = rebuild_activities(stored_df, store.laps.read())
    assert_same_table(
        stored_df.join(existing_ids_df, "id").toArrow(),
        rebuilt_df.join(existing_ids_df, "id").toArrow(),
    )


def test_lap_arriving_after_interrupted_sync_updates_zone_profile(spark, tmp_path):
    store = Store(spark, tmp_path)
    activity = make_activity(1, "S1/8 - 1/3 - A")
    laps = [{"id": n, "activity": 1, "distance": 400.0, "pace_zone": n} for n in (1, 2)]
    sync_rows(store, [activity], laps[1:], stop_after="laps")
    sync_rows(store, [activity], laps)
    stored_df = store.activities.read()
    assert to_sorted_tuples(stored_df, "z1", "z2") == [(400, 400)]
    assert_same_table(
        stored_df.toArrow(), rebuild_activities(stored_df, store.laps.read()).toArrow()
    )


def test_small_sync_reads_full_rows_from_only_one_bucket(spark, tmp_path, monkeypatch):
    store, input_files = Store(spark, tmp_path), []
    sync_rows(store, [make_activity(n, f"S{n}/50 - 1/3 - A") for n in range(1, 50)])
    first_version_path = store.activities.versions()[0].path
    monkeypatch.setattr(
        store.activities, "upsert", lambda df: input_files.extend(df.inputFiles())
    )
    sync_rows(store, [make_activity(99, "S7/50 - 2/3 - A")])
    assert len(store.activities.read().inputFiles()) == 8
    assert len([file for file in input_files if first_version_path in file]) == 1


def test_small_sync_does_not_shuffle_lap_feed_or_stored_ids(
    spark, tmp_path, monkeypatch
):
    store, shuffled_paths = Store(spark, tmp_path), []
    existing_df = spark.range(1, 200_000).selectExpr(
        "xxhash64(id) AS id", "id AS activity", "id arrival"
    )
    store.ledger.replace(existing_df.select("id"))
    store.laps.replace(conform_to_schema(existing_df, schemas.LAPS))
    conform_to_schema(existing_df, schemas.LAP_FEED).write.parquet(
        f"{tmp_path}/lap_feed"
    )
    late_lap_df = feed(spark, schemas.LAP_FEED, [{"id": 5, "activity": 7}])
    late_lap_df.write.parquet(f"{tmp_path}/lap_feed", mode="append")

    def scratch_table_spy(df):
        shuffled_paths.extend(shuffled_folders(df))
        return scratch_table(df)

    monkeypatch.setattr(sync, "scratch_table", scratch_table_spy)
    activities_df = feed(
        spark, schemas.ACTIVITY_FEED, [make_activity(7, "S1/8 - 1/3 - A")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50kb"}):
        result = sync.sync_feeds(
            store, activities_df, spark.read.parquet(f"{tmp_path}/lap_feed")
        )
    assert (result.laps.count(), store.laps.read().count()) == (2, 200_000)
    large_tables = ("ledger", "laps", "lap_feed")
    assert not {
        name
        for name in large_tables
        for path in shuffled_paths
        if f"{tmp_path}/{name}" in path
    }


def test_merge_laps_is_idempotent(spark, odd_dir):
    store = create_working_store(spark, odd_dir)
    feeds = queries.load_feeds(spark, odd_dir)
    assert not sync.merge_laps(store, *feeds).isEmpty()
    mtimes_before = get_file_mtimes(store.root)
    assert sync.merge_laps(store, *feeds).isEmpty()
    assert get_file_mtimes(store.root) == mtimes_before


@pytest.mark.parametrize("table", ["activities", "laps", "ledger"])
def test_corrupt_table_fails_sync_before_any_write(spark, tmp_path, table):
    corrupt_dir = tmp_path / table / "000001-replace"
    corrupt_dir.mkdir(parents=True)
    (corrupt_dir / "_COMPLETE").touch()
    # Deliberately write invalid Parquet to simulate a corrupt table.
    (corrupt_dir / "part-0.parquet").write_text("this is not Parquet")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        sync_rows(
            Store(spark, tmp_path), [make_activity(1, "x")], [{"id": 5, "activity": 1}]
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_activity_is_pending_until_laps_arrive_and_responses_are_read_once(
    spark, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    root = f"file://{tmp_path}/store"

    def land_response(endpoint, body, **overrides):
        response = {
            "fetched_at": datetime.now(UTC),
            "status": 200,
            "body": json.dumps(body),
        } | overrides
        land(make_df(spark, endpoint.reply, [response]), landing_dir, endpoint)

    def sync_and_get_added_ids():
        ids = to_sorted_tuples(sync.sync_landing(spark, landing_dir, root).added, "id")
        for response_file in (tmp_path / "landing").rglob("*.json"):
            # Deliberately corrupt processed files so that reading them again would fail.
            if response_file.read_text() != "no longer JSON":
                response_file.write_text("no longer JSON")
        return ids

    land_response(
        PAGES,
        [{"id": 1, "distance": "far"}, {"name": "no id"}, 7, {"id": 2}],
        page_id=1,
    )
    assert sync_and_get_added_ids() == []
    land_response(PAYLOADS, [], payload_id=1, activity_id=1)
    land_response(
        PAYLOADS, {"message": "slow down"}, payload_id=2, activity_id=2, status=429
    )
    assert (
        sync_and_get_added_ids()
        == to_sorted_tuples(Store(spark, root).ledger.read())
        == [(1,)]
    )
    land_response(
        PAYLOADS,
        [{"id": 9, "distance": 400, "pace_zone": 5}],
        payload_id=3,
        activity_id=2,
    )
    assert sync_and_get_added_ids() == [(2,)]
    assert to_sorted_tuples(Store(spark, root).activities.read(), "id", "z5") == [
        (1, None),
        (2, 400),
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    assert sync_and_get_added_ids() == [] and get_file_mtimes(tmp_path) == mtimes_before
    rejected_pages_df = read_published(spark, f"{root}/rejected/{PAGES.name}")
    assert to_sorted_tuples(rejected_pages_df, "position", "reason") == [
        (1, "missing_id"),
        (2, "missing_id"),
    ]
    (payload,) = read_published(spark, f"{root}/rejected/{PAYLOADS.name}").collect()
    assert (payload.reason, payload.rejected_text) == (
        "http_error",
        '{"message": "slow down"}',
    )


def test_daily_replay_matches_brute_force(spark, any_dir):
    plans_by_athlete, expected = defaultdict(list), []
    for row in records(any_dir, "stored_activities"):
        if row["prepa_id"] is not None:
            plans_by_athlete[row["athlete"]].append(
                (brute_force.title_part(row, 2), row["prepa_id"])
            )
    activities_by_day = brute_force.group_by(
        brute_force.get_new_activities(any_dir), lambda row: row["fetched_at"].date()
    )
    for day, rows in sorted(activities_by_day.items()):
        batch = []
        for row in rows:
            name, plans = (
                brute_force.title_part(row, 2),
                plans_by_athlete[row["athlete"]],
            )
            next_id = max((plan_id for _, plan_id in plans), default=0) + 1
            matching_ids = [
                plan_id
                for plan_name, plan_id in plans
                if name is not None and plan_name == name
            ]
            batch.append(
                (
                    row["id"],
                    row["athlete"],
                    day,
                    name,
                    max(matching_ids, default=next_id),
                )
            )
        for _, athlete, _, name, plan_id in batch:
            plans_by_athlete[athlete].append((name, plan_id))
        expected += batch
    assert to_sorted_tuples(queries.plan_ids_daily_replay(spark, any_dir)) == sorted(
        expected
    )
