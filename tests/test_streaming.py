"""Verify that streaming matches batch results regardless of micro-batch boundaries or restarts."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapwise import schemas
from lapwise.plans.inbox import PendingResponseStore
from lapwise.queries import streams, sync
from lapwise.runtime import run_concurrently, get_shared_folder
from lapwise.sources.dataset import TABLES, load, create_working_store
from lapwise.sources.replies import PAGES, PAYLOADS, get_invalid_responses, land
from lapwise.sources.store import Store
from lapwise.sources.tables import read_published
from lapwise.sources.versions import VersionedFolder
from lapwise.streaming import devices, feeds, replay, replies
from lapwise.streaming.replay import ReplaySource
from lapwise.streaming.runner import read_feed_stream
from tests.brute_force import read_device_rows, group_by
from tests.odd_data import make_edge_case_tables, write_dataset
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_same_table,
    feed,
    get_file_mtimes,
    run_sql,
    settings,
    to_sorted_tuples,
)


def fail_after_next_write(monkeypatch, start_stream):
    """Run a stream and inject a failure after its next write, before the batch is committed."""
    original_write = VersionedFolder.write

    def write_and_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(VersionedFolder, "write", write_and_fail)
        start_stream().awaitTermination()


def test_streaming_sync_matches_batch_except_for_new_plan_ids(spark, filled_dir):
    stream_df = streams.streaming_sync(spark, filled_dir)
    batch_df = sync.incremental_sync(spark, filled_dir).select(stream_df.columns)
    assert_same_table(
        stream_df.drop("prepa_id").toArrow(), batch_df.drop("prepa_id").toArrow()
    )
    stream_plan_ids = dict(to_sorted_tuples(stream_df, "id", "prepa_id"))
    for rows in group_by(batch_df.collect(), lambda row: row.athlete).values():
        max_existing_id = max(
            {row.prepa_id for row in rows if not row.is_new} - {None}, default=0
        )
        id_pairs = {(row.prepa_id, stream_plan_ids[row.id]) for row in rows}
        assert (
            len(id_pairs)
            == len(dict(id_pairs))
            == len({stream_id for _, stream_id in id_pairs})
        )
        assert all(
            batch_id == stream_id or min(batch_id, stream_id) > max_existing_id
            for batch_id, stream_id in id_pairs
        )


def test_streamed_exports_match_combined_table(spark, any_dir):
    assert_rows(streams.stream_device_files(spark, any_dir), read_device_rows(any_dir))


def test_new_export_files_are_ingested_exactly_once(spark, tmp_path):
    export_dir = tmp_path / "exports"
    output_path = str(tmp_path / "combined")
    export_dir.mkdir()
    for day in (1, 2):
        for extension in ("csv", "csv.tmp"):
            (export_dir / f"7_2024-01-0{day} 08:00:00.{extension}").write_text(
                f"lap,wind\n{day},calm\n"
            )
        devices.start_export_ingestion(
            devices.read_export_stream(spark, export_dir), output_path
        ).awaitTermination()
    ingested_df = devices.read_ingested_exports(spark, output_path).selectExpr(
        "day(date)", "lap", "other_cells.wind"
    )
    assert to_sorted_tuples(ingested_df) == [(1, 1, "calm"), (2, 2, "calm")]


def test_laps_are_counted_exactly_once_across_restarts(spark, tmp_path, monkeypatch):
    input_dir = str(tmp_path / "inbox")
    table = feeds.zone_profile_table(spark, tmp_path / "profiles")

    def append_laps(*laps):
        rows = [
            {"id": lap_id, "arrival": arrival, "activity": 1, "distance": metres}
            for lap_id, arrival, metres in laps
        ]
        feed(spark, schemas.LAP_FEED, rows).write.parquet(input_dir, mode="append")

    def start_stream():
        return feeds.start_zone_profiles(
            read_feed_stream(spark, input_dir, schemas.LAP_FEED), table
        )

    append_laps((1, 6, 999.0), (1, 5, 100.0))
    start_stream().awaitTermination()
    append_laps((1, 4, 999.0), (2, 7, 20.0))
    fail_after_next_write(monkeypatch, start_stream)
    append_laps((2, 8, 999.0), (3, 9, 3.0))
    start_stream().awaitTermination()
    assert to_sorted_tuples(table.read(), "activity", "laps", "distance") == [
        (1, 3, 123)
    ]


def test_sync_recovers_from_mid_batch_failure(spark, tmp_path, monkeypatch):
    input_dir = str(tmp_path / "inbox")
    store = Store(spark, tmp_path / "store")
    feed(spark, schemas.ACTIVITY_FEED, [{"id": 1, "athlete": 1}] * 2).write.parquet(
        input_dir
    )
    lap = {"id": 5, "activity": 1, "distance": 9.0, "pace_zone": 1}

    def start_stream():
        activity_stream = read_feed_stream(spark, input_dir, schemas.ACTIVITY_FEED)
        return feeds.start_sync(
            activity_stream, lambda: feed(spark, schemas.LAP_FEED, [lap]), store
        )

    fail_after_next_write(monkeypatch, start_stream)
    assert store.ledger.read().isEmpty()
    start_stream().awaitTermination()
    assert to_sorted_tuples(store.activities.read(), "id", "z1") == [(1, 9)]
    assert (
        to_sorted_tuples(store.laps.read(), "id"),
        to_sorted_tuples(store.ledger.read()),
    ) == ([(5,)], [(1,)])


def test_invalid_responses_are_quarantined_and_synced_ids_are_not_pending(
    spark, odd_dir, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "paired")
    for endpoint in (PAGES, PAYLOADS):
        land(load(spark, odd_dir, endpoint.name), landing_dir, endpoint)
    response_streams = [
        replies.read_response_stream(spark, landing_dir, endpoint)
        for endpoint in (PAGES, PAYLOADS)
    ]
    ledger = create_working_store(spark, odd_dir).ledger
    replies.start_activity_lap_join(*response_streams, ledger, root).awaitTermination()
    assert Path(root, "_checkpoint").exists()
    for endpoint in (PAGES, PAYLOADS):
        invalid_df = get_invalid_responses(
            load(spark, odd_dir, endpoint.name), endpoint
        )
        rejected_df = read_published(spark, f"{root}/rejected/{endpoint.name}")
        expected = set(to_sorted_tuples(invalid_df, "reply_id", "reason"))
        assert (
            expected
            and set(to_sorted_tuples(rejected_df, endpoint.reply_id, "reason"))
            == expected
        )
    pending_store = PendingResponseStore(spark, root)
    pending_ids = to_sorted_tuples(
        pending_store.listings.read(), "id"
    ) + to_sorted_tuples(pending_store.answers.read(), "activity")
    assert pending_ids and not set(pending_ids) & set(to_sorted_tuples(ledger.read()))


def test_small_micro_batches_from_unordered_files_match_batch_result(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_tables()
    reference_dir = write_dataset(tmp_path, tables)
    split_dir = tmp_path / "scattered"
    for name, rows in tables.items():
        (split_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(4):
            part_table = make_arrow_table(TABLES[name], rows[::-1][part::4])
            pq.write_table(
                part_table, split_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    monkeypatch.setattr(replay, "MIN_DELIVERIES", 6)
    names = ["new_activities", "weekly_summary", "zone_profile", "landed_replies"]
    queries = [
        streams.streaming_sync,
        *(getattr(streams, f"stream_{name}") for name in names),
    ]
    tasks = (partial(query, spark.newSession(), str(split_dir)) for query in queries)
    synced_df, *results = run_concurrently(spark, *tasks)
    for name, result_df in zip(names, results):
        statement = getattr(streams, f"STREAM_{name.upper()}_SQL")
        assert_same_table(result_df.toArrow(), run_sql(statement, reference_dir))
    synced_df = synced_df.drop("prepa_id")
    expected = run_sql(sync.INCREMENTAL_SYNC_SQL, reference_dir).select(
        synced_df.columns
    )
    assert_same_table(synced_df.toArrow(), expected)


def test_long_running_stream_cleans_up_scratch_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table = feeds.zone_profile_table(spark, tmp_path / "profiles")
    input_dir.mkdir()
    for n in range(30):
        laps = [{"id": n // 2, "arrival": n, "activity": 1, "distance": 100.0}]
        pq.write_table(
            make_arrow_table(schemas.LAP_FEED, laps), input_dir / f"{n}.parquet"
        )
    reader = spark.readStream.schema(schemas.LAP_FEED).option("maxFilesPerTrigger", 1)
    mtimes_before = get_file_mtimes(get_shared_folder(spark))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        feeds.start_zone_profiles(
            reader.parquet(str(input_dir)), table
        ).awaitTermination()
    assert to_sorted_tuples(table.read(), "laps", "distance") == [(15, 1500)]
    assert get_file_mtimes(get_shared_folder(spark)).keys() <= mtimes_before.keys()
    assert table.folder.has_batch(29) and len(table.read().inputFiles()) < 10


def test_replay_split_preserves_all_rows_in_order(spark):
    batches = ReplaySource(spark.range(100), "id", deliver=print).split(3)
    assert all(30 <= batch.count() <= 37 for batch in batches)
    assert [row for batch in batches for row in to_sorted_tuples(batch)] == [
        (n,) for n in range(100)
    ]


def test_replay_split_keeps_rows_with_null_sort_key(spark):
    df = spark.range(9).selectExpr("id", "nullif(id, 7) AS arrival")
    batches = ReplaySource(df, "arrival", deliver=print).split(3)
    ids_per_batch = [sorted(row.id for row in batch.collect()) for batch in batches]
    assert 7 in ids_per_batch[0] and sorted(sum(ids_per_batch, [])) == list(range(9))
