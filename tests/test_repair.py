"""Tests that maintenance jobs are idempotent and keep the store consistent."""

import pytest
from pyspark.sql.functions import coalesce

from lapwise import schemas
from lapwise.plans import csv_store, repair, volumes
from lapwise.plans.activities import rebuild_activities
from lapwise.queries import maintenance
from lapwise.sources.dataset import load_stored_activities, load, create_working_store
from lapwise.sources.store import Store
from tests.support import assert_same_table, get_file_mtimes, make_df, to_sorted_tuples


@pytest.fixture
def store(spark, odd_dir):
    """Return a store with all derived columns backfilled."""
    working_store = create_working_store(spark, odd_dir)
    repair.backfill_laps(working_store)
    repair.backfill_activities(working_store)
    return working_store


def assert_up_to_date(store):
    stored_df = store.activities.read()
    assert_same_table(
        stored_df.toArrow(), rebuild_activities(stored_df, store.laps.read()).toArrow()
    )


def test_backfills_are_idempotent(store):
    activities = store.activities.read()
    laps = store.laps.read()
    assert_same_table(repair.backfill_laps(store).toArrow(), laps.toArrow())
    assert_same_table(repair.backfill_activities(store).toArrow(), activities.toArrow())


def test_fixes_update_weekly_volumes_and_keep_deleted_ids_in_ledger(
    spark, odd_dir, store
):
    before_df = store.activities.read()
    fixes = load(spark, odd_dir, "activity_fixes")
    deleted_ids = set(to_sorted_tuples(before_df, "id")) - set(
        to_sorted_tuples(repair.apply_fixes(store, fixes), "id")
    )
    assert deleted_ids and deleted_ids <= set(to_sorted_tuples(store.ledger.read()))
    assert_up_to_date(store)
    mtimes_before = get_file_mtimes(store.root)
    repair.apply_fixes(store, fixes)
    assert get_file_mtimes(store.root) == mtimes_before


def test_relabel_plans_matches_preview(spark, odd_dir, store):
    preview_df = maintenance.relabel_plan_history(spark, odd_dir)
    stored_df = repair.relabel_plans(store, load(spark, odd_dir, "plan_aliases"))
    assert_same_table(
        stored_df.select(preview_df.columns).toArrow(), preview_df.toArrow()
    )


def test_late_arriving_laps_update_stored_zone_profiles(spark, odd_dir, store):
    lap_feed = load(spark, odd_dir, "lap_feed")
    assert not repair.attach_late_laps(store, lap_feed).isEmpty()
    assert_up_to_date(store)
    assert repair.attach_late_laps(store, lap_feed).isEmpty()


def test_ledger_rebuild_is_idempotent(spark, odd_dir):
    store = create_working_store(spark, odd_dir)
    repair.rebuild_ledger(store)
    assert set(
        to_sorted_tuples(repair.rebuild_ledger(store), "outcome", "old_rows")
    ) == {("kept", 1)}


def test_ledger_rebuild_raises_on_duplicate_ids(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.activities.replace(
        make_df(spark, schemas.BASE_ACTIVITIES, [{"id": 1}, {"id": 1}])
    )
    with pytest.raises(repair.DuplicateIdError):
        repair.rebuild_ledger(store)
    assert not store.ledger.versions()


def test_migrated_activities_match_enriched_import(spark, data_dir):
    migrated_df = maintenance.csv_migrate_stores(spark, data_dir)
    assert migrated_df.filter("athlete IS NULL OR prepa_id IS NULL").isEmpty()
    resolved_ids_df = migrated_df.selectExpr(
        "id", "athlete AS owner", "prepa_id AS resolved"
    )
    activities = (
        maintenance.csv_import_activities(spark, data_dir)
        .join(resolved_ids_df, "id")
        .withColumn("athlete", coalesce("athlete", "owner"))
        .withColumn("prepa_id", coalesce("prepa_id", "resolved"))
    )
    expected = rebuild_activities(
        activities, maintenance.csv_import_laps(spark, data_dir)
    )
    assert_same_table(migrated_df.toArrow(), expected.toArrow())


def test_migration_fills_athlete_from_file_and_assigns_plan_id(spark, tmp_path):
    csv_by_athlete = {
        7: "id,name,distance\n1,S1/4 - 1/3 - A,10\n",
        8: "id,name,distance,prepa_id\n2,S1/4 - 1/3 - A,20,5\n3,S1/4 - 2/3 - A,1,\n4, -  - B,2,\n",
    }
    files = [
        {
            "file_path": str(athlete),
            "athlete": athlete,
            "kind": "activities",
            "content": content,
        }
        for athlete, content in csv_by_athlete.items()
    ]
    store = Store(spark, tmp_path)
    csv_store.migrate(make_df(spark, schemas.CSV_ARCHIVE, files), store)
    actual = to_sorted_tuples(
        store.activities.read(), "id", "athlete", "prepa_id", "total_weekly_volume"
    )
    assert actual == [(1, 7, 1, 10), (2, 8, 5, 21), (3, 8, 5, 21), (4, 8, 6, 2)]


def test_migration_preserves_existing_rows_and_is_idempotent(spark, odd_dir, store):
    before_df = store.activities.read()
    archive = load(spark, odd_dir, "csv_archive")
    csv_store.migrate(archive, store)
    new_id = 9007199254740993
    assert_same_table(
        store.activities.read().filter(f"id != {new_id}").toArrow(), before_df.toArrow()
    )
    assert {(new_id,), (-3,)} <= set(to_sorted_tuples(store.ledger.read()))
    assert_up_to_date(store)
    tables = (store.activities, store.laps, store.ledger)
    versions = [table.versions() for table in tables]
    csv_store.migrate(archive, store)
    assert [table.versions() for table in tables] == versions


def test_weekly_volume_upsert_is_idempotent(spark, odd_dir, tmp_path):
    activities = load_stored_activities(spark, odd_dir)
    volume_store = volumes.WeeklyVolumeStore(spark, tmp_path)
    volume_store.rebuild(activities.filter("id < 120"))
    expected = volumes.aggregate_volume_by_plan_name(activities).toArrow()
    for expected_outcomes in ({"inserted", "updated", "unchanged"}, {"unchanged"}):
        report = volume_store.apply(activities.filter("id >= 120"))
        assert {row.outcome for row in report.collect()} == expected_outcomes
        assert_same_table(volume_store.weeks.read().toArrow(), expected)
