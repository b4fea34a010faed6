"""End-to-end CLI tests covering the lifecycle of a store."""

import pytest

from lapwise import schemas
from lapwise.cli import main
from lapwise.plans.audits import audit_store_consistency
from lapwise.plans.csv_store import read_export
from lapwise.plans.dashboard import weekly_summary
from lapwise.queries.dashboard import PLANS
from lapwise.queries.replies import create_landing_folder
from lapwise.sources.dataset import load, table_path, create_working_store
from lapwise.sources.folders import write_files
from lapwise.sources.replies import PAGES, PAYLOADS
from lapwise.sources.store import Store
from lapwise.sources.tables import read_published
from tests.support import assert_same_table, to_sorted_tuples


def run_cli(command, *flags, **options):
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    main([command, *flags, *option_args])


def test_store_lifecycle_from_import_to_export(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    store_root = tmp_path / "store"
    laps_path = table_path(data_dir, "lap_feed")
    feed_paths = {
        "activities": table_path(data_dir, "activity_feed"),
        "laps": laps_path,
    }
    (tmp_path / "old" / "1").mkdir(parents=True)
    (tmp_path / "old" / "1" / "activities.csv").write_text(
        f"id,athlete,name,start_date_local\n1,1,S1/2 - 1/2 - {PLANS[0]},2021-01-01T08:00:00Z\n"
    )

    run_cli("import-csv", archive=tmp_path / "old", store=store_root)
    run_cli(
        "sync",
        landing=create_landing_folder(spark, data_dir, PAGES, PAYLOADS),
        store=store_root,
    )
    run_cli("sync-feeds", **feed_paths, store=store_root)
    run_cli("late-laps", laps=laps_path, store=store_root)
    run_cli("compact", store=store_root)
    run_cli(
        "apply-fixes", fixes=table_path(data_dir, "activity_fixes"), store=store_root
    )
    run_cli("relabel", aliases=table_path(data_dir, "plan_aliases"), store=store_root)
    run_cli("backfill", store=store_root)
    run_cli("rebuild-ledger", store=store_root)
    run_cli(
        "dashboard",
        store=store_root,
        plans=PLANS[0],
        until="2021-01-01",
        out=tmp_path / "dashboard",
    )
    run_cli("export-csv", store=store_root, out=tmp_path / "export")

    store = Store(spark, store_root)
    activities_df = store.activities.read()
    findings_df = audit_store_consistency(
        activities_df, store.laps.read(), store.ledger.read()
    )
    assert findings_df.filter("finding LIKE '%ledger%'").isEmpty()
    assert read_published(spark, tmp_path / "dashboard" / "activities").first().id == 1
    exported_df = read_export(
        spark, tmp_path / "export", "activities", schemas.ACTIVITIES
    )
    assert exported_df.count() == activities_df.count() > 1


def test_imports_custom_file_names_and_dashboard_includes_old_sessions(
    spark, tmp_path, capsys
):
    athlete_dir = tmp_path / "old" / "1"
    store_root = tmp_path / "store"
    athlete_dir.mkdir(parents=True)
    (athlete_dir / "runs.csv").write_text(
        "id,name,start_date_local\n1, -  - A,2015-01-01T08:00:00Z\n"
    )
    (athlete_dir / "shoes.csv").write_text("id\n2\n")
    run_cli(
        "import-csv",
        archive=tmp_path / "old",
        kinds="runs.csv=activities",
        store=store_root,
    )
    assert "shoes.csv" in capsys.readouterr().out
    run_cli("dashboard", store=store_root, plans="A", out=tmp_path / "dashboard")
    assert to_sorted_tuples(
        read_published(spark, tmp_path / "dashboard" / "activities"), "id"
    ) == [(1,)]


def test_streams_process_available_data_and_terminate(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    store_root = tmp_path / "store"
    for name in ("activity_feed", "lap_feed"):
        load(spark, data_dir, name).write.parquet(str(tmp_path / name))
    activities_path = tmp_path / "activity_feed"
    laps_path = tmp_path / "lap_feed"
    write_files(load(spark, data_dir, "device_files"), str(tmp_path / "exports"))
    landing_dir = create_landing_folder(spark, data_dir, PAGES, PAYLOADS)

    run_cli("stream-sync", activities=activities_path, laps=laps_path, store=store_root)
    run_cli("stream-weeks", activities=activities_path, out=tmp_path / "weeks")
    run_cli("stream-zones", laps=laps_path, out=tmp_path / "zones")
    run_cli(
        "stream-replies", landing=landing_dir, store=store_root, out=tmp_path / "paired"
    )
    run_cli("stream-exports", exports=tmp_path / "exports", out=tmp_path / "combined")

    batch_df = weekly_summary(Store(spark, store_root).activities.read())
    streamed_df = read_published(spark, tmp_path / "weeks").select(batch_df.columns)
    assert_same_table(streamed_df.toArrow(), batch_df.toArrow())
    assert not read_published(spark, tmp_path / "zones").isEmpty()
    assert not read_published(spark, tmp_path / "paired" / "ready").isEmpty()
    assert not spark.read.parquet(str(tmp_path / "combined")).isEmpty()


def test_saved_cluster_model_reproduces_labels(spark, data_root, tmp_path):
    store_root = create_working_store(spark, str(data_root / "sf0.001")).root
    run_cli(
        "cluster", store=store_root, clusters=3, radius=999, min_points=1, out=tmp_path
    )
    run_cli("label", store=store_root, model=tmp_path / "model", out=tmp_path / "again")
    labels_df, relabeled_df = (
        read_published(spark, tmp_path / name) for name in ("labels", "again")
    )
    assert to_sorted_tuples(relabeled_df, "id", "cluster") == to_sorted_tuples(
        labels_df, "id", "cluster"
    )
    assert set(to_sorted_tuples(labels_df, "cluster", "cluster_dbscan")) == {
        (0, 0),
        (1, 0),
        (2, 0),
    }


def test_saved_exports_can_be_combined(spark, data_dir, tmp_path):
    run_cli(
        "save-exports",
        listing=table_path(data_dir, "device_listing"),
        exports=tmp_path / "saved",
    )
    run_cli(
        "combine-exports",
        "--packed",
        exports=tmp_path / "saved",
        out=tmp_path / "combined",
    )
    assert (
        sum(path.stat().st_size for path in (tmp_path / "combined").rglob("*.csv"))
        > 10_000
    )


def test_queries_are_listed_and_run_by_name(spark, data_dir, capsys):
    run_cli("queries")
    assert "weekly_summary: How much each athlete trained" in capsys.readouterr().out
    run_cli("query", name="date_bounds", data=data_dir)
    assert "latest_start" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run_cli("query", name="nothing", data=data_dir)
