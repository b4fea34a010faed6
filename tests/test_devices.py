"""Tests for saving and consolidating device exports."""

from datetime import date, datetime

from lapwise import schemas
from lapwise.plans import devices
from lapwise.queries import devices as queries
from lapwise.sources.folders import read_files, read_shards, write_files
from tests.brute_force import parse_csv_records, read_device_rows, parse_local_timestamp
from tests.support import (
    assert_rows,
    get_file_mtimes,
    make_df,
    records,
    to_sorted_tuples,
)


def test_consolidation_aligns_files_by_header(spark, any_dir):
    assert_rows(
        queries.device_files_consolidate(spark, any_dir), read_device_rows(any_dir)
    )


def test_row_index_is_contiguous_across_partitions(spark, spread_out, odd_dir):
    assert_rows(
        queries.device_files_consolidate(spark, odd_dir), read_device_rows(odd_dir)
    )


def test_preview_returns_first_consolidated_rows(spark, any_dir):
    assert_rows(
        queries.device_rows_preview(spark, any_dir), read_device_rows(any_dir)[:500]
    )


def test_consolidating_unsharded_folder_preserves_all_columns(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "1_2024-01-01 08:00:00.csv").write_text("lap,temp.c,LAP\n1,21,x\n")
    (folder / "2_2024-01-02 09:00:00.csv").write_text("wind,lap,date\ncalm,2,today\n")
    (folder / "3_2024-01-03 09:00:00.txt").write_text("lap\n3\n")
    (folder / "4_header only.csv").write_text("\ufeff\nsteps,lap\n", encoding="utf-8")
    combined_df = devices.consolidate_exports(
        read_files(spark, folder), tmp_path / "combined"
    )
    assert to_sorted_tuples(combined_df, "row_index", "date", "lap") == [
        (0, datetime(2024, 1, 1, 8), 1),
        (1, datetime(2024, 1, 2, 9), 2),
    ]
    parts = [path.read_text() for path in (tmp_path / "combined").rglob("*.csv")]
    assert all(part.startswith("row_index,") for part in parts)
    extra_cols = ["temp.c", "wind", "LAP_2", "date_2", "steps"]
    actual = {
        tuple(row[name] for name in extra_cols)
        for part in parts
        for row in parse_csv_records(part)
    }
    assert actual == {("21", "", "x", "", ""), ("", "calm", "", "today", "")}


def test_sharded_round_trip_preserves_arbitrary_file_names(spark, tmp_path):
    names = [
        "é" * 40 + ".csv",
        "語" * 83 + ".csv",
        "_" * 250 + ".csv",
        ".a+/+b%41:.csv",
        "x.gz",
    ]
    rows = [{"file_name": name, "content": f"{n}"} for n, name in enumerate(names)]
    write_files(make_df(spark, schemas.DEVICE_FILES, rows), str(tmp_path))
    expected = sorted((row["file_name"], row["content"]) for row in rows[:-1])
    for reader in (read_shards, read_files):
        assert (
            to_sorted_tuples(
                reader(spark, str(tmp_path), "*csv"), "file_name", "content"
            )
            == expected
        )
    assert not read_shards(spark, str(tmp_path)).inputFiles() and not list(
        tmp_path.glob("*.csv")
    )


def test_download_reports_outcome_for_each_selected_run(spark, any_dir):
    existing_files = {
        file["file_name"]: file["content"] for file in records(any_dir, "device_files")
    }
    expected = set()
    for entry in records(any_dir, "device_listing"):
        start = parse_local_timestamp(entry["start_time_local"]) or datetime.min
        in_period = date(2020, 1, 1) <= start.date() <= queries.RUN_DATE
        if entry["activity_type"] == "running" and in_period:
            name = f"{entry['activity_id']}_{entry['start_time_local']}.csv"
            content = existing_files.get(name, entry["export_csv"])
            outcome = (
                "exists"
                if name in existing_files
                else "failed" if content is None else "written"
            )
            size_bytes = None if content is None else len(content.encode())
            expected.add(
                (entry["activity_id"], entry["athlete"], name, outcome, size_bytes)
            )
    assert to_sorted_tuples(queries.device_export_download(spark, any_dir)) == sorted(
        expected
    )


def test_save_exports_writes_once_and_preserves_bytes(spark, tmp_path):
    def save_export(content):
        entry = {
            "activity_id": 1,
            "start_time_local": "2021-05-01 07:00:00",
            "export_csv": content,
        }
        listing = make_df(
            spark, schemas.DEVICE_LISTING, [entry | {"activity_type": "cycling"}] * 2
        )
        report = devices.save_exports(listing, archive, date(2021, 5, 1), "cycling")
        return to_sorted_tuples(report, "outcome")

    archive = devices.get_export_archive(spark, tmp_path / "not" / "there")
    assert save_export(None) == [("failed",)]
    export_csv = "\ufefflap\r\n1 é"
    assert save_export(export_csv) == [("written",)]
    mtimes_before = get_file_mtimes(tmp_path)
    assert save_export("changed") == [("exists",)]
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert (
        devices.fetch_export(archive, "1_2021-05-01 07:00:00.csv")
        == export_csv.encode()
    )
    assert devices.fetch_export(archive, "other.csv") is None
