"""Tests for versioned tables and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lapwise import runtime
from lapwise.schemas import LONG, STRING, build_schema
from lapwise.sources import tables
from lapwise.sources.tables import Table
from lapwise.sources.versions import UnreadableFolderError
from tests.support import get_file_mtimes, make_df, to_sorted_tuples

SCHEMA = build_schema(id=LONG, text=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a table", SCHEMA, ["id"])


@pytest.fixture
def rows(spark):
    return lambda text, *ids: make_df(
        spark, SCHEMA, [{"id": n, "text": text} for n in ids]
    )


def test_missing_table_reads_as_empty_without_creating_files(table, tmp_path):
    assert table.read().dtypes == [("id", "bigint"), ("text", "string")]
    assert table.read().isEmpty() and not list(tmp_path.iterdir())


def test_read_raises_on_unrecognized_files(spark, tmp_path):
    (tmp_path / "activities.csv").write_text("id\n1\n")
    with pytest.raises(UnreadableFolderError):
        Table(spark, tmp_path, SCHEMA).read()


def test_read_returns_latest_record_per_key(table, rows):
    table.replace(rows("a", 1, 2, None))
    snapshot_df = table.read()
    table.upsert(rows("b", 2, 3, None))
    table.append(rows("c", 4))
    table.upsert(rows("d", 3))
    expected = [(None, "b"), (1, "a"), (2, "b"), (3, "d"), (4, "c")]
    assert to_sorted_tuples(table.read()) == expected
    table.compact()
    assert len(table.versions()) == 1 and to_sorted_tuples(table.read()) == expected
    assert to_sorted_tuples(snapshot_df) == [(None, "a"), (1, "a"), (2, "a")]


def test_failed_write_preserves_existing_data(table, rows):
    table.replace(rows("a", 1))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().selectExpr("id", "string(raise_error('stopped')) AS text")
        )
    assert to_sorted_tuples(table.read()) == [(1, "a")]
    table.append(rows("b", 2))
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_micro_batch_upsert_is_idempotent_after_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table.upsert(rows("a", 1), batch=0)
    table.upsert(rows("b", 1), batch=1)
    table.upsert(rows("again", 1), batch=1)
    assert len(table.versions()) == 1 and to_sorted_tuples(table.read()) == [(1, "b")]


def test_upsert_compaction_rewrites_only_affected_buckets(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table = Table(spark, tmp_path, SCHEMA, ["id"], bucket_by=["id"])
    table.replace(rows("a", *range(100)))
    files_before = set(table.read().inputFiles())
    expected = dict.fromkeys(range(100), "a")
    for text, key in [("b", 1), ("c", 1), ("d", 200), ("e", 1)]:
        table.upsert(rows(text, key))
        expected[key] = text
        assert dict(
            to_sorted_tuples(table.read())
        ) == expected and table.read().count() == len(expected)
    files_after = set(table.read().inputFiles())
    assert (
        len(files_before) == len(files_after) == 8
        and len(files_before & files_after) >= 6
    )
    matched_df = table.read(matching=rows("", 1).select("id"))
    assert (
        to_sorted_tuples(matched_df) == [(1, "e")] and len(matched_df.inputFiles()) == 1
    )


def test_external_data_is_read_in_place_and_never_modified(table, rows, tmp_path):
    source = tmp_path / "source"
    rows("a", 1).drop("text").write.parquet(str(source))
    mtimes_before = get_file_mtimes(source)
    table.adopt(str(source))
    table.append(rows("b", 2))
    assert table.lacks_columns() and to_sorted_tuples(table.read()) == [
        (1, None),
        (2, "b"),
    ]
    table.replace(rows("c", 3))
    assert not table.is_adopted() and to_sorted_tuples(table.read()) == [(3, "c")]
    assert get_file_mtimes(source) == mtimes_before
    with pytest.raises(ValueError, match="already has content"):
        table.adopt(str(source))


def test_intermediate_results_are_written_to_configured_folder(spark):
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    assert Path(runtime.new_scratch_path(spark, "any")).is_relative_to(shared_dir)
    assert str(shared_dir) in runtime.scratch_table(spark.range(1)).inputFiles()[0]
    assert str(shared_dir) in spark.sparkContext.getCheckpointDir()


def test_scratch_scope_deletes_tables_on_exit_unless_kept(spark):
    with runtime.ScratchScope():
        with runtime.ScratchScope() as inner_scope:
            scratch_dfs = runtime.run_concurrently(
                spark, *[lambda: runtime.scratch_table(spark.range(1))] * 2
            )
            files = [Path.from_uri(df.inputFiles()[0]) for df in scratch_dfs]
            inner_scope.keep(scratch_dfs[0])
        assert [file.exists() for file in files] == [True, False]
    assert not files[0].exists()


def test_local_mode_prefers_scratch_env_var_over_warehouse_dir(monkeypatch):
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "warehouse"}
    )
    monkeypatch.setenv(runtime.LOCAL_SCRATCH_ENV_VAR, "named")
    assert runtime.get_shared_folder(session) == "named"
    monkeypatch.delenv(runtime.LOCAL_SCRATCH_ENV_VAR)
    assert runtime.get_shared_folder(session) == "warehouse"


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
