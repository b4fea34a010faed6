"""Tests for external CSV import and lossless table export."""

import csv
import io
import random
from collections import Counter

import pytest

from lapwise import schemas
from lapwise.plans import csv_store, repair
from lapwise.queries import maintenance
from lapwise.schemas import DOUBLE, LONG, STRING, build_schema
from lapwise.sources import csv_files
from lapwise.sources.csv_files import parse_csv, read_csv, write_csv, write_csv_folders
from lapwise.sources.dataset import load, create_working_store
from lapwise.sources.tables import read_published
from tests.brute_force import parse_csv_records, typed
from tests.support import (
    assert_rows,
    assert_same_table,
    make_df,
    records,
    to_sorted_tuples,
)

# Characters that CSV readers and writers tend to mishandle, used to generate synthetic text.
SPECIAL_CHARS = [*'"",,\n\r\\ \t#\'aé😀\u2028', "\r\n"]


def random_special_text(rng: random.Random, length_limit: int) -> str:
    return "".join(rng.choices(SPECIAL_CHARS, k=rng.randrange(length_limit)))


def archive_records(data_dir, kind):
    for file in sorted(
        records(data_dir, "csv_archive"), key=lambda file: file["file_path"]
    ):
        for record in (
            parse_csv_records(file["content"]) if file["kind"] == kind else []
        ):
            yield file, {
                header: None if text == "None" else text
                for header, text in record.items()
            }


@pytest.mark.parametrize(
    "query, kind",
    [
        (maintenance.csv_import_activities, "activities"),
        (maintenance.csv_import_laps, "laps"),
    ],
)
def test_import_keeps_first_record_per_id(spark, any_dir, query, kind):
    imported_df = query(spark, any_dir)
    first_by_id = {}
    for _, record in archive_records(any_dir, kind):
        row = {
            f.name: typed(
                record.get(csv_store.CSV_HEADERS.get(f.name, f.name)), f.dataType
            )
            for f in imported_df.schema
        }
        first_by_id.setdefault(row["id"], row)
    first_by_id.pop(None, None)
    assert_rows(imported_df, first_by_id.values())


def test_ledger_import_counts_ids_per_athlete(spark, any_dir):
    ledger_records = archive_records(any_dir, "ledger")
    counts = Counter(
        (file["athlete"], typed(row.get("id"), LONG)) for file, row in ledger_records
    )
    expected = sorted(
        (*key, count) for key, count in counts.items() if key[1] is not None
    )
    assert to_sorted_tuples(maintenance.csv_import_ledger(spark, any_dir)) == expected


def test_import_quarantines_records_without_id(spark, odd_dir, tmp_path):
    csv_store.import_activities(load(spark, odd_dir, "csv_archive"), tmp_path)
    rejected_df = read_published(spark, tmp_path / "rejected" / "csv_activities")
    assert to_sorted_tuples(rejected_df, "row_no", "name") == [
        (3, "no id"),
        (4, "half an id"),
    ]


def test_reads_archive_from_directory(spark, tmp_path):
    (tmp_path / "old" / "42").mkdir(parents=True)
    (tmp_path / "old" / "42" / "ledger.csv").write_text("id\n5\n5.0\n")
    archive = csv_store.read_archive(spark, tmp_path / "old")
    assert to_sorted_tuples(csv_store.import_ledgers(archive, tmp_path / "new")) == [
        (42, 5, 2)
    ]


def test_parse_csv_matches_standard_library(spark):
    rng, contents = random.Random(3), []
    for _ in range(400):
        buffer = io.StringIO()
        rows = [[random_special_text(rng, 5) for _ in "abc"] for _ in range(3)]
        csv.writer(buffer).writerows([rng.sample("abc", 3), *rows])
        contents += [buffer.getvalue(), "c,a,b\n" + random_special_text(rng, 30)]
    contents.append('a\n"' + 'long ""quoted"", text\n' * 50_000 + '"\n' + "x," * 50_000)
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file int, content string"
    )
    expected = [
        {
            "file": file,
            "row_no": row_no,
            **{name: value or None for name, value in record.items()},
        }
        for file, content in enumerate(contents)
        for row_no, record in enumerate(parse_csv_records(content))
    ]
    assert_rows(
        parse_csv(files_df, build_schema(a=STRING, b=STRING, c=STRING)), expected
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(4)
    schema = build_schema(first=STRING, id=LONG, last=STRING)
    texts = [random_special_text(rng, 7) or None for _ in range(4000)]
    texts += ["None", "\ufeffx", "x" * 100_000]
    rows = [
        {"first": text, "id": 2**63 - 1 - n, "last": text}
        for n, text in enumerate(texts)
    ]
    write_csv(make_df(spark, schema, rows), tmp_path)
    assert_rows(read_csv(spark, tmp_path, schema), rows)


def test_write_csv_folders_matches_spark_writer(
    spark, spread_out, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_RECORDS_PER_FILE", 40)
    rng = random.Random(5)
    schema = build_schema(a=STRING, id=LONG, x=DOUBLE, é=STRING, owner=LONG)
    rows = [
        {
            name: rng.choice(
                [None, random_special_text(rng, 3), random_special_text(rng, 7)]
            )
            for name in "aé"
        }
        | {
            "id": n,
            "x": rng.random() * 10.0 ** (n % 30 - 9),
            "owner": rng.choice([None, -1, 7]),
        }
        for n in range(1000)
    ]
    sorted_df = make_df(spark, schema, rows).orderBy("owner", "id")
    write_csv(sorted_df, tmp_path / "plain", "owner")
    write_csv_folders(sorted_df, f"file://{tmp_path}/by tasks", "owner")

    def read_partitions(dir_name):
        bodies = {}
        for file in sorted((tmp_path / dir_name).rglob("*.csv")):
            header, _, body = file.read_bytes().partition(b"\n")
            bodies[file.parent.name, header] = (
                bodies.get((file.parent.name, header), b"") + body
            )
        return bodies

    assert len(read_partitions("plain")) == 3 and read_partitions(
        "by tasks"
    ) == read_partitions("plain")
    assert len(list((tmp_path / "by tasks").rglob("*.csv"))) >= 25


def test_failed_partitioned_export_preserves_previous_export(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "id AS owner")
    write_csv_folders(df, tmp_path, "owner")
    failing_df = df.selectExpr("if(id = 2, raise_error('stopped'), 9) AS id", "owner")
    with pytest.raises(Exception, match="stopped"):
        write_csv_folders(failing_df, tmp_path, "owner")
    assert to_sorted_tuples(read_csv(spark, tmp_path, df.schema)) == to_sorted_tuples(
        df
    )


def test_export_writes_three_files_per_athlete_and_bounds_listing_tasks(
    spark, tmp_path
):
    rows = [{"id": n, "activity": n, "athlete": n} for n in range(60)]
    activities = make_df(spark, schemas.BASE_ACTIVITIES, rows)
    laps = make_df(spark, schemas.LAP_FIELDS, rows)
    csv_store.export_by_athlete(activities, laps, activities, tmp_path)
    assert len(list(tmp_path.glob("*/*/owner=*/*"))) == 180

    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        reloaded_df = csv_store.read_athlete_exports(spark, tmp_path)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert max(stage.numTasks for stage in stages) <= max(sc.defaultParallelism + 1, 9)
    assert to_sorted_tuples(reloaded_df, "id", "laps", "in_ledger") == [
        (n, 1, True) for n in range(60)
    ]


def test_export_overwrites_previous_export_unless_table_is_empty(spark, tmp_path):
    def export(activity_ids, lap_ids):
        activities = make_df(
            spark, schemas.BASE_ACTIVITIES, [{"id": n} for n in activity_ids]
        )
        laps = make_df(spark, schemas.LAP_FIELDS, [{"id": n} for n in lap_ids])
        csv_store.export_store(activities, laps, activities.union(activities), tmp_path)

    def read_ids(table_name, schema):
        return to_sorted_tuples(
            csv_store.read_export(spark, tmp_path, table_name, schema), "id"
        )

    export([1, 2], [10])
    export([3], [])
    assert read_ids("activities", csv_store.EXPORTED_ACTIVITIES_SCHEMA) == [(3,)]
    assert read_ids("ledger", schemas.LEDGER) == [(3,)]
    assert read_ids("laps", schemas.LAP_FIELDS) == [(10,)]


def test_backfilled_store_is_exported_with_legacy_headers(spark, data_dir, tmp_path):
    store = create_working_store(spark, data_dir)
    activities = repair.backfill_activities(store)
    laps = repair.backfill_laps(store)
    csv_store.export_store(activities, laps, store.ledger.read(), tmp_path)
    header = (
        next((tmp_path / "activities").rglob("*.csv"))
        .read_text()
        .split("\n")[0]
        .split(",")
    )
    assert len(header) == 57 and {"Durée de prépa", "%Z3", "Cumul_weekly_volume"} < set(
        header
    )
    reloaded_df = csv_store.read_export(
        spark, tmp_path, "activities", schemas.ACTIVITIES
    )
    assert_same_table(reloaded_df.toArrow(), activities.replace("", None).toArrow())
