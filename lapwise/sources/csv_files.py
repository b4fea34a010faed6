"""CSV utilities for parsing external files with varying headers and exporting tables losslessly."""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct, to_csv
from pyspark.sql.types import IntegralType, StructField, StructType

from lapwise.functions.cells import cast_cell_sql
from lapwise.operators.columns import create_empty_dataframe
from lapwise.runtime import get_shuffle_partitions
from lapwise.schemas import STRING
from lapwise.sources.versions import REPLACE, VersionedFolder

OTHER_CELLS = "other_cells"

# Multiline CSV files are not splittable on read, so exports cap the size of each file.
MAX_RECORDS_PER_FILE = 500_000

_FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# The parser allocates a new buffer per file, and the default size is a million characters.
_READ_BUFFER_CHARS = 16_384

_QUOTED = '"((?:[^"]++|"")*+)"?'
_CELL = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
_CONTENT = r"ltrim('\uFEFF', content)"


def _split_cells_sql(record: str) -> str:
    """Build SQL that splits a record into unquoted cells, with a fast path if it has no quotes."""
    quoted_part = f"""replace(regexp_extract(cell, r'^{_QUOTED}', 1), '""', '"')"""
    remainder = f"regexp_replace(cell, r'^{_QUOTED}', '')"
    raw_cells = f"regexp_extract_all(concat(',', {record}), r',({_CELL})', 1)"
    unquoted_cells = (
        f"transform({raw_cells}, cell -> concat({quoted_part}, {remainder}))"
    )
    return f"""if(contains({record}, '"'), {unquoted_cells}, split({record}, ','))"""


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def header_names() -> Column:
    """Return the header names of the CSV file in ``content``, or null if it has no header."""
    return expr(_split_cells_sql(f"regexp_substr({_CONTENT}, r'{_RECORD}')"))


def has_records() -> Column:
    """Return whether the CSV file in ``content`` has any records after its header."""
    return expr(rf"{_CONTENT} RLIKE r'\A[\r\n]*+{_RECORD}[\r\n]++[^\r\n]'")


def parse_csv(
    files_df: DataFrame,
    schema: StructType,
    header_mapping: Mapping[str, str] | None = None,
    null_values: Sequence[str] = (),
    keep_other_cells: bool = False,
) -> DataFrame:
    """Parse the CSV file in each row's ``content`` column into one typed row per record.

    Spark's CSV source maps cells by position, which misaligns files with different column orders.
    Here each file is mapped to ``schema`` by its own header. ``header_mapping`` maps column names
    to header names where they differ. Missing, empty and malformed cells become null, as do
    ``null_values``.

    The result contains the remaining columns of ``files_df``, a zero-based ``row_no``, the columns
    of ``schema`` and, if ``keep_other_cells`` is set, a map of unmapped headers to their values.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    expected_headers = ", ".join(
        _sql_string_literal((header_mapping or {}).get(name, name))
        for name in schema.names
    )
    null_literals = ", ".join(map(_sql_string_literal, ["", *null_values]))
    extra_headers = (
        f"array_except(header, array({expected_headers}))"
        if keep_other_cells
        else "slice(header, 1, 0)"
    )

    def header_positions_sql(names_sql: str) -> str:
        return f"transform({names_sql}, name -> int(array_position(header, name)) - 1)"

    def cast_field_sql(index: int, field: StructField) -> str:
        cell = f"get(cells, get(places, {index}))"
        if field.dataType == STRING:
            cell = f"if({cell} IN ({null_literals}), NULL, {cell})"
        return f"{cast_cell_sql(cell, field.dataType)} AS `{field.name}`"

    records_df = (
        files_df.selectExpr(
            *passthrough_cols,
            f"regexp_extract_all({_CONTENT}, r'{_RECORD}', 0) AS records",
        )
        .selectExpr(
            *passthrough_cols,
            "records",
            f"{_split_cells_sql('get(records, 0)')} AS header",
        )
        .selectExpr(
            *passthrough_cols,
            "records",
            f"{header_positions_sql(f'array({expected_headers})')} AS places",
            f"map_from_arrays({extra_headers}, {header_positions_sql(extra_headers)}) AS others",
        )
        .selectExpr(
            "*", "posexplode(slice(records, 2, size(records))) AS (row_no, record)"
        )
        .selectExpr(
            *passthrough_cols,
            "row_no",
            "places",
            "others",
            f"{_split_cells_sql('record')} AS cells",
        )
    )
    select_exprs = [cast_field_sql(index, field) for index, field in enumerate(schema)]
    if keep_other_cells:
        extra_cells = (
            "transform_values(others, (name, place) -> nullif(get(cells, place), ''))"
        )
        select_exprs.append(f"{extra_cells} AS {OTHER_CELLS}")
    return records_df.selectExpr(*passthrough_cols, "row_no", *select_exprs)


def write_csv(rows: DataFrame, path: str, *partition_cols: str) -> None:
    """Export ``rows`` as CSV with a header, replacing any previous export at ``path``.

    ``partition_cols`` are encoded in the directory names and omitted from the files.
    """
    writer = (
        rows.write.format("csv")
        .partitionBy(*partition_cols)
        .options(**_FORMAT, **_KEEP_SPACES, maxRecordsPerFile=MAX_RECORDS_PER_FILE)
    )
    VersionedFolder(rows.sparkSession, path).write(writer, REPLACE)


def write_csv_folders(rows: DataFrame, path: str, partition_col: str) -> None:
    """Export CSV like `write_csv`, optimized for a high-cardinality partition column.

    ``rows`` must be sorted with ``partition_col`` as the leading sort key.

    On a mounted file system, Hadoop writes a checksum file per data file, may spawn ``chmod`` for
    both files and their directory, and moves every directory into place on the driver. That
    overhead far exceeds the cost of writing the rows, so on those file systems the tasks write
    identical output directly.
    """
    output_folder = VersionedFolder(rows.sparkSession, path)
    is_mounted = output_folder.files.qualified(output_folder.path).startswith("file:")
    if not is_mounted or not isinstance(
        rows.schema[partition_col].dataType, IntegralType
    ):
        write_csv(rows, path, partition_col)
        return
    data_cols = [name for name in rows.columns if name != partition_col]
    (header,) = (
        rows.sparkSession.range(0, 1, 1, 1)
        .select(_encode_csv_record(map(lit, data_cols)))
        .first()
    )
    partition_value = coalesce(col(partition_col).cast("string"), lit(_NULL_FOLDER))
    records_df = rows.select(
        concat(lit(f"{partition_col}="), partition_value).alias("folder"),
        _encode_csv_record(col(f"`{name}`") for name in data_cols).alias("record"),
    )
    with output_folder.next_version(REPLACE) as version_path:
        root = output_folder.files.create_folder(version_path).removeprefix("file:")
        write_batches = partial(
            _write_record_batches, root, bytes(header), MAX_RECORDS_PER_FILE
        )
        records_df.mapInArrow(write_batches, "unused int").collect()


def _encode_csv_record(cells: Iterable[Column]) -> Column:
    text = to_csv(struct(*cells), _FORMAT | _KEEP_SPACES)
    return concat(text, lit(_FORMAT["lineSep"])).cast("binary")


def _write_record_batches(root: str, header: bytes, per_file: int, batches):
    """Write each CSV file atomically, using deterministic names so task retries are idempotent."""
    task_context = TaskContext.get()
    records = chain.from_iterable(
        zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
        for batch in batches
    )
    for partition_name, group in groupby(records, itemgetter(0)):
        folder = f"{root}/{partition_name}"
        lines = map(itemgetter(1), group)
        temp_path = f"{folder}/.attempt-{task_context.taskAttemptId()}"
        os.makedirs(folder, exist_ok=True)
        for file_index, first_line in enumerate(lines):
            with open(temp_path, "xb") as file:
                file.writelines(
                    chain([header, first_line], islice(lines, per_file - 1))
                )
            os.replace(
                temp_path,
                f"{folder}/part-{task_context.partitionId():06d}-{file_index:05d}.csv",
            )
    yield from ()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest export at ``path``, or return an empty DataFrame if there is none.

    Empty strings are read as null.
    """
    versions = VersionedFolder(spark, path).live()
    if not versions:
        return create_empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).options(
        **_FORMAT, **_KEEP_SPACES, inputBufferSize=_READ_BUFFER_CHARS
    )
    return reader.csv(
        versions[-1].path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read many small files per task.

    By default, Spark lists each directory in a separate task and assumes an open cost of 4 MiB per
    file. Values already set on the session are not overridden.
    """
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
            spark
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }
    unset_keys = [key for key in overrides if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, overrides[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
