"""Read and write directories of small text files as DataFrames of ``file_name`` and ``content``.

Export file names contain colons, which Hadoop file systems reject, and accented characters, which
the JVM can read only in some locales. `write_files` therefore percent-encodes the names and the
readers decode them. Encoded names that are too long are split across several path segments.
Unencoded names can also be read.
"""

import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import batched
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lapwise.runtime import get_shuffle_partitions
from lapwise.sources.filesystem import FileSystem

FILES_PER_SHARD = 10_000

_SHARD_COUNT_FILE = "_SHARDS"
_MAX_SEGMENT_CHARS = 200
_CONTINUATION_MARKER = "+/+"
_FILES_PER_BATCH = 256
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# The default local file system looks for a checksum file, whose name cannot contain a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read the path, name and content of non-empty files matching ``pattern``."""
    return read_whole_files(spark.read, folder, pattern)


def read_whole_files(reader, folder: str, pattern: str) -> DataFrame:
    """Read files like `read_files`, using the given batch or streaming reader."""
    reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_RAW_LOCAL_FS_OPTIONS)
    )
    files_df = reader.load(
        str(folder), pathGlobFilter=pattern, recursiveFileLookup=True
    )
    # Spark assigns only a few dozen files per task, however small. Coalesce to limit output files.
    return _decode_files(
        files_df.coalesce(get_shuffle_partitions(files_df.sparkSession))
    )


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write one file per row from the executors, into numbered shards of a new directory.

    Each file gets its final name only once complete, so streaming reads and task retries are safe.
    """
    spark = files_df.sparkSession
    hadoop_fs = FileSystem(spark, folder)
    if hadoop_fs.children(folder):
        raise FileExistsError(f"{folder} is not empty")
    target_uri = hadoop_fs.create_folder(folder)
    num_shards = max(
        get_shuffle_partitions(spark), -(-files_df.count() // FILES_PER_SHARD)
    )

    def write_shard(shard: pa.Table) -> pa.Table:
        arrow_fs, root = _open(f"{target_uri}/{shard['shard'][0]}")
        paths = [
            f"{root}/{_encode_file_name(name)}"
            for name in shard["file_name"].to_pylist()
        ]
        for parent in {path.rpartition("/")[0] for path in paths}:
            arrow_fs.create_dir(parent)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for path, content in zip(paths, shard["content"]):
            with arrow_fs.open_output_stream(temp_path) as stream:
                stream.write(content.as_py() or b"")
            arrow_fs.move(temp_path, path)
        return pa.table({"saved": [len(paths)]})

    sharded_df = files_df.selectExpr(
        f"pmod(xxhash64(file_name), {num_shards}) AS shard",
        "file_name",
        "binary(content) AS content",
    )
    shard_groups = sharded_df.repartition(
        get_shuffle_partitions(spark), "shard"
    ).groupBy("shard")
    shard_groups.applyInArrow(write_shard, "saved bigint").write.format("noop").mode(
        "append"
    ).save()
    hadoop_fs.create_text(f"{folder}/{_SHARD_COUNT_FILE}", str(num_shards))


def read_shards(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read `write_files` output like `read_files`, with each task listing its own shards."""
    hadoop_fs = FileSystem(spark, folder)
    source_uri = hadoop_fs.qualified(folder)
    num_shards = int(hadoop_fs.read_text(f"{folder}/{_SHARD_COUNT_FILE}"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (value for batch in batches for value in batch["id"]):
            arrow_fs, root = _open(f"{source_uri}/{shard_id}")
            file_infos = arrow_fs.get_file_info(
                fs.FileSelector(root, allow_not_found=True, recursive=True)
            )
            matching_paths = (
                f.path
                for f in file_infos
                if f.is_file and f.size and _matches_visible_file(f.base_name, pattern)
            )
            for paths in batched(matching_paths, _FILES_PER_BATCH):
                contents = [_read_bytes(arrow_fs, path) for path in paths]
                yield pa.record_batch({"path": paths, "content": contents})

    shard_ids_df = spark.range(
        0, num_shards, 1, min(num_shards, get_shuffle_partitions(spark))
    )
    return _decode_files(
        shard_ids_df.mapInArrow(read_partition, "path string, content binary")
    )


def _decode_files(files_df: DataFrame) -> DataFrame:
    encoded_name = (
        f"substring_index(replace(path, '{_CONTINUATION_MARKER}', ''), '/', -1)"
    )
    decoded_name = (
        f"coalesce(try_url_decode(replace({encoded_name}, '+', '%2B')), {encoded_name})"
    )
    return files_df.select(
        "path", expr(decoded_name).alias("file_name"), col("content").cast("string")
    )


def _matches_visible_file(name: str, pattern: str) -> bool:
    return fnmatchcase(name, pattern) and not name.startswith(".")


def _read_bytes(arrow_fs: fs.FileSystem, path: str) -> bytes:
    with arrow_fs.open_input_file(path) as stream:
        return stream.read()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme == "file":
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_file_name(name: str) -> str:
    """Percent-encode a file name, splitting it into path segments if it is too long.

    A leading dot or underscore is also encoded, since Spark would treat the file as hidden.
    """
    encoded = quote(name, safe=" ()")
    if encoded.startswith((".", "_")):
        encoded = f"%{ord(encoded[0]):02X}{encoded[1:]}"
    segment_ends = range(len(encoded), 0, -_MAX_SEGMENT_CHARS)
    return _CONTINUATION_MARKER.join(
        encoded[max(end - _MAX_SEGMENT_CHARS, 0) : end]
        for end in reversed(segment_ends)
    )
