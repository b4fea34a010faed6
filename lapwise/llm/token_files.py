"""Storage for a corpus as a flat array of token ids, with Elias-Fano encoded document boundaries.

The folder contains ``manifest.json``, written last, and ``segments/``, with one Parquet file per
shard. Parquet is only a container format, used for Spark's commit protocol and file system support.
Each row is a *segment*: consecutive whole documents, with their token ids concatenated as
little-endian unsigned integers and their boundaries stored as an `elias_fano` sequence. A segment's
document and token offsets are relative to its shard, and the manifest records the size of each
shard. No explicit per-document offset is stored.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import astuple
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from lapwise.llm import elias_fano
from lapwise.llm.arrays import bounds_of, batch_slices
from lapwise.llm.text import chunk_slices, text_or_empty
from lapwise.llm.tokenizing import Encoder, TokenizerFile
from lapwise.sources.filesystem import FileSystem

SEGMENT_TOKENS = 1 << 18
_BATCH_BYTES = 24 << 20

_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "first_doc": pa.int64(),
        "first_token": pa.int64(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "boundaries": pa.binary(),
        "ids": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "position": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort last. Rows with
    a duplicate ``doc_id`` are all written, ordered by a hash of their text. A text longer than a
    segment gets its own segment. Other columns are ignored, and empty input produces an empty
    corpus. The folder must not already contain a corpus.
    """
    spark = docs_df.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    id_type = "<u2" if max(tokenizer.id_limit - 1, end_id) < 1 << 16 else "<u4"
    order_by = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    tokenizer_broadcast = spark.sparkContext.broadcast({"file": astuple(tokenizer)})
    segments_df = texts_df.orderBy(*order_by).mapInArrow(
        partial(_encode_shard, tokenizer_broadcast, end_id, id_type, segment_tokens),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    segments_df.write.parquet(f"{folder}/segments", compression="zstd")

    size_aggs = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
    shards = _read_segments(spark, folder).groupBy("shard").agg(*size_aggs).collect()
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(tokenizer.definition.encode()).hexdigest(),
        "shards": [shard.asDict() for shard in sorted(shards)],
    }
    FileSystem(spark, folder).create_text(
        f"{folder}/manifest.json", json.dumps(manifest)
    )


def read_tokens(
    spark: SparkSession, folder: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the documents at positions ``[start, stop)``, decoding only their segments.

    Each row has the ``doc_id``, its ``position``, its ``start`` offset in the full token array,
    ``n_tokens``, and the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    manifest = json.loads(
        FileSystem(spark, folder).read_text(f"{folder}/manifest.json")
    )
    sizes = np.zeros(
        (2, 1 + max((s["shard"] for s in manifest["shards"]), default=0)), np.int64
    )
    for shard in manifest["shards"]:
        sizes[:, shard["shard"]] = shard["n_docs"], shard["n_tokens"]
    docs_before, tokens_before = map(bounds_of, sizes)
    doc_range = range(start, docs_before[-1] if stop is None else stop)
    first_shard, last_shard = (
        np.searchsorted(docs_before, [doc_range.start, doc_range.stop - 1], "right") - 1
    )
    decode = partial(
        _decode_segments, manifest["id_type"], docs_before, tokens_before, doc_range
    )
    segments_df = _read_segments(spark, folder).where(
        f"shard BETWEEN {first_shard} AND {last_shard}"
    )
    return segments_df.mapInArrow(decode, from_arrow_schema(_DOCUMENT_SCHEMA))


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{folder}/segments"
    )


def _get_worker_encoder(shared: Broadcast) -> Encoder:
    """Return the worker's encoder, stored on the broadcast so its cache persists across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(TokenizerFile(*shared.value["file"]))
    return shared.value["encoder"]


def _encode_shard(
    shared: Broadcast,
    end_id: int,
    id_type: str,
    segment_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_docs, n_tokens = 0, 0
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], _BATCH_BYTES)
    ):
        ids, bounds = _get_worker_encoder(shared).encode(docs["text"])
        ids = np.insert(ids.astype(id_type), bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        for doc_slice in batch_slices(np.diff(bounds), segment_tokens):
            segment_bounds = bounds[doc_slice.start : doc_slice.stop + 1]
            segment = {
                "shard": TaskContext.get().partitionId(),
                "first_doc": n_docs + doc_slice.start,
                "first_token": n_tokens + segment_bounds[0],
                "n_docs": len(segment_bounds) - 1,
                "n_tokens": segment_bounds[-1] - segment_bounds[0],
                "doc_ids": docs["doc_id"][doc_slice].to_pylist(),
                "boundaries": elias_fano.encode(segment_bounds - segment_bounds[0]),
                "ids": ids[segment_bounds[0] : segment_bounds[-1]].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)
        n_docs = n_docs + len(docs)
        n_tokens = n_tokens + len(ids)


def _decode_segments(
    id_type: str,
    docs_before: np.ndarray,
    tokens_before: np.ndarray,
    wanted: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for segment in (row for batch in batches for row in batch.to_pylist()):
        doc_offset = int(docs_before[segment["shard"]]) + segment["first_doc"]
        first = max(wanted.start - doc_offset, 0)
        stop = min(wanted.stop - doc_offset, segment["n_docs"])
        if first >= stop:
            continue
        bounds = elias_fano.EliasFano(segment["boundaries"]).select(first, stop + 1)
        ids = np.frombuffer(segment["ids"], id_type)
        documents = {
            "doc_id": segment["doc_ids"][first:stop],
            "position": doc_offset + np.arange(first, stop),
            "start": tokens_before[segment["shard"]]
            + segment["first_token"]
            + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": [
                ids[start:end].astype("<u4").tobytes()
                for start, end in pairwise(bounds)
            ],
        }
        yield pa.RecordBatch.from_pydict(documents, _DOCUMENT_SCHEMA)
