"""Extract the main text of web pages by removing boilerplate repeated across a host.

Each page becomes a token stream, with one token per text block and its enclosing elements. The
streams of a host are concatenated, and a suffix array groups their identical long substrings. A
large host spans many suffix arrays, whose page counts are then summed, so the result does not depend
on partitioning. Blocks covered by a substring that occurs on several distinct pages are boilerplate,
and unique blocks are kept.

Repetition alone has two failure modes, both corrected using the markup. Articles share quotations,
so within a page's body only content repeated on most of the host's pages is boilerplate. Comments
and ads may be unique, so blocks that the markup identifies as such are also removed.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    xxhash64,
)

from lapwise.llm.arrays import mix64, sequence_indices
from lapwise.llm.markup import Block, text_blocks
from lapwise.llm.suffix_array import find_long_substrings
from lapwise.llm.tables import stage, unwrap_row, with_struct_fields
from lapwise.llm.text import map_texts, text_or_empty
from lapwise.operators.keys import lookup, salted_lookup_join
from lapwise.runtime import ScratchScope

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_MARKUP_CHARS = 8
_MENU_LINK_SHARE = 0.7
_STREAM_SCHEMA = "struct<tokens: array<bigint>, weights: array<int>>"
_INTERVAL_SCHEMA = "substring bigint, length int, pages bigint, places array<struct<stream: bigint, start: int>>"
_EXTRACTION_SCHEMA = "struct<text: string, n_blocks: int, n_repeated: int>"


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for boilerplate detection.

    A substring counts as long if it has at least ``min_chars`` characters, including a small
    allowance for each block's markup. It is part of the site template if it occurs on at least
    ``site_share`` of the host's distinct pages, and on at least ``site_pages`` pages.
    """

    min_chars: int = 40
    site_share: float = 0.7
    site_pages: int = 10


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Replace ``html`` with its main ``text``: the kept blocks in page order, joined by one space.

    ``n_blocks`` counts all blocks and ``n_repeated`` counts those removed as repeats. Pages are
    never truncated, and null or empty HTML gives an empty text. Pages with a null ``url`` are
    treated as one host. Pages with identical blocks count once, so duplicates do not mark each
    other as boilerplate. All rows are kept, including those with a null or duplicate ``page_id``.
    Existing columns with the output names are replaced. Empty input gives empty output.
    """
    rows = pages.select(
        struct("*").dropFields("html").alias("row"),
        "page_id",
        xxhash64("url", "html").alias("content"),
        lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1)).alias("host"),
        text_or_empty("html").alias("html"),
    )
    with ScratchScope() as scratch:
        repeats = scratch.keep(
            stage(_find_repeats_by_page(rows, rules), {"compression": "zstd"})
        )

    @arrow_udf(_EXTRACTION_SCHEMA)
    def extract(
        html: pa.Array, page_repeats: pa.Array, host_page_counts: pa.Array
    ) -> pa.Array:
        page_inputs = (
            map(lambda scalar: scalar.as_py(), page)
            for page in zip(html, page_repeats, host_page_counts)
        )
        result_type = pa.struct(
            {"text": pa.string(), "n_blocks": pa.int32(), "n_repeated": pa.int32()}
        )
        return pa.array(
            (_extract_page_text(*page, rules) for page in page_inputs), result_type
        )

    joined = lookup(rows, repeats, ["page_id", "content"])
    extracted = with_struct_fields(joined, extract("html", "repeats", "host_pages"))
    return unwrap_row(extracted, "text", "n_blocks", "n_repeated")


def _find_repeats_by_page(rows: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Find the long substrings that each page shares with other pages of the same host."""
    token_stream = map_texts(partial(_tokenize_pages, rules), _STREAM_SCHEMA, "html")
    parsed = with_struct_fields(rows, token_stream).selectExpr(
        "page_id", "content", "host", "tokens", "weights", "xxhash64(tokens) AS digest"
    )
    parsed = stage(parsed)
    deduplicated = parsed.drop("page_id", "content").dropDuplicates(["host", "digest"])
    streams = stage(
        deduplicated.orderBy("host", "digest").withColumn(
            "stream", monotonically_increasing_id()
        )
    )
    intervals = streams.selectExpr(
        "stream", "xxhash64(host) AS host", "tokens", "weights"
    )
    intervals = stage(
        intervals.mapInArrow(partial(_suffix_intervals, rules), _INTERVAL_SCHEMA)
    )
    shared_substrings = (
        intervals.groupBy("substring")
        .agg(F.sum("pages").alias("pages"))
        .filter("pages > 1")
    )
    repeats = stage(
        salted_lookup_join(
            intervals.drop("pages"),
            shared_substrings,
            ["substring"],
            "places[0].stream",
        )
        .selectExpr("inline(places)", "length", "pages")
        .groupBy("stream")
        .agg(expr("collect_list(struct(start, length, pages)) AS repeats"))
    )
    host_page_counts = streams.groupBy("host").agg(count("*").alias("host_pages"))
    streams_with_counts = salted_lookup_join(
        streams.select("host", "digest", "stream"), host_page_counts, ["host"], "digest"
    )
    pages = parsed.select("page_id", "content", "host", "digest").distinct()
    page_repeats = salted_lookup_join(
        pages,
        streams_with_counts.join(repeats, "stream", "left"),
        ["host", "digest"],
        "content",
    )
    return page_repeats.select("page_id", "content", "repeats", "host_pages")


def _tokenize_pages(rules: BoilerplateRules, pages: pa.Array) -> pa.Array:
    streams = [
        (
            [
                xxhash.xxh3_64_intdigest(f"{b.path} {b.text}".encode()) >> 1
                for b in blocks
            ],
            [min(len(block.text) + _MARKUP_CHARS, rules.min_chars) for block in blocks],
        )
        for blocks in map(text_blocks, pages.to_pylist())
    ]
    result_type = pa.struct(
        {"tokens": pa.list_(pa.int64()), "weights": pa.list_(pa.int32())}
    )
    return pa.array(streams, result_type)


def _suffix_intervals(
    rules: BoilerplateRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hash, length, page count and occurrences of each long substring in each batch."""
    for batch in batches:
        bounds = batch["tokens"].offsets.to_numpy()
        page_indices = sequence_indices(np.diff(bounds))
        # XOR in the host hash so that tokens from different hosts in a batch do not match.
        tokens = (
            batch["tokens"].flatten().to_numpy()
            ^ batch["host"].to_numpy()[page_indices]
        ).view("u8")
        weights = batch["weights"].flatten().to_numpy()
        for substrings in find_long_substrings(
            tokens, weights, bounds, rules.min_chars
        ):
            first_starts = substrings.starts[substrings.bounds[:-1]]
            occurrence_pages = page_indices[substrings.starts]
            hashes = np.zeros(len(first_starts), np.uint64)
            for offset in range(substrings.length):
                hashes = mix64(hashes ^ tokens[first_starts + offset])
            substring_page_keys = np.unique(
                sequence_indices(np.diff(substrings.bounds)) * len(batch)
                + occurrence_pages
            )
            occurrences = pa.StructArray.from_arrays(
                [
                    batch["stream"].take(occurrence_pages),
                    (substrings.starts - bounds[occurrence_pages]).astype(np.int32),
                ],
                ["stream", "start"],
            )
            yield pa.record_batch(
                {
                    "substring": hashes.view(np.int64),
                    "length": np.full(len(first_starts), substrings.length, np.int32),
                    "pages": np.bincount(substring_page_keys // len(batch)),
                    "places": pa.ListArray.from_arrays(
                        substrings.bounds.astype(np.int32), occurrences
                    ),
                }
            )


def _extract_page_text(
    html: str, repeats: list[dict] | None, host_page_count: int, rules: BoilerplateRules
) -> tuple[str, int, int]:
    blocks = text_blocks(html)
    page_counts = [1] * len(blocks)
    for repeat in repeats or []:
        for block_idx in range(repeat["start"], repeat["start"] + repeat["length"]):
            page_counts[block_idx] = max(page_counts[block_idx], repeat["pages"])
    template_threshold = max(rules.site_pages, rules.site_share * host_page_count)
    section, container = _find_main_content(blocks, page_counts)
    content_texts, n_repeated = [], 0
    for block, page_count in zip(blocks, page_counts):
        in_body = block.section >= section if section else block.container == container
        if page_count >= (template_threshold if in_body else 2):
            n_repeated += 1
        elif not block.furniture and (
            in_body or (not section and block.link_share < _MENU_LINK_SHARE)
        ):
            content_texts.append(block.text)
    return " ".join(content_texts), len(blocks), n_repeated


def _find_main_content(blocks: list[Block], pages: list[int]) -> tuple[int, int | None]:
    """Return the section rank and fallback container that locate a page's main content.

    The section is the highest-ranked one with at least a third of the page's content score, and the
    container is the highest-scoring one. ``pages`` holds the number of pages each block occurs on.
    """
    section_scores = Counter()
    container_scores = Counter()
    for block, page_count in zip(blocks, pages):
        if not block.furniture:
            score = len(block.text) * (1 - block.link_share) / page_count
            container_scores[block.container] += score
            section_scores.update(dict.fromkeys(range(block.section + 1), score))
    section = max(
        (
            rank
            for rank, score in section_scores.items()
            if 3 * score >= section_scores[0]
        ),
        default=0,
    )
    return section, max(container_scores, key=container_scores.get, default=None)
