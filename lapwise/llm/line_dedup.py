"""Exact and fuzzy line-level deduplication using only the DataFrame API.

Each line is split into ``max_edits + 1`` segments, so any line within the edit limit contains at
least one of them unchanged. Segments are indexed by line length and segment number, and each line
probes the index with only the substrings that could match given its length (Li, Deng, Wang and
Feng, "Pass-Join", 2011). Lines that share an index key, or *bucket*, are candidate pairs and are
verified with banded bit-parallel edit distance.

Longer lines have a higher edit limit. Their buckets come from `segments`, and they are verified
along the diagonals reachable within that limit.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    encode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    split,
)

from lapwise.llm.buckets import join_within_buckets, round_ranges
from lapwise.llm.edit_distance import pair_parities, within_edits, within_many_edits
from lapwise.llm.segments import find_shared_segments
from lapwise.llm.tables import stage, unwrap_row
from lapwise.operators.keys import lookup, salted_lookup_join
from lapwise.runtime import ScratchScope, get_shuffle_partitions

_PADDING = r"' \t\r'"
_SAMPLED_LINES_PER_TASK = 50
_SAMPLED_WHEN_FREQUENT = 20
# At 4 KiB per bitmap, this caps the broadcast at 64 MiB and covers half a billion lines.
_BROADCAST_BITMAPS = 1 << 14
_LISTED_BUCKETS = 8


@dataclass(frozen=True)
class LineDedupRules:
    """Matching thresholds and tuning options for line deduplication.

    Two lines are duplicates if their edit distance is at most ``max_edits`` or ``edit_percent`` of
    the longer line's length, whichever is greater. Lines shorter than ``min_chars`` must match
    exactly.

    The other three options only affect performance: a bucket with more than ``bucket_lines`` short
    lines is split on the lines' remaining text, up to ``max_recuts`` times, and each task holds at
    most ``task_segments`` segments of longer lines in memory.
    """

    max_edits: int = 2
    min_chars: int = 12
    bucket_lines: int = 2048
    max_recuts: int = 4
    edit_percent: int = 5
    task_segments: int = 3_000_000

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_chars:
            raise ValueError("max_edits must be at least 0 and below min_chars")
        if not 0 <= self.edit_percent <= 50:
            raise ValueError("edit_percent must be from 0 to 50")


def dedup_lines(docs: DataFrame, rules: LineDedupRules = LineDedupRules()) -> DataFrame:
    """Remove from ``text`` every line that duplicates an earlier line anywhere in the corpus.

    Lines are ordered by ``doc_id``, then by position in the text. An earlier line counts as a match
    even if it is itself removed. Whole lines are compared by code point after trimming spaces, tabs
    and carriage returns. Blank lines are preserved. The added columns count non-blank lines:
    ``n_lines`` in total, ``n_exact`` exact duplicates and ``n_near`` near-duplicates removed.

    Null and empty texts are unchanged. Null ids sort last, and ties on id are broken by a hash of
    the text. Duplicate rows are treated as one document and all get the same result. Existing
    columns with the output names are overwritten. Empty input produces empty output.
    """
    rows = docs.selectExpr(
        "struct(*) AS row",
        f"coalesce(doc_id, {2**63 - 1}) AS doc",
        "xxhash64(text) AS variant",
    )
    with ScratchScope() as scratch:
        lines = stage(_distinct_lines(rows))
        near_duplicates = _find_near_duplicates(lines, rules).withColumn(
            "near", lit(True)
        )
        doc_results = (
            lines.join(near_duplicates, "node", "left")
            .groupBy("place.doc", "place.variant")
            .agg(
                expr("collect_list(place.line_no) FILTER (WHERE near IS NULL) AS kept"),
                expr("count(near) AS n_near"),
            )
        )
        doc_results = scratch.keep(stage(doc_results))
    return _rebuild_documents(rows.join(doc_results, ["doc", "variant"], "left"))


def _distinct_lines(rows: DataFrame) -> DataFrame:
    """Return distinct lines with first position (``place``), length (``chars``) and ``node`` id."""
    return (
        rows.selectExpr(
            "doc", "variant", r"posexplode(split(row.text, '\n')) AS (line_no, raw)"
        )
        .selectExpr(
            "struct(doc, variant, line_no) AS place", f"btrim(raw, {_PADDING}) AS line"
        )
        .groupBy("line")
        .agg(F.min("place").alias("place"))
        .filter("line != ''")
        .withColumns({"chars": length("line"), "node": monotonically_increasing_id()})
    )


def _rebuild_documents(rows: DataFrame) -> DataFrame:
    is_blank = f"ltrim({_PADDING}, line) = ''"
    blanks_sql = f"array_compact(transform(raw, (line, n) -> if({is_blank}, n, NULL)))"
    text_sql = (
        r"array_join(transform(sort_array(concat(kept, blanks)), n -> raw[n]), '\n')"
    )
    rebuilt = (
        rows.withColumn("raw", split("row.text", "\n"))
        .withColumns(
            {"blanks": expr(blanks_sql), "kept": expr("coalesce(kept, array())")}
        )
        .select(
            col("row").withField("text", expr(text_sql)).alias("row"),
            expr(
                "coalesce(bigint(array_size(raw) - array_size(blanks)), 0) AS n_lines"
            ),
            expr("coalesce(n_near, 0) AS n_near"),
            expr("array_size(kept) AS n_kept"),
        )
        .withColumn("n_exact", expr("n_lines - n_kept - n_near"))
    )
    return unwrap_row(rebuilt, "n_lines", "n_exact", "n_near")


def _find_near_duplicates(lines: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return the ``node`` id of each line within the edit limit of an earlier line."""
    eligible = lines.filter(f"chars >= {rules.min_chars}")
    short_lines = stage(
        eligible.filter(
            f"{_relative_edit_limit_sql('chars', rules)} <= {rules.max_edits}"
        )
    )
    return (
        _match_within_edit_percent(eligible, rules)
        .union(_match_within_max_edits(short_lines, rules))
        .distinct()
    )


def _relative_edit_limit_sql(chars: str, rules: LineDedupRules) -> str:
    return f"int({chars} * {rules.edit_percent}L div 100)"


def _match_within_edit_percent(lines: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Find near-duplicates among pairs whose longer line has an edit limit above ``max_edits``.

    A matching pair must share two segments. The join condition checks this, so the many pairs with
    only one phrase in common are never shuffled or materialized. It also prunes pairs whose shared
    text is at such different offsets that aligning it and covering the remaining length difference
    would exceed the edit limit.
    """
    with ScratchScope() as scratch:
        line_buckets = scratch.keep(stage(_collect_buckets_by_line(lines, rules)))
    edit_limit = _relative_edit_limit_sql(
        "greatest(seeker.chars, partner.chars)", rules
    )
    second_match = (
        "{0}.segments > 0 AND arrays_overlap({0}.further_own, {1}.further) IS NOT FALSE"
    )
    offset_filter = (
        "2 * ({0}.leftmost - {1}.rightmost) - ({0}.chars - {1}.chars) <= " + edit_limit
    )
    join_condition = f"""abs(seeker.chars - partner.chars) <= {edit_limit} AND partner.place < seeker.place
        AND {offset_filter.format("seeker", "partner")} AND {offset_filter.format("partner", "seeker")}
        AND if(seeker.chars > partner.chars,
            {second_match.format("seeker", "partner")}, {second_match.format("partner", "seeker")})"""
    duplicates = lines.select("node").limit(0)
    for round_range in round_ranges(
        _explode_bucket_lists(line_buckets).agg(F.max("size")).first()[0] or 0
    ):
        candidates = line_buckets.filter(
            f"element_at(buckets, -1).size > {round_range.start}"
        )
        queries = candidates.join(duplicates, "node", "left_anti")
        joined = join_within_buckets(
            _explode_bucket_lists(queries),
            _explode_bucket_lists(candidates),
            round_range,
            join_condition,
        )
        with ScratchScope() as scratch:
            pairs = stage(
                joined.groupBy("seeker.node", expr("partner.node AS other")).agg(
                    expr("sum(least(seeker.finds, partner.finds)) AS shared")
                )
            )
            if not pairs.isEmpty():
                duplicates = duplicates.union(
                    scratch.keep(stage(_verify_candidates(pairs, lines, edit_limit)))
                )
    return duplicates


def _collect_buckets_by_line(lines: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return lines with at least two segment matches, with ``buckets`` in ascending size order."""
    shared = find_shared_segments(
        lines, rules.edit_percent, rules.max_edits + 1, rules.task_segments
    )
    bucket_sizes = shared.groupBy("bucket").agg(expr("count(*) AS size"))
    entry_sql = "struct(size, bucket, segments, finds, leftmost, rightmost)"
    return (
        lookup(shared, bucket_sizes, ["bucket"], "inner")
        .groupBy("node")
        .agg(expr(f"sort_array(collect_list({entry_sql})) AS buckets"))
        .filter("array_size(buckets) > 1 OR buckets[0].finds > 1")
        .join(lines.select("node", "place", "chars"), "node")
    )


def _explode_bucket_lists(line_buckets: DataFrame) -> DataFrame:
    """Explode to one row per line and bucket, with fingerprints for detecting a second match.

    A pair is generated in its smallest shared bucket, so ``further`` only holds fingerprints of
    later buckets, plus the current one if the line occurs in it more than once. A line's largest
    bucket is skipped unless it occurs there more than once. ``further_own`` is the subset for the
    line's own segments. If too many buckets remain to list, both arrays are null and all pairs
    proceed to verification.
    """
    fingerprint_sql = "int(shiftright(entry.bucket, 32)) | 1"

    def remaining_buckets_sql(array_col: str, count_col: str) -> str:
        slice_sql = (
            f"slice({array_col}, n + if({count_col} > 1, 1, 2), {_LISTED_BUCKETS})"
        )
        return f"if(array_size({array_col}) - n > {_LISTED_BUCKETS}, NULL, {slice_sql})"

    own_buckets_sql = f"if(segments > 0, array_remove({remaining_buckets_sql('own_tags', 'segments')}, 0), array())"
    return (
        line_buckets.selectExpr(
            "*",
            f"transform(buckets, entry -> {fingerprint_sql}) AS tags",
            f"transform(buckets, entry -> if(entry.segments > 0, {fingerprint_sql}, 0)) AS own_tags",
        )
        .selectExpr("*", "posexplode(buckets) AS (n, member)")
        .selectExpr("node", "place", "chars", "tags", "own_tags", "n", "member.*")
        .filter("n + 1 < array_size(tags) OR finds > 1")
        .selectExpr(
            *("node", "place", "chars", "bucket", "size"),
            *("segments", "finds", "leftmost", "rightmost"),
            f"{remaining_buckets_sql('tags', 'finds')} AS further",
            f"{own_buckets_sql} AS further_own",
        )
    )


def _verify_candidates(
    pairs: DataFrame, lines: DataFrame, edit_limit: str
) -> DataFrame:
    """Return each ``node`` within ``edit_limit`` of any ``other``, trying top candidates first."""
    candidate_lines = _semi_join_nodes(
        lines, pairs.selectExpr("explode(array(node, other)) AS node")
    )
    texts = stage(
        candidate_lines.selectExpr("node", "make_valid_utf8(line) AS line", "chars")
    )

    def verify_pairs(candidate_pairs: DataFrame) -> DataFrame:
        return stage(
            candidate_pairs.toDF("later", "earlier")
            .repartition(get_shuffle_partitions(lines.sparkSession))
            .join(texts.alias("partner"), expr("earlier = partner.node"))
            .join(texts.alias("seeker"), expr("later = seeker.node"))
            .filter(within_many_edits("seeker.line", "partner.line", edit_limit))
            .selectExpr("later AS node")
            .distinct()
        )

    top_pairs = pairs.groupBy("node").agg(
        expr("max_by(other, struct(shared, other)) AS other")
    )
    duplicates = verify_pairs(top_pairs)
    remaining_pairs = pairs.join(duplicates, "node", "left_anti").join(
        top_pairs, ["node", "other"], "left_anti"
    )
    return duplicates.union(verify_pairs(remaining_pairs.drop("shared")))


def _match_within_max_edits(lines: DataFrame, rules: LineDedupRules) -> DataFrame:
    candidates = _semi_join_nodes(lines, _find_candidate_lines(lines, rules))
    candidates = stage(candidates.withColumn("parities", expr(pair_parities("line"))))
    members = _bucket_members(candidates, rules)
    is_duplicate = f"""if(
        (seeker.indexed OR partner.indexed)
        AND bit_count(seeker.parities ^ partner.parities) <= {4 * rules.max_edits}
        AND partner.place < seeker.place,
        {within_edits("seeker.line", "partner.line", rules.max_edits)}, false)"""
    duplicates = lines.select("node").limit(0)
    for round_range in round_ranges(members.agg(F.max("size")).first()[0] or 0):
        matches = join_within_buckets(
            members.join(duplicates, "node", "left_anti"),
            members,
            round_range,
            is_duplicate,
        )
        duplicates = duplicates.union(stage(matches.select("seeker.node").distinct()))
    return duplicates


def _semi_join_nodes(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Semi-join on ``node`` using bitmaps, broadcast when small enough to avoid shuffling text."""
    page = expr("bitmap_bucket_number(node)")
    bitmap_agg = expr("bitmap_construct_agg(bitmap_bit_position(node)) AS bits")
    bitmaps = stage(nodes.groupBy(page.alias("page")).agg(bitmap_agg))
    if bitmaps.count() <= _BROADCAST_BITMAPS:
        bitmaps = broadcast(bitmaps)
    byte_sql = "int(conv(hex(substring(bits, int(bit div 8) + 1, 1)), 16, 10))"
    keyed_lines = lines.withColumns(
        {"page": page, "bit": expr("bitmap_bit_position(node)")}
    )
    matched = keyed_lines.join(bitmaps, "page").filter(
        f"getbit({byte_sql}, int(bit % 8)) = 1"
    )
    return matched.select(lines.columns)


def _init_segment_state(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "node",
        "make_valid_utf8(line) AS rest",
        "0L AS bucket",
        "true AS indexed",
        "CAST(array() AS array<struct<start: int, width: int>>) AS cuts",
    )


def _generate_probes(
    members: DataFrame, max_edits: int, only_segments: bool = False
) -> DataFrame:
    """Generate bucket keys from ``rest``, the text remaining after a line's ``cuts`` are removed.

    Each line probes for lines of equal length or up to ``max_edits`` shorter. Segment ``n`` can be
    the first unchanged segment only if it shifted by at most ``n`` and enough edits remain to cover
    the length difference after it. Probes for a line's own segments are marked ``indexed``.
    Substrings are taken from UTF-32, which allows constant-time access by code point.
    """
    n_segments = max_edits + 1
    probe_specs = ", ".join(
        f"struct({length_diff} AS shorter, {segment}L AS segment, {shift} AS shift)"
        for length_diff, segment, shift in product(
            range(n_segments), range(n_segments), range(-n_segments, n_segments)
        )
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
        if length_diff == shift == 0 or not only_segments
    )
    return (
        members.withColumn("rest", encode("rest", "UTF-32"))
        .selectExpr("*", f"inline(array({probe_specs}))")
        .selectExpr(
            "*",
            "octet_length(rest) div 4 - shorter AS span",
            f"int(span * segment div {n_segments}) + shift + 1 AS start",
            f"int(span * (segment + 1) div {n_segments} - span * segment div {n_segments}) AS width",
        )
        .selectExpr(
            "node",
            "xxhash64(bucket, span, segment, substring(rest, 4 * start - 3, 4 * width)) AS bucket",
            "indexed AND shorter = 0 AND shift = 0 AS indexed",
            "array_append(cuts, struct(start, width)) AS cuts",
        )
    )


def _find_candidate_lines(lines: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Find the few lines that share a bucket with another line, without shuffling text.

    Hot keys detected by sampling would skew the join, so their lines become candidates
    unconditionally. This only adds candidates and never changes the final result.
    """
    probes = _generate_probes(_init_segment_state(lines), rules.max_edits)
    index = (
        _generate_probes(
            _init_segment_state(lines), rules.max_edits, only_segments=True
        )
        .groupBy("bucket")
        .agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
    )
    rekeyed_probes = probes.withColumn(
        "frequent", _is_hot_bucket(lines, rules)
    ).selectExpr("node", "frequent", "if(frequent, node, bucket) AS bucket")
    candidates = rekeyed_probes.join(index, "bucket", "left").filter(
        "frequent OR node != lowest OR node != highest"
    )
    return candidates.selectExpr("explode(array(node, coalesce(lowest, node))) AS node")


def _is_hot_bucket(lines: DataFrame, rules: LineDedupRules) -> Column:
    sample_size = _SAMPLED_LINES_PER_TASK * get_shuffle_partitions(lines.sparkSession)
    sample = lines.sample(sample_size / max(lines.count(), sample_size), seed=0)
    counts = (
        _generate_probes(_init_segment_state(sample), rules.max_edits)
        .groupBy("bucket")
        .count()
    )
    hot_buckets = counts.filter(f"count >= {_SAMPLED_WHEN_FREQUENT}").collect()
    return col("bucket").isin([row.bucket for row in hot_buckets])


def _bucket_members(candidates: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return the members and ``size`` of each bucket with an indexed line and at least one other.

    Two lines that match when aligned on a shared segment still match once it is removed. An
    oversized bucket, such as one for a template's fixed text, can therefore be split by rebucketing
    its lines on their remaining text.
    """
    remainder_sql = (
        "reduce(cuts, line, (rest, cut) -> overlay(rest, '', cut.start, cut.width))"
    )
    levels = []
    to_split = _init_segment_state(candidates)
    for splits_left in range(rules.max_recuts, -1, -1):
        probes = _generate_probes(to_split, rules.max_edits)
        can_split = f"min(element_at(cuts, -1).width) > {rules.max_edits + 1} AND {splits_left > 0}"
        bucket_stats = (
            probes.groupBy("bucket")
            .agg(
                expr("count(*) AS size"),
                expr("bool_or(indexed) AND min(node) < max(node) AS shared"),
                expr(f"count(*) > {rules.bucket_lines} AND {can_split} AS crowded"),
            )
            .filter("shared")
        )
        members = stage(
            salted_lookup_join(probes, bucket_stats, ["bucket"], "node").join(
                candidates, "node"
            )
        )
        levels.append(members.filter("NOT crowded"))
        to_split = members.filter("crowded").withColumn("rest", expr(remainder_sql))
        if to_split.isEmpty():
            break
    return reduce(DataFrame.union, levels).drop("cuts", "shared", "crowded")
