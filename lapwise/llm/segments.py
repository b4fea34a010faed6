"""Candidate buckets for an edit-distance join with a threshold relative to the longer line.

Probing per length, segment and shift would be cubic in the threshold. Instead, thresholds are
grouped into *tiers*, each with a segment width that gives all its lines two more segments than
allowed edits. A line is indexed by those segments, so a near-duplicate leaves at least two
unchanged, while unrelated lines rarely match more than one. A shorter line probes with every
substring of that width in the segments' probe windows. Adjacent segments of a tier form a *cell*,
which serves as the partition key.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    encode,
    explode,
    expr,
    length,
    lit,
    pmod,
    xxhash64,
)

from lapwise.llm.tables import stage
from lapwise.runtime import get_shuffle_partitions

UNCHANGED = 2

_CELLS_PER_TIER = 4
# Process cells in several passes so that only part of the text is in shuffle files at a time.
_PASSES = 3
_LAST_SEGMENT = f"(least(head + held, reach + {UNCHANGED}) - 1)"
_SHUFFLE_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def find_shared_segments(
    lines: DataFrame, percent: int, min_edits: int, task_segments: int
) -> DataFrame:
    """Bucket lines by shared segments, returning one row per ``bucket`` and ``node``.

    Segments indexed from the same lines share a bucket, so a near-duplicate produces only a few
    rows regardless of length. ``segments`` counts the line's own segments in the bucket. ``finds``
    counts the positions where the line matches one of the bucket's segments, aligned or not.
    ``leftmost`` and ``rightmost`` are the minimum and maximum match offsets, each relative to the
    segment's earliest indexed position.

    Two lines whose edit distance is within ``percent`` of the longer one's length match on at least
    `UNCHANGED` of its segments, provided that threshold is at least ``min_edits``. If no task gets
    more than ``task_segments`` segments, the text is repartitioned by cell before being exploded
    into probes. Otherwise the probes themselves are shuffled. Supplying line lengths in a ``chars``
    column reduces scans of the text.
    """
    if "chars" not in lines.columns:
        lines = lines.withColumn("chars", length("line"))
    conf = lines.sparkSession.conf
    n_partitions = get_shuffle_partitions(lines.sparkSession)
    pieces = _pieces(lines, percent, min_edits)
    pass_col = pmod("cell", lit(_PASSES)).alias("turn")
    task_sizes = pieces.groupBy(
        pass_col, expr(f"pmod(hash(cell), {n_partitions})")
    ).agg(F.sum("own").alias("n"))
    results = [_join_probes_to_segments(pieces.limit(0), percent, "merge")]
    original_setting = conf.get(_SHUFFLE_BY_ALL_KEYS)
    conf.set(_SHUFFLE_BY_ALL_KEYS, "false")
    try:
        for pass_id, max_task_size in task_sizes.groupBy("turn").max("n").collect():
            batch = pieces.filter(pass_col == pass_id)
            if max_task_size <= task_segments:
                matches = _join_probes_to_segments(
                    batch.repartition(n_partitions, "cell"), percent, "shuffle_hash"
                )
            else:
                matches = _join_probes_to_segments(batch, percent, "merge")
            results.append(
                stage(matches).withColumn("bucket", xxhash64("bucket", lit(pass_id)))
            )
    finally:
        conf.set(_SHUFFLE_BY_ALL_KEYS, original_setting)
    return reduce(DataFrame.union, results)


def _edit_tier_sql(edits: str) -> str:
    """Build SQL that maps thresholds to consecutive tier ids by their three leading bits."""
    shift = f"greatest(length(bin({edits})) - 3, 0)"
    return f"4 * {shift} + shiftright({edits}, {shift})"


def _probe_window_sql(segment: str, edits: str) -> tuple[str, str]:
    """Build SQL for a segment's first and last probe position in a line of equal or shorter length.

    Scanning left to right, the running edit count drops below the running segment count only at an
    unchanged segment. This first happens at a segment ``n`` preceded by ``n`` edits, and next at one
    preceded by ``n - 1``. Only those edits can shift the segment, and the remaining edits must
    compensate for any shift to the right.
    """
    remaining_edits = f"{edits} + {UNCHANGED - 1} - {segment}"
    return (
        f"({segment} * width - least({segment}, {edits}))",
        f"({segment} * width + least({segment}, {remaining_edits}))",
    )


def _pieces(lines: DataFrame, percent: int, min_edits: int) -> DataFrame:
    """Extract each line's substring (``piece``) to probe for each ``cell``.

    The substring covers every position where the cell's segments from a line at least as long can
    match. The cell has ``held`` segments starting at index ``head``, of which the line indexes
    ``own``. ``lead`` is the substring's offset in code points.
    """
    tiers = f"sequence({_edit_tier_sql(f'greatest(edits, {min_edits})')}, {_edit_tier_sql('reach')})"
    n_indexed = f"greatest(least(held, edits + {UNCHANGED} - head), 0)"
    return (
        lines.selectExpr("node", "make_valid_utf8(line) AS line", "chars")
        .selectExpr(
            "*",
            f"{_edit_limit_sql(percent)} AS edits",
            f"{_max_candidate_edits_sql(percent)} AS reach",
        )
        .selectExpr("*", f"explode(if(reach >= {min_edits}, {tiers}, array())) AS tier")
        .selectExpr(
            "*",
            "if(tier < 8, tier, shiftleft(4 + tier % 4, int(tier div 4) - 1)) AS fewest",
            f"int(100L * fewest div ({percent}L * (fewest + {UNCHANGED}))) AS width",
            f"int(fewest div {_CELLS_PER_TIER}) + 1 AS held",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, int((reach + {UNCHANGED - 1}) div held))) AS part",
        )
        .selectExpr(
            "*",
            "part * held AS head",
            f"{_probe_window_sql('head', 'reach')[0]} AS lead",
            f"least({_probe_window_sql(_LAST_SEGMENT, 'reach')[1]} + width, chars) AS stop",
        )
        .filter("stop - lead >= width")
        .selectExpr(
            *(
                "node",
                "hash(tier, part) AS cell",
                "chars",
                "head",
                "held",
                "width",
                "lead",
            ),
            f"if(edits < fewest, 0, {n_indexed}) AS own",
            "substring(line, lead + 1, stop - lead) AS piece",
        )
    )


def _edit_limit_sql(percent: int) -> str:
    return f"int(chars * {percent}L div 100)"


def _max_candidate_edits_sql(percent: int) -> str:
    """Build SQL for the edit limit of the longest candidate that a line can match."""
    return f"int(chars * {percent}L div {100 - percent})"


def _range_bitmask_sql(lower: str, upper: str) -> str:
    """Build SQL for a 32-bit mask with the `_bit_index_sql` bit of each value in a short range."""
    n_bits = f"int(floor(({upper}) / held) - floor(({lower}) / held)) + 1"
    mask = f"shiftleft(shiftleft(1L, {n_bits}) - 1, {_bit_index_sql(lower)})"
    return f"(({mask} | shiftright({mask}, 32)) & {2**32 - 1}L)"


def _bit_index_sql(value: str) -> str:
    return f"int(floor(({value}) / held) & 31)"


def _probe_starts(pieces: DataFrame, percent: int) -> DataFrame:
    """Explode each piece into one row per ``start`` position in its cell's probe windows."""
    window_start, window_end = _probe_window_sql("segment", "reach")
    first_unprobed = (
        f"if(segment = head, 0, {_probe_window_sql('(segment - 1)', 'reach')[1]} + 1)"
    )
    return (
        pieces.withColumn("reach", expr(_max_candidate_edits_sql(percent)))
        .selectExpr("*", f"explode(sequence(head, {_LAST_SEGMENT})) AS segment")
        .withColumn("low", expr(f"greatest({window_start}, {first_unprobed})"))
        .withColumn("high", expr(f"least({window_end}, chars - width)"))
        .selectExpr(
            "*", "explode(if(low <= high, sequence(low, high), array())) AS start"
        )
    )


def _join_probes_to_segments(
    pieces: DataFrame, percent: int, strategy: str
) -> DataFrame:
    """Join probes to one row per distinct segment, avoiding pairwise fan-out on frequent segments.

    A segment's ``room`` is a bitmask of the line lengths and segment positions possible in a
    near-duplicate of its lines. Most coincidental matches fail one of these two filters.
    """
    # Wrap in `explode` so the value is computed once, however many downstream rows use it.
    utf32_pieces = pieces.withColumn("piece", explode(array(encode("piece", "UTF-32"))))
    gram_bytes = "substring(piece, 4 * (start - lead) + 1, 4 * width)"
    gram_hash = f"int(shiftright(xxhash64({gram_bytes}), 32)) AS gram"
    length_mask = _range_bitmask_sql(f"chars - {_edit_limit_sql(percent)}", "chars")
    position_mask = _range_bitmask_sql(
        *_probe_window_sql("segment", _edit_limit_sql(percent))
    )
    segment_index = (
        utf32_pieces.selectExpr(
            "*", "explode(if(own > 0, sequence(0, own - 1), array())) AS nth"
        )
        .selectExpr("*", "head + nth AS segment", "segment * width AS start")
        .groupBy("cell", expr(gram_hash))
        .agg(
            F.min("node").alias("lowest"),
            F.max("node").alias("highest"),
            F.min("start").alias("leftmost"),
            F.max("start").alias("rightmost"),
            expr("count(*) AS n"),
            expr(f"bit_or({length_mask} | shiftleft({position_mask}, 32)) AS room"),
        )
    )
    is_indexed = (
        "start >= head * width AND start < (head + own) * width AND start % width = 0"
    )
    probes = _probe_starts(utf32_pieces, percent).selectExpr(
        "node", "cell", gram_hash, "start", "chars", "held", f"int({is_indexed}) AS hit"
    )
    # Use null-safe equality, or Spark would add a null filter on the probe side and shuffle it again.
    mask_filter = f"(getbit(room, {_bit_index_sql('chars')}) & getbit(room, 32 + {_bit_index_sql('start')})) <=> 1"
    probe_row = "struct(node, hit, start - leftmost AS low, start - leftmost AS high)"
    # Self-matches of a segment's sole owner are filtered out, so matching probes emit its row.
    owner_row = (
        "struct(lowest AS node, 1 AS hit, 0 AS low, rightmost - leftmost AS high)"
    )
    return (
        probes.join(segment_index.hint(strategy), ["cell", "gram"])
        .filter(f"(node != lowest OR node != highest) AND {mask_filter}")
        .selectExpr(
            "xxhash64(lowest, highest, n) AS bucket",
            f"inline(if(lowest = highest, array({probe_row}, {owner_row}), array({probe_row})))",
        )
        .groupBy("bucket", "node")
        .agg(
            F.sum("hit").alias("segments"),
            expr("count(*) AS finds"),
            F.min("low").alias("leftmost"),
            F.max("high").alias("rightmost"),
        )
    )
