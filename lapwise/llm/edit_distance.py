"""Bounded Levenshtein distance, implemented entirely as Spark SQL expressions."""

MAX_EDITS = 30
_PART_CHARS = 6


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def within_edits(first: str, second: str, limit: int) -> str:
    """Build a SQL predicate for a Levenshtein distance of at most ``limit``, in code points.

    The common prefix and suffix do not affect the distance and are stripped first.
    """
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(
            f"The limit must be from 0 to {MAX_EDITS}, so that the band fits a word"
        )
    min_length = f"least(length({first}), length({second}))"
    prefix_length = _common_length_sql("left", first, second, min_length)
    suffix_length = _common_length_sql("right", first, second, f"{min_length} - head")
    row_chars, column_chars = (
        f"array_remove(split(substring({text}, head + 1, length({text}) - head - tail), ''), '')"
        for text in (first, second)
    )
    distance = _let(
        "row_chars",
        row_chars,
        _let("column_chars", column_chars, _banded_distance_sql(limit)),
    )
    predicate = f"{_let('head', prefix_length, _let('tail', suffix_length, distance))} <= {limit}"
    return f"if(abs(length({first}) - length({second})) > {limit}, false, {predicate})"


def within_many_edits(first: str, second: str, limit: str) -> str:
    """Like `within_edits`, but ``limit`` is a SQL expression and may be arbitrarily large.

    A lower bound filters out dissimilar strings first. The helper expressions read the UTF-32
    strings as ``ours`` and ``theirs``, their length difference in code points (``theirs`` minus
    ``ours``) as ``gap``, and the limit as ``most``.
    """
    predicate = f"abs(gap) <= most AND {_edit_lower_bound_sql()} <= most AND {_diagonal_search_sql()}"
    predicate = _let(
        "gap", "shiftright(octet_length(theirs) - octet_length(ours), 2)", predicate
    )
    predicate = _let(
        "theirs",
        f"encode({second}, 'UTF-32')",
        _let("most", f"int({limit})", predicate),
    )
    return _let("ours", f"encode({first}, 'UTF-32')", predicate)


def _edit_lower_bound_sql() -> str:
    """Build SQL that counts the disjoint segments of ``ours`` with no nearby match in ``theirs``.

    Each needs at least one edit, so the count is a lower bound on the distance. A segment can shift
    only as far as the remaining edits can still cover the length difference. Matching starts at its
    fourth byte, because the first three are mostly zeros, which match anywhere.
    """
    segment_bytes = 4 * _PART_CHARS
    search_window = (
        f"substring(theirs, greatest(at - back, 1), 4 * most + {segment_bytes})"
    )
    is_missing = f"int(NOT contains({search_window}, substring(ours, at + 3, {segment_bytes - 3})))"
    missing_count = f"""reduce(sequence(1, octet_length(ours) + 1, {segment_bytes}), 0,
        (lost, at) -> if(lost > most, lost, lost + {is_missing}))"""
    return _let("back", "4 * shiftright(most - gap, 1)", missing_count)


def _diagonal_search_sql() -> str:
    """Build SQL that checks whether the edit distance is within the limit ``most``.

    The number of steps depends only on the number of edits. For each edit count, the frontier
    ``front`` holds the furthest reachable byte of ``ours`` on every diagonal that can still reach
    the end (Ukkonen, "Algorithms for approximate string matching", 1985). It becomes null once the
    end is reached.
    """

    def min_diagonal_sql(edits: str) -> str:
        return f"greatest(-({edits}), gap - most + {edits})"

    diagonals = "sequence(low - was, least(edits, gap + most - edits) - was)"
    position_after_edit = (
        "greatest(get(front, n - 1), greatest(get(front, n), get(front, n + 1)) + 4)"
    )
    next_frontier = f"transform(transform({diagonals}, n -> {position_after_edit}), (at, n) -> {_extend_match_sql('4 * (low + n)')})"
    step = _let(
        "moved",
        next_frontier,
        "if(get(moved, gap - low) > octet_length(ours), NULL, moved)",
    )
    step = _let(
        "was",
        min_diagonal_sql("edits - 1"),
        _let("low", min_diagonal_sql("edits"), step),
    )
    return f"""reduce(sequence(0, most), array(-3),
        (front, edits) -> if(front IS NULL, NULL, {step})) IS NULL"""


def _extend_match_sql(shift: str) -> str:
    """Build SQL for the byte position of the first mismatched code point at or after ``at``.

    ``ours`` is compared with ``theirs`` at an offset of ``shift`` bytes.
    """

    def substrings_equal_sql(start: str, size: str | int) -> str:
        return f"substring(ours, {start}, {size}) = substring(theirs, {start} + {shift}, {size})"

    early_exits = " ".join(
        f"WHEN NOT {substrings_equal_sql('at', size + 4)} THEN at + {size}"
        for size in (0, 4, 8, 12)
    )
    step_size = "shiftleft(1, power)"
    max_power = (
        f"if({substrings_equal_sql('at', 1 << 7)}, int(log2(octet_length(ours))), 6)"
    )
    binary_search = f"""reduce(sequence({max_power}, 2, -1), at,
        (upto, power) -> if({substrings_equal_sql("upto", step_size)}, upto + {step_size}, upto))"""
    return f"CASE {early_exits} WHEN at > octet_length(ours) THEN at ELSE {binary_search} END"


def _common_length_sql(side: str, first: str, second: str, max_length: str) -> str:
    """Build a SQL binary search for the common prefix or suffix length, in code points.

    ``side`` is ``left`` for the prefix or ``right`` for the suffix; ``max_length`` caps the result.
    """
    next_length = "(shared + shiftleft(1, power))"
    still_equal = f"{next_length} <= room AND {side}({first}, {next_length}) = {side}({second}, {next_length})"
    powers = "sequence(int(log2(room + 1)), 0, -1)"
    binary_search = f"reduce({powers}, 0, (shared, power) -> if({still_equal}, {next_length}, shared))"
    return _let("room", max_length, binary_search)


def _banded_distance_sql(limit: int) -> str:
    """Build SQL for the banded edit distance between ``row_chars`` and ``column_chars``.

    The result is exact up to ``limit``; otherwise it is some value above ``limit``. The 64-bit
    vectors ``plus`` and ``minus`` hold the vertical deltas of the ``2 * limit + 1`` cells around the
    diagonal, and this band moves down one row per column. The distance is accumulated along the
    diagonal that ends in the last cell (Hyyrö, "A bit-vector algorithm for computing Levenshtein
    and Damerau edit distances", 2003).
    """
    band_width = 2 * limit + 1
    band_mask = (1 << band_width) - 1
    above_diagonal_mask = (1 << limit) - 1
    match_bits = " | ".join(
        f"if(get(row_chars, s.done + {bit - limit}) <=> letter, {1 << bit}L, 0L)"
        for bit in range(band_width)
    )
    diagonal_zero = _let(
        "eq",
        match_bits,
        f"((((eq & s.plus) + s.plus) ^ s.plus) | eq | s.minus) & {band_mask}L",
    )
    horizontal_positive = "(s.minus | ~(free | s.plus))"
    next_state = f"""named_struct(
        'done', s.done + 1,
        'plus', ((free & s.plus) | ~(shiftright(free, 1) | {horizontal_positive})) & {band_mask}L,
        'minus', shiftright(free, 1) & {horizontal_positive},
        'edits', s.edits + 1 - getbit(free, {limit} + size(row_chars) - size(column_chars)))"""
    initial_state = f"""named_struct(
        'done', 0, 'plus', {band_mask - above_diagonal_mask}L, 'minus', {above_diagonal_mask}L,
        'edits', abs(size(row_chars) - size(column_chars)))"""
    step = f"if(s.edits > {limit}, s, {_let('free', diagonal_zero, next_state)})"
    return f"reduce(column_chars, {initial_state}, (s, letter) -> {step}).edits"


def pair_parities(text: str) -> str:
    """Build SQL for a 64-bit signature with one parity bit per hash bucket of code point bigrams.

    A single edit flips at most four bits.
    """
    bigram_bits = "transform(letters, (letter, n) -> shiftleft(1L, hash(letter, get(letters, n + 1))))"
    return _let(
        "letters",
        f"split({text}, '')",
        f"reduce({bigram_bits}, 0L, (all, one) -> all ^ one)",
    )
