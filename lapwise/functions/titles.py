"""Parse training plan fields from the activity titles that athletes enter.

The full format is ``S<week>/<weeks> - <session>/<sessions> - <plan> - <session type>``. A missing
part is null and a missing counter is 0, so week 0 means "no week".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collate, expr, lower

# Title format: the delimiter, and the patterns for the counters in the first two parts.
SEPARATOR = " - "
WEEK_PATTERN = "S([0-9]+)/([0-9]+)"
SESSION_PATTERN = "([0-9]+)/([0-9]+)"


def _title_part_sql(index: int) -> str:
    if index == 0:
        return f"substring_index(name, '{SEPARATOR}', 1)"
    return f"get(split(name, '{SEPARATOR}'), {index})"


def _counter_sql(index: int, pattern: str, group: int) -> str:
    """Return SQL to extract a counter. The leading 0 avoids a slow failed cast if it is missing."""
    digits = (
        f"concat('0', regexp_extract({_title_part_sql(index)}, '{pattern}', {group}))"
    )
    return f"coalesce(try_cast({digits} AS INT), 0)"


_TITLE_COLUMNS = {
    "numero_semaine_prepa": _title_part_sql(0),
    "numero_seance_semaine": _title_part_sql(1),
    "prepa_name": _title_part_sql(2),
    "type_seance": _title_part_sql(3),
    "week_no": _counter_sql(0, WEEK_PATTERN, 1),
    "plan_weeks": _counter_sql(0, WEEK_PATTERN, 2),
    "session_no": _counter_sql(1, SESSION_PATTERN, 1),
    "sessions_per_week": _counter_sql(1, SESSION_PATTERN, 2),
}


def title_part(column: str) -> Column:
    """Return the expression that extracts ``column`` from the title in ``name``."""
    return expr(_TITLE_COLUMNS[column])


def with_title_parts(activities: DataFrame, *columns: str) -> DataFrame:
    """Add or replace the given title columns, defaulting to all eight."""
    return activities.withColumns(
        {name: title_part(name) for name in columns or _TITLE_COLUMNS}
    )


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules only; a plain ``lower`` depends on the system locale."""
    return lower(collate(text, "UNICODE")).cast("binary").cast("string")
