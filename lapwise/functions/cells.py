"""Strict casts from strings to typed values; invalid values become null."""

from pyspark.sql.types import DataType

from lapwise.schemas import BOOLEAN, DOUBLE, INT, LONG

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?=(\.0*)? *\z)"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_NUMBER_PATTERNS = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    DOUBLE: _DECIMAL_PATTERN,
}


def cast_cell_sql(cell: str, data_type: DataType) -> str:
    """Return SQL that casts the string expression ``cell`` to ``data_type``.

    Integers may be written as ``2.0``. They are never cast through a double, so 64-bit ids stay
    exact. Values such as ``NaN``, ``1d`` or ``yes``, which a plain cast accepts, become null.
    """
    if data_type == BOOLEAN:
        return f"CASE {cell} WHEN 'True' THEN true WHEN 'False' THEN false END"
    if data_type in _NUMBER_PATTERNS:
        cell = f"regexp_substr({cell}, r'{_NUMBER_PATTERNS[data_type]}')"
    return f"try_cast({cell} AS {data_type.simpleString()})"
