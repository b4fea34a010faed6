"""Arithmetic helpers and unit conversions shared by all tables."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rint

METRES_PER_KM = 1000
KMH_PER_METRE_PER_SECOND = 3.6


def total(column: str, alias: str | None = None) -> Column:
    """Sum a column, ignoring nulls and returning 0 for empty or all-null input."""
    return expr(f"coalesce(sum({column}), 0) AS {alias or column}")


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimals by scaling by 100, rounding half to even and scaling back.

    ``bround`` rounds the decimal representation instead, so it would not match stored speeds.
    """
    return rint(value * 100) / 100


def metres_to_km(metres: str = "distance") -> Column:
    """Convert metres to kilometres."""
    return col(metres) / METRES_PER_KM


def speed_kmh(metres_per_second: str = "average_speed") -> Column:
    """Convert metres per second to km/h, rounded to two decimals."""
    return round_to_hundredths(col(metres_per_second) * KMH_PER_METRE_PER_SECOND)


def stored_unit_columns() -> dict[str, Column]:
    """Convert a fetched activity's distance and speed to stored units. Apply only once."""
    return {"distance": metres_to_km(), "average_speed": speed_kmh()}


def pace_and_duration_columns() -> dict[str, Column]:
    """Derive pace (min/km) and moving time (minutes, hours) from an activity in stored units."""
    return {
        "average_pace": expr("try_divide(60, average_speed)"),
        "moving_time_minute": expr("moving_time / 60"),
        "moving_time_hour": expr("moving_time / 60 / 60"),
    }
