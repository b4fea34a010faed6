"""Distance by pace zone, per lap and per group of laps."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lapwise.functions.numbers import total
from lapwise.schemas import PACE_ZONES, ZONE_COLUMNS, ZONE_SHARE_COLUMNS


def zone_distances() -> dict[str, Column]:
    """Return one column per pace zone: the lap's distance if it is in that zone, otherwise 0."""
    return {
        column: expr(f"if(pace_zone = {zone}, distance, 0d)")
        for zone, column in zip(PACE_ZONES, ZONE_COLUMNS)
    }


def zone_totals() -> list[Column]:
    """Return aggregate expressions that sum the metres in each zone."""
    return [total(column) for column in ZONE_COLUMNS]


def zone_shares(total_metres: str) -> dict[str, Column]:
    """Return each zone's percentage of ``total_metres``, which includes laps outside any zone."""
    return {
        share: expr(f"try_divide({column}, {total_metres}) * 100")
        for column, share in zip(ZONE_COLUMNS, ZONE_SHARE_COLUMNS)
    }
