"""Personal bests: the fastest segments of consecutive laps over standard distances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from lapwise.functions.times import parse_service_timestamp
from lapwise.operators.ordering import with_preceding_min, with_running_sum
from lapwise.runtime import scratch_table

TARGET_METRES = (1000, 5000, 10000)

# Allowed shortfall against a target distance, and the improvement that a new best must exceed.
METRES_TOLERANCE = 0.001
SECONDS_TOLERANCE = 0.000001


def find_personal_bests(
    activities: DataFrame, laps: DataFrame, target_metres: Sequence[int] = TARGET_METRES
) -> DataFrame:
    """Return the runs that set a personal best at a target distance, with the previous best."""
    runs_df = activities.filter("type = 'Run'").select(
        "id", "athlete", parse_service_timestamp().alias("start")
    )
    efforts_df = compute_best_efforts(laps, target_metres).join(
        runs_df.filter("start IS NOT NULL"), "id"
    )
    with_previous_best_df = with_preceding_min(
        efforts_df.select("id", "target_metres", "athlete", "start", "seconds"),
        group=["athlete", "target_metres"],
        order=["start", "id"],
        value="seconds",
        name="previous_best",
    )
    return with_previous_best_df.filter(
        f"previous_best IS NULL OR previous_best - seconds > {SECONDS_TOLERANCE}"
    )


def compute_best_efforts(
    laps: DataFrame, target_metres: Sequence[int] = TARGET_METRES
) -> DataFrame:
    """Compute each activity's best time per target distance, prorated from a segment covering it.

    A segment starts at any lap and ends with the lap in which it reaches the target. That lap is
    found by a binned range join on cumulative distance, to avoid collecting an activity's laps.
    """
    offsets_df = _compute_lap_offsets(laps, 2 * max(target_metres))
    bin_size = min(target_metres)
    starts_df = offsets_df.selectExpr(
        "activity", "from_metres AS origin", "to_seconds - moving_time AS began"
    )
    starts_df = starts_df.withColumn(
        "target_metres", explode(lit(list(target_metres)))
    ).selectExpr(
        "*",
        f"origin + target_metres - {METRES_TOLERANCE}d AS goal",
        f"floor(goal / {bin_size}) AS mark",
    )
    bins_expr = (
        f"sequence(floor(from_metres / {bin_size}), floor(to_metres / {bin_size}))"
    )
    seconds_expr = (
        "double(to_seconds - began) * target_metres / (from_metres - origin + distance)"
    )
    return (
        starts_df.join(
            offsets_df.selectExpr("*", f"explode({bins_expr}) AS mark"),
            ["activity", "mark"],
        )
        .filter("from_metres < goal AND goal <= to_metres")
        .groupBy(expr("activity AS id"), "target_metres")
        .agg(expr(f"min({seconds_expr}) AS seconds"))
    )


def _compute_lap_offsets(laps: DataFrame, max_lap_metres: int) -> DataFrame:
    """Return laps with positive distance and time, with cumulative offsets within the activity.

    Invalid laps leave a gap of ``max_lap_metres``, too long for any segment to span. Valid laps are
    capped at the same length so that an outlier distance cannot corrupt later running sums.
    """
    offsets_df = laps.selectExpr(
        *("activity", "lap_index", "id", "distance", "moving_time"),
        "(distance > 0 AND moving_time > 0) IS TRUE AS counts",
        f"if(counts, least(distance, {max_lap_metres}), {max_lap_metres}) AS room",
    )
    for value_expr, output_col in [
        ("room", "to_metres"),
        ("if(counts, moving_time, 0)", "to_seconds"),
    ]:
        offsets_df = with_running_sum(
            offsets_df, ["activity"], ["lap_index", "id"], value_expr, output_col
        )
    return scratch_table(
        offsets_df.filter("counts").withColumn("from_metres", expr("to_metres - room"))
    )
