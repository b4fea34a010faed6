"""Assign ids to each athlete's training plans.

A plan name already in the history keeps its highest stored id. New names follow one of two rules:

* per name: each new name, including null, gets its own sequential id, ordered by first start time;
* shared: all new names in a batch get the same next id, and null always counts as new. This merges
  the weeks of different plans, and exists for compatibility with stores numbered that way.

Ids are computed on one row per athlete and name, then joined back to the activities.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from lapwise.functions.times import utc_date
from lapwise.functions.titles import with_title_parts
from lapwise.operators.keys import lookup
from lapwise.operators.ordering import with_running_sum
from lapwise.runtime import materialize, scratch_table

PER_NAME, SHARED = "per_name", "shared"
PLAN_KEYS = ["athlete", "prepa_name"]


def with_plan_ids(
    new: DataFrame, history: DataFrame, rule: str = PER_NAME
) -> DataFrame:
    """Add ``prepa_name``, ``prepa_id`` and ``known`` (the name had an id) to new activities."""
    resolve_ids = {PER_NAME: plan_ids_per_name, SHARED: shared_plan_ids}[rule]
    plans = scratch_table(
        resolve_ids(new, history).select(*PLAN_KEYS, "prepa_id", "known")
    )
    return lookup(with_title_parts(new, "prepa_name"), plans, PLAN_KEYS)


def plan_ids_per_name(new: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per athlete and plan name in ``new``, with ids from the per-name rule."""
    plan_names = (
        with_title_parts(new, "prepa_name")
        .groupBy(*PLAN_KEYS)
        .agg(expr("min(start_date_local) AS first_start"), expr("count(*) AS sessions"))
    )
    ranked = with_running_sum(
        _with_stored_ids(plan_names, history),
        group=["athlete"],
        order=["first_start", "prepa_name"],
        value="bigint(stored_id IS NULL)",
        running="unknown_so_far",
    )
    return ranked.selectExpr(
        *PLAN_KEYS,
        "coalesce(stored_id, highest_id + unknown_so_far) AS prepa_id",
        "stored_id IS NOT NULL AS known",
        "sessions",
    )


def shared_plan_ids(new: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per athlete and plan name in ``new``, with ids from the shared rule."""
    plan_names = with_title_parts(new, "prepa_name").select(*PLAN_KEYS).distinct()
    return (
        _with_stored_ids(plan_names, history)
        .withColumn("known", expr("prepa_name IS NOT NULL AND stored_id IS NOT NULL"))
        .selectExpr(
            *PLAN_KEYS, "if(known, stored_id, highest_id + 1) AS prepa_id", "known"
        )
    )


def replay_daily_plan_ids(new: DataFrame, history: DataFrame) -> DataFrame:
    """Add the ids that the shared rule would have assigned with one sync per UTC ``sync_day``.

    No loop over the days is needed. A new id is allocated exactly on days with an unnamed activity
    or the first use of a new name, so each id is the stored maximum plus the rank of its allocation
    day. Each window partition holds at most one row per calendar day.
    """
    dated_activities = materialize(
        with_title_parts(new, "prepa_name").withColumn(
            "sync_day", utc_date("fetched_at")
        )
    )
    # Unnamed activities never match an earlier day, so they form a separate plan for each day.
    keyed_activities = dated_activities.withColumn(
        "unnamed_day", expr("if(prepa_name IS NULL, sync_day, NULL)")
    )
    key_columns = [*PLAN_KEYS, "unnamed_day"]
    first_days = keyed_activities.groupBy(*key_columns).agg(
        expr("min(sync_day) AS first_day")
    )
    plans = _with_stored_ids(first_days, history).withColumn(
        "opened_on",
        expr("if(prepa_name IS NULL OR stored_id IS NULL, first_day, NULL)"),
    )
    allocation_days = (
        plans.filter("opened_on IS NOT NULL")
        .select("athlete", "opened_on")
        .distinct()
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("athlete").orderBy("opened_on")),
        )
    )
    plan_ids = lookup(plans, allocation_days, ["athlete", "opened_on"]).selectExpr(
        *key_columns, "coalesce(highest_id + rank, stored_id) AS prepa_id"
    )
    return lookup(keyed_activities, plan_ids, key_columns).drop("unnamed_day")


def _with_stored_ids(plan_names: DataFrame, history: DataFrame) -> DataFrame:
    """Add each plan name's ``stored_id``, if any, and the athlete's ``highest_id`` (0 if none)."""
    stored_ids = (
        with_title_parts(history.filter("prepa_id IS NOT NULL"), "prepa_name")
        .groupBy(*PLAN_KEYS)
        .agg(expr("max(prepa_id) AS stored_id"))
    )
    max_ids = stored_ids.groupBy("athlete").agg(expr("max(stored_id) AS highest_id"))
    return lookup(
        lookup(plan_names, stored_ids, PLAN_KEYS), max_ids, ["athlete"]
    ).fillna({"highest_id": 0})


def compute_alias_coverage(activities: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return every plan name in use or in the alias list, with its alias id and usage counts."""
    usage_counts = (
        with_title_parts(activities, "prepa_name")
        .filter("prepa_name IS NOT NULL")
        .groupBy("prepa_name")
        .agg(expr("count(*) AS sessions"), expr("count(DISTINCT athlete) AS athletes"))
    )
    return aliases.join(usage_counts, "prepa_name", "full").fillna(
        0, ["sessions", "athletes"]
    )
