"""Store maintenance: ledger rebuilds, backfills of derived columns and manual corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapwise import schemas
from lapwise.functions.titles import title_part, with_title_parts
from lapwise.operators.columns import conform_to_schema
from lapwise.operators.keys import lookup, exclude_existing_keys
from lapwise.plans.activities import rebuild_activities
from lapwise.plans.sync import get_feed_laps, refresh_zone_profiles
from lapwise.plans.volumes import refresh_weekly_columns, with_weekly_volume
from lapwise.plans.zones import enrich_laps, zone_profiles
from lapwise.runtime import scratch_table
from lapwise.sources.store import Store


class DuplicateIdError(ValueError):
    """Raised when a table contains duplicate ids."""


def rebuild_ledger(store: Store) -> DataFrame:
    """Overwrite the ledger with the stored activity ids and return the outcome for each id.

    Ids of deleted activities are dropped, so a later sync may fetch those again.
    """
    activity_ids = store.activities.read().select("id")
    old_ledger = store.ledger.read()
    if duplicate := activity_ids.groupBy("id").count().filter("count > 1").first():
        raise DuplicateIdError(
            f"Activity {duplicate.id} is stored {duplicate['count']} times"
        )
    store.ledger.replace(activity_ids)
    return (
        old_ledger.selectExpr("id", "true AS old")
        .union(store.ledger.read().selectExpr("id", "false AS old"))
        .groupBy("id")
        .agg(
            expr(
                "if(every(old), 'dropped', if(some(old), 'kept', 'added')) AS outcome"
            ),
            expr("count_if(old) AS old_rows"),
        )
    )


def backfill_laps(store: Store) -> DataFrame:
    """Rewrite the laps with their zone distances and return the new table."""
    store.laps.replace(enrich_laps(store.laps.read()))
    return store.laps.read()


def backfill_activities(store: Store) -> DataFrame:
    """Rewrite the activities with all derived columns and return the new table."""
    store.activities.replace(
        rebuild_activities(store.activities.read(), store.laps.read())
    )
    return store.activities.read()


def attach_late_laps(store: Store, lap_feed: DataFrame) -> DataFrame:
    """Add late-arriving laps to stored activities that have none and return their zone profiles.

    A sync only ingests laps for new activities, so late-arriving laps need this job. The laps are
    written last so that an interrupted run can be completed by rerunning it.
    """
    history = store.activities.read()
    stored_laps = store.laps.read()
    ids_without_laps = exclude_existing_keys(
        history.selectExpr("id AS activity"), stored_laps, key="activity"
    )
    late_laps = scratch_table(
        enrich_laps(
            exclude_existing_keys(
                get_feed_laps(lap_feed, ids_without_laps), stored_laps
            )
        )
    )
    if not late_laps.isEmpty():
        refresh_zone_profiles(store, late_laps)
        store.laps.append(late_laps)
    return zone_profiles(late_laps)


def apply_fixes(store: Store, fixes: DataFrame) -> DataFrame:
    """Delete activities and override plan ids; deletes take precedence over overrides.

    Deleted ids are added to the ledger first so that no sync re-ingests them. Returns the stored
    table with each row's ``old_prepa_id`` and the ``fix_id`` that applies to it. Nothing is written
    if the fixes change nothing.
    """
    history = store.activities.read()
    override_filter = "FILTER (WHERE fix_kind = 'set_plan' AND prepa_id IS NOT NULL)"
    resolved_fixes = fixes.groupBy(expr("activity_id AS id")).agg(
        expr("some(fix_kind = 'delete') AS deleted"),
        expr(f"max(fix_id) {override_filter} AS fix_id"),
        expr(f"max_by(prepa_id, fix_id) {override_filter} AS new_prepa_id"),
    )
    matched_fixes = scratch_table(
        history.selectExpr("id", "prepa_id AS old_prepa_id").join(resolved_fixes, "id")
    )
    changes = matched_fixes.filter(
        "deleted OR (fix_id IS NOT NULL AND NOT new_prepa_id <=> old_prepa_id)"
    )
    if not changes.isEmpty():
        unrecorded_ids = exclude_existing_keys(
            matched_fixes.filter("deleted").select("id"), store.ledger.read()
        )
        if not unrecorded_ids.isEmpty():
            store.record_fetched(unrecorded_ids)
        corrected = (
            history.join(changes, "id", "left")
            .filter("deleted IS NOT TRUE")
            .withColumn("prepa_id", expr("coalesce(new_prepa_id, prepa_id)"))
        )
        _overwrite_history(store, corrected)
    result = store.activities.read().join(
        matched_fixes.select("id", "old_prepa_id", "fix_id"), "id", "left"
    )
    return result.withColumn(
        "old_prepa_id", expr("if(fix_id IS NULL, prepa_id, old_prepa_id)")
    )


def with_alias_plan_ids(activities: DataFrame, aliases: DataFrame) -> DataFrame:
    """Drop sessions whose title has no second part, and take plan ids from the alias list only."""
    labelled_sessions = activities.filter(
        title_part("numero_seance_semaine").isNotNull()
    ).drop("prepa_id")
    return lookup(
        with_title_parts(labelled_sessions, "prepa_name"), aliases, ["prepa_name"]
    )


def preview_relabelling(activities: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the plan ids and weekly volumes that `relabel_plans` would write."""
    projected = activities.select(
        "id", "athlete", "name", "start_date_local", "distance"
    )
    return with_weekly_volume(with_alias_plan_ids(projected, aliases))


def relabel_plans(store: Store, aliases: DataFrame) -> DataFrame:
    """Rewrite the history using `with_alias_plan_ids` and return the new table."""
    _overwrite_history(store, with_alias_plan_ids(store.activities.read(), aliases))
    return store.activities.read()


def _overwrite_history(store: Store, activities: DataFrame) -> None:
    """Overwrite the history, keeping the stored schema and recomputing any weekly columns."""
    if store.activities.lacks_columns():
        store.activities.replace(conform_to_schema(activities, schemas.BASE_ACTIVITIES))
    else:
        store.activities.replace(
            conform_to_schema(refresh_weekly_columns(activities), schemas.ACTIVITIES)
        )
