"""Incrementally sync newly fetched activities and their laps into a store.

A sync writes activities, then laps, then the ledger. Each write inserts only the rows missing from
its table, and the ledger, which determines what is new, is updated last. An interrupted run can
therefore be completed by rerunning it, and stored rows always take precedence over fetched ones.

Missing rows are identified on a narrow projection. Full rows are moved only by the write that
persists them, so a restart does not repeat the cost of completed writes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapwise import schemas
from lapwise.functions.titles import with_title_parts
from lapwise.operators.columns import conform_to_schema, create_empty_dataframe
from lapwise.operators.keys import first_per_key, lookup, exclude_existing_keys
from lapwise.plans.activities import (
    enrich_activities,
    deduplicate_feed,
    rebuild_activities,
    to_base_activities,
)
from lapwise.plans.inbox import PendingResponseStore, LandingFileTracker
from lapwise.plans.plan_ids import PER_NAME, with_plan_ids
from lapwise.plans.volumes import refresh_weekly_columns
from lapwise.plans.zones import enrich_laps, with_zone_profile, zone_profiles
from lapwise.runtime import run_concurrently, materialize, scratch_table
from lapwise.schemas import PLAN_WEEK
from lapwise.sources.replies import PAGES, PAYLOADS
from lapwise.sources.store import Store

# Maps a DataFrame of ``activity`` ids to the distinct laps fetched for them.
LapSource = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SyncResult:
    """The activities that a sync ``added``, as fetched, and the ``laps`` fetched for its batch."""

    added: DataFrame
    laps: DataFrame


def sync_feeds(
    store: Store, activity_feed: DataFrame, lap_feed: DataFrame, **options
) -> SyncResult:
    """Run `sync` on activity and lap feeds, which may contain duplicate ids."""
    lap_source = partial(_get_projected_feed_laps, lap_feed)
    in_full = partial(_deduplicate_laps, lap_feed)
    return sync(
        store, deduplicate_feed(activity_feed), lap_source, in_full=in_full, **options
    )


def get_feed_laps(lap_feed: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the laps whose earliest record belongs to one of the ``activities``.

    Only laps with at least one record for these activities are deduplicated, not the whole feed.
    Their ids are materialized first so that Spark knows when they are small enough to broadcast,
    which avoids shuffling the feed.
    """
    candidate_ids = lookup(lap_feed, activities, ["activity"], "left_semi").select("id")
    deduplicated = _deduplicate_laps(lap_feed, scratch_table(candidate_ids.distinct()))
    return lookup(deduplicated, activities, ["activity"], "left_semi")


def _get_projected_feed_laps(lap_feed: DataFrame, activities: DataFrame) -> DataFrame:
    return get_feed_laps(
        lap_feed.select("id", *_get_lap_projection_columns(lap_feed)), activities
    )


def _deduplicate_laps(lap_feed: DataFrame, laps: DataFrame) -> DataFrame:
    """Return each lap's earliest record, breaking ties the same way for projected and full rows."""
    matching_rows = lap_feed.join(laps.select("id"), "id", "left_semi")
    return first_per_key(matching_rows, ["id"], _get_lap_projection_columns(lap_feed))


def _get_lap_projection_columns(lap_feed: DataFrame) -> list[str]:
    """Return the columns needed to deduplicate laps and compute zone profiles."""
    metric_columns = [
        name for name in ("distance", "pace_zone") if name in lap_feed.columns
    ]
    return ["arrival", "activity", *metric_columns]


def sync_landing(
    spark: SparkSession, landing: str, store_root: str, **options
) -> SyncResult:
    """Run `sync` on landed responses, quarantining invalid ones in ``rejected`` under the root.

    An activity is taken from the first page that lists it and its laps from its first valid lap
    response. Until such a response arrives, even an empty one, the activity stays pending and out
    of the ledger. Each landed file is decoded by one run only.
    """
    store = Store(spark, store_root)
    pending_store = PendingResponseStore(spark, store_root)
    file_tracker = LandingFileTracker(spark, landing, f"{store.root}/landed_files")
    activities, laps = pending_store.take_in(
        file_tracker.unread(PAGES), file_tracker.unread(PAYLOADS), store.ledger
    )
    lap_source = partial(lookup, laps, keys=["activity"], how="left_semi")
    result = sync(store, activities, lap_source, shared_lap_ids=True, **options)
    if not options.get("stop_after"):
        file_tracker.mark_read()
    return result


def sync(
    store: Store,
    activities: DataFrame,
    lap_source: LapSource,
    *,
    in_full: Callable[[DataFrame], DataFrame] = lambda laps: laps,
    rule: str = PER_NAME,
    shared_lap_ids: bool = False,
    stop_after: str | None = None,
) -> SyncResult:
    """Add the already deduplicated ``activities`` that are not in the ledger, with their laps.

    ``rule`` selects how plan ids are assigned. Set ``shared_lap_ids`` if two activities may share a
    lap id; the lap then counts for both and is stored once. ``stop_after`` ends the run after the
    ``"activities"`` or ``"laps"`` step. Nothing is written when nothing is new, and all three
    tables are read before the first write, so an unreadable table leaves the store unchanged.

    ``lap_source`` only needs to return ``id``, ``activity``, ``distance`` and ``pace_zone`` if
    ``in_full`` expands those projected laps to full rows.
    """
    if stop_after not in (None, "activities", "laps"):
        raise ValueError(f"A sync cannot stop after {stop_after!r}")
    history = store.activities.read()
    batch, new_activities = _find_unsynced_activities(store, activities)
    n_added, n_stored = batch.selectExpr(
        "count_if(is_new)", "count_if(NOT is_new)"
    ).first()
    added = scratch_table(new_activities) if n_added else new_activities.limit(0)
    if not n_added + n_stored:
        return SyncResult(
            added, create_empty_dataframe(store.spark, schemas.LAP_FIELDS)
        )
    batch_laps, base_activities = run_concurrently(
        store.spark,
        lambda: _fetch_batch_laps(batch, lap_source, store),
        lambda: to_base_activities(added, history, rule) if n_added else None,
    )
    result = SyncResult(
        added, conform_to_schema(in_full(batch_laps), schemas.LAP_FIELDS)
    )

    if n_stored:
        refresh_zone_profiles(
            store,
            _find_unaggregated_laps(store, batch.filter("NOT is_new"), batch_laps),
        )
    if n_added:
        _save_activities(store, base_activities, batch_laps)
    if stop_after == "activities":
        return result
    _save_laps(store, batch_laps, in_full, shared_lap_ids)
    if stop_after == "laps":
        return result
    store.record_fetched(batch)
    return result


def merge_laps(
    store: Store, activity_feed: DataFrame, lap_feed: DataFrame
) -> DataFrame:
    """Run only the lap step of `sync_feeds` and return the inserted laps."""
    unsynced_ids = exclude_existing_keys(
        activity_feed.select("id").distinct(), store.ledger.read()
    )
    projected_laps = _fetch_batch_laps(
        unsynced_ids, partial(_get_projected_feed_laps, lap_feed), store
    )
    return _save_laps(store, projected_laps, partial(_deduplicate_laps, lap_feed))


def refresh_zone_profiles(store: Store, new_laps: DataFrame) -> None:
    """Update the zone profiles of stored activities to include the not yet written ``new_laps``."""
    if store.activities.lacks_columns() or new_laps.isEmpty():
        return
    activity_ids = new_laps.select("activity").distinct()
    laps = store.laps.read(activity_ids).union(enrich_laps(new_laps))
    updated = with_zone_profile(store.activities.read(activity_ids.toDF("id")), laps)
    store.activities.upsert(conform_to_schema(updated, schemas.ACTIVITIES))


def merge_history(
    store: Store, activities: DataFrame, laps: DataFrame, ledger: DataFrame
) -> None:
    """Merge in another store's activities, laps and ledger; existing rows take precedence.

    Imported units and plan ids are preserved. Missing plan ids are assigned by plan name.
    """
    history = store.activities.read()
    synced_ids = store.ledger.read()
    new_activities = scratch_table(
        conform_to_schema(
            exclude_existing_keys(activities, history, synced_ids),
            schemas.BASE_ACTIVITIES,
        )
    )
    already_assigned = new_activities.filter("prepa_id IS NOT NULL")
    newly_assigned = with_plan_ids(
        new_activities.filter("prepa_id IS NULL").drop("prepa_id"),
        conform_to_schema(history, schemas.BASE_ACTIVITIES).union(already_assigned),
    )
    base_activities = already_assigned.union(
        conform_to_schema(newly_assigned, schemas.BASE_ACTIVITIES)
    )
    flagged_laps = materialize(_flag_new_rows(laps, store.laps.read()))
    source_ids = ledger.select("id").union(activities.select("id")).distinct()
    unsynced_ids = materialize(exclude_existing_keys(source_ids, synced_ids))
    stored_ids = history.selectExpr("id AS activity")
    refresh_zone_profiles(
        store,
        lookup(flagged_laps.filter("is_new"), stored_ids, ["activity"], "left_semi"),
    )
    if not base_activities.isEmpty():
        _save_activities(store, base_activities, flagged_laps)
    _save_laps(store, flagged_laps)
    if not unsynced_ids.isEmpty():
        store.record_fetched(unsynced_ids)


def read_current_laps(store: Store) -> DataFrame:
    """Read the stored laps with their zone distances, whether or not those were persisted."""
    return enrich_laps(store.laps.read())


def read_current_activities(store: Store) -> DataFrame:
    """Read the stored activities, computing derived columns on the fly if they are missing."""
    if store.activities.lacks_columns():
        return rebuild_activities(store.activities.read(), store.laps.read())
    return store.activities.read()


def _flag_new_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    stored_ids = stored.selectExpr("id", "false AS is_new")
    return rows.join(stored_ids, "id", "left").fillna({"is_new": True})


def _find_unsynced_activities(
    store: Store, activities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ids not in the ledger, flagged ``is_new`` unless stored, and the new rows."""
    incoming = conform_to_schema(activities, schemas.ACTIVITY_FIELDS)
    ids = scratch_table(incoming.select("id"))
    unsynced_ids = exclude_existing_keys(ids, store.ledger.read(ids))
    batch = scratch_table(_flag_new_rows(unsynced_ids, store.activities.read(ids)))
    # An anti join keeps rows with a null id and avoids shuffling rows already partitioned by id.
    return batch, exclude_existing_keys(
        incoming, exclude_existing_keys(ids, batch.filter("is_new"))
    )


def _fetch_batch_laps(
    batch: DataFrame, lap_source: LapSource, store: Store
) -> DataFrame:
    """Return the laps fetched for the batch, flagged ``is_new`` unless already stored."""
    batch_laps = scratch_table(
        conform_to_schema(
            lap_source(batch.selectExpr("id AS activity")), schemas.LAP_FIELDS
        )
    )
    stored_ids = scratch_table(store.laps.read(batch_laps.select("id")).select("id"))
    if stored_ids.isEmpty():
        return batch_laps.withColumn("is_new", lit(True))
    return scratch_table(_flag_new_rows(batch_laps, stored_ids))


def _find_unaggregated_laps(
    store: Store, stored_ids: DataFrame, batch_laps: DataFrame
) -> DataFrame:
    """Return new laps of stored activities, unless an interrupted run already aggregated them."""
    zones_sql = f"array({', '.join(schemas.ZONE_COLUMNS + schemas.ZONE_SHARE_COLUMNS)})"
    stored_profiles = store.activities.read(stored_ids.select("id")).selectExpr(
        "id AS activity", f"{zones_sql} AS saved"
    )
    matches_sql = (
        f"zip_with(saved, {zones_sql}, (a, b) -> a <=> b OR abs(a - b) < 1e-6)"
    )
    stale_profiles = (
        zone_profiles(batch_laps)
        .join(stored_profiles, "activity")
        .filter(f"exists({matches_sql}, same -> same IS NOT TRUE)")
    )
    return lookup(
        batch_laps.filter("is_new"),
        stale_profiles.select("activity"),
        ["activity"],
        "left_semi",
    )


def _save_activities(store: Store, base_activities: DataFrame, laps: DataFrame) -> None:
    """Write the new activities and refresh the weekly columns of stored ones in the same weeks.

    ``laps`` holds the batch's laps, with an ``is_new`` flag. A history stored without derived
    columns gets a one-time full backfill.
    """
    added = enrich_activities(base_activities, laps)
    if store.activities.lacks_columns():
        all_laps = store.laps.read().union(enrich_laps(laps.filter("is_new")))
        backfilled = enrich_activities(store.activities.read(), all_laps)
        store.activities.replace(refresh_weekly_columns(backfilled, added))
    elif store.activities.versions():
        affected_weeks = scratch_table(
            with_title_parts(base_activities, "week_no").select(*PLAN_WEEK).distinct()
        )
        store.activities.upsert(
            refresh_weekly_columns(store.activities.read(affected_weeks), added)
        )
    else:
        store.activities.replace(refresh_weekly_columns(added))


def _save_laps(
    store: Store,
    batch_laps: DataFrame,
    in_full: Callable[[DataFrame], DataFrame] = lambda laps: laps,
    shared_lap_ids: bool = False,
) -> DataFrame:
    new_laps = batch_laps.filter("is_new")
    enriched = enrich_laps(in_full(new_laps))
    if not new_laps.isEmpty():
        store.laps.append(
            first_per_key(enriched, ["id"], ["activity"])
            if shared_lap_ids
            else enriched
        )
    return enriched
