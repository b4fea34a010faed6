"""Run a job: python -m lapwise <command>. Paths may be local or any URI that Spark can access."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapwise import schemas
from lapwise.clustering import dbscan, kmeans
from lapwise.plans import (
    csv_store,
    dashboard,
    devices,
    repair,
    session_clusters,
    sync,
    tuning,
)
from lapwise.plans.plan_ids import PER_NAME, SHARED
from lapwise.queries import discover_queries
from lapwise.runtime import build_session
from lapwise.sources.folders import read_files
from lapwise.sources.replies import PAGES, PAYLOADS
from lapwise.sources.store import Store
from lapwise.sources.tables import publish
from lapwise.streaming import feeds, replies
from lapwise.streaming.devices import read_export_stream, start_export_ingestion
from lapwise.streaming.runner import await_all, read_feed_stream

_parse_date = date.fromisoformat

_OPTIONS = {
    "store": {"help": "root of the store"},
    "out": {"help": "folder for the results"},
    "landing": {"help": "folder with activity_pages/ and lap_payloads/ as JSON lines"},
    "activities": {"help": "Parquet folder of the activity feed"},
    "laps": {"help": "Parquet folder of the lap feed"},
    "archive": {"help": "folder of old stores, laid out as <athlete>/<table>.csv"},
    "fixes": {"help": "Parquet table of corrections"},
    "aliases": {"help": "Parquet table of plan names and ids"},
    "listing": {"help": "Parquet table of the watch vendor's activities"},
    "exports": {"help": "folder of watch exports"},
    "model": {"help": "the model/ folder that the cluster command wrote"},
    "data": {"help": "dataset folder with one <table>.parquet per input"},
    "name": {"help": "a query's name"},
    "plans": {"help": "plan names to show", "nargs": "*"},
    "rule": {
        "help": "how plans are numbered",
        "choices": [PER_NAME, SHARED],
        "default": PER_NAME,
    },
    "every": {
        "help": "keep running at this interval, such as '5 minutes'",
        "default": None,
    },
    "sport": {"help": "activity type to save", "default": devices.DEFAULT_SPORT},
    "since": {"help": "first day", "type": _parse_date, "default": None},
    "until": {"help": "last day", "type": _parse_date, "default": None},
    "kinds": {
        "help": "other file names, as runs.csv=activities",
        "nargs": "*",
        "default": [],
    },
    "clusters": {"help": "number of k-means clusters", "type": int, "default": None},
    "radius": {"help": "density radius", "type": float, "default": None},
    "min_points": {
        "help": "sessions around a core",
        "type": int,
        "default": dbscan.DEFAULT_MIN_POINTS,
    },
    "packed": {
        "help": "exports come from save-exports",
        "action": "store_true",
        "default": False,
    },
    "save": {
        "help": "write Parquet to this new folder instead of printing",
        "default": None,
    },
}


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _sync(spark, *, landing, store, rule):
    """Ingest activities and laps from the API responses in a landing folder into a store."""
    print(
        sync.sync_landing(spark, landing, store, rule=rule).added.count(),
        "activities added",
    )


def _sync_feeds(spark, *, activities, laps, store, rule):
    """Ingest the activity and lap feeds into a store."""
    activity_feed = _read_parquet(spark, activities, schemas.ACTIVITY_FEED)
    lap_feed = _read_parquet(spark, laps, schemas.LAP_FEED)
    result = sync.sync_feeds(Store(spark, store), activity_feed, lap_feed, rule=rule)
    print(result.added.count(), "activities added")


def _stream_sync(spark, *, activities, laps, store, rule, every):
    """Like sync-feeds, but read only the activity files that are new since the last run."""
    feed = read_feed_stream(spark, activities, schemas.ACTIVITY_FEED)
    read_lap_feed = partial(_read_parquet, spark, laps, schemas.LAP_FEED)
    await_all(feeds.start_sync(feed, read_lap_feed, Store(spark, store), every, rule))


def _stream_weeks(spark, *, activities, out, every):
    """Incrementally update the weekly summary table from the activity feed."""
    feed = read_feed_stream(spark, activities, schemas.ACTIVITY_FEED)
    await_all(
        feeds.start_weekly_summary(feed, feeds.weekly_summary_table(spark, out), every)
    )


def _stream_zones(spark, *, laps, out, every):
    """Incrementally update the zone profile table from the lap feed."""
    feed = read_feed_stream(spark, laps, schemas.LAP_FEED)
    await_all(
        feeds.start_zone_profiles(feed, feeds.zone_profile_table(spark, out), every)
    )


def _stream_replies(spark, *, landing, store, out, every):
    """Emit each new activity once its laps arrive, and quarantine invalid responses."""
    streams = [
        replies.read_response_stream(spark, landing, endpoint)
        for endpoint in (PAGES, PAYLOADS)
    ]
    await_all(
        replies.start_activity_lap_join(
            *streams, Store(spark, store).ledger, out, every
        )
    )


def _stream_exports(spark, *, exports, out, every):
    """Append rows from watch exports to a Parquet folder as new files arrive."""
    await_all(start_export_ingestion(read_export_stream(spark, exports), out, every))


def _import_csv(spark, *, archive, kinds, store):
    """Import legacy single-user CSV stores into a store."""
    data_store = Store(spark, store)
    file_kinds = dict(pair.rsplit("=", 1) for pair in kinds)
    csv_store.migrate(csv_store.read_archive(spark, archive, file_kinds), data_store)
    unmatched = csv_store.read_unmatched_files(data_store)
    if count := unmatched.count():
        print(f"Files left out because --kinds does not say what they hold: {count}")
        unmatched.show(truncate=False)


def _export_csv(spark, *, store, out):
    """Export a store's activities, laps and ledger as CSV."""
    data_store = Store(spark, store)
    activities = sync.read_current_activities(data_store)
    laps = sync.read_current_laps(data_store)
    csv_store.export_store(activities, laps, data_store.ledger.read(), out)


def _export_athletes(spark, *, store, out):
    """Export a CSV store for each athlete."""
    data_store = Store(spark, store)
    tables = (
        table.read()
        for table in (data_store.activities, data_store.laps, data_store.ledger)
    )
    csv_store.export_by_athlete(*tables, out)


def _backfill(spark, *, store):
    """Recompute all derived columns in a store."""
    repair.backfill_laps(Store(spark, store))
    repair.backfill_activities(Store(spark, store))


def _backfill_late_laps(spark, *, laps, store):
    """Backfill late-arriving laps for stored activities that have none."""
    repair.attach_late_laps(
        Store(spark, store), _read_parquet(spark, laps, schemas.LAP_FEED)
    )


def _rebuild_ledger(spark, *, store):
    """Rebuild the ledger so that it contains exactly the stored ids."""
    repair.rebuild_ledger(Store(spark, store)).groupBy("outcome").count().show()


def _apply_fixes(spark, *, fixes, store):
    """Apply corrections that delete activities or override plan ids."""
    repair.apply_fixes(
        Store(spark, store), _read_parquet(spark, fixes, schemas.ACTIVITY_FIXES)
    )


def _relabel(spark, *, aliases, store):
    """Drop unlabelled sessions and reassign all plan ids from an alias table."""
    repair.relabel_plans(
        Store(spark, store), _read_parquet(spark, aliases, schemas.PLAN_ALIASES)
    )


def _compact(spark, *, store):
    """Compact each stored table into a single version."""
    data_store = Store(spark, store)
    for table in (data_store.activities, data_store.laps, data_store.ledger):
        table.compact()


def _dashboard(spark, *, store, plans, since, until, out):
    """Write the dashboard tables for the given plans and date range (default: full history)."""
    activities = sync.read_current_activities(Store(spark, store))
    dashboard.refresh_dashboard(
        activities, plans, since or date.min, until or date.max, out
    ).show()


def _cluster(spark, *, store, clusters, radius, min_points, out):
    """Cluster the stored sessions and write the labels, centroids and model."""
    activities = Store(spark, store).activities.read()
    k = clusters or kmeans.DEFAULT_CLUSTERS
    radius = radius or dbscan.DEFAULT_RADIUS
    session_clusters.cluster_sessions(activities, out, k, radius, min_points)


def _tune(spark, *, store, clusters, radius, min_points, out):
    """Cluster the stored sessions, tuning the cluster count and radius if not specified."""
    tuning.tune_and_cluster(
        Store(spark, store).activities.read(), out, clusters, radius, min_points
    )


def _label(spark, *, store, model, out):
    """Label the stored sessions using a saved clustering model, without refitting."""
    cluster_model = session_clusters.SessionKinds.load(spark, model)
    publish(cluster_model.label(Store(spark, store).activities.read()), out)


def _save_exports(spark, *, listing, exports, sport, since, until):
    """Archive one sport's watch exports (default: since 2020), skipping those already saved."""
    entries = _read_parquet(spark, listing, schemas.DEVICE_LISTING)
    archive = devices.get_export_archive(spark, exports)
    first_day = since or devices.DEFAULT_FIRST_DAY
    last_day = until or date.today()
    report = devices.save_exports(entries, archive, last_day, sport, first_day)
    report.groupBy("outcome").count().show()


def _combine_exports(spark, *, exports, packed, out):
    """Combine watch exports into one CSV table."""
    if packed:
        devices.consolidate_exports(
            devices.get_export_archive(spark, exports).read(), out
        )
    else:
        devices.consolidate_exports(
            read_files(spark, exports, devices.EXPORT_PATTERN), out
        )


def _query(spark, *, name, data, save):
    """Run a predefined query on a dataset folder."""
    result = discover_queries()[name](spark, data)
    if save:
        result.write.parquet(save)
    else:
        result.show()


_COMMANDS: dict[str, Callable] = {
    "sync": _sync,
    "sync-feeds": _sync_feeds,
    "stream-sync": _stream_sync,
    "stream-weeks": _stream_weeks,
    "stream-zones": _stream_zones,
    "stream-replies": _stream_replies,
    "stream-exports": _stream_exports,
    "import-csv": _import_csv,
    "export-csv": _export_csv,
    "export-athletes": _export_athletes,
    "backfill": _backfill,
    "late-laps": _backfill_late_laps,
    "rebuild-ledger": _rebuild_ledger,
    "apply-fixes": _apply_fixes,
    "relabel": _relabel,
    "compact": _compact,
    "dashboard": _dashboard,
    "cluster": _cluster,
    "tune": _tune,
    "label": _label,
    "save-exports": _save_exports,
    "combine-exports": _combine_exports,
    "query": _query,
}


def _build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, exposing each handler's keyword-only parameters as options.

    Options without a default in `_OPTIONS` are required.
    """
    parser = argparse.ArgumentParser(prog="lapwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for command, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        for name in inspect.getfullargspec(handler).kwonlyargs:
            flag = name.replace("_", "-")
            option = _OPTIONS[name]
            subparser.add_argument(
                f"--{flag}", required="default" not in option, **option
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job on the active SparkSession, creating one if needed."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__}")
    elif command == "query" and options["name"] not in discover_queries():
        parser.error(
            f"there is no query {options['name']!r}; 'lapwise queries' lists them"
        )
    else:
        _COMMANDS[command](
            SparkSession.getActiveSession() or build_session(), **options
        )
