"""Process ship position reports on Apache Spark: run a job against a warehouse directory, or a built-in query."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from wakeline.catalogue import QUERIES
from wakeline.functions.geo import Box
from wakeline.functions.routines import Routine
from wakeline.ingest import ledger, profile
from wakeline.ingest.feed import HOME_AREA, start_relay
from wakeline.ingest.topic import start_ingest
from wakeline.plans import by_vessel, dashboard, history
from wakeline.plans.chain import run_pipeline
from wakeline.plans.models import load_models, run_models
from wakeline.plans.refresh import refresh
from wakeline.plans.warehouse import FEED_QUARANTINE, RAW, TOPIC_QUARANTINE, Warehouse
from wakeline.quality import checks, footers, health, monitor
from wakeline.schemas import FEED_SCHEMA, INPUT_SCHEMAS, RAW_SCHEMA
from wakeline.session import get_session
from wakeline.sources.scratch import materialize
from wakeline.sources.streams import (
    arrival_stream,
    file_stream,
    topic_stream,
    await_queries,
)
from wakeline.streaming import live_map
from wakeline.streaming.jobs import JOB_NAMES, RESULT_TABLES, start_job

_OTHER_TABLES = (
    FEED_QUARANTINE,
    TOPIC_QUARANTINE,
    ledger.FEED_LEDGER,
    monitor.INGEST_TESTS,
    *RESULT_TABLES,
)


def _relay(args: Namespace) -> None:
    """Publish the feed's position reports in the subscribed areas to the topic."""
    warehouse = _open_warehouse(args)
    feed = _read_feed_stream(args)
    topic = args.topic or warehouse.topic
    checkpoint = warehouse.checkpoint("relay")
    await_queries(
        *start_relay(
            feed,
            topic,
            warehouse.feed_quarantine,
            checkpoint,
            _parse_areas(args),
            args.every,
        )
    )


def _relay_with_ledger(args: Namespace) -> None:
    """Relay to a warehouse topic with partition offsets, and record each message's outcome in an audit ledger."""
    warehouse = _open_warehouse(args)
    checkpoint = warehouse.checkpoint("accounted-relay")
    await_queries(
        ledger.start_audited_relay(
            _read_feed_stream(args),
            warehouse,
            checkpoint,
            _parse_areas(args),
            args.every,
        )
    )


def _reconcile(args: Namespace) -> None:
    """Show each ledger message's drop reason, or the topic position that its stored row came from."""
    _write_or_show(ledger.reconcile(_open_warehouse(args), args.since), args)


def _show_record(args: Namespace) -> None:
    """Show the record at a given partition and offset of the audited relay's topic."""
    _write_or_show(
        _open_warehouse(args).numbered_topic.read(args.partition, args.offset), args
    )


def _profile_feed(args: Namespace) -> None:
    """Profile the feed's schema, flagging fields that ingest drops or that have type mismatches."""
    messages = (
        get_session(args.master)
        .read.schema(FEED_SCHEMA)
        .format(args.feed_format)
        .load(args.feed)
    )
    _write_or_show(
        profile.with_findings(profile.profile_schema(messages)).orderBy(
            "message_type", "key_path"
        ),
        args,
    )


def _ingest(args: Namespace) -> None:
    """Append the topic's records to the raw table."""
    warehouse = _open_warehouse(args)
    records = topic_stream(warehouse.spark, args.topic or warehouse.topic)
    checkpoint = warehouse.checkpoint("ingest")
    if args.test:
        await_queries(
            monitor.start_tested_ingest(records, warehouse, checkpoint, args.every)
        )
    else:
        await_queries(
            start_ingest(
                records,
                warehouse.raw,
                warehouse.topic_quarantine,
                checkpoint,
                args.every,
            )
        )


def _watch(args: Namespace) -> None:
    """Run a streaming job that updates a table of positions, activity, coverage or alerts from the topic."""
    warehouse = _open_warehouse(args)
    records = arrival_stream(warehouse.spark, args.topic or warehouse.topic)
    zones = (
        warehouse.spark.read.schema(INPUT_SCHEMAS["sea_zones"]).parquet(args.zones)
        if args.zones
        else None
    )
    await_queries(start_job(args.job, records, warehouse, args.every, zones))


def _load_history(args: Namespace) -> None:
    """Backfill the raw table by appending historical Parquet files with the same schema."""
    warehouse = _open_warehouse(args)
    warehouse.raw.append(warehouse.spark.read.schema(RAW_SCHEMA).parquet(args.source))


def _refresh(args: Namespace) -> None:
    """Refresh the staging, hourly activity and last position tables. Schedule this every 15 minutes."""
    refresh(_open_warehouse(args), args.as_of, full=args.full)


def _run_models(args: Namespace) -> None:
    """Run SQL models in dependency order and materialize each result as a table."""
    run_models(
        _open_warehouse(args),
        load_models(args.models),
        args.as_of,
        others=_OTHER_TABLES,
        full=args.full,
    )


def _register_functions(args: Namespace) -> None:
    """Create or replace user-defined SQL functions, in the order given, for models and published databases."""
    warehouse = _open_warehouse(args)
    for path in args.functions:
        warehouse.define(Routine.load(path))


def _publish(args: Namespace) -> None:
    """Register the tables and SQL functions in a catalog database, which subsequent jobs keep up to date."""
    _open_warehouse(args).publish(args.database, _OTHER_TABLES)


def _refresh_vessel_history(args: Namespace) -> None:
    """Refresh vessel_history, the copy of staging that is bucketed by vessel."""
    by_vessel.update_history(_open_warehouse(args), args.buckets)


def _run_pipeline(args: Namespace) -> None:
    """Run the end-to-end pipeline: relay, ingest and rebuild the derived tables."""
    run_pipeline(
        _read_feed_stream(args), _open_warehouse(args), args.as_of, _parse_areas(args)
    )


def _compact(args: Namespace) -> None:
    """Deduplicate the raw table to the latest version of each report, and compact other tables to one directory per day."""
    warehouse = _open_warehouse(args)
    history.compact(warehouse.raw)
    for layout in warehouse.layouts(_OTHER_TABLES):
        if layout is not RAW:
            warehouse.table(layout).fold()


def _expire(args: Namespace) -> None:
    """Remove rows past the one-year retention period from the raw and staging tables."""
    warehouse = _open_warehouse(args)
    history.expire_raw(warehouse.raw, args.as_of)
    history.expire_staging(warehouse.staging, args.as_of)


def _list_unused_folders(args: Namespace) -> None:
    """List directories that the tables no longer reference. Delete them only while no job is running."""
    warehouse = _open_warehouse(args)
    for layout in warehouse.layouts(_OTHER_TABLES):
        for folder in warehouse.table(layout).unused_folders():
            print(folder)


def _run_data_tests(args: Namespace) -> int:
    """Run the data tests on the raw table; exit with status 1 if any fails."""
    results = materialize(footers.run_stored_tests(_open_warehouse(args).raw))
    _write_or_show(results, args)
    return 0 if checks.all_passed(results) else 1


def _show_health(args: Namespace) -> None:
    """Show the raw table's row count and freshness."""
    _write_or_show(health.table_health(_open_warehouse(args).raw.read()), args)


def _show_inventory(args: Namespace) -> None:
    """Show the raw table's daily row counts, null counts and code ranges, using only Parquet footers."""
    _write_or_show(
        footers.daily_inventory(_open_warehouse(args).raw).orderBy(
            "day", ascending=False
        ),
        args,
    )


def _show_tracks(args: Namespace) -> None:
    """Show the position fixes of the given vessels."""
    warehouse = _open_warehouse(args)
    vessels = warehouse.spark.createDataFrame(
        [(user_id,) for user_id in args.vessels], "user_id string"
    )
    _write_or_show(
        history.get_vessel_tracks(warehouse.staging, vessels, args.since).orderBy(
            "user_id", "produced_at"
        ),
        args,
    )


def _show_last_positions(args: Namespace) -> None:
    """Show every vessel's last known position."""
    _write_or_show(dashboard.map_markers(_read_last_positions(args)), args)


def _show_status_counts(args: Namespace) -> None:
    """Count the vessels that reported in the past hour, by status."""
    _write_or_show(dashboard.status_chart(_read_last_positions(args), args.as_of), args)


def _run_sql(args: Namespace) -> None:
    """Run SQL with access to all warehouse tables and functions."""
    _write_or_show(_open_warehouse(args).sql(args.statement, _OTHER_TABLES), args)


def _list_queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query)}")


def _run_query(args: Namespace) -> None:
    """Run a built-in query against a directory of input tables."""
    _write_or_show(QUERIES[args.name](get_session(args.master), args.data), args)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(get_session(args.master), args.warehouse)


def _read_last_positions(args: Namespace) -> DataFrame:
    warehouse = _open_warehouse(args)
    if args.live:
        return live_map.read_positions(
            warehouse.spark, warehouse.checkpoint("live-map")
        )
    return warehouse.last_position.read()


def _read_feed_stream(args: Namespace) -> DataFrame:
    return file_stream(
        get_session(args.master), args.feed, FEED_SCHEMA, args.feed_format
    )


def _parse_areas(args: Namespace) -> list[Box]:
    return [Box(*corners) for corners in args.area or [HOME_AREA]]


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_ARGUMENTS = {
    "warehouse": {"help": "the folder that holds the tables"},
    "feed": {
        "help": "the folder in which feed messages land, with received_at and payload"
    },
    "source": {"help": "a Parquet file or folder"},
    "job": {"choices": JOB_NAMES},
    "statement": {"help": "a Spark SQL query"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of those that `list` shows",
    },
    "data": {"help": "the folder of input tables"},
    "database": {"help": "a name for the database"},
    "models": {
        "nargs": "+",
        "help": "files or folders of SQL, or names of the examples in wakeline/models",
    },
    "functions": {
        "nargs": "+",
        "help": "files of SQL, or names of the examples in wakeline/models/functions",
    },
    "vessels": {"nargs": "+", "help": "vessel ids"},
    "partition": {"type": int},
    "offset": {"type": int},
    "--feed-format": {"choices": ("parquet", "json"), "default": "parquet"},
    "--topic": {
        "help": "a folder or kafka://<servers>/<name>[?<option>=<value>]; by default the warehouse's"
    },
    "--area": {
        "action": "append",
        "nargs": 4,
        "type": float,
        "metavar": ("LAT", "LON", "LAT", "LON"),
        "help": "two opposite corners of an area to keep; may be repeated",
    },
    "--zones": {"help": "a Parquet table of sea zones, for zone-alerts"},
    "--every": {
        "type": _parse_seconds,
        "metavar": "SECONDS",
        "help": "keep running instead of stopping when caught up",
    },
    "--as-of": {
        "type": _parse_timestamp,
        "help": "an ISO time, UTC unless it says otherwise; by default now",
    },
    "--since": {
        "type": _parse_timestamp,
        "help": "an ISO time from which to start; by default all history",
    },
    "--buckets": {
        "type": int,
        "help": "counts only for a new table; by default it follows from the size of staging",
    },
    "--test": {
        "action": "store_true",
        "help": "run the data tests on the way, and keep their counts in ingest_tests",
    },
    "--live": {
        "action": "store_true",
        "help": "read the state of `watch live-map` instead of the refreshed table",
    },
    "--full": {"action": "store_true", "help": "rebuild the tables from all history"},
    "--output": {
        "help": "a new folder for the whole result as Parquet; by default its first rows are shown"
    },
}

_COMMANDS: dict[str, tuple[Callable[[Namespace], int | None], Sequence[str]]] = {
    "relay": (
        _relay,
        ("feed", "warehouse", "--feed-format", "--topic", "--area", "--every"),
    ),
    "accounted-relay": (
        _relay_with_ledger,
        ("feed", "warehouse", "--feed-format", "--area", "--every"),
    ),
    "reconcile": (_reconcile, ("warehouse", "--since", "--output")),
    "record": (_show_record, ("warehouse", "partition", "offset", "--output")),
    "profile": (_profile_feed, ("feed", "--feed-format", "--output")),
    "ingest": (_ingest, ("warehouse", "--topic", "--every", "--test")),
    "watch": (_watch, ("job", "warehouse", "--topic", "--zones", "--every")),
    "load": (_load_history, ("source", "warehouse")),
    "refresh": (_refresh, ("warehouse", "--as-of", "--full")),
    "model": (_run_models, ("warehouse", "models", "--as-of", "--full")),
    "define": (_register_functions, ("warehouse", "functions")),
    "publish": (_publish, ("warehouse", "database")),
    "bucket": (_refresh_vessel_history, ("warehouse", "--buckets")),
    "chain": (
        _run_pipeline,
        ("feed", "warehouse", "--feed-format", "--area", "--as-of"),
    ),
    "compact": (_compact, ("warehouse",)),
    "expire": (_expire, ("warehouse", "--as-of")),
    "unused": (_list_unused_folders, ("warehouse",)),
    "test": (_run_data_tests, ("warehouse", "--output")),
    "health": (_show_health, ("warehouse", "--output")),
    "inventory": (_show_inventory, ("warehouse", "--output")),
    "track": (_show_tracks, ("warehouse", "vessels", "--since", "--output")),
    "map": (_show_last_positions, ("warehouse", "--live", "--output")),
    "status": (_show_status_counts, ("warehouse", "--live", "--as-of", "--output")),
    "sql": (_run_sql, ("warehouse", "statement", "--output")),
    "list": (_list_queries, ()),
    "query": (_run_query, ("name", "data", "--output")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = ArgumentParser(prog="wakeline", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, as_of=datetime.now(UTC))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    return args.run(args) or 0
