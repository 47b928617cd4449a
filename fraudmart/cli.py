"""Load, check and maintain a card-transaction warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fraudmart import schema
from fraudmart.catalog import QUERIES
from fraudmart.fraud.rules import OFFICIAL_LABELS, Rules
from fraudmart.plans import control, export, facts, landed, maintenance, seen_ids
from fraudmart.plans.daily import DailyLoad
from fraudmart.plans.restate import restate
from fraudmart.plans.validation import InvalidDay
from fraudmart.quality import post_load
from fraudmart.quality.landed import AUDIT, FINDINGS, LandingAudit
from fraudmart.quality.queries import MISSING_VALUES, WIDTH_VIOLATIONS
from fraudmart.quality.stale import STALE_EVENTS, find_stale_events
from fraudmart.session import build_session
from fraudmart.sources import extract, landing, manifest
from fraudmart.sources.deliveries import FeedDeliveries
from fraudmart.storage.dataset import Dataset
from fraudmart.storage.scratch import cached
from fraudmart.storage.warehouse import Warehouse
from fraudmart.streaming import alerts, monitors
from fraudmart.streaming.ingest import INGESTED, ingest_landed_files
from fraudmart.streaming.jobs import JOBS

_TABLES = {
    table.name: table
    for table in (
        *schema.WAREHOUSE_TABLES,
        *schema.QUARANTINE.values(),
        *schema.CHANGE_LOGS.values(),
        schema.REJECTED_FILES,
        schema.LOAD_AUDIT,
        export.OWNER_CHANGES,
        AUDIT,
        FINDINGS,
        STALE_EVENTS,
        MISSING_VALUES,
        WIDTH_VIOLATIONS,
        INGESTED,
        alerts.SEQUENCE_ALERTS,
        alerts.BLACKLIST_ALERTS,
        monitors.REJECT_BURSTS,
        monitors.SESSIONS,
    )
}
_REPEATABLE = {"action": "append", "default": []}
_ARGUMENTS: dict[str, dict[str, Any]] = {
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--landing": {"required": True, "help": "folder in which the daily files land"},
    "--archive": {
        "required": True,
        "help": "folder for loaded files, on the same file system",
    },
    "--data": {"required": True, "help": "folder of tables named <table>.parquet"},
    "--loaded-through": {
        "type": date.fromisoformat,
        "help": "last day that the tables contain",
    },
    "--day": {"type": date.fromisoformat, "help": "load only this day"},
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "for one day; default: the day's end",
    },
    "--sources": {
        "help": "folder with the src_*.parquet tables; default: search the catalog"
    },
    "--source-database": {"help": "catalog database with clients, accounts and cards"},
    "--strict": {"action": "store_true", "help": "fail a day that has an invalid row"},
    "--inclusive": {
        "action": "store_true",
        "help": "extract rows dated on a source's mark again",
    },
    "--official-labels": {
        "action": "store_true",
        "help": "store event labels in place of codes",
    },
    "--time-format": {
        **_REPEATABLE,
        "help": "a further Spark pattern of transaction times",
    },
    "--date-format": {
        **_REPEATABLE,
        "help": "a further Spark pattern of dates in blacklists",
    },
    "--real-time": {
        "action": "store_true",
        "help": "stamp loads with the time at which they run",
    },
    "--keep-audit": {
        "action": "store_true",
        "help": "record what each day did to each table",
    },
    "day": {
        "type": date.fromisoformat,
        "help": "the loaded day whose delivery was corrected",
    },
    "--output": {
        "help": "new folder to write the result to; default: show its first rows"
    },
    "statement": {"help": "a SELECT that names tables such as rep_fraud"},
    "--every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "job": {"choices": JOBS, "metavar": "job", "help": "one of: %(choices)s"},
    "table": {"choices": _TABLES, "metavar": "table"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
}
_FILE_LOCATIONS = ("--warehouse", "--landing", "--archive")
_SOURCES = ("--sources", "--source-database")
_LOAD_OPTIONS = (
    "--strict",
    "--inclusive",
    "--official-labels",
    "--time-format",
    "--real-time",
    "--keep-audit",
)


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create any missing tables."""
    maintenance.initialize(Warehouse(spark, args.warehouse))


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bootstrap a warehouse from existing dimensions and transactions without copying them."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.adopt(
        warehouse, Dataset(spark, args.data), loaded_through=args.loaded_through
    )
    maintenance.initialize(warehouse)


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which daily batches are done, incomplete or pending in each landing folder."""
    landed_files = manifest.select_daily_files(
        landing.LandingArea(spark, args.landing).list_files()
    )
    loaded_tokens = control.loaded_tokens(Warehouse(spark, args.warehouse).snapshot())
    _write_or_show(
        manifest.get_batch_statuses(landed_files, loaded_tokens), args.output
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load and archive every complete daily batch in the landing area."""
    _run_file_job(landed.load_landed_days, spark, args)


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the archive, reset the warehouse and reload every day."""
    _run_file_job(landed.replay_archive, spark, args)


def load_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one day, or backfill all pending days, from feed and source tables."""
    dataset = Dataset(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    deliveries = FeedDeliveries.of(dataset)
    job = DailyLoad(
        warehouse,
        deliveries,
        extract.read_sources(dataset),
        **_build_load_options(args),
    )
    maintenance.initialize(warehouse)
    if args.day:
        _print_loaded_days([args.day] if job.load(args.day, args.load_time) else [])
    else:
        _print_loaded_days(job.backfill())


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new transaction files into ingested_transactions, archive them and exit."""
    landing_area = landing.LandingArea(spark, args.landing)
    ingest_landed_files(Warehouse(spark, args.warehouse), landing_area, args.archive)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the new files in a dataset folder."""
    job = JOBS[args.job](Warehouse(spark, args.warehouse), Dataset(spark, args.data))
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.drain()


def retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load quarantined transactions whose card and terminal now exist in the dimensions."""
    with Warehouse(spark, args.warehouse).change() as txn:
        recovered_df = facts.retry_unmatched(txn)
    print(f"Recovered {recovered_df.count()} transactions.")


def qa(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or write the post-load check results and quarantine counts."""
    snapshot = _open_existing_warehouse(spark, args).snapshot()
    results = {
        "checks": post_load.summary(snapshot).orderBy("section", "position"),
        "quarantine": post_load.quarantine_counts(snapshot).orderBy(
            "table_name", "reason"
        ),
    }
    for name, df in results.items():
        if args.output:
            df.write.parquet(f"{args.output}/{name}")
        else:
            _show_all_rows(df)


def describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each column's stored definition, null count and distinct count."""
    _show_all_rows(
        post_load.column_catalog(_open_existing_warehouse(spark, args)).orderBy(
            "table_name", "column_name"
        )
    )


def audit_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit landed files without loading them, writing to landing_audit and landing_findings."""
    job = LandingAudit(
        Warehouse(spark, args.warehouse), args.time_format, args.date_format
    )
    _show_all_rows(
        job.of_location(args.landing)
        .groupBy("kind", "status")
        .count()
        .orderBy("kind", "status")
    )


def audit_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write reported events that no longer match the warehouse data to stale_report_events."""
    warehouse = _open_existing_warehouse(spark, args)
    with warehouse.change() as txn:
        txn.replace(STALE_EVENTS, find_stale_events(warehouse, _rules(args)))
    print(f"Found {txn.read(STALE_EVENTS).count()} stale events.")


def restate_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restate a loaded day from the feed's corrected transactions and show the changes."""
    feed_df = Dataset(spark, args.data).read(schema.FEED_TRANSACTIONS)
    changes_df = restate(
        _open_existing_warehouse(spark, args),
        feed_df,
        args.day,
        args.load_time,
        _rules(args),
    )
    _write_or_show(changes_df, args.output)


def export_owners(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append cards whose owner details changed since the last run to export_owner_changes."""
    warehouse = _open_existing_warehouse(spark, args)
    snapshot = warehouse.snapshot()
    sources = {table: snapshot.read(table) for table in export.EXPORTED_TABLES}
    print(f"Exported {export.export_owner_changes(sources, warehouse).count()} cards.")


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the stored rows that violate each declared constraint."""
    violations_df = post_load.constraint_violations(
        _open_existing_warehouse(spark, args).snapshot()
    )
    _show_all_rows(violations_df.orderBy("table_name", "constraint_name"))


def reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate the tables loaded from files so that days can be reloaded."""
    truncated_tables = maintenance.reset(Warehouse(spark, args.warehouse))
    print(
        f"Emptied: {', '.join(table.name for table in truncated_tables) or 'nothing'}"
    )


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move archived files back to the landing area."""
    print(
        f"Restored {landing.restore_archived_files(spark, args.archive, args.landing)} files."
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table into one folder of well-sized files."""
    maintenance.compact(_open_existing_warehouse(spark, args), _TABLES[args.table])


def summarize_ids(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the Bloom filter of stored IDs so that the next large load doesn't have to."""
    with _open_existing_warehouse(spark, args).change() as txn:
        seen_ids.refresh_bloom_filter(txn)


def stale(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders used only by earlier versions and failed loads."""
    print(*_open_existing_warehouse(spark, args).stale_folders(), sep="\n")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a dataset folder."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the warehouse's tables."""
    snapshot = _open_existing_warehouse(spark, args).snapshot()
    for name, table in _TABLES.items():
        snapshot.read(table).createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args.output)


_COMMANDS = {
    init: ("--warehouse",),
    adopt: ("--warehouse", "--data", "--loaded-through"),
    status: ("--warehouse", "--landing", "--output"),
    load: (*_FILE_LOCATIONS, *_SOURCES, *_LOAD_OPTIONS, "--date-format"),
    load_feeds: ("--warehouse", "--data", "--day", "--load-time", *_LOAD_OPTIONS),
    ingest: _FILE_LOCATIONS,
    stream: ("job", "--warehouse", "--data", "--every"),
    retry: ("--warehouse",),
    restate_day: (
        "day",
        "--warehouse",
        "--data",
        "--load-time",
        "--official-labels",
        "--output",
    ),
    export_owners: ("--warehouse",),
    qa: ("--warehouse", "--output"),
    describe: ("--warehouse",),
    audit: ("--warehouse",),
    audit_landing: ("--warehouse", "--landing", "--time-format", "--date-format"),
    audit_report: ("--warehouse", "--official-labels"),
    reset: ("--warehouse",),
    restore: ("--archive", "--landing"),
    replay: (*_FILE_LOCATIONS, *_SOURCES, *_LOAD_OPTIONS, "--date-format"),
    compact: ("table", "--warehouse"),
    summarize_ids: ("--warehouse",),
    stale: ("--warehouse",),
    query: ("name", "--data", "--output"),
    sql: ("statement", "--warehouse", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a day fails strict validation."""
    parser = argparse.ArgumentParser(prog="fraudmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fraudmart").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except InvalidDay as error:
        print(f"{error}. The first of them:")
        error.rows.show(truncate=200)
        return 1
    return 0


def _rules(args: argparse.Namespace) -> Rules:
    return Rules(labels=OFFICIAL_LABELS if args.official_labels else {})


def _build_load_options(args: argparse.Namespace) -> dict[str, Any]:
    return {
        "rules": _rules(args),
        "strict": args.strict,
        "inclusive": args.inclusive,
        "time_formats": args.time_format,
        "clock": datetime.now if args.real_time else None,
        "keep_audit": args.keep_audit,
    }


def _run_file_job(job: Callable, spark: SparkSession, args: argparse.Namespace) -> None:
    if args.sources:
        sources = extract.read_sources(Dataset(spark, args.sources))
    else:
        sources = extract.find_sources(spark, args.source_database)
    warehouse = Warehouse(spark, args.warehouse)
    options = _build_load_options(args) | {"date_formats": args.date_format}
    _print_loaded_days(job(warehouse, args.landing, args.archive, sources, **options))


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.snapshot().version:
        raise FileNotFoundError(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _print_loaded_days(days: Sequence[date]) -> None:
    print(f"Loaded: {', '.join(map(str, days)) or 'nothing'}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _show_all_rows(df: DataFrame) -> None:
    """Print every row of a summary DataFrame."""
    with cached(df):
        df.show(df.count(), truncate=False)
