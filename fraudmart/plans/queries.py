"""Run the load jobs on a dataset. Each uses a temporary warehouse and returns what it wrote."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fraudmart import schema
from fraudmart.fraud import enrich, scoring
from fraudmart.fraud.queries import read_delivered_blacklist
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.columns import not_null_sql
from fraudmart.functions.times import (
    end_of_day_datetime,
    end_of_day,
    start_of_day,
    timestamp_ntz_literal,
)
from fraudmart.operators import merge
from fraudmart.operators.rows import union_by_name
from fraudmart.plans import (
    control,
    dimensions,
    export,
    facts,
    maintenance,
    report,
    staging,
    strict,
)
from fraudmart.plans.daily import DailyLoad
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.plans.restate import restate
from fraudmart.quality.post_load import row_counts
from fraudmart.session import run_concurrently
from fraudmart.sources import extract, feeds
from fraudmart.sources.deliveries import FeedDeliveries
from fraudmart.storage.dataset import LOADED_THROUGH, Dataset
from fraudmart.storage.scratch import new_scratch_folder
from fraudmart.storage.warehouse import Draft, Warehouse

DEFAULT_WATERMARK = start_of_day(LOADED_THROUGH)
NEXT_DAY = LOADED_THROUGH + timedelta(days=1)
NEXT_LOAD_TIME = end_of_day_datetime(NEXT_DAY)


def create_feed_load(data: Dataset) -> DailyLoad:
    """Create a daily job that loads a dataset's feeds and sources into a sandbox of its tables."""
    warehouse = create_sandbox(data, loaded_through=LOADED_THROUGH)
    return DailyLoad(warehouse, FeedDeliveries.of(data), extract.read_sources(data))


def sandbox_with_blacklist(data: Dataset) -> Warehouse:
    """Create a sandbox of a dataset's tables, preloaded with all delivered blacklist entries."""
    warehouse = create_sandbox(data)
    blacklist_df = read_delivered_blacklist(data).select(*schema.BLACKLIST.key)
    with warehouse.change() as draft:
        draft.replace(schema.BLACKLIST, blacklist_df.dropna().distinct())
    return warehouse


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the warehouse twice to exercise idempotency, and return each table's row count."""
    warehouse = create_sandbox(Dataset(spark, data_dir))
    maintenance.initialize(warehouse)
    maintenance.initialize(warehouse)
    snapshot = Warehouse(spark, warehouse.root).snapshot()
    return row_counts(
        snapshot, [snapshot.table(table.name) for table in schema.WAREHOUSE_TABLES]
    )


def daily_load(spark: SparkSession, data_dir: str, day: date = NEXT_DAY) -> DataFrame:
    """Load one day from the feeds and return the fraud report."""
    job = create_feed_load(Dataset(spark, data_dir))
    job.load(day, even_if_incomplete=True)
    return job.warehouse.read(schema.REPORT)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending days from the feeds and return the fraud report."""
    job = create_feed_load(Dataset(spark, data_dir))
    job.backfill()
    return job.warehouse.read(schema.REPORT)


def load_audit(
    spark: SparkSession,
    data_dir: str,
    first_load_time: datetime = datetime(2024, 4, 4, 9),
) -> DataFrame:
    """Backfill with load times ten minutes apart, and return the audit log by day and table."""
    load_times = (first_load_time + timedelta(minutes=10 * i) for i in count())
    job = replace(
        create_feed_load(Dataset(spark, data_dir)),
        clock=lambda: next(load_times),
        keep_audit=True,
    )
    job.backfill()
    return job.warehouse.read(schema.LOAD_AUDIT)


def restate_day(
    spark: SparkSession, data_dir: str, day: date = LOADED_THROUGH
) -> DataFrame:
    """Apply a loaded day's corrections and return the transactions and rule hits that changed."""
    data = Dataset(spark, data_dir)
    warehouse = sandbox_with_blacklist(data)
    with warehouse.change() as draft:
        report.update_report(draft, end_of_day_datetime(LOADED_THROUGH))
    return restate(warehouse, data.read(schema.FEED_TRANSACTIONS), day, NEXT_LOAD_TIME)


def owner_change_export(
    spark: SparkSession, data_dir: str, mark: datetime = datetime(2024, 3, 15, 1)
) -> DataFrame:
    """Export current owner and validity where the card, account or client changed since ``mark``."""
    data = Dataset(spark, data_dir)
    sources = {table: data.read(table) for table in export.EXPORTED_TABLES}
    return export.export_owner_changes(sources, Warehouse.temporary(spark), mark)


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a backfill that crashes on its second day and resumes, and return the fact table."""
    job = create_feed_load(Dataset(spark, data_dir))
    if days := job.pending_days()[:2]:
        *completed_days, failed_day = days
        for day in completed_days:
            job.load(day)
        # Write up to the transactions step without committing, as if the process had been killed.
        replace(job, rules=None).write(
            job.warehouse.draft(), failed_day, end_of_day_datetime(failed_day)
        )
    reopened = Warehouse(spark, job.warehouse.root)
    replace(job, warehouse=reopened).backfill()
    return reopened.read(schema.TRANSACTIONS)


def strict_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill that fails on the first day with an invalid row; return each day's outcome."""
    data = Dataset(spark, data_dir)
    tables = (schema.TRANSACTIONS, schema.CARDS, schema.TERMINALS)
    job = DailyLoad(
        create_sandbox(data, tables, LOADED_THROUGH),
        FeedDeliveries.of(data),
        rules=None,
    )
    return strict.backfill_or_stop(job, new_scratch_folder(spark, "invalid-rows"))


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per table after a daily load and after truncating file-derived tables."""
    job = create_feed_load(Dataset(spark, data_dir))
    job.load(NEXT_DAY, even_if_incomplete=True)
    tables = [table for table in schema.WAREHOUSE_TABLES if table not in schema.STAGING]
    counts_before = row_counts(job.warehouse.snapshot(), tables)
    maintenance.reset(job.warehouse)
    counts_after = row_counts(job.warehouse.snapshot(), tables)
    return counts_before.selectExpr("table_name", "cnt AS rows_before").join(
        counts_after.selectExpr("table_name", "cnt AS rows_after"), "table_name"
    )


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and validate all delivered transactions, and return the staging table."""
    data = Dataset(spark, data_dir)
    with Warehouse.temporary(spark).change() as draft:
        staged_df = staging.stage_transactions(
            draft, data.read(schema.FEED_TRANSACTIONS)
        )
    return staged_df.select("row_id", "file_dt", *schema.TRANSACTIONS.columns)


def source_incremental(
    spark: SparkSession, data_dir: str, mark: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Stage source rows changed after the watermark; return their key, parent key and change date."""
    data = Dataset(spark, data_dir)
    with Warehouse.temporary(spark).change() as draft:
        control.set_watermarks(
            draft, {source.name: mark for source in extract.SOURCES}, mark
        )
        staging.stage_sources(draft, extract.read_sources(data), NEXT_LOAD_TIME)
    return union_by_name(
        draft.read(source.staging).select(
            lit(source.name).alias("source_table"),
            col(source.dimension.key[0]).alias("record_key"),
            coalesce(*source.dimension.parents, lit(None).cast("string")).alias(
                "parent_key"
            ),
            extract.change_date().alias("change_dt"),
        )
        for source in extract.SOURCES
    )


def sync_dimensions(
    spark: SparkSession, data_dir: str, mark: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Sync the dimensions and return the outcome for each extracted client, account and card."""
    data = Dataset(spark, data_dir)
    with create_sandbox(
        data, [source.dimension for source in extract.SOURCES]
    ).change() as draft:
        control.set_watermarks(
            draft, {source.name: mark for source in extract.SOURCES}, mark
        )
        dimensions.sync_sources(draft, extract.read_sources(data), NEXT_LOAD_TIME)
    return union_by_name(
        dimensions.get_sync_outcomes(data, draft, source) for source in extract.SOURCES
    )


def _merge_source(draft: Draft, data: Dataset, source: extract.Source) -> None:
    extraction = extract.plan_extractions(
        extract.read_sources(data, [source]), {source.name: DEFAULT_WATERMARK}
    )[source]
    load_time = timestamp_ntz_literal(NEXT_LOAD_TIME)
    dimensions.merge_into(
        draft, source.dimension, extraction.rows, load_time, check_parents=False
    )


def _build_merged_dimension(data: Dataset, source: extract.Source) -> DataFrame:
    with create_sandbox(data, [source.dimension]).change() as draft:
        _merge_source(draft, data, source)
    return draft.read(source.dimension)


def scd1_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed clients and return the client dimension."""
    return _build_merged_dimension(Dataset(spark, data_dir), extract.CLIENT_SOURCE)


def scd1_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed accounts without foreign key checks and return the account dimension."""
    return _build_merged_dimension(Dataset(spark, data_dir), extract.ACCOUNT_SOURCE)


def scd1_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and reassigned cards without foreign key checks and return the card dimension."""
    return _build_merged_dimension(Dataset(spark, data_dir), extract.CARD_SOURCE)


def _merge_terminal_lists(draft: Draft, data: Dataset) -> None:
    terminals = feeds.clean_terminals(data.read(schema.FEED_TERMINALS))
    dimensions.merge_into(draft, schema.TERMINALS, terminals, end_of_day("file_dt"))


def scd1_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily terminal lists, oldest first, and return the terminal dimension."""
    data = Dataset(spark, data_dir)
    with create_sandbox(data, [schema.TERMINALS]).change() as draft:
        _merge_terminal_lists(draft, data)
    return draft.read(schema.TERMINALS)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change type and changed columns that a full refresh would produce per client."""
    data = Dataset(spark, data_dir)
    source_df = data.read(schema.SRC_CLIENTS).filter(not_null_sql("client_id"))
    deduped_df = merge.deduplicate_by_key(source_df, schema.CLIENTS)
    return merge.classify_key_changes(
        data.read(schema.CLIENTS), deduped_df, schema.CLIENTS
    ).selectExpr(
        "client_id",
        "if(conflict, 'conflict', change_kind) AS change_kind",
        "if(conflict, NULL, changed_columns) AS changed_columns",
    )


def terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's SCD2 history, which the SCD1 dimension doesn't retain."""
    data = Dataset(spark, data_dir)
    terminals = feeds.clean_terminals(data.read(schema.FEED_TERMINALS)).filter(
        not_null_sql("terminal_id")
    )
    deduped_df = merge.deduplicate_by_key(
        terminals, schema.TERMINALS, ["file_dt"]
    ).filter("NOT conflict")
    with Warehouse.temporary(spark).change() as draft:
        history = merge.build_scd2_history(deduped_df, schema.TERMINALS, "file_dt")
        draft.replace(schema.TERMINAL_HISTORY, history)
    return draft.read(schema.TERMINAL_HISTORY)


def load_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all daily blacklists and return the fact table, with each entry's first delivery date."""
    data = Dataset(spark, data_dir)
    with Warehouse.temporary(spark).change() as draft:
        facts.append_blacklist(draft, read_delivered_blacklist(data))
    return draft.read(schema.BLACKLIST)


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new transactions to the fact table and return them with their delivery dates."""
    data = Dataset(spark, data_dir)
    with create_sandbox(
        data, [schema.TRANSACTIONS, schema.CARDS, schema.TERMINALS]
    ).change() as draft:
        staged_df = staging.stage_transactions(
            draft, data.read(schema.FEED_TRANSACTIONS)
        )
        return facts.append_transactions(draft, staged_df)


def retry_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined transactions recovered by loading late-arriving cards and terminals."""
    data = Dataset(spark, data_dir)
    warehouse = create_sandbox(data, loaded_through=LOADED_THROUGH)
    with warehouse.change() as draft:
        staged_df = staging.stage_transactions(
            draft, data.read(schema.FEED_TRANSACTIONS)
        )
        facts.append_transactions(draft, staged_df)
    with warehouse.change() as draft:
        run_concurrently(
            spark,
            lambda: dimensions.sync_sources(
                draft, extract.read_sources(data), NEXT_LOAD_TIME
            ),
            lambda: _merge_terminal_lists(draft, data),
        )
        return facts.retry_unmatched(draft)


def _score_and_append_events(
    draft: Draft,
    data: Dataset,
    transactions: DataFrame,
    load_time: datetime,
    rules: Rules,
) -> None:
    owners = enrich.read_card_owners(draft, read_delivered_blacklist(data))
    scored_df = scoring.score(
        transactions, owners, terminals=draft.read(schema.TERMINALS), rules=rules
    )
    report.append_events(draft, scored_df, load_time, rules)


def fraud_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the four rules to stored transactions; return one row per event time, passport and type."""
    data = Dataset(spark, data_dir)
    with create_sandbox(data).change() as draft:
        _score_and_append_events(
            draft,
            data,
            draft.read(schema.TRANSACTIONS),
            end_of_day_datetime(LOADED_THROUGH),
            rules,
        )
    return draft.read(schema.REPORT)


def append_report(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Return the report after two runs: on partial history, then in full after client updates."""
    data = Dataset(spark, data_dir)
    warehouse = create_sandbox(data)
    transactions = data.read(schema.TRANSACTIONS)
    with warehouse.change() as draft:
        first_run_df = transactions.filter(
            col("trans_date") < timestamp_ntz_literal(first_run)
        )
        _score_and_append_events(draft, data, first_run_df, first_run, DEFAULT_RULES)
    with warehouse.change() as draft:
        _merge_source(draft, data, extract.CLIENT_SOURCE)
        _score_and_append_events(
            draft, data, transactions, NEXT_LOAD_TIME, DEFAULT_RULES
        )
    return warehouse.read(schema.REPORT)
