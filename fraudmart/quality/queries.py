"""Entry points for running the data quality checks and reconciliations on a dataset."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudmart import schema
from fraudmart.operators.rows import union_by_name
from fraudmart.plans import maintenance
from fraudmart.plans.queries import DEFAULT_WATERMARK, create_feed_load
from fraudmart.quality import inputs, post_load, reconcile, stale
from fraudmart.quality.landed import LandingAudit
from fraudmart.schema import Field, Table
from fraudmart.sources import extract, feeds
from fraudmart.storage.dataset import Dataset
from fraudmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_VIOLATION_FIELDS = (Field("table_name"), Field("column_names"), Field("record"))
MISSING_VALUES = Table("rows_missing_values", _VIOLATION_FIELDS)
WIDTH_VIOLATIONS = Table("rows_too_wide", _VIOLATION_FIELDS)
UNMATCHED = Table(
    "quarantine_unmatched",
    (
        Field("row_id", "bigint"),
        schema.FILE_DT,
        Field("transaction_id"),
        Field("card_num"),
        Field("terminal"),
        schema.REASON,
        Field("retryable", "boolean"),
    ),
    key=("row_id",),
)


def _get_review_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    """Open the warehouse at ``location``, or create a temporary one, and log its path."""
    warehouse = Warehouse(spark, location) if location else Warehouse.temporary(spark)
    log.info("the rows for review go to the warehouse at %s", warehouse.root)
    return warehouse


def _write_review_table(
    table: Table, rows: DataFrame, location: str | None
) -> DataFrame:
    with _get_review_warehouse(rows.sparkSession, location).change() as txn:
        return txn.replace(table, rows).read(table)


def _cleaned_transactions(data: Dataset) -> DataFrame:
    return feeds.clean_transactions(data.read(schema.FEED_TRANSACTIONS))


def qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feeds and run the routine post-load checks on the resulting warehouse."""
    job = create_feed_load(Dataset(spark, data_dir))
    job.backfill()
    return post_load.summary(job.warehouse.snapshot())


def quarantine_summary(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 31)
) -> DataFrame:
    """Backfill earlier days, then count what loading ``day`` quarantines, by table and reason."""
    job = create_feed_load(Dataset(spark, data_dir))
    job.backfill(before=day)
    previous_snapshot = job.warehouse.snapshot()
    job.load(day, even_if_incomplete=True)
    return post_load.quarantine_counts(
        job.warehouse.snapshot().minus(previous_snapshot)
    )


def stale_report_events(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find reported events that are stale after a backfill and write them to ``warehouse``."""
    job = create_feed_load(Dataset(spark, data_dir))
    job.backfill()
    return _write_review_table(
        stale.STALE_EVENTS, stale.find_stale_events(job.warehouse), warehouse
    )


def landing_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each landed file's status and record counts, writing the findings to ``warehouse``."""
    audit = LandingAudit(
        _get_review_warehouse(spark, warehouse), ["dd.MM.yyyy HH:mm"], ["dd.MM.yyyy"]
    )
    return audit.of_table(Dataset(spark, data_dir).read(schema.RAW_FILES))


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse and return its stored columns with their null and distinct counts."""
    sandbox = maintenance.create_sandbox(Dataset(spark, data_dir))
    maintenance.initialize(sandbox)
    return post_load.column_catalog(Warehouse(spark, sandbox.root))


def warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each unique, foreign key, not-null and width constraint."""
    return post_load.constraint_violations(
        Dataset(spark, data_dir), maintenance.STORED_TABLES
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each source and feed."""
    return inputs.find_duplicate_input_keys(Dataset(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input foreign keys that match neither a stored nor an incoming parent row."""
    return inputs.find_orphan_foreign_keys(Dataset(spark, data_dir))


def check_not_null(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count missing required values and write the rows to ``MISSING_VALUES`` in ``warehouse``."""
    data = Dataset(spark, data_dir)
    _write_review_table(
        MISSING_VALUES, inputs.find_rows_missing_values(data), warehouse
    )
    return inputs.missing_value_counts(data)


def check_widths(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count column width violations and write the rows to ``WIDTH_VIOLATIONS`` in ``warehouse``."""
    data = Dataset(spark, data_dir)
    _write_review_table(WIDTH_VIOLATIONS, inputs.find_width_violations(data), warehouse)
    return inputs.width_violation_counts(data)


def unmatched_transactions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find delivered rows with an unknown card or terminal and quarantine them in ``warehouse``."""
    data = Dataset(spark, data_dir)
    unmatched_df = reconcile.find_unmatched_rows(
        inputs.read_stripped(data, schema.FEED_TRANSACTIONS),
        data.read(schema.CARDS),
        data.read(schema.TERMINALS),
        data.read(schema.SRC_CARDS),
        inputs.read_stripped(data, schema.FEED_TERMINALS),
    )
    return _write_review_table(
        UNMATCHED, unmatched_df.withColumnRenamed("unknown", "reason"), warehouse
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's delivered rows by outcome: quarantined, unmatched, duplicate or loaded."""
    data = Dataset(spark, data_dir)
    stored_dfs = map(data.read, (schema.TRANSACTIONS, schema.CARDS, schema.TERMINALS))
    return reconcile.reconcile_row_counts(_cleaned_transactions(data), *stored_dfs)


def resent_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction ids delivered with conflicting versions. The fact table keeps only one."""
    data = Dataset(spark, data_dir)
    return reconcile.find_conflicting_ids(
        _cleaned_transactions(data), data.read(schema.TRANSACTIONS)
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful transactions stored again under a new id, with the amounts to reverse."""
    return reconcile.find_duplicate_charges(
        Dataset(spark, data_dir).read(schema.TRANSACTIONS)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag, positive or negative, between each delivery and its rows' business dates."""
    return reconcile.compute_delivery_lags(
        _cleaned_transactions(Dataset(spark, data_dir))
    )


def missed_source_changes(
    spark: SparkSession, data_dir: str, mark: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Return differences between sources and dimensions that incremental extraction will miss."""
    data = Dataset(spark, data_dir)
    sources = extract.read_sources(data)
    extractions = extract.plan_extractions(
        sources, {source.name: mark for source in sources}
    )
    return union_by_name(
        reconcile.find_missed_changes(
            df, extractions[source], data.read(source.dimension), source.dimension
        ).select(lit(source.name).alias("source_table"), "*")
        for source, df in sources.items()
    )


def vanished_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminals and passports retained in the warehouse but missing from the latest list."""
    data = Dataset(spark, data_dir)
    terminals = inputs.read_stripped(data, schema.FEED_TERMINALS)
    passports = inputs.read_stripped(data, schema.FEED_BLACKLIST)
    stored_terminals = data.read(schema.TERMINALS)
    dropped_keys = {
        "terminal": reconcile.find_dropped_keys(
            terminals, "terminal_id", stored_terminals
        ),
        "passport": reconcile.find_dropped_keys(passports, "passport"),
    }
    return union_by_name(
        df.select(lit(kind).alias("kind"), "*") for kind, df in dropped_keys.items()
    )
