"""Warehouse maintenance: initialize, attach external tables, reset and compact."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from fraudmart import schema
from fraudmart.functions.times import format_day, end_of_day_datetime, start_of_day
from fraudmart.operators.selective import cluster_by_day
from fraudmart.plans import control
from fraudmart.schema import Table
from fraudmart.session import run_concurrently
from fraudmart.sources.extract import SOURCES
from fraudmart.storage.dataset import Dataset
from fraudmart.storage.warehouse import Warehouse

STORED_TABLES = (*schema.DIMENSIONS, schema.TRANSACTIONS)
FILE_DERIVED_TABLES = (
    schema.STG_TRANSACTIONS,
    schema.STG_TERMINALS,
    schema.STG_BLACKLIST,
    schema.TRANSACTIONS,
    schema.BLACKLIST,
    schema.TERMINALS,
    schema.REPORT,
    schema.LOAD_STATUS,
)


def initialize(warehouse: Warehouse) -> None:
    """Create missing tables and source watermarks, leaving existing ones unchanged."""
    with warehouse.change() as draft:
        for table in schema.WAREHOUSE_TABLES:
            draft.create(table)
        control.add_missing_watermarks(draft, datetime.now())


def adopt(
    warehouse: Warehouse,
    dataset: Dataset,
    tables: Iterable[Table] = STORED_TABLES,
    loaded_through: date | None = None,
) -> None:
    """Attach a dataset's tables as initial data, without moving or modifying their files.

    ``loaded_through`` is the last day they contain. It is recorded as loaded and becomes
    every source's watermark.
    """
    with warehouse.change() as draft:
        for table in tables:
            draft.attach(table, dataset.path(table))
        if loaded_through:
            load_time = end_of_day_datetime(loaded_through)
            watermarks = {
                source.name: start_of_day(loaded_through) for source in SOURCES
            }
            statuses = {format_day(loaded_through): control.SUCCESS}
            run_concurrently(
                draft.spark,
                lambda: control.set_watermarks(draft, watermarks, load_time),
                lambda: control.set_statuses(draft, statuses, load_time),
            )


def create_sandbox(
    dataset: Dataset,
    tables: Iterable[Table] = STORED_TABLES,
    loaded_through: date | None = None,
) -> Warehouse:
    """Create a temporary warehouse for running jobs on a dataset's tables without modifying them."""
    warehouse = Warehouse.temporary(dataset.spark)
    adopt(warehouse, dataset, tables, loaded_through)
    return warehouse


def reset(warehouse: Warehouse) -> list[Table]:
    """Atomically truncate the existing file-derived tables and return them.

    Their quarantine tables are truncated too, since reloading repopulates them. Clients, accounts,
    cards and their watermarks are preserved, and the previous snapshot remains readable.
    """
    quarantine_tables = [
        schema.QUARANTINE[t] for t in FILE_DERIVED_TABLES if t in schema.QUARANTINE
    ]
    with warehouse.change() as draft:
        tables = [*FILE_DERIVED_TABLES, *quarantine_tables, schema.REJECTED_FILES]
        existing_tables = list(filter(draft.exists, tables))
        for table in existing_tables:
            draft.truncate(table)
    return existing_tables


def compact(warehouse: Warehouse, table: Table) -> None:
    """Compact a table's appended files into a single folder of well-sized files.

    Rows are clustered by day, so time filters can still skip files. Compacting a table that
    scoring reads makes the next load rescore the full history once.
    """
    with warehouse.change() as draft:
        timestamp_cols = [
            field.name for field in table.fields if field.type == schema.TIMESTAMP_TYPE
        ]
        df = draft.read(table)
        draft.replace(
            table,
            (
                cluster_by_day(df, timestamp_cols[0])
                if timestamp_cols
                else df.hint("rebalance")
            ),
        )
