"""Queries that run each streaming job over all of a dataset's input in a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudmart import schema
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.plans.queries import sandbox_with_blacklist
from fraudmart.storage.dataset import Dataset
from fraudmart.storage.warehouse import Warehouse
from fraudmart.streaming import alerts, jobs, monitors


def stream_load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction feed and return the appended rows with their load dates."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_sandbox(
        dataset, [schema.TRANSACTIONS, schema.CARDS, schema.TERMINALS]
    )
    initial_snapshot = warehouse.snapshot()
    jobs.transactions(warehouse, dataset).drain()
    return warehouse.snapshot().minus(initial_snapshot).read(schema.TRANSACTIONS)


def stream_terminal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed daily terminal lists and return the terminal dimension."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_sandbox(dataset, [schema.TERMINALS])
    jobs.terminals(warehouse, dataset).drain()
    return warehouse.read(schema.TERMINALS)


def stream_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score each streamed day, keeping other inputs static, and return the fraud report."""
    dataset = Dataset(spark, data_dir)
    warehouse = sandbox_with_blacklist(dataset)
    jobs.fraud_report(warehouse, dataset).drain()
    return warehouse.read(schema.REPORT)


def stream_sequence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and return the active two-city and amount-guessing alerts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.sequence_alerts(warehouse, dataset).drain()
    return alerts.standing_sequence_alerts(warehouse)


def stream_blacklist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed transactions whose cardholder's passport is on a streamed blacklist."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.blacklist_alerts(warehouse, dataset).drain()
    return warehouse.read(alerts.BLACKLIST_ALERTS)


def stream_terminal_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding one-hour windows in which a terminal rejected at least three transactions."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.reject_bursts(warehouse, dataset).drain()
    return monitors.reject_bursts(warehouse)


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's sessions, split on more than 20 minutes of inactivity."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.card_sessions(warehouse, dataset).drain()
    return monitors.sessions(warehouse)
