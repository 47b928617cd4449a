"""Registry of streaming jobs that use a dataset's tables as file stream sources."""

from __future__ import annotations

from fraudmart.fraud.enrich import read_card_owners
from fraudmart.schema import (
    FEED_BLACKLIST,
    FEED_TERMINALS,
    FEED_TRANSACTIONS,
    TERMINALS,
    TRANSACTIONS,
)
from fraudmart.storage.dataset import Dataset
from fraudmart.storage.warehouse import Warehouse
from fraudmart.streaming import alerts, loads, monitors
from fraudmart.streaming.runner import StreamJob


def transactions(warehouse: Warehouse, data: Dataset) -> StreamJob:
    """Build a job that appends the transaction feed to the fact table."""
    return loads.build_transaction_load_job(warehouse, data.stream(FEED_TRANSACTIONS))


def terminals(warehouse: Warehouse, data: Dataset) -> StreamJob:
    """Build a job that upserts terminal snapshots from the feed."""
    return loads.build_terminal_load_job(warehouse, data.stream(FEED_TERMINALS))


def fraud_report(warehouse: Warehouse, data: Dataset) -> StreamJob:
    """Build a job that appends transactions to the fact table and fraud events to the report."""
    return loads.build_fraud_report_job(warehouse, data.stream(FEED_TRANSACTIONS))


def sequence_alerts(warehouse: Warehouse, data: Dataset) -> StreamJob:
    """Build a job that alerts on city changes and amount guessing in the dataset's transactions."""
    dimensions = read_card_owners(data), data.read(TERMINALS)
    return alerts.build_sequence_alert_job(
        warehouse, data.stream(TRANSACTIONS), *dimensions
    )


def blacklist_alerts(warehouse: Warehouse, data: Dataset) -> StreamJob:
    """Build a job that matches the transaction feed against the blacklist feed."""
    feeds = data.stream(FEED_TRANSACTIONS), data.stream(FEED_BLACKLIST)
    return alerts.build_blacklist_alert_job(warehouse, *feeds, read_card_owners(data))


def reject_bursts(warehouse: Warehouse, data: Dataset) -> StreamJob:
    """Build a job that monitors terminals for bursts of rejected transactions."""
    return monitors.reject_monitor(warehouse, data.stream(TRANSACTIONS))


def card_sessions(warehouse: Warehouse, data: Dataset) -> StreamJob:
    """Build a job that sessionizes the dataset's transactions by card."""
    return monitors.session_tracker(warehouse, data.stream(TRANSACTIONS))


JOBS = {
    job.__name__: job
    for job in (
        transactions,
        terminals,
        fraud_report,
        sequence_alerts,
        blacklist_alerts,
        reject_bursts,
        card_sessions,
    )
}
