"""Tests that streaming jobs match the batch SQL results when restarted before each micro-batch."""

from __future__ import annotations

import random
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fraudmart import schema
from fraudmart.catalog import QUERIES
from fraudmart.fraud import enrich
from fraudmart.plain_sql import get_query_sql
from fraudmart.plans import facts
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.sources import feeds
from fraudmart.sources.landing import LandingArea
from fraudmart.storage.dataset import Dataset
from fraudmart.storage.warehouse import Warehouse
from fraudmart.streaming import alerts, ingest, loads, monitors
from tests.support.awkward import DAYS
from tests.support.files import (
    HEADER,
    write_raw_files,
    read_directory_files,
    make_raw_file,
)
from tests.support.tables import (
    create_arrow_table,
    assert_matches_sql,
    to_multiset,
    read_dataset_table,
    make_transaction,
)


class StreamHarness:
    """Feeds rows from the edge-case dataset to streaming sources one batch at a time."""

    def __init__(self, spark, folder, awkward):
        self.folder = folder
        self.data = Dataset(spark, awkward)

    def stream(self, table):
        (self.folder / f"{table.name}.parquet").mkdir()
        return Dataset(self.data.spark, str(self.folder)).stream(table)

    def deliver(self, table, rows):
        folder = self.folder / f"{table.name}.parquet"
        pq.write_table(
            create_arrow_table(table, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )

    def deliver_days(self, table, days):
        rows = read_dataset_table(self.data.folder, table)
        self.deliver(table, [row for row in rows if row["file_dt"] in days])

    def run_shuffled(self, job):
        """Feed the stored transactions in random order, replaying the last batch."""
        rows = read_dataset_table(self.data.folder, schema.TRANSACTIONS)
        random.Random(0).shuffle(rows)
        for batch in (rows[:600], rows[600:890]):
            self.deliver(schema.TRANSACTIONS, batch)
            job.drain()
        self.deliver(schema.TRANSACTIONS, rows[890:])
        run_with_batch_replay(job.drain)

    def assert_equals_batch(self, result_df, query_name):
        assert_matches_sql(
            result_df, self.data.folder, get_query_sql(QUERIES[query_name])
        )


def run_with_batch_replay(run_job):
    """Fail after publishing a batch but before Spark checkpoints it, then rerun to replay it."""
    original_publish = Warehouse.publish

    def publish_then_fail(warehouse, draft):
        original_publish(warehouse, draft)
        raise ConnectionError("died")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Warehouse, "publish", publish_then_fail)
        with pytest.raises(StreamingQueryException, match="died"):
            run_job()
    run_job()


@pytest.fixture
def inbox(spark, tmp_path, awkward):
    return StreamHarness(spark, tmp_path, awkward)


@pytest.fixture
def warehouse(inbox):
    return create_sandbox(inbox.data)


def test_transaction_load_job_matches_batch(inbox, warehouse):
    job = loads.build_transaction_load_job(
        warehouse, inbox.stream(schema.FEED_TRANSACTIONS)
    )
    for days in (DAYS[:2], DAYS[2:]):
        inbox.deliver_days(schema.FEED_TRANSACTIONS, days)
        run_with_batch_replay(job.drain)
    appended_df = warehouse.read(schema.TRANSACTIONS).dropna(subset="file_dt")
    inbox.assert_equals_batch(appended_df, "stream_load_transactions")
    quarantined_df = warehouse.read(schema.QUARANTINE[schema.STG_TRANSACTIONS])
    cleaned_df = feeds.clean_transactions(inbox.data.read(schema.FEED_TRANSACTIONS))
    assert quarantined_df.count() == cleaned_df.dropna(subset="reason").count() > 0


def test_terminal_load_job_matches_batch(inbox, warehouse):
    job = loads.build_terminal_load_job(warehouse, inbox.stream(schema.FEED_TERMINALS))
    for days in (DAYS[:1], DAYS[1:4], DAYS[4:]):
        inbox.deliver_days(schema.FEED_TERMINALS, days)
        run_with_batch_replay(job.drain)
    inbox.assert_equals_batch(
        warehouse.read(schema.TERMINALS), "stream_terminal_upsert"
    )


def test_fraud_report_job_matches_batch(inbox, warehouse):
    with warehouse.change() as draft:
        facts.append_blacklist(
            draft, feeds.clean_blacklist(inbox.data.read(schema.FEED_BLACKLIST))
        )
    job = loads.build_fraud_report_job(
        warehouse, inbox.stream(schema.FEED_TRANSACTIONS)
    )
    for days in (DAYS[:1], DAYS[1:2], DAYS[2:]):
        inbox.deliver_days(schema.FEED_TRANSACTIONS, days)
        run_with_batch_replay(job.drain)
    inbox.assert_equals_batch(warehouse.read(schema.REPORT), "stream_fraud_report")


def test_sequence_alert_job_matches_batch(inbox, warehouse, as_if_large):
    dimensions = enrich.read_card_owners(inbox.data), inbox.data.read(schema.TERMINALS)
    inbox.run_shuffled(
        alerts.build_sequence_alert_job(
            warehouse, inbox.stream(schema.TRANSACTIONS), *dimensions
        )
    )
    inbox.assert_equals_batch(
        alerts.standing_sequence_alerts(warehouse), "stream_sequence_alerts"
    )
    assert not warehouse.read(alerts.SEQUENCE_ALERTS).filter("sign < 0").isEmpty()


def test_blacklist_alert_job_matches_batch(inbox, warehouse):
    streams = map(inbox.stream, (schema.FEED_TRANSACTIONS, schema.FEED_BLACKLIST))
    job = alerts.build_blacklist_alert_job(
        warehouse, *streams, enrich.read_card_owners(inbox.data)
    )
    for table, days in [
        (schema.FEED_TRANSACTIONS, DAYS[2:]),
        (schema.FEED_BLACKLIST, DAYS[3:]),
        (schema.FEED_TRANSACTIONS, DAYS[:3]),
        (schema.FEED_BLACKLIST, DAYS),
    ]:
        inbox.deliver_days(table, days)
        job.drain()
    inbox.assert_equals_batch(
        warehouse.read(alerts.BLACKLIST_ALERTS), "stream_blacklist_alerts"
    )


def test_reject_monitor_matches_batch(inbox, warehouse):
    job = monitors.reject_monitor(warehouse, inbox.stream(schema.TRANSACTIONS))
    inbox.run_shuffled(job)
    inbox.assert_equals_batch(
        monitors.reject_bursts(warehouse), "stream_terminal_rejects"
    )


def test_session_tracker_matches_batch(inbox, warehouse):
    inbox.run_shuffled(
        monitors.session_tracker(warehouse, inbox.stream(schema.TRANSACTIONS))
    )
    inbox.assert_equals_batch(monitors.sessions(warehouse), "stream_card_sessions")


def sequence_alerter(warehouse, transactions):
    dimensions = enrich.read_card_owners(warehouse), warehouse.read(schema.TERMINALS)
    return alerts.build_sequence_alert_job(warehouse, transactions, *dimensions)


@pytest.mark.parametrize(
    ("make_job", "result", "times"),
    [
        (monitors.reject_monitor, monitors.reject_bursts, ["slot_start"]),
        (monitors.session_tracker, monitors.sessions, ["session_end"]),
        (sequence_alerter, alerts.standing_sequence_alerts, ["trans_date", "event_dt"]),
    ],
)
def test_micro_batch_pushes_down_time_filter_and_handles_late_data(
    inbox, warehouse, append_plans, make_job, result, times
):
    job = make_job(warehouse, inbox.stream(schema.TRANSACTIONS))
    year_seconds = 365 * 86_400
    amount_guesses = [
        make_transaction(n, n, "REJECT" if n < 3 else "SUCCESS", 9 - n, "C0")
        for n in range(4)
    ]
    for rows in (
        amount_guesses[1:],
        [make_transaction("next year", year_seconds, card="C0")],
    ):
        inbox.deliver(schema.TRANSACTIONS, rows)
        job.drain()
    for time_col in times:
        pushdown_pattern = (
            rf"PushedFilters: [^]]*GreaterThanOrEqual\({time_col},2025-03-"
        )
        assert re.search(pushdown_pattern, append_plans[job.name])

    rows_before = to_multiset(result(warehouse))
    inbox.deliver(schema.TRANSACTIONS, amount_guesses[:1])
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    new_rows = to_multiset(result(warehouse)) - rows_before
    assert new_rows and all("amount" in row or {3, 4} <= set(row) for row in new_rows)


def test_ingest_reads_and_archives_each_file_once(spark, tmp_path):
    def make_transactions_file(folder, date_token, *lines):
        return make_raw_file(folder, f"transactions_{date_token}.txt", "\n".join(lines))

    record = "1;2024-02-01 10:00:00;2,50;C1;PAYMENT;SUCCESS;T1"
    initial_files = [
        make_transactions_file(
            "a", "01022024", HEADER, record, record, "2;never;;C1", "3;;no amount"
        ),
        make_transactions_file("b", "01022024", "wrong;header", record),
        make_transactions_file("c", "01022024"),
        make_transactions_file("_d/.e", "01022024", HEADER, record),
    ]
    later_file = make_transactions_file("a", "31022024", HEADER, record)
    unrelated_file = make_raw_file("a", "readme.txt", HEADER)
    landing_dir = write_raw_files(
        tmp_path / "landing", [*initial_files, unrelated_file]
    )
    archive_dir = str(tmp_path / "archive")
    warehouse = Warehouse.temporary(spark)

    def run_ingest():
        ingest.ingest_landed_files(
            warehouse, LandingArea(spark, landing_dir), archive_dir, files_per_batch=1
        )

    run_with_batch_replay(run_ingest)
    write_raw_files(landing_dir, [later_file])
    run_ingest()

    assert to_multiset(
        ingest.summarize_ingested_files(warehouse.read(ingest.INGESTED))
    ) == to_multiset(
        [
            ("a", "01022024", 3, 1, Decimal(5)),
            ("_d/.e", "01022024", 1, 0, Decimal("2.5")),
            ("a", "31022024", 1, 0, Decimal("2.5")),
        ]
    )
    rejected_files_df = warehouse.read(schema.REJECTED_FILES).select("folder", "reason")
    assert to_multiset(rejected_files_df) == to_multiset(
        [("b", "bad_header"), ("c", "empty")]
    )
    quarantined_df = warehouse.read(schema.QUARANTINE[schema.STG_TRANSACTIONS])
    assert to_multiset(quarantined_df.select("folder", "bad_amount")) == to_multiset(
        [("a", "no amount")]
    )
    assert list(read_directory_files(landing_dir)) == ["a/readme.txt"]
    assert read_directory_files(archive_dir) == {
        f"{file['folder']}/{file['file_name']}.backup": file["content"]
        for file in [*initial_files, later_file]
    }
