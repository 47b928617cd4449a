"""Tests that days loaded in the same batch share fact table scans. All rows are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from fraudmart import schema
from fraudmart.fraud import scoring
from fraudmart.functions.times import end_of_day_datetime, timestamp_ntz_literal
from fraudmart.plans import dimensions, report
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.storage.dataset import Dataset
from fraudmart.streaming import loads
from tests.support.tables import (
    LARGE_DATA_CONF,
    START_TIME,
    to_multiset,
    create_df,
    make_transaction,
    write_dataset,
)

HOUR, DAY = 3_600, 86_400
DAYS = [date(2024, 3, 20) + timedelta(days=n) for n in range(4)]


def make_feed_transaction(day, trans_id, offset_seconds, terminal="T2", card="C1"):
    timestamp_str = (
        None
        if offset_seconds is None
        else str(START_TIME + timedelta(seconds=offset_seconds))
    )
    values = (trans_id, timestamp_str, "1,00", card, "PAYMENT", "SUCCESS", terminal)
    return dict(zip(schema.FEED_TRANSACTIONS.columns, values), file_dt=DAYS[day])


FEED = [
    make_feed_transaction(0, "first", 10 * DAY),
    make_feed_transaction(0, "unmatched at first", 0, card=None),
    make_feed_transaction(1, "after midnight", 10 * DAY + 2_400, "T1"),
    make_feed_transaction(1, "first", 60),
    make_feed_transaction(1, "untimed", None),
    *[make_feed_transaction(2, "late", 6 * HOUR - 60)] * 2,
    make_feed_transaction(2, "5", 60),
    make_feed_transaction(2, None, 60),
    make_feed_transaction(3, "", 60),
    make_feed_transaction(3, "late", 60),
    make_feed_transaction(3, "untimed", 60),
    make_feed_transaction(3, "stored untimed", 60),
    make_feed_transaction(3, "unmatched at first", 13 * DAY + 60),
]
EXPECTED_LOAD_DAYS = {
    "first": 0,
    "after midnight": 1,
    "untimed": 1,
    "late": 2,
    "unmatched at first": 3,
}
EXPECTED_EVENTS = {10 * DAY + 2_400: 1, 6 * HOUR: 2, 13 * DAY + 60: 3}


@pytest.fixture
def job(spark, tmp_path):
    cities = {"T1": "Тверь", "T2": "Орёл", "T3": "Тверь"}
    tables = {
        schema.CLIENTS: [{"client_id": "K1", "passport_num": "P1"}],
        schema.ACCOUNTS: [{"account_num": "A1", "client": "K1"}],
        schema.CARDS: [{"card_num": "C1", "account_num": "A1"}],
        schema.TERMINALS: [
            {"terminal_id": t, "terminal_city": city} for t, city in cities.items()
        ],
        schema.TRANSACTIONS: [
            *(make_transaction(n, n * 2 * HOUR) for n in range(100)),
            make_transaction("far from the rest", 4 * DAY + 60, terminal="T3"),
            make_transaction("stored untimed", None),
            make_transaction("ahead", 13 * DAY),
        ],
    }
    dataset = Dataset(spark, write_dataset(tmp_path, tables))
    return loads.build_fraud_report_job(
        create_sandbox(dataset), dataset.stream(schema.FEED_TRANSACTIONS)
    )


def assert_loaded(warehouse, expected_events):
    appended_df = (
        warehouse.read(schema.TRANSACTIONS).select("trans_id", "file_dt").dropna()
    )
    assert to_multiset(appended_df) == to_multiset(
        (trans_id, DAYS[day]) for trans_id, day in EXPECTED_LOAD_DAYS.items()
    )
    assert to_multiset(
        warehouse.read(schema.REPORT).select("event_dt", "report_dt")
    ) == to_multiset(
        (START_TIME + timedelta(seconds=seconds), end_of_day_datetime(DAYS[day]))
        for seconds, day in expected_events.items()
    )


def test_fact_table_is_not_rescanned_per_day(spark, job, monkeypatch):
    scanned_files = []
    original_write = DataFrameWriter.parquet
    original_score = scoring.score

    def spy_write(writer, path):
        if schema.REPORT.name not in path:
            scanned_files.extend(writer._df.inputFiles())
        original_write(writer, path)

    def spy_score(history, *args, **kwargs):
        scanned_files.extend(history.inputFiles())
        return original_score(history, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(scoring, "score", spy_score)
    job.process(create_df(spark, schema.FEED_TRANSACTIONS, FEED), 0)

    assert_loaded(job.warehouse, EXPECTED_EVENTS)
    # One scan for the ID lookup, one to score the first day, and one for the other days' history.
    assert (
        sum(file.endswith("dwh_fact_transactions.parquet") for file in scanned_files)
        == 3
    )


def test_split_backlog_without_broadcast_joins_gives_same_result(
    spark, job, configure, monkeypatch
):
    configure(LARGE_DATA_CONF)
    monkeypatch.setattr(loads, "MAX_DAYS", 3)
    job.process(create_df(spark, schema.FEED_TRANSACTIONS, FEED), 0)
    assert_loaded(job.warehouse, EXPECTED_EVENTS)


def test_dimension_change_before_retry_rescores_full_history(spark, job, monkeypatch):
    def fail_on_second_day(
        draft, load_time, *args, original_update=report.update_report
    ):
        if load_time == end_of_day_datetime(DAYS[1]):
            raise ConnectionError
        original_update(draft, load_time, *args)

    batch_df = create_df(spark, schema.FEED_TRANSACTIONS, FEED)
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(report, "update_report", fail_on_second_day)
        job.process(batch_df, 0)
    updates_df = create_df(
        spark, schema.STG_TERMINALS, [{"terminal_id": "T3", "terminal_city": "Орёл"}]
    )
    with job.warehouse.change() as draft:
        dimensions.merge_into(
            draft, schema.TERMINALS, updates_df, timestamp_ntz_literal(START_TIME)
        )
    job.process(batch_df, 0)
    assert_loaded(job.warehouse, EXPECTED_EVENTS | {4 * DAY + 60: 1})
