"""End-to-end load tests: crash recovery, reruns and strict mode. All personal data is synthetic."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from fraudmart import schema
from fraudmart.catalog import QUERIES
from fraudmart.plain_sql import get_query_sql
from fraudmart.plans import facts, queries, report
from fraudmart.plans.restate import restate
from fraudmart.plans.validation import InvalidDay
from fraudmart.quality import post_load
from fraudmart.quality.queries import quarantine_summary
from fraudmart.quality.stale import find_stale_events
from fraudmart.storage.dataset import Dataset
from tests.support.awkward import DAYS
from tests.support.tables import (
    START_TIME,
    assert_matches_sql,
    to_multiset,
    run_sql,
    make_transaction,
    write_dataset,
)

DAY = date(2024, 3, 29)


def test_backfill_resumed_after_crash_matches_uninterrupted_run(
    spark, awkward, as_if_large, monkeypatch, caplog
):
    caplog.set_level(logging.INFO, "fraudmart")
    job = replace(queries.create_feed_load(Dataset(spark, awkward)), keep_audit=True)
    assert job.pending_days() == [DAYS[1], DAYS[3], DAYS[4]]

    def assert_matches_query(result_df, query_name):
        assert_matches_sql(result_df, awkward, get_query_sql(QUERIES[query_name]))

    def crash_on_second_day(
        draft, load_time, rules, original_update=report.update_report
    ):
        if load_time.date() > DAYS[2]:
            raise ConnectionError
        original_update(draft, load_time, rules)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(report, "update_report", crash_on_second_day)
        job.backfill()
    assert job.pending_days() == [DAYS[3], DAYS[4]]
    assert (
        job.warehouse.read(schema.TRANSACTIONS)
        .filter(f"file_dt > '{DAYS[1]}'")
        .isEmpty()
    )
    assert_matches_query(job.warehouse.read(schema.REPORT), "daily_load")
    assert {row.file_dt for row in job.warehouse.read(schema.LOAD_AUDIT).collect()} == {
        DAYS[1]
    }
    assert "0 invalid transactions, 11 terminals, 5 blacklist entries" in caplog.text

    assert job.backfill() == [DAYS[3], DAYS[4]]
    final_snapshot = job.warehouse.snapshot()
    assert_matches_query(final_snapshot.read(schema.REPORT), "backfill")
    assert_matches_query(final_snapshot.read(schema.TRANSACTIONS), "backfill_restart")
    assert_matches_query(post_load.summary(final_snapshot), "qa_report")
    assert_matches_query(find_stale_events(job.warehouse), "stale_report_events")
    _, expected_audit = run_sql(awkward, get_query_sql(queries.load_audit))
    audit_df = final_snapshot.read(schema.LOAD_AUDIT).drop("loaded_at")
    assert to_multiset(audit_df) == to_multiset(
        (day, table, *counts) for day, table, _, *counts in expected_audit
    )

    assert job.backfill() == [] and not job.load(DAYS[3])
    assert job.warehouse.snapshot() == final_snapshot


def make_feed_transaction(trans_id, card="C1", terminal="T1", amount="1,00", day=DAY):
    fields = (trans_id, f"{day} 10:00:00", amount, card, "PAYMENT", "SUCCESS", terminal)
    return dict(zip(schema.FEED_TRANSACTIONS.columns, fields), file_dt=day)


def create_small_dataset(spark, data_dir, inputs):
    base_tables = {
        schema.CLIENTS: [{"client_id": "K1", "passport_num": "P1"}],
        schema.ACCOUNTS: [{"account_num": "A1", "client": "K1"}],
        schema.CARDS: [{"card_num": "C1", "account_num": "A1"}],
        schema.TERMINALS: [
            {"terminal_id": t, "terminal_city": "Тверь"} for t in ("T1", "T2")
        ],
        schema.TRANSACTIONS: [
            make_transaction("old1", 0),
            make_transaction("old2", 60, terminal="T2"),
        ],
    }
    return Dataset(spark, write_dataset(data_dir, base_tables | inputs))


def test_terminal_blacklist_and_account_changes_rescore_history(spark, tmp_path):
    move_day, blacklist_day, account_update_day = (
        date(2024, 4, day) for day in (1, 2, 3)
    )
    effective_date = date(2024, 3, 1)
    inputs = {
        schema.FEED_TERMINALS: [
            {"file_dt": move_day, "terminal_id": "T1", "terminal_city": "Орёл"}
        ],
        schema.FEED_BLACKLIST: [
            {"file_dt": blacklist_day, "passport": "P1", "entry_dt": effective_date}
        ],
        schema.SRC_ACCOUNTS: [
            {
                "account": "A1",
                "client": "K1",
                "valid_to": effective_date,
                "update_dt": account_update_day,
            }
        ],
    }
    job = queries.create_feed_load(create_small_dataset(spark, tmp_path, inputs))
    for day in (DAY, move_day, blacklist_day):
        replace(job, sources=None).load(day, even_if_incomplete=True)
    job.load(
        account_update_day, load_time=datetime(2024, 4, 4, 12), even_if_incomplete=True
    )

    event_counts_df = (
        job.warehouse.read(schema.REPORT).groupBy("event_type", "report_dt").count()
    )
    assert to_multiset(event_counts_df) == to_multiset(
        [
            ("city", datetime(2024, 4, 2), 1),
            ("passport", datetime(2024, 4, 3), 2),
            ("contract", datetime(2024, 4, 4, 12), 2),
        ]
    )


def test_rejected_rows_are_quarantined_with_reason(spark, tmp_path):
    cards = [("C2", "A9"), ("C3", "A1"), ("C3", None), (None, "A1"), ("C" * 33, "A1")]
    inputs = {
        schema.SRC_CARDS: [
            {"card_num": c, "account": a, "create_dt": DAY} for c, a in cards
        ],
        schema.FEED_TERMINALS: [{"file_dt": DAY, "terminal_id": " "}] * 2,
        schema.FEED_BLACKLIST: [{"file_dt": DAY, "passport": "P1"}],
        schema.FEED_TRANSACTIONS: [
            make_feed_transaction("1"),
            make_feed_transaction(""),
            make_feed_transaction("2", amount="one"),
            make_feed_transaction("3", card="C" * 33),
            make_feed_transaction("4", card="C2"),
            make_feed_transaction("5", card=None, terminal="T9"),
        ],
    }
    assert to_multiset(
        quarantine_summary(
            spark, create_small_dataset(spark, tmp_path, inputs).folder, DAY
        )
    ) == to_multiset(
        [
            ("quarantine_dwh_dim_cards", "orphan", 1),
            ("quarantine_dwh_dim_cards", "conflict", 2),
            ("quarantine_dwh_dim_cards", "null_key", 1),
            ("quarantine_dwh_dim_cards", "too_long", 1),
            ("quarantine_dwh_dim_terminals", "null_key", 2),
            ("quarantine_dwh_fact_passport_blacklist", "null_key", 1),
            ("quarantine_stg_transactions", "null_key", 1),
            ("quarantine_stg_transactions", "bad_amount", 1),
            ("quarantine_stg_transactions", "too_long", 1),
            ("quarantine_dwh_fact_transactions", "unknown_card", 1),
            ("quarantine_dwh_fact_transactions", "unknown_both", 1),
        ]
    )


@pytest.mark.parametrize(
    ("inputs", "reasons"),
    [
        (
            {
                schema.FEED_TRANSACTIONS: [
                    make_feed_transaction("1"),
                    make_feed_transaction("2", amount="x"),
                ]
            },
            ["bad_amount"],
        ),
        (
            {schema.FEED_TERMINALS: [{"file_dt": DAY, "terminal_id": "T"}] * 2},
            ["repeated_key"] * 2,
        ),
        (
            {schema.SRC_CARDS: [{"card_num": "C2", "account": "A9", "create_dt": DAY}]},
            ["orphan"],
        ),
    ],
)
def test_strict_load_reports_invalid_rows_without_committing(
    spark, tmp_path, inputs, reasons
):
    job = replace(
        queries.create_feed_load(create_small_dataset(spark, tmp_path, inputs)),
        strict=True,
        rules=None,
    )
    initial_snapshot = job.warehouse.snapshot()
    with pytest.raises(InvalidDay) as exc_info:
        job.load(DAY, even_if_incomplete=True)
    assert [row.reason for row in exc_info.value.rows.collect()] == reasons
    assert job.warehouse.snapshot() == initial_snapshot


def test_retry_loads_matched_rows_and_keeps_unmatched_in_quarantine(spark, tmp_path):
    next_day = date(2024, 3, 30)
    inputs = {
        schema.FEED_TRANSACTIONS: [
            make_feed_transaction("1", terminal="T3"),
            make_feed_transaction("2", terminal="T4"),
        ],
        schema.FEED_TERMINALS: [{"file_dt": next_day, "terminal_id": "T3"}],
    }
    job = replace(
        queries.create_feed_load(create_small_dataset(spark, tmp_path, inputs)),
        sources=None,
        rules=None,
    )
    assert all(job.load(day, even_if_incomplete=True) for day in (DAY, next_day))
    for expected_recovered in ([("1", DAY)], []):
        with job.warehouse.change() as draft:
            assert to_multiset(
                facts.retry_unmatched(draft).select("trans_id", "file_dt")
            ) == to_multiset(expected_recovered)
        quarantine_df = job.warehouse.read(schema.QUARANTINE[schema.TRANSACTIONS])
        assert to_multiset(quarantine_df.select("trans_id", "reason")) == to_multiset(
            [("2", "unknown_terminal")]
        )


def make_daily_feeds(city_by_day):
    """Build rows for all three feeds for each day, placing terminal T1 in that day's city."""
    return {
        schema.FEED_TRANSACTIONS: [
            make_feed_transaction(str(day), day=day, amount="x") for day in city_by_day
        ],
        schema.FEED_BLACKLIST: [
            {"file_dt": d, "passport": "P9", "entry_dt": d} for d in city_by_day
        ],
        schema.FEED_TERMINALS: [
            {"file_dt": day, "terminal_id": "T1", "terminal_city": city}
            for day, city in city_by_day.items()
        ],
    }


def test_incomplete_delivery_raises_and_leaves_warehouse_unchanged(spark, tmp_path):
    dataset = create_small_dataset(
        spark, tmp_path, {schema.FEED_TRANSACTIONS: [make_feed_transaction("1")]}
    )
    job = queries.create_feed_load(dataset)
    initial_snapshot = job.warehouse.snapshot()
    for day in (DAY, date(2024, 5, 5)):
        with pytest.raises(LookupError, match="isn't in all three feeds"):
            job.load(day)
    assert job.warehouse.snapshot() == initial_snapshot


def test_quarantine_summary_counts_only_requested_day(spark, tmp_path):
    city_by_day = dict.fromkeys((DAY + timedelta(days=n) for n in range(3)), "Тверь")
    data_dir = create_small_dataset(
        spark, tmp_path, make_daily_feeds(city_by_day)
    ).folder
    expected = [("quarantine_stg_transactions", "bad_amount", 1)]
    assert to_multiset(
        quarantine_summary(spark, data_dir, DAY + timedelta(days=1))
    ) == to_multiset(expected)


def test_timestamps_use_injected_clock_across_terminal_city_changes(spark, tmp_path):
    cities = ["Орёл", "Тверь", "Орёл", "Тверь", "Тверь"]
    inputs = make_daily_feeds(
        {DAY + timedelta(days=n): city for n, city in enumerate(cities)}
    )
    load_times = [datetime(2025, 1, 1, hour) for hour in range(5)]
    job = queries.create_feed_load(create_small_dataset(spark, tmp_path, inputs))
    job = replace(job, clock=iter(load_times).__next__)
    job.backfill(before=DAY + timedelta(days=4))
    previous_snapshot = job.warehouse.snapshot()
    job.backfill()

    snapshot = job.warehouse.snapshot()
    assert not snapshot.minus(previous_snapshot).has_files(
        schema.TERMINALS
    ), "nothing changed in it"
    assert (
        snapshot.read(schema.TERMINALS).filter("terminal_id = 'T1'").first().update_dt
        == load_times[3]
    )
    assert {row.processed_dt for row in snapshot.read(schema.WATERMARKS).collect()} == {
        load_times[4]
    }
    assert {
        row.processed_dt for row in snapshot.read(schema.LOAD_STATUS).collect()
    } > set(load_times)
    event = (START_TIME + timedelta(seconds=60), "P1", "", None, "city", load_times[0])
    assert to_multiset(find_stale_events(job.warehouse)) == to_multiset(
        [(*event, load_times[3])]
    )


def test_restate_upserts_and_rescores_transactions(spark, tmp_path):
    first_time, second_time = (
        START_TIME + timedelta(seconds=seconds) for seconds in (0, 60)
    )
    inputs = {
        schema.TERMINALS: [
            {"terminal_id": terminal_id, "terminal_city": city}
            for terminal_id, city in [("T1", "Тверь"), ("T2", "Тверь"), ("T3", "Орёл")]
        ],
        schema.FEED_TRANSACTIONS: [
            make_feed_transaction("old1", terminal="T3", amount="7")
            | {"transaction_date": str(first_time)},
            make_feed_transaction("old2", terminal="T2", amount="10")
            | {"transaction_date": str(second_time)},
            make_feed_transaction("new", amount="2"),
            make_feed_transaction("new", amount="3"),
            *[
                make_feed_transaction("bad", amount="x"),
                make_feed_transaction("lost", card="C9"),
            ]
            * 2,
            make_feed_transaction("another day", day=date(2024, 3, 30)),
        ],
    }
    dataset = create_small_dataset(spark, tmp_path, inputs)
    warehouse = queries.sandbox_with_blacklist(dataset)
    feed_df = dataset.read(schema.FEED_TRANSACTIONS)
    with warehouse.change() as draft:
        unaffected = (
            draft.read(schema.TRANSACTIONS).limit(1).replace({"old1": "x", "C1": "C7"})
        )
        unaffected = draft.append(schema.TRANSACTIONS, unaffected)

    assert to_multiset(restate(warehouse, feed_df, DAY)) == to_multiset(
        [
            ("old1", "corrected", "C1", first_time, 10, 7, None, None),
            ("old2", "rescored", "C1", second_time, 10, 10, None, "city"),
            ("new", "added", "C1", datetime(2024, 3, 29, 10), None, 2, None, None),
        ]
    )
    restated_snapshot = warehouse.snapshot()
    amounts_df = restated_snapshot.read(schema.TRANSACTIONS).select("trans_id", "amt")
    assert to_multiset(amounts_df) == to_multiset(
        [("old1", 7), ("old2", 10), ("new", 2), ("x", 10)]
    )
    assert not unaffected.minus(restated_snapshot).has_files(schema.TRANSACTIONS)
    assert to_multiset(
        restated_snapshot.read(schema.REPORT).select("event_dt")
    ) == to_multiset([(second_time,)])
    quarantine_counts_df = post_load.quarantine_counts(restated_snapshot).drop(
        "table_name"
    )
    assert to_multiset(quarantine_counts_df) == to_multiset(
        [("bad_amount", 2), ("unknown_card", 2)]
    )
    assert (
        restate(warehouse, feed_df, DAY).isEmpty()
        and warehouse.snapshot() == restated_snapshot
    )
