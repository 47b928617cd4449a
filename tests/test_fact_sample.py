"""Scoring runs reuse a stored fact sample and scan history once. All card data is synthetic."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest

from fraudmart import schema
from fraudmart.fraud import enrich, scope, scoring
from fraudmart.fraud.history import CardHistory
from fraudmart.functions.times import timestamp_ntz_literal
from fraudmart.plans import dimensions, report
from fraudmart.plans.fact_sample import SAMPLE, refresh_skew_profile
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.settings import SPLIT_ROWS, TASK_ROWS
from fraudmart.storage.dataset import Dataset
from fraudmart.storage.warehouse import Warehouse
from tests.support.tables import (
    START_TIME,
    to_multiset,
    create_df,
    make_transaction,
    write_dataset,
)


def create_transactions_df(spark, ids):
    return create_df(spark, schema.TRANSACTIONS, [make_transaction(n, n) for n in ids])


def test_sample_tracks_fact_appends_and_excludes_deleted_rows(spark, configure):
    configure({SPLIT_ROWS.name: 50})
    draft = Warehouse.temporary(spark).draft()
    for write, batch_ids, stored_ids, expected_parts in [
        (draft.append, range(200), range(200), 1),
        (draft.append, range(200, 210), range(210), 2),
        (draft.replace, range(100, 300), range(100, 300), 1),
    ]:
        write(schema.TRANSACTIONS, create_transactions_df(spark, batch_ids))
        assert to_multiset(
            refresh_skew_profile(draft).sample.select("trans_id")
        ) == to_multiset((str(n),) for n in stored_ids)
        assert len(draft.parts(SAMPLE)) == expected_parts


def test_each_fact_table_write_is_counted_once(spark, configure, inspected_files):
    configure({SPLIT_ROWS.name: 50})
    draft = Warehouse.temporary(spark).draft()
    null_card_df = create_df(
        spark, schema.TRANSACTIONS, [make_transaction(7, None, card=None)] * 2
    )
    for write, batch_df, expected_count in [
        (draft.append, create_transactions_df(spark, range(200)), 200),
        (draft.append, null_card_df, 202),
        (draft.append, create_transactions_df(spark, []), 202),
        (draft.replace, create_transactions_df(spark, range(20)), 20),
        (draft.replace, create_transactions_df(spark, range(120)), 120),
        (draft.append, null_card_df, 122),
    ]:
        write(schema.TRANSACTIONS, batch_df)
        skew_profile = refresh_skew_profile(draft)
        assert skew_profile.tasks and len(inspected_files) == len(set(inspected_files))
        assert skew_profile.row_count == expected_count


def test_sparse_time_buckets_of_hot_card_are_scored_exactly_without_caching(
    spark, tmp_path, configure, monkeypatch
):
    configure({SPLIT_ROWS.name: 150})
    oper_results = ["SUCCESS"] * 4 + ["REJECT"] * 3
    rows = [
        make_transaction(
            n,
            n * 300,
            oper_results[n % 7],
            99 - n % 23,
            terminal="T1" if n % 61 else "T2",
        )
        for n in range(3_000)
    ]
    tables = {
        schema.CLIENTS: [{"client_id": "K1", "passport_num": "P1"}],
        schema.ACCOUNTS: [{"account_num": "A1", "client": "K1"}],
        schema.CARDS: [{"card_num": "C1", "account_num": "A1"}],
        schema.TERMINALS: [
            {"terminal_id": t, "terminal_city": "Тверь"} for t in ("T1", "T2")
        ],
        schema.TRANSACTIONS: [row for n, row in enumerate(rows) if n % 211],
    }
    draft = create_sandbox(Dataset(spark, write_dataset(tmp_path, tables))).draft()
    expected = set()
    history_stats, original_score = [], scoring.score

    def spy_on_score(history, *args, **kwargs):
        history_stats.append((history.count(), history.is_cached))
        return original_score(history, *args, **kwargs)

    def assert_report_matches_full_scoring():
        report.update_report(draft, START_TIME)
        transactions_df = draft.read(schema.TRANSACTIONS)
        terminals_df = draft.read(schema.TERMINALS)
        hits_df = scoring.hits(
            original_score(
                transactions_df,
                enrich.read_card_owners(draft, blacklist_df),
                terminals=terminals_df,
            )
        )
        expected.update(to_multiset(hits_df.select(*schema.REPORT.key)))
        assert to_multiset(
            draft.read(schema.REPORT).select(*schema.REPORT.key)
        ) == to_multiset(expected)

    blacklist_df = draft.read(schema.BLACKLIST)
    monkeypatch.setattr(scoring, "score", spy_on_score)
    assert_report_matches_full_scoring()
    draft.append(
        schema.TRANSACTIONS, create_df(spark, schema.TRANSACTIONS, rows[::211])
    )
    terminal_updates_df = create_df(
        spark, schema.STG_TERMINALS, [{"terminal_id": "T2", "terminal_city": "Орёл"}]
    )
    dimensions.merge_into(
        draft, schema.TERMINALS, terminal_updates_df, timestamp_ntz_literal(START_TIME)
    )
    assert_report_matches_full_scoring()

    assert {event_type for _, _, event_type in expected} == {"city", "amount"}
    row_count, is_cached = history_stats[-1]
    assert row_count < 2_500 and not is_cached


def test_sort_partition_count_scales_with_history_size(spark, configure, plan_of):
    configure({SPLIT_ROWS.name: 100, TASK_ROWS.name: 1})
    for row_count in (500, 1_000):
        plan = plan_of(
            CardHistory(
                create_transactions_df(spark, range(row_count)), attempts=1
            ).rows,
            "simple",
        )
        assert re.search(
            rf"hashpartitioning\(_slice#\w+, card_num#\w+, {row_count}\)", plan
        )


@pytest.mark.parametrize(
    "horizon", [timedelta(minutes=97, microseconds=3), timedelta(days=40)]
)
def test_covering_includes_all_bucket_rows_in_any_year(spark, horizon):
    base_times = [datetime(year, 6, 1) for year in (1901, 1969, 1970, 2024, 9998)]
    timestamps = [
        base_time + step * horizon / 7
        for base_time in base_times
        for step in range(-20, 21)
    ]
    rows = [
        make_transaction(n, 0) | {"trans_date": timestamp}
        for n, timestamp in enumerate(timestamps)
    ]
    df = create_df(spark, schema.TRANSACTIONS, rows)
    buckets = scope.CardTimeBuckets(horizon)
    required_buckets = buckets.needed_for(
        create_df(spark, schema.TRANSACTIONS, rows[20::41])
    )
    exact_ids = to_multiset(buckets.rows_in(df, required_buckets).select("trans_id"))
    assert len(exact_ids) == 5 * 21 and exact_ids <= to_multiset(
        buckets.covering(df, required_buckets).select("trans_id")
    )
