"""Tests that computing stale_since rescores minimal load history. Passports are fictional."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from fraudmart import schema
from fraudmart.fraud import enrich, scoring
from fraudmart.functions.times import timestamp_ntz_literal
from fraudmart.plans import dimensions, report
from fraudmart.plans.fact_sample import get_cached_skew_profile
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.quality.stale import find_stale_events
from fraudmart.settings import SPLIT_ROWS
from fraudmart.storage.dataset import Dataset
from tests.support.tables import (
    START_TIME,
    to_multiset,
    create_df,
    make_transaction,
    write_dataset,
)


def test_unrelated_cards_with_same_timestamp_as_stale_event_are_not_rescored(
    spark, tmp_path, monkeypatch
):
    client_indices = range(50)
    tables = {
        schema.CLIENTS: [
            {"client_id": f"K{n}", "passport_num": f"P{n}"} for n in client_indices
        ],
        schema.ACCOUNTS: [
            {"account_num": f"A{n}", "client": f"K{n}"} for n in client_indices
        ],
        schema.CARDS: [
            {"card_num": f"C{n}", "account_num": f"A{n}"} for n in client_indices
        ],
        schema.TERMINALS: [
            {"terminal_id": "T1", "terminal_city": "Тверь"},
            {"terminal_id": "T2", "terminal_city": "Орёл"},
        ],
        schema.TRANSACTIONS: [
            make_transaction("away", 0, card="C0", terminal="T2"),
            *(make_transaction(n, 60, card=f"C{n}") for n in client_indices),
        ],
    }
    warehouse = create_sandbox(Dataset(spark, write_dataset(tmp_path, tables)))
    with warehouse.change() as draft:
        report.update_report(draft, datetime(2024, 4, 1))
    updated_at = datetime(2024, 4, 2)
    terminal_update_df = create_df(
        spark, schema.STG_TERMINALS, [{"terminal_id": "T2", "terminal_city": "Тверь"}]
    )
    with warehouse.change() as draft:
        dimensions.merge_into(
            draft,
            schema.TERMINALS,
            terminal_update_df,
            timestamp_ntz_literal(updated_at),
        )
        report.update_report(draft, updated_at)

    scored_row_counts = []
    original_score = scoring.score

    def score_spy(transactions_df, *args, **kwargs):
        scored_row_counts.append(transactions_df.count())
        return original_score(transactions_df, *args, **kwargs)

    monkeypatch.setattr(scoring, "score", score_spy)
    stale_df = find_stale_events(warehouse).select(*schema.REPORT.key, "stale_since")
    assert to_multiset(stale_df) == to_multiset(
        [(START_TIME + timedelta(minutes=1), "P0", "city", updated_at)]
    )
    assert scored_row_counts == [51, 2]


@pytest.fixture
def loaded(spark, tmp_path, configure):
    """A warehouse with a hot card and some edge-case rows, after four loads.

    The second load blacklists passport P1, the third relocates terminal T2 and the last renews P1.
    """
    configure({SPLIT_ROWS.name: 20})
    hot_card_rows = [
        make_transaction(n, n * 600, terminal="T2" if n == 50 else "T1")
        for n in range(100)
    ]
    edge_case_rows = [
        hot_card_rows[7],
        make_transaction("untimed", None),
        make_transaction("", 60, card=None, terminal=None),
    ]
    tables = {
        schema.CLIENTS: [{"client_id": "K1", "passport_num": "P1"}],
        schema.ACCOUNTS: [{"account_num": "A1", "client": "K1"}],
        schema.CARDS: [{"card_num": "C1", "account_num": "A1"}] * 2,
        schema.TERMINALS: [
            {"terminal_id": "T1", "terminal_city": "Тверь"},
            {"terminal_id": "T2", "terminal_city": "Орёл"},
        ],
        schema.TRANSACTIONS: [
            *hot_card_rows,
            *edge_case_rows,
            make_transaction("listed", 5 * 86_400),
        ],
    }
    warehouse = create_sandbox(Dataset(spark, write_dataset(tmp_path, tables)))
    blacklist_df = create_df(
        spark, schema.BLACKLIST, [{"passport_num": "P1", "entry_dt": date(2024, 3, 15)}]
    )
    terminal_update_df = create_df(
        spark, schema.STG_TERMINALS, [{"terminal_id": "T2", "terminal_city": "Тверь"}]
    )
    client_update_df = create_df(
        spark, schema.STG_CLIENTS, [{"client_id": "K1", "passport_num": "P2"}]
    )
    changes = [
        lambda draft: None,
        lambda draft: draft.append(schema.BLACKLIST, blacklist_df),
        lambda draft: dimensions.merge_into(
            draft,
            schema.TERMINALS,
            terminal_update_df,
            timestamp_ntz_literal(START_TIME),
        ),
        lambda draft: dimensions.merge_into(
            draft, schema.CLIENTS, client_update_df, timestamp_ntz_literal(START_TIME)
        ),
    ]
    for day, apply_change in enumerate(changes, 1):
        with warehouse.change() as draft:
            apply_change(draft)
            report.update_report(draft, datetime(2024, 4, day))
    return warehouse


STALE_AFTER_LOADS = [
    (START_TIME + timedelta(minutes=500), "P1", "city", datetime(2024, 4, 3)),
    (START_TIME + timedelta(minutes=510), "P1", "city", datetime(2024, 4, 3)),
    (START_TIME + timedelta(days=5), "P1", "passport", datetime(2024, 4, 4)),
]


def test_audit_reuses_skew_profile_and_joins_unchanged_dimensions_once(
    loaded, inspected_files, monkeypatch
):
    join_calls = []
    original_full_name = enrich.full_name
    monkeypatch.setattr(
        enrich, "full_name", lambda: join_calls.append(1) or original_full_name()
    )
    stale_df = find_stale_events(loaded).select(*schema.REPORT.key, "stale_since")

    assert to_multiset(stale_df) == to_multiset(STALE_AFTER_LOADS)
    assert not [file for file in inspected_files if schema.TRANSACTIONS.name in file]
    assert len(join_calls) == 2


def test_cached_skew_profile_is_invalidated_when_fact_table_changes(loaded):
    with loaded.change() as draft:
        draft.truncate(schema.TRANSACTIONS)
    assert get_cached_skew_profile(loaded.snapshot()) is None
    stale_df = find_stale_events(loaded).select(*schema.REPORT.key, "stale_since")
    assert to_multiset(stale_df) == to_multiset(STALE_AFTER_LOADS)
