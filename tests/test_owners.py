"""Test that loads reuse the materialized owners table until it is stale. Passports are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from fraudmart import schema
from fraudmart.fraud import enrich
from fraudmart.functions.times import timestamp_ntz_literal
from fraudmart.plans import dimensions, report
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.plans.owners import OWNERS, get_owners_with_blacklist, refresh_owners
from fraudmart.storage.dataset import Dataset
from tests.support.tables import (
    LARGE_DATA_CONF,
    START_TIME,
    to_multiset,
    create_df,
    make_transaction,
    write_dataset,
)

# Every table exceeds the auto-broadcast threshold but can still be broadcast explicitly.
MEDIUM_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": 1}


@pytest.mark.parametrize(
    "settings", [MEDIUM_DATA_CONF, LARGE_DATA_CONF], ids=["medium", "large"]
)
def test_owners_are_recomputed_only_when_a_dimension_changes(
    spark, tmp_path, configure, settings, monkeypatch
):
    configure(settings)
    join_calls = []
    original_full_name = enrich.full_name
    monkeypatch.setattr(
        enrich, "full_name", lambda: join_calls.append(1) or original_full_name()
    )
    tables = {
        schema.CLIENTS: [{"client_id": "K1", "passport_num": "P1"}],
        schema.ACCOUNTS: [{"account_num": "A1", "client": "K1"}],
        schema.CARDS: [{"card_num": "C1", "account_num": "A1"}],
        schema.TRANSACTIONS: [make_transaction(1, 0)],
    }
    draft = create_sandbox(Dataset(spark, write_dataset(tmp_path, tables))).draft()

    def run_report():
        report.update_report(draft, START_TIME)
        return to_multiset(draft.read(schema.REPORT).select("passport")), len(
            join_calls
        )

    assert run_report() == (to_multiset([]), 1)
    blacklist_rows = [
        {"passport_num": passport, "entry_dt": date(2024, 1, 1)}
        for passport in ("P1", "P2")
    ]
    draft.append(schema.BLACKLIST, create_df(spark, schema.BLACKLIST, blacklist_rows))
    assert run_report() == (to_multiset([("P1",)]), 1)
    updated_clients_df = create_df(
        spark, schema.STG_CLIENTS, [{"client_id": "K1", "passport_num": "P2"}]
    )
    dimensions.merge_into(
        draft, schema.CLIENTS, updated_clients_df, timestamp_ntz_literal(START_TIME)
    )
    assert run_report() == (to_multiset([("P1",), ("P2",)]), 2)


def test_materialized_owners_match_joins_for_null_and_duplicate_keys(
    spark, tmp_path, configure
):
    configure(MEDIUM_DATA_CONF)
    clients = [("K1", "P1"), ("K1", "P2"), ("K2", None), ("", ""), (None, "P1")]
    accounts = [("A1", "K1"), ("A2", "K2"), ("A3", None), ("A4", ""), (None, "K1")]
    cards = [
        ("C1", "A1"),
        ("C1", "A1"),
        ("C2", "A2"),
        ("C3", "A3"),
        ("", "A4"),
        (None, "A1"),
    ]
    tables = {
        schema.CLIENTS: [
            {"client_id": key, "passport_num": passport} for key, passport in clients
        ],
        schema.ACCOUNTS: [
            {"account_num": key, "client": client} for key, client in accounts
        ],
        schema.CARDS: [
            {"card_num": key, "account_num": account} for key, account in cards
        ],
    }
    draft = create_sandbox(Dataset(spark, write_dataset(tmp_path, tables))).draft()
    blacklist_rows = [
        {"passport_num": passport, "entry_dt": date(2024, 1, 1)}
        for passport in ("P1", None)
    ]
    draft.append(
        schema.BLACKLIST, create_df(spark, schema.BLACKLIST, blacklist_rows * 2)
    )
    refresh_owners(draft)

    joined_df = enrich.read_card_owners(draft, draft.read(schema.BLACKLIST))
    assert draft.read(OWNERS).count() == 8
    assert to_multiset(
        get_owners_with_blacklist(draft).select(*joined_df.columns)
    ) == to_multiset(joined_df)
