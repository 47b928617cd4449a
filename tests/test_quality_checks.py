"""Test quality checks and reconciliations against hand-computed results on synthetic bank data."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from fraudmart import schema
from fraudmart.quality import queries
from fraudmart.storage.warehouse import Warehouse
from tests.support.tables import (
    START_TIME,
    to_multiset,
    make_transaction,
    write_dataset,
)

OLD = date(2024, 1, 1)
FRIDAY = date(2024, 3, 29)
SATURDAY = date(2024, 3, 30)


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def bank(tmp_path_factory):
    tables = {
        schema.CLIENTS: make_rows(
            "client_id passport_num", ("K1", "P1"), ("K2", "P2"), ("K3", "P3")
        ),
        schema.ACCOUNTS: make_rows("account_num client", ("A1", "K1")),
        schema.CARDS: make_rows("card_num account_num", ("C1", "A1")),
        schema.TERMINALS: make_rows("terminal_id", ("T1",), ("T0",)),
        schema.TRANSACTIONS: [make_transaction("stored", 0)],
        schema.SRC_CLIENTS: make_rows(
            "client_id passport_num create_dt",
            ("K1", "P1", OLD),
            ("K2", "changed", OLD),
            ("K4", "\N{NO-BREAK SPACE}", OLD),
            (None, None, FRIDAY),
        ),
        schema.SRC_ACCOUNTS: make_rows(
            "account client create_dt",
            ("A1", "K1", OLD),
            *[("A2", "K" * 17, FRIDAY)] * 2,
        ),
        schema.SRC_CARDS: make_rows(
            "card_num account create_dt", ("C1", "A1", OLD), ("C2", "A2 ", FRIDAY)
        ),
        schema.FEED_TERMINALS: make_rows(
            "file_dt terminal_id terminal_city",
            (FRIDAY, "T1", f" {'Я' * 64} "),
            (FRIDAY, " T1", "Я" * 65),
            (FRIDAY, "T2", None),
            (SATURDAY, "T1", None),
        ),
        schema.FEED_BLACKLIST: make_rows(
            "file_dt passport entry_dt",
            (FRIDAY, "P1", OLD),
            (FRIDAY, "P1\t", OLD),
            (SATURDAY, "P2", None),
        ),
        schema.FEED_TRANSACTIONS: make_rows(
            "file_dt transaction_id transaction_date amount card_num terminal",
            (FRIDAY, "1", "2024-03-29 10:00:00", "1,50", "C1", "T1"),
            (FRIDAY, "2", "2024-03-27 10:00:00", "x", "C1", "T1"),
            (FRIDAY, "3", "2024-03-29 11:00:00", "4", "C2", "T2"),
            (FRIDAY, "stored", "2024-03-29 12:00:00", "8", " C1", "T1"),
            (SATURDAY, "1", "2024-03-29 10:00:00", "1.5", "C1 ", "T1"),
            (SATURDAY, "4", "never", "16", "C9", "T1"),
        ),
    }
    return write_dataset(tmp_path_factory.mktemp("bank"), tables)


EXPECTED = {
    queries.check_unique: [
        ("src_accounts", "A2", 2),
        ("feed_transactions", "1", 2),
        ("feed_terminals", "2024-03-29|T1", 2),
        ("feed_blacklist", "2024-03-29|P1|2024-01-01", 2),
    ],
    queries.check_foreign_keys: [
        ("account_client", "K" * 17, 2),
        ("card_account", "A2 ", 1),
        ("transaction_card", "C9", 1),
    ],
    queries.unmatched_transactions: [
        (2, FRIDAY, "3", "C2", "T2", "both", True),
        (5, SATURDAY, "4", "C9", "T1", "card", False),
    ],
    queries.load_reconciliation: [
        (FRIDAY, 4, 1, 1, 1, 1, Decimal("1.5")),
        (SATURDAY, 2, 0, 1, 1, 0, 0),
    ],
    queries.resent_id_conflicts: [("stored", 2, 2, True, 8, 10)],
    queries.late_arrivals: [
        (FRIDAY, FRIDAY, 0, 3, 2, 0.75),
        (FRIDAY, date(2024, 3, 27), 2, 1, 1, 0.25),
        (SATURDAY, FRIDAY, 1, 1, 1, 1.0),
    ],
    queries.missed_source_changes: [
        ("clients", "K2", "stale", 1),
        ("clients", "K3", "deleted", 0),
        ("clients", "K4", "never_loaded", 1),
    ],
    queries.vanished_entries: [
        ("terminal", "T0", None, 0),
        ("terminal", "T2", FRIDAY, 1),
        ("passport", "P1", FRIDAY, 1),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_findings(spark, bank, query):
    assert to_multiset(query(spark, bank)) == to_multiset(EXPECTED[query])


def read_review_rows(spark, location, table):
    rows = Warehouse(spark, str(location)).read(table).orderBy("table_name").collect()
    return [
        (row.table_name, row.column_names, json.loads(row.record))
        for row in sorted(rows)
    ]


def test_missing_values_are_counted_and_written_for_review(spark, bank, tmp_path):
    assert to_multiset(
        queries.check_not_null(spark, bank, str(tmp_path))
    ) == to_multiset(
        [
            ("src_clients", "client_id", 4, 1, 0),
            ("src_clients", "passport_num", 4, 1, 1),
            ("src_accounts", "account", 3, 0, 0),
            ("src_cards", "card_num", 2, 0, 0),
            ("feed_transactions", "transaction_id", 6, 0, 0),
            ("feed_terminals", "terminal_id", 4, 0, 0),
            ("feed_blacklist", "passport", 3, 0, 0),
            ("feed_blacklist", "entry_dt", 3, 1, 0),
        ]
    )
    blank_passport_row = {
        "client_id": "K4",
        "passport_num": "\N{NO-BREAK SPACE}",
        "create_dt": "2024-01-01",
    }
    assert read_review_rows(spark, tmp_path, queries.MISSING_VALUES) == [
        (
            "feed_blacklist",
            "entry_dt",
            {"passport": "P2", "row_id": 2, "file_dt": "2024-03-30"},
        ),
        ("src_clients", "client_id,passport_num", {"create_dt": "2024-03-29"}),
        ("src_clients", "passport_num", blank_passport_row),
    ]


def test_width_violations_are_counted_and_written_for_review(spark, bank, tmp_path):
    counts_df = queries.check_widths(spark, bank, str(tmp_path))
    assert counts_df.count() == 20
    assert to_multiset(counts_df.filter("violations > 0")) == to_multiset(
        [
            ("src_accounts", "client", 16, 17, 2),
            ("feed_terminals", "terminal_city", 64, 65, 1),
        ]
    )
    review_rows = read_review_rows(spark, tmp_path, queries.WIDTH_VIOLATIONS)
    assert [(table, record[column]) for table, column, record in review_rows] == [
        ("feed_terminals", "Я" * 65),
        *[("src_accounts", "K" * 17)] * 2,
    ]


def test_double_charges_distinguishes_debits_from_credits(spark, tmp_path):
    duplicate_specs = [
        ("PAYMENT", 10, 3),
        ("DEPOSIT", 500, 2),
        ("REFUND", -7, 2),
        (None, 1, 2),
    ]
    rows = [
        make_transaction(f"{oper_type}{i}", 0, amount=amount) | {"oper_type": oper_type}
        for oper_type, amount, count in duplicate_specs
        for i in range(count)
    ]
    rows += [
        make_transaction("later", 1),
        *(make_transaction(n, 0, "REJECT") for n in range(2)),
    ]
    result_df = queries.double_charges(
        spark, write_dataset(tmp_path, {schema.TRANSACTIONS: rows})
    )
    assert to_multiset(
        result_df.drop("card_num", "terminal", "oper_type")
    ) == to_multiset(
        [
            ("PAYMENT1", "PAYMENT0", START_TIME, 10, "debit", 10, 0),
            ("PAYMENT2", "PAYMENT0", START_TIME, 10, "debit", 10, 0),
            ("DEPOSIT1", "DEPOSIT0", START_TIME, 500, "credit", 0, 500),
            ("REFUND1", "REFUND0", START_TIME, -7, "credit", 0, 7),
            ("None1", "None0", START_TIME, 1, "unknown", None, None),
        ]
    )
