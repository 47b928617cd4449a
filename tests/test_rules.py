"""Boundary tests for the fraud rules, with hand-computed results. All personal data is fictional."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from fraudmart import schema
from fraudmart.fraud import enrich, scoring
from fraudmart.fraud.queries import score_dataset
from fraudmart.fraud.rules import OFFICIAL_LABELS, Rules
from fraudmart.plans import report
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.plans.queries import fraud_report
from fraudmart.storage.dataset import Dataset
from tests.support.tables import (
    START_TIME,
    to_multiset,
    make_transaction,
    write_dataset,
)

# Each step is "seconds result amount city", where S is a success, R a reject and - is null.
SEQUENCE_CASES = {
    "exactly one hour": ("0 S 10 A; 3600 S 10 B", "city@3600"),
    "a second over the hour": ("0 S 10 A; 3601 S 10 B", ""),
    "same instant": ("0 S 10 A; 0 S 10 B", "city@0"),
    "reject between successes": ("0 S 10 A; 60 R 10 B; 120 S 10 B", "city@120"),
    "only the reject moved": ("0 S 10 A; 60 R 10 B; 120 S 10 A", ""),
    "adjacent successes only": ("0 S 10 A; 60 S 10 B; 120 S 10 B", "city@60"),
    "there and back": ("0 S 10 A; 60 S 10 B; 120 S 10 A", "city@60 city@120"),
    "unknown city between": ("0 S 10 A; 60 S 10 -; 120 S 10 B", ""),
    "exactly 20 minutes": (
        "0 R 40 A; 400 R 30 A; 800 R 20 A; 1200 S 10 A",
        "amount@1200",
    ),
    "a second over 20 minutes": ("0 R 40 A; 400 R 30 A; 800 R 20 A; 1201 S 10 A", ""),
    "two rejects": ("0 R 30 A; 60 R 20 A; 120 S 10 A", ""),
    "equal rejects": ("0 R 40 A; 60 R 30 A; 120 R 30 A; 180 S 10 A", ""),
    "success not lower": ("0 R 40 A; 60 R 30 A; 120 R 20 A; 180 S 20 A", ""),
    "tail of a chain": (
        "0 R 5 A; 2000 R 4 A; 2060 R 3 A; 2120 R 2 A; 2180 S 1 A",
        "amount@2180",
    ),
    "success inside the chain": (
        "0 R 50 A; 60 R 40 A; 120 S 30 A; 180 R 20 A; 240 S 10 A",
        "",
    ),
    "null result inside": (
        "0 R 50 A; 60 R 40 A; 120 - 30 A; 180 R 20 A; 240 S 10 A",
        "",
    ),
    "null amount": ("0 R - A; 60 R 30 A; 120 R 20 A; 180 S 10 A", ""),
    "untimed row": (
        "0 R 40 A; 60 R 30 A; - S 99 B; 120 R 20 A; 180 S 10 A",
        "amount@180",
    ),
    "both rules": (
        "0 S 1 A; 60 R 4 B; 120 R 3 B; 180 R 2 B; 240 S 1 B",
        "city@240 amount@240",
    ),
}
# Each case scores one reject in the last second of March 10. Values are (passport expiry day,
# blacklist entry days, contract end day, expected events).
VALIDITY_CASES = {
    "last valid day": (10, [], 10, ""),
    "no expiry": (None, [], None, ""),
    "passport expired": (9, [], None, "passport@1799"),
    "listed that day": (None, [10], None, "passport@1799"),
    "listed the next day": (None, [11], None, ""),
    "listed without a date": (None, [None], None, ""),
    "listed before and after": (None, [5, 11], None, "passport@1799"),
    "expired and listed twice": (9, [5, 6], None, "passport@1799"),
    "contract ended": (None, [], 9, "contract@1799"),
    "both ended": (9, [], 9, "passport@1799 contract@1799"),
}
TERMINALS = [{"terminal_id": city, "terminal_city": city} for city in "AB"]


def march_date(day):
    return day and date(2024, 3, day)


def parse_transaction_sequence(card, text):
    for index, step in enumerate(text.split("; ")):
        seconds, result, amount, city = (
            None if token == "-" else token for token in step.split()
        )
        result = {"S": "SUCCESS", "R": "REJECT"}.get(result)
        yield make_transaction(
            f"{card}/{index}", seconds and int(seconds), result, amount, card, city
        )


@pytest.fixture(scope="module")
def events_by_case(spark, tmp_path_factory):
    tables = defaultdict(list, {schema.TERMINALS: TERMINALS})
    for case in [*SEQUENCE_CASES, *VALIDITY_CASES]:
        expiry, blacklist_days, contract_end, _ = VALIDITY_CASES.get(
            case, (None, [], None, "")
        )
        tables[schema.TRANSACTIONS] += parse_transaction_sequence(
            case, SEQUENCE_CASES.get(case, ["1799 R 10 A"])[0]
        )
        tables[schema.CARDS] += [{"card_num": case, "account_num": case}]
        tables[schema.ACCOUNTS] += [
            {"account_num": case, "client": case, "valid_to": march_date(contract_end)}
        ]
        tables[schema.CLIENTS] += [
            {
                "client_id": case,
                "passport_num": case,
                "passport_valid_to": march_date(expiry),
            }
        ]
        tables[schema.FEED_BLACKLIST] += [
            {"passport": case, "entry_dt": march_date(d)} for d in blacklist_days
        ]
    dataset = Dataset(spark, write_dataset(tmp_path_factory.mktemp("cases"), tables))
    events = defaultdict(list)
    for hit in scoring.hits(score_dataset(dataset)).collect():
        events[hit.passport].append(
            f"{hit.event_type}@{(hit.event_dt - START_TIME).seconds}"
        )
    return events


@pytest.mark.parametrize("case", SEQUENCE_CASES | VALIDITY_CASES)
def test_rule_boundaries(events_by_case, case):
    assert sorted(events_by_case[case]) == sorted(
        (SEQUENCE_CASES | VALIDITY_CASES)[case][-1].split()
    )


@pytest.fixture
def relatives(spark, tmp_path):
    """Three clients who change city at the same time: two share a passport and one has none."""
    clients = {"b": ("Борис", "P"), "a": ("Анна", "P"), "c": ("Вера", None)}
    tables = {
        schema.TERMINALS: TERMINALS,
        schema.TRANSACTIONS: [
            row
            for key in clients
            for row in parse_transaction_sequence(key, "0 S 5 A; 600 S 70 B")
        ],
        schema.CARDS: [{"card_num": key, "account_num": key} for key in clients],
        schema.ACCOUNTS: [{"account_num": key, "client": key} for key in clients],
        schema.CLIENTS: [
            {"client_id": key, "first_name": name, "passport_num": passport}
            for key, (name, passport) in clients.items()
        ],
    }
    return Dataset(spark, write_dataset(tmp_path, tables))


def test_report_deduplicates_hits_and_quarantines_null_passports_once(relatives):
    first_load_time = datetime(2024, 4, 1)
    event_time = START_TIME + timedelta(seconds=600)
    warehouse = create_sandbox(relatives)
    for load_time in (first_load_time, datetime(2024, 4, 2)):
        with warehouse.change() as draft:
            report.update_report(draft, load_time)
        assert to_multiset(warehouse.read(schema.REPORT)) == to_multiset(
            [(event_time, "P", "Анна", None, "city", first_load_time)]
        )
        quarantined_df = warehouse.read(schema.QUARANTINE[schema.REPORT]).select(
            "trans_id", "reason"
        )
        assert to_multiset(quarantined_df) == to_multiset([("c/1", "no_passport")])


def test_labels_and_custom_rules(spark, relatives):
    rules = Rules(
        labels=OFFICIAL_LABELS, custom={"large": "amt > 50 AND terminal_city = 'B'"}
    )
    report_df = fraud_report(spark, relatives.folder, rules).select("event_type")
    assert to_multiset(report_df) == to_multiset(
        [(OFFICIAL_LABELS["city"],), ("large",)]
    )


def test_threshold_change_rescores_full_history(relatives, as_if_large):
    warehouse = create_sandbox(relatives)
    for minutes, expected_count in ((9, 0), (10, 1)):
        with warehouse.change() as draft:
            report.update_report(
                draft, START_TIME, Rules(city_gap=timedelta(minutes=minutes))
            )
        assert warehouse.read(schema.REPORT).count() == expected_count


def test_missing_inputs_and_invalid_rules_raise(relatives):
    transactions_df = relatives.read(schema.TRANSACTIONS)
    owners_df = enrich.read_card_owners(relatives)
    with pytest.raises(ValueError, match="needs terminals"):
        scoring.score(transactions_df, owners_df, types=["city"])
    with pytest.raises(ValueError, match="needs a blacklist"):
        scoring.score(transactions_df, owners_df, types=["passport"])
    with pytest.raises(ValueError, match="can't be named"):
        Rules(custom={"city": "true"})
    with pytest.raises(ValueError, match="positive"):
        Rules(rejects=0)
