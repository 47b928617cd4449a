"""Test that incremental rescoring produces the same report as full rescoring with less work."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from fraudmart import schema
from fraudmart.fraud import enrich, scope, scoring
from fraudmart.fraud.rules import CustomRule, Rules
from fraudmart.functions.times import timestamp_ntz_literal
from fraudmart.plans import dimensions, queries, report
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.settings import BROADCAST_ROWS
from fraudmart.storage.dataset import Dataset
from tests.support.tables import to_multiset, create_df, make_transaction, write_dataset

HOUR, DAY = 3_600, 86_400
BEFORE_LISTING = "date(trans_date) < first_listed"
RULES_WITHOUT_LOOKBACK = {
    "dormant": "trans_date - last_success.trans_date > INTERVAL 12 HOURS",
    "before_listing": BEFORE_LISTING,
}
RULES_WITH_LOOKBACK = {
    "slow_retry": CustomRule(
        "trans_date - attempt_1.trans_date BETWEEN INTERVAL 61 MINUTES AND INTERVAL 97 MINUTES",
        reach=timedelta(minutes=97),
    ),
    "before_listing": CustomRule(BEFORE_LISTING, reach=timedelta(0)),
}


@pytest.mark.parametrize(
    "custom",
    [RULES_WITHOUT_LOOKBACK, RULES_WITH_LOOKBACK],
    ids=["no reach", "with reach"],
)
def test_daily_load_report_matches_full_rescoring(spark, awkward, custom):
    rules, expected = Rules(custom=custom), set()
    job = replace(queries.create_feed_load(Dataset(spark, awkward)), rules=rules)
    # Load the source tables on the second day so that owners also change after the initial scoring.
    for day, sources in zip(job.pending_days(), [None, job.sources, None], strict=True):
        replace(job, sources=sources).load(day)
        snapshot = job.warehouse.snapshot()
        fully_scored_df = scoring.score(
            snapshot.read(schema.TRANSACTIONS),
            enrich.read_card_owners(snapshot, snapshot.read(schema.BLACKLIST)),
            terminals=snapshot.read(schema.TERMINALS),
            rules=rules,
        )
        expected |= set(
            to_multiset(
                scoring.hits(fully_scored_df).select(*schema.REPORT.key).dropna()
            )
        )
        assert to_multiset(
            snapshot.read(schema.REPORT).select(*schema.REPORT.key)
        ) == to_multiset(expected)
    assert {event_type for _, _, event_type in expected} == set(rules.conditions)


@pytest.fixture
def scored_sizes(monkeypatch):
    """Record the number of transactions passed to each scoring call."""
    row_counts, original_score = [], scoring.score

    def score_spy(transactions, *args, **kwargs):
        row_counts.append(transactions.count())
        return original_score(transactions, *args, **kwargs)

    monkeypatch.setattr(scoring, "score", score_spy)
    return row_counts


@pytest.fixture
def draft(spark, tmp_path):
    """Build a scored history for one synthetic card used hourly for 100 days, once at terminal T2."""
    hourly_transactions = [
        make_transaction(n, n * HOUR, terminal="T2" if n == 50 else "T1")
        for n in range(2_400)
    ]
    tables = {
        schema.CLIENTS: [{"client_id": "K1", "passport_num": "P1"}],
        schema.ACCOUNTS: [
            {"account_num": "A1", "client": "K1", "valid_to": datetime(2020, 1, 1)}
        ],
        schema.CARDS: [{"card_num": "C1", "account_num": "A1"}],
        schema.TERMINALS: [
            {"terminal_id": t, "terminal_city": "Тверь"} for t in ("T1", "T2")
        ],
        schema.TRANSACTIONS: hourly_transactions,
    }
    draft = create_sandbox(Dataset(spark, write_dataset(tmp_path, tables))).draft()
    report.update_report(draft, datetime(2024, 7, 1))
    return draft


def test_terminal_city_change_rescores_only_hours_around_its_transactions(
    spark, draft, scored_sizes
):
    terminal_rows = [
        {
            "terminal_id": "T1",
            "terminal_city": "Тверь",
            "terminal_address": "another street",
        },
        {"terminal_id": "T2", "terminal_city": "Орёл"},
    ]
    load_time = datetime(2024, 7, 2)
    staged_df = create_df(spark, schema.STG_TERMINALS, terminal_rows)
    dimensions.merge_into(
        draft, schema.TERMINALS, staged_df, timestamp_ntz_literal(load_time)
    )
    for _ in range(2):
        report.update_report(draft, load_time)
    assert scored_sizes == [3, 0]
    assert draft.read(schema.REPORT).filter("event_type = 'city'").count() == 2


def test_new_and_late_rows_scan_only_affected_report_dates(
    spark, draft, scored_sizes, configure, append_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    rows = [make_transaction(f"new {n}", 200 * DAY + n) for n in range(5)]
    rows.append(make_transaction("late", 9 * DAY))
    draft.append(schema.TRANSACTIONS, create_df(spark, schema.TRANSACTIONS, rows))
    report.update_report(draft, datetime(2024, 10, 1))
    assert scored_sizes == [5 + 4]
    assert draft.read(schema.REPORT).count() == 2_405

    plan = append_plans[schema.REPORT.name]
    scan = re.search("FileScan .*/rep_fraud/.*", plan)
    assert re.search(
        r"PushedFilters: [^]]*GreaterThanOrEqual\(event_dt,2024-03-19T00:00", scan[0]
    )
    report_scan_stage = plan[: scan.start()].rpartition("Exchange")[2]
    assert re.search("BroadcastHashJoin .*LeftSemi", report_scan_stage)


def test_affected_history_scans_fact_table_once_without_shuffle(
    spark, draft, configure, plan_of
):
    # Set the broadcast row limit below the number of affected cells.
    configure({BROADCAST_ROWS.name: 2, "spark.sql.autoBroadcastJoinThreshold": 1})
    configure({"spark.sql.maxMetadataStringLength": 2000})
    draft.bookmark("before", [schema.TRANSACTIONS, *schema.DIMENSIONS])
    rows = [make_transaction(f"new {n}", 200 * DAY + n) for n in range(5)]
    rows.append(make_transaction("late", 9 * DAY))
    draft.append(schema.TRANSACTIONS, create_df(spark, schema.TRANSACTIONS, rows))
    owners_df = enrich.read_card_owners(draft)
    history_df = scope.select_affected_history(
        draft.at("before"), draft, owners_df, timedelta(hours=1)
    )

    plan = plan_of(history_df, "simple")
    assert plan.count("dwh_fact_transactions.parquet") == 1
    assert not re.search("SortMergeJoin|Generate", plan)
    expected = [*(row["trans_id"] for row in rows), "215", "216", "217"]
    assert to_multiset(history_df.select("trans_id")) == to_multiset(
        (trans_id,) for trans_id in expected
    )
