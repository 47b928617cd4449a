"""Sketch-based estimates stay within their error bounds relative to exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from fraudmart import schema
from fraudmart.analytics import queries
from fraudmart.plain_sql import get_query_sql
from fraudmart.plans import facts, seen_ids, staging
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.plans.queries import load_transactions
from fraudmart.storage.dataset import Dataset
from fraudmart.storage.warehouse import Warehouse
from tests.support.tables import (
    assert_matches_sql,
    create_df,
    read_dataset_table,
    make_transaction,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, awkward):
    return awkward if request.param == "awkward" else f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def transactions(folder):
    return read_dataset_table(folder, schema.TRANSACTIONS)


def test_approx_active_cards_within_error_bounds(spark, folder, transactions):
    city_by_terminal = {
        t["terminal_id"]: t["terminal_city"]
        for t in read_dataset_table(folder, schema.TERMINALS)
    }
    cards_by_city_day = defaultdict(list)
    for row in transactions:
        if None not in (
            row["trans_date"],
            row["card_num"],
            city_by_terminal.get(row["terminal"]),
        ):
            cards_by_city_day[
                city_by_terminal[row["terminal"]], row["trans_date"].date()
            ].append(row["card_num"])

    results = queries.approx_active_cards(spark, folder).collect()
    assert {(city, day): n for city, day, n, *_ in results} == {
        k: len(v) for k, v in cards_by_city_day.items()
    }
    errors = []
    for city, day, _, *estimates in results:
        for window_days, estimate in zip((1, 7), estimates):
            daily_cards = (
                cards_by_city_day.get((city, day - timedelta(days=offset)), [])
                for offset in range(window_days)
            )
            exact = len(set().union(*daily_cards))
            errors.append((abs(estimate - exact), exact))
    assert all(error <= max(0.15 * exact, 4) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_approx_amount_quantiles_within_rank_tolerance(spark, folder, transactions):
    amounts_by_group = defaultdict(list)
    for row in transactions:
        if None not in (row["oper_type"], row["oper_result"], row["amt"]):
            amounts_by_group[row["oper_type"], row["oper_result"]].append(row["amt"])

    results = queries.approx_amount_quantiles(spark, folder).collect()
    assert {row[:2]: row.amount_count for row in results} == {
        k: len(v) for k, v in amounts_by_group.items()
    }
    for row in results:
        amounts = sorted(amounts_by_group[row[:2]])
        tolerance = 0.001 * row.amount_count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank, "the amount doesn't occur"
            assert (
                min_rank - tolerance
                <= quantile * row.amount_count
                <= max_rank + tolerance
            )


def test_approx_hot_keys_match_exact_counts(spark, folder, transactions):
    expected = set()
    for key_type, column in (("card", "card_num"), ("terminal", "terminal")):
        counts = Counter(row[column] for row in transactions if row[column] is not None)
        threshold = 0.0015 * counts.total()
        expected |= {
            (key_type, key, count)
            for key, count in counts.items()
            if count >= threshold
        }
    assert expected and sorted(
        queries.approx_hot_keys(spark, folder).collect()
    ) == sorted(expected)


def test_approx_seen_ids_has_no_false_negatives_and_few_false_positives(
    spark, folder, transactions
):
    stored_ids = {row["trans_id"] for row in transactions}
    feed_rows = read_dataset_table(folder, schema.FEED_TRANSACTIONS)
    feed_ids = {
        r["row_id"]: r["transaction_id"]
        for r in feed_rows
        if r["transaction_id"] is not None
    }

    results = queries.approx_seen_ids(spark, folder).collect()
    assert sorted(row[:2] for row in results) == sorted(feed_ids.items())
    assert all(row.maybe_stored for row in results if row.transaction_id in stored_ids)
    false_positives = {
        row.transaction_id for row in results if row.maybe_stored
    } - stored_ids
    assert len(false_positives) <= 0.01 * len(set(feed_ids.values()) - stored_ids) + 5


def test_bloom_filter_stays_in_sync_with_fact_table(spark):
    def create_transactions_df(ids):
        return create_df(
            spark, schema.TRANSACTIONS, [make_transaction(n, 0) for n in ids]
        )

    draft = Warehouse.temporary(spark).draft()
    probe_df = create_transactions_df(range(3000))
    for write, batch_ids, stored_ids, expected_blocks in [
        (draft.append, range(800), range(800), 50),
        (draft.append, range(800, 900), range(900), 50),
        (draft.append, range(900, 1600), range(1600), 100),
        (draft.replace, range(2000, 2160), range(2000, 2160), 10),
    ]:
        write(schema.TRANSACTIONS, create_transactions_df(batch_ids))
        bloom_filter = seen_ids.refresh_bloom_filter(draft)
        candidates = bloom_filter.probe(
            probe_df, "trans_id", "maybe", row_id="trans_id"
        ).filter("maybe")
        candidates = {int(row.trans_id) for row in candidates.collect()}
        assert candidates >= set(stored_ids) and len(candidates) < len(stored_ids) + 30
        assert bloom_filter.block_count == expected_blocks


def test_load_with_bloom_filter_matches_reference_sql(spark, awkward, as_if_large):
    dataset = Dataset(spark, awkward)
    draft = create_sandbox(dataset).draft()
    staged_df = staging.stage_transactions(
        draft, dataset.read(schema.FEED_TRANSACTIONS)
    )
    assert (
        seen_ids.find_duplicate_candidates(draft, staged_df).count()
        < staged_df.count() / 10
    )
    facts.append_transactions(draft, staged_df.filter("file_dt < '2024-03-30'"))
    facts.append_transactions(draft, staged_df)
    appended_df = draft.read(schema.TRANSACTIONS).dropna(subset="file_dt")
    assert_matches_sql(appended_df, awkward, get_query_sql(load_transactions))
