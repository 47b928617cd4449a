"""Tests that sliced windows match a per-card Python reference regardless of slice boundaries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from fraudmart import schema
from fraudmart.analytics import activity
from fraudmart.operators.skew import SkewProfile
from fraudmart.operators.timeline import SLICE_COLUMN, Timeline
from fraudmart.settings import SPLIT_ROWS
from tests.support.tables import to_multiset, create_df, make_transaction

fast_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
histories = st.lists(
    st.tuples(
        st.sampled_from(
            [None, 0, 0.000001, 1200, 1200.000001, 2400, 3600, 3600.000001, 9000]
        ),
        st.sampled_from(["SUCCESS", "REJECT", "REJECT", None]),
        st.none() | st.integers(-3, 9),
        st.sampled_from(["hot", "hot", "hot", "", "it's", "😀", "ｚ", None]),
    ),
    min_size=30,
    max_size=60,
).map(
    lambda steps: [make_transaction(index, *step) for index, step in enumerate(steps)]
)


def group_and_sort_by_card(rows):
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            repr(r["card_num"]),
            r["trans_date"] or datetime.max,
            r["trans_id"],
        ),
    )
    return [
        list(card_rows)
        for _, card_rows in groupby(sorted_rows, key=lambda r: r["card_num"])
    ]


def assert_lookback_matches_reference(spark, rows):
    transactions_df = create_df(spark, schema.TRANSACTIONS, rows)
    skew_profile = SkewProfile(transactions_df, "trans_id")
    anchor = "oper_result = 'SUCCESS'"
    timeline = Timeline(
        skew_profile, "card_num", "trans_date", lookback=3, anchor=anchor
    )
    columns = {
        "third": timeline.lag("trans_id", 3),
        "success": timeline.last_anchor("trans_id"),
    }
    annotated_df = timeline.annotate(transactions_df, columns)
    cards_df = transactions_df.selectExpr("card_num", "card_num AS found").distinct()
    joined_df = timeline.lookup(annotated_df, cards_df, "left")

    expected = []
    for card_rows in group_and_sort_by_card(rows):
        previous_ids, last_success_id = [None] * 3, None
        for row in card_rows:
            expected.append(
                (row["trans_id"], previous_ids[-3], last_success_id, row["card_num"])
            )
            previous_ids.append(row["trans_id"])
            last_success_id = (
                row["trans_id"] if row["oper_result"] == "SUCCESS" else last_success_id
            )
    assert to_multiset(
        joined_df.select("trans_id", "third", "success", "found")
    ) == to_multiset(expected)
    return annotated_df


@fast_settings
@given(rows=histories, piece_rows=st.sampled_from([1, 2, 5]))
def test_lookback_matches_reference(spark, configure, rows, piece_rows):
    configure({SPLIT_ROWS.name: piece_rows})
    assert_lookback_matches_reference(spark, rows)


@pytest.mark.parametrize("time_of", [lambda n: n, lambda n: 0, lambda n: None])
def test_hot_card_is_split_even_with_identical_timestamps(spark, configure, time_of):
    configure({SPLIT_ROWS.name: 500})
    success_ids = random.Random(0).sample(range(6000), 3)
    rows = [
        make_transaction(n, time_of(n), "SUCCESS" if n in success_ids else "REJECT")
        for n in range(6000)
    ]
    annotated_df = assert_lookback_matches_reference(spark, rows)
    assert (
        max(size for _, size in annotated_df.groupBy(SLICE_COLUMN).count().collect())
        < 1000
    )


@fast_settings
@given(rows=histories, piece_rows=st.sampled_from([1, 3, 1000]))
def test_card_velocity_matches_reference(spark, configure, rows, piece_rows):
    configure({SPLIT_ROWS.name: piece_rows})
    valid_rows = [
        row for row in rows if row["trans_date"] and row["card_num"] is not None
    ]

    def get_window_amounts(row, minutes, *oper_results):
        window_start = row["trans_date"] - timedelta(minutes=minutes)
        return [
            other["amt"] or 0
            for other in valid_rows
            if other["card_num"] == row["card_num"]
            and window_start <= other["trans_date"] <= row["trans_date"]
            and (other["oper_result"] in oper_results or not oper_results)
        ]

    expected = [
        (r["trans_id"], r["card_num"], len(get_window_amounts(r, 60)))
        + (
            sum(get_window_amounts(r, 60, "SUCCESS")),
            len(get_window_amounts(r, 20, "REJECT")),
        )
        for r in valid_rows
    ]
    assert to_multiset(
        activity.compute_card_velocity(create_df(spark, schema.TRANSACTIONS, rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize("piece_rows", [1, 2, 7, 1000])
def test_amount_guess_chains_are_merged_across_slices(spark, configure, piece_rows):
    configure({SPLIT_ROWS.name: piece_rows})
    attempts = [("REJECT", 100 - n) for n in range(40)] + [("SUCCESS", 1)]
    attempts += [("REJECT", 9), ("REJECT", 8)] + [("REJECT", 9 - n) for n in range(3)]
    attempts += [("SUCCESS", 50)]
    rows = [
        make_transaction(n, 1200 * n, *attempt) for n, attempt in enumerate(attempts)
    ]
    chains_df = activity.find_amount_guess_chains(
        create_df(spark, schema.TRANSACTIONS, rows)
    )
    actual_df = chains_df.select(
        "first_trans_id", "rejects", "first_amt", "last_amt", "success_id"
    )
    assert to_multiset(actual_df) == to_multiset(
        [("0", 40, 100, 61, "40"), ("43", 3, 9, 7, None)]
    )


def test_lag_beyond_lookback_or_missing_anchor_raises(spark):
    skew_profile = SkewProfile(create_df(spark, schema.TRANSACTIONS, []), "trans_id")
    timeline = Timeline(skew_profile, "card_num", "trans_date", lookback=1)
    with pytest.raises(ValueError, match="looks back 1"):
        timeline.lag("amt", 2)
    with pytest.raises(ValueError, match="no anchor"):
        timeline.last_anchor("amt")
