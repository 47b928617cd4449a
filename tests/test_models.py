"""Evaluate models on held-out data and check for target leakage."""

from __future__ import annotations

import math
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from fraudmart import schema
from fraudmart.models import queries
from fraudmart.models.queries import CUTOFF
from fraudmart.plain_sql import get_query_sql
from fraudmart.streaming.queries import stream_sequence_alerts
from tests.support.tables import (
    DATASET_TABLES,
    to_multiset,
    read_dataset_table,
    run_sql,
    make_transaction,
    write_dataset,
)

FEATURES = ["activity", "amount_level", "cash_share", "night_share"]


def compute_roc_auc(pdf, label_col):
    num_positives = pdf[label_col].sum()
    ranks = pdf["score"].rank()
    u_statistic = ranks[pdf[label_col]].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(pdf) - num_positives))


def copy_with_modified_transactions(source_dir, target_dir, transform):
    tables = {table: read_dataset_table(source_dir, table) for table in DATASET_TABLES}
    return write_dataset(
        target_dir,
        tables | {schema.TRANSACTIONS: transform(tables[schema.TRANSACTIONS])},
    )


def is_held_out(row):
    return row["trans_date"] is not None and row["trans_date"] >= CUTOFF


def test_reject_risk_is_accurate_and_calibrated(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = queries.reject_risk_model(spark, folder).toPandas()
    expected = [
        (row["trans_id"], row["oper_result"] == "REJECT")
        for row in read_dataset_table(folder, schema.TRANSACTIONS)
        if is_held_out(row) and row["oper_result"] in ("SUCCESS", "REJECT")
    ]
    assert to_multiset(zip(scores["trans_id"], scores["is_reject"])) == to_multiset(
        expected
    )
    assert compute_roc_auc(scores, "is_reject") >= 0.75
    assert abs(scores["score"].mean() - scores["is_reject"].mean()) <= 0.02


def test_reject_score_ignores_current_and_future_labels(spark, awkward, tmp_path):
    rows = read_dataset_table(awkward, schema.TRANSACTIONS)
    reject_times = sorted(
        r["trans_date"] for r in rows if is_held_out(r) and r["oper_result"] == "REJECT"
    )
    flip_time = reject_times[len(reject_times) // 2]
    opposite_label = {"SUCCESS": "REJECT", "REJECT": "SUCCESS"}

    def flip_label(row):
        should_flip = is_held_out(row) and row["trans_date"] >= flip_time
        return (
            row | {"oper_result": opposite_label.get(row["oper_result"])}
            if should_flip
            else row
        )

    flipped_dir = copy_with_modified_transactions(
        awkward, tmp_path, lambda rows: list(map(flip_label, rows))
    )
    scores, flipped_scores = (
        {
            row.trans_id: row.score
            for row in queries.reject_risk_model(spark, folder).collect()
        }
        for folder in (awkward, flipped_dir)
    )
    assert all(0 <= score <= 1 for score in scores.values())
    for row in rows:
        if row["trans_id"] in scores and row["trans_date"] <= flip_time:
            assert scores[row["trans_id"]] == pytest.approx(
                flipped_scores[row["trans_id"]], abs=1e-6
            )


def test_forecast_is_accurate(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = queries.card_fraud_forecast(spark, folder).toPandas()
    _, alerts = run_sql(folder, get_query_sql(stream_sequence_alerts))
    flagged_cards = {
        card for _, _, card, ts in alerts if CUTOFF <= ts < CUTOFF + timedelta(days=7)
    }
    assert list(scores["will_hit"]) == [
        card in flagged_cards for card in scores["card_num"]
    ]
    assert compute_roc_auc(scores, "will_hit") >= 0.70


def test_forecast_ignores_future_transactions(spark, awkward, tmp_path):
    cutoff = CUTOFF + timedelta(days=1)
    truncated_dir = copy_with_modified_transactions(
        awkward, tmp_path, lambda rows: [r for r in rows if not is_held_out(r)]
    )
    scores, truncated_scores = (
        to_multiset(queries.card_fraud_forecast(spark, folder, cutoff).drop("will_hit"))
        for folder in (awkward, truncated_dir)
    )
    assert scores == truncated_scores and len({score for _, score in scores}) > 1


def test_segment_clusters_are_compact_and_converged(spark, data_root):
    cards = queries.card_segments(spark, f"{data_root}/sf0.01").toPandas()
    scaled = (cards[FEATURES] - cards[FEATURES].mean()) / cards[FEATURES].std(ddof=0)
    centroids = scaled.groupby(cards["segment"]).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[np.arange(len(cards)), cards["segment"]].sum()
        <= (scaled**2).sum().sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == cards["segment"]).mean() >= 0.95


def test_cards_with_identical_history_share_features_and_segment(spark, tmp_path):
    rows = [
        make_transaction("untimed", None),
        make_transaction("cardless", 0, card=None),
    ]
    for card in ("C1", "C2"):
        rows += [
            make_transaction(f"{card}a", 0, amount=-9, card=card)
            | {"oper_type": "WITHDRAW"}
        ]
        rows += [make_transaction(f"{card}b", 3600, amount=None, card=card)]
    result_df = queries.card_segments(
        spark, write_dataset(tmp_path, {schema.TRANSACTIONS: rows})
    )
    assert to_multiset(result_df) == to_multiset(
        (c, math.log(2), math.log(10) / 2, 0.5, 0.5, 0) for c in ("C1", "C2")
    )


def test_injected_anomalies_rank_highest(spark, data_root, tmp_path):
    def inject_anomalies(rows):
        normal_rows = [
            row for row in rows if row["trans_date"] and row["amt"] and row["amt"] > 0
        ]
        overrides = {"oper_type": "WITHDRAW", "amt": Decimal(200_000)}
        return rows + [
            row
            | overrides
            | {"trans_id": f"odd{n}", "trans_date": row["trans_date"].replace(hour=3)}
            for n, row in enumerate(normal_rows[::500])
        ]

    folder = copy_with_modified_transactions(
        f"{data_root}/sf0.01", tmp_path, inject_anomalies
    )
    scores = queries.transaction_anomalies(spark, folder).toPandas()
    scores["planted"] = scores["trans_id"].str.startswith("odd")
    assert compute_roc_auc(scores, "planted") >= 0.99
    assert scores[scores["planted"]]["main_cause"].mode()[0] == "amount"


def test_transactions_with_timestamp_and_card_get_finite_anomaly_scores(
    spark, awkward, as_if_large
):
    rows = read_dataset_table(awkward, schema.TRANSACTIONS)
    valid_ids = [
        row["trans_id"]
        for row in rows
        if None not in (row["trans_date"], row["card_num"])
    ]
    scores = queries.transaction_anomalies(spark, awkward).toPandas()
    assert sorted(scores["trans_id"]) == sorted(valid_ids)
    assert np.isfinite(scores["score"]).all() and (scores["score"] >= 0).all()
