"""Forecast which cards will trigger a two-city or amount-guessing alert in the coming week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, expr, log1p, size, struct

from fraudmart.fraud.rules import REJECTED
from fraudmart.functions.times import timestamp_ntz_literal
from fraudmart.models.logistic import LogisticModel
from fraudmart.storage.scratch import materialize

_COUNT_CONDITIONS = {
    "uses": "true",
    "rejects": REJECTED,
    "night_uses": "hour(trans_date) < 6",
    "withdrawals": "oper_type = 'WITHDRAW'",
    "city_hits": "array_contains(event_types, 'city')",
    "amount_hits": "array_contains(event_types, 'amount')",
}


def forecast_card_fraud(
    scored: DataFrame,
    cards: DataFrame,
    cutoff: datetime,
    period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Predict the next period's alert probability as ``score`` for each card used before ``cutoff``.

    ``scored`` holds all timestamped transactions, flagged or not. The model is trained on features
    as of one period before the cutoff, with labels from that last period, and then applied to
    features as of the cutoff. Later transactions only determine the ``will_hit`` label.
    """
    event_time = col("trans_date")

    def build_snapshot(as_of: datetime) -> Column:
        is_past = event_time < timestamp_ntz_literal(as_of)
        in_horizon = ~is_past & (event_time < timestamp_ntz_literal(as_of + period))
        counts = [
            count_if(is_past & expr(sql)).alias(name)
            for name, sql in _COUNT_CONDITIONS.items()
        ]
        return struct(
            *counts, bool_or(in_horizon & (size("event_types") > 0)).alias("will_hit")
        )

    snapshots = scored.groupBy("card_num").agg(
        build_snapshot(cutoff - period).alias("earlier"),
        build_snapshot(cutoff).alias("present"),
    )
    snapshots = materialize(
        snapshots.join(cards, "card_num", "left_semi"), "card-histories"
    )

    def build_features(snapshot_col: str) -> DataFrame:
        active_cards = snapshots.select("card_num", f"{snapshot_col}.*").filter(
            "uses > 0"
        )
        return active_cards.withColumns(
            {name: log1p(name) for name in _COUNT_CONDITIONS}
        )

    model = LogisticModel.fit(
        build_features("earlier"), list(_COUNT_CONDITIONS), "will_hit"
    )
    return build_features("present").select(
        "card_num", "will_hit", model.probability().alias("score")
    )
