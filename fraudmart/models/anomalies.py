"""Per-card transaction anomaly scoring, to detect fraud that no rule covers.

Each transaction is compared with its card's other transactions on four features. Each feature
yields a surprisal (negative log likelihood): 0 is fully expected, and each additional 2.3 means
ten times less likely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    ln,
    log1p,
    struct,
    var_pop,
    when,
)

from fraudmart.functions.columns import first_matching_label, not_null_sql
from fraudmart.operators.skew import SkewProfile
from fraudmart.storage.scratch import materialize

# Pseudo-count for smoothing per-card statistics towards the global ones, so that a card with
# little history is scored mostly against the global distribution.
_PRIOR_WEIGHT = 5
_MIN_VARIANCE = 0.01
_HABIT_CONDITIONS = {
    "hour": "hour(trans_date) < 6",
    "operation": "oper_type <=> 'WITHDRAW'",
}
_DETAIL_COLUMNS = (
    "trans_id",
    "card_num",
    "client_id",
    "trans_date",
    "amt",
    "terminal_city",
)


def compute_anomaly_scores(scored: DataFrame) -> DataFrame:
    """Compute each transaction's four surprisals, their sum as ``score``, and the ``main_cause``.

    ``scored`` must include unflagged transactions. The ``rule_flagged`` column marks transactions
    that a rule already reports.
    """
    features = scored.filter(not_null_sql("card_num")).selectExpr(
        *_DETAIL_COLUMNS,
        "size(event_types) > 0 AS rule_flagged",
        *(
            f"int({condition}) AS {name}"
            for name, condition in _HABIT_CONDITIONS.items()
        ),
    )
    df = materialize(features, "described")
    log_amount = log1p(F.abs("amt"))
    global_stats = df.agg(
        coalesce(avg(log_amount), lit(0)).alias("mean"),
        greatest(var_pop(log_amount), lit(_MIN_VARIANCE)).alias("variance"),
        *(
            expr(f"(count_if({name} = 1) + 0.5D) / (count(*) + 1) AS {name}")
            for name in _HABIT_CONDITIONS
        ),
    ).first()
    df = df.withColumns(
        {
            "excess": log_amount - global_stats.mean,
            "visit": struct("card_num", "terminal_city"),
        }
    )

    surprisals = {
        "amount": _amount_surprisal(global_stats.variance),
        "city": _city_surprisal(),
        **{
            name: _habit_surprisal(name, global_stats[name])
            for name in _HABIT_CONDITIONS
        },
    }
    with_surprisals = (
        SkewProfile(df, "trans_id")
        .join(df, _build_card_profiles(df), "visit")
        .withColumns(
            {f"{name}_surprise": surprisal for name, surprisal in surprisals.items()}
        )
    )
    terms = {name: col(f"{name}_surprise") for name in surprisals}
    main_cause = first_matching_label(
        {n: term == greatest(*terms.values()) for n, term in terms.items()}
    )
    return with_surprisals.select(
        *_DETAIL_COLUMNS,
        "rule_flagged",
        *terms.values(),
        sum(terms.values()).alias("score"),
        main_cause.alias("main_cause"),
    )


def _build_card_profiles(df: DataFrame) -> DataFrame:
    """Aggregate the totals needed for leave-one-out statistics, with one row per card and city."""
    card_totals = df.groupBy("card_num").agg(
        count("*").alias("uses"),
        count("excess").alias("amounts"),
        F.sum("excess").alias("excess_sum"),
        F.sum(col("excess") ** 2).alias("excess_squares"),
        *(F.sum(name).alias(f"{name}_count") for name in _HABIT_CONDITIONS),
    )
    city_counts = df.groupBy("visit").agg(count("*").alias("visits"))
    return city_counts.join(card_totals, col("visit.card_num") == col("card_num")).drop(
        "card_num"
    )


def _amount_surprisal(global_variance: float) -> Column:
    """Score the amount under a normal fit of the card's log amounts; 0 unless above the mean."""
    value = col("excess")
    weight = col("amounts") - 1 + _PRIOR_WEIGHT
    mean = (col("excess_sum") - value) / weight
    mean_square = (
        col("excess_squares") - value**2 + _PRIOR_WEIGHT * global_variance
    ) / weight
    return when(
        value > mean, (value - mean) ** 2 / (2 * (mean_square - mean**2))
    ).otherwise(0)


def _city_surprisal() -> Column:
    """Score the city by its share of the card's transactions; 0 if the city is null."""
    inverse_frequency = (col("uses") - 0.5) / (col("visits") - 0.5)
    return when(isnotnull("terminal_city"), ln(inverse_frequency)).otherwise(0)


def _habit_surprisal(name: str, global_rate: float) -> Column:
    """Score a binary feature against the card's smoothed leave-one-out rate."""
    other_count = col(f"{name}_count") - col(name)
    rate = (other_count + _PRIOR_WEIGHT * global_rate) / (
        col("uses") - 1 + _PRIOR_WEIGHT
    )
    return -ln(when(col(name) == 1, rate).otherwise(1 - rate))
