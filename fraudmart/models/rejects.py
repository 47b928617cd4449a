"""Predict each transaction's reject probability, to help identify unexpected rejects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from fraudmart.fraud.history import CardHistory
from fraudmart.fraud.rules import REJECTED, SUCCEEDED
from fraudmart.functions.times import timestamp_ntz_literal
from fraudmart.models.logistic import LogisticModel
from fraudmart.storage.scratch import materialize

# Pseudo-count for smoothing card and terminal reject rates towards the global rate.
_PRIOR_WEIGHT = 20

_AFTER_REJECT = f"attempt_1.{REJECTED} AND attempt_1.trans_date < trans_date"
_RETRY = f"{_AFTER_REJECT} AND trans_date - attempt_1.trans_date <= INTERVAL 20 MINUTES"
_INDICATOR_FEATURES = {
    "no_amount": "amt IS NULL",
    "withdrawal": "oper_type = 'WITHDRAW'",
    "deposit": "oper_type = 'DEPOSIT'",
    "refund": "oper_type = 'REFUND'",
    "transfer": "oper_type = 'TRANSFER'",
    "at_night": "hour(trans_date) < 6",
    "at_atm": "terminal_type = 'ATM'",
    "online": "terminal_type = 'ECOM'",
    "after_reject": _AFTER_REJECT,
    "retry": _RETRY,
    "lower_retry": f"{_RETRY} AND amt < attempt_1.amt",
}


def score_reject_risk(
    transactions: DataFrame, terminals: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on successful and rejected transactions before ``cutoff``; score those at or after it.

    Features are the transaction's amount, type, hour and terminal, the card's previous result, and
    the card and terminal reject rates before the cutoff.
    """
    labelled = transactions.filter(
        f"trans_date IS NOT NULL AND ({SUCCEEDED} OR {REJECTED})"
    )
    labelled = labelled.withColumns(
        {
            "is_reject": expr(REJECTED),
            "is_past": col("trans_date") < timestamp_ntz_literal(cutoff),
        }
    )
    train_df = labelled.filter("is_past")
    base_rate = train_df.selectExpr(
        "(count_if(is_reject) + 0.5D) / (count(*) + 1)"
    ).first()[0]

    def compute_reject_stats(key: str) -> DataFrame:
        return train_df.groupBy(key).agg(
            count("*").alias(f"{key}_seen"),
            count_if("is_reject").alias(f"{key}_rejects"),
        )

    def build_log_rate_expr(key: str) -> str:
        # Exclude each training row from its own rate (leave-one-out) to avoid target leakage.
        total_sql = f"coalesce({key}_seen - int(is_past), 0) + {_PRIOR_WEIGHT}"
        rejects_sql = f"coalesce({key}_rejects - int(is_past AND is_reject), 0)"
        return f"ln(({rejects_sql} + {_PRIOR_WEIGHT * base_rate}D) / ({total_sql}))"

    feature_exprs = {
        # Cap amounts at about 160,000 so that a few outliers can't flatten the slope.
        "log_amount": "least(log1p(abs(coalesce(amt, 0))), 12)",
        "card_log_rate": build_log_rate_expr("card_num"),
        "terminal_log_rate": build_log_rate_expr("terminal"),
        **{
            name: f"({condition}) IS TRUE"
            for name, condition in _INDICATOR_FEATURES.items()
        },
    }
    terminal_types = terminals.selectExpr("terminal_id AS terminal", "terminal_type")
    terminal_features = terminal_types.join(
        compute_reject_stats("terminal"), "terminal", "full"
    )
    history = CardHistory(labelled, attempts=1, per_terminal=terminal_features)
    features = history.join_cards(compute_reject_stats("card_num"), "left").selectExpr(
        "trans_id",
        "is_reject",
        "is_past",
        *(f"{sql} AS {name}" for name, sql in feature_exprs.items()),
    )
    features = materialize(features, "reject-features")
    model = LogisticModel.fit(
        features.filter("is_past"), list(feature_exprs), "is_reject"
    )
    return features.filter("NOT is_past").select(
        "trans_id", "is_reject", model.probability().alias("score")
    )
