"""Apply fraud rules to transactions and convert the rule hits into report events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, expr, lit, when

from fraudmart.fraud import enrich
from fraudmart.fraud.history import CardHistory
from fraudmart.fraud.rules import (
    DEFAULT_RULES,
    REJECTED,
    VALIDITY_TYPES,
    Rules,
    is_contract_expired,
    is_passport_invalid,
)
from fraudmart.functions.columns import not_null_sql
from fraudmart.operators.rows import min_row_per_key
from fraudmart.operators.selective import selective_lookup
from fraudmart.operators.skew import SkewProfile

EVENT_KEY = ("event_dt", "holder", "event_type")


def score(
    transactions: DataFrame,
    owners: DataFrame,
    *,
    terminals: DataFrame | None = None,
    types: Sequence[str] | None = None,
    rules: Rules = DEFAULT_RULES,
    keep_unflagged: bool = False,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Return flagged transactions with their card owner and an ``event_types`` array.

    Only transactions with a timestamp and an owner can be flagged. All rules, or those listed in
    ``types``, are evaluated in one pass. The passport rule requires ``owners`` built with a
    blacklist, and the city rule requires ``terminals``. ``keep_unflagged`` also returns unflagged
    transactions that have a timestamp, with an empty array. Pass ``skew`` to skip sampling; it must
    profile these transactions, or a table of which they are complete ``scope.CardTimeBuckets``.
    """
    conditions = {
        name: rules.conditions[name] for name in sorted(types or rules.conditions)
    }
    if "city" in conditions and terminals is None:
        raise ValueError("the city rule needs terminals")
    if "passport" in conditions and "first_listed" not in owners.columns:
        raise ValueError("the passport rule needs a blacklist in its owners")

    timestamped_df = transactions.filter(not_null_sql("trans_date"))
    if set(conditions) <= set(VALIDITY_TYPES) and not keep_unflagged:
        invalid_cards_df = _find_invalid_cards(owners, timestamped_df, conditions)
        enriched_df = selective_lookup(
            timestamped_df, invalid_cards_df, "card_num", row_id="trans_id"
        )
    else:
        history = CardHistory(
            timestamped_df,
            attempts=rules.rejects if "amount" in conditions else 0,
            attempts_if=None if rules.custom else REJECTED,
            per_terminal=(
                None if terminals is None else enrich.select_terminal_cities(terminals)
            ),
            skew=skew,
        )
        enriched_df = history.join_cards(owners, "left" if keep_unflagged else "inner")

    if not keep_unflagged:
        enriched_df = enriched_df.filter(
            " OR ".join(f"({condition})" for condition in conditions.values())
        )

    def build_event_type_array(name: str) -> Column:
        is_flagged = expr(f"client_id IS NOT NULL AND ({conditions[name]})")
        return when(is_flagged, lit([name])).otherwise(array())

    return enriched_df.withColumn(
        "event_types", concat(*map(build_event_type_array, conditions))
    )


def _find_invalid_cards(
    owners: DataFrame, transactions: DataFrame, types: Sequence[str]
) -> DataFrame:
    """Return the small set of cards that fail a validity rule as of the latest transaction date."""
    max_date = transactions.selectExpr("max(date(trans_date))").first()[0]
    date_sql = f"DATE '{max_date}'" if max_date else "NULL"
    conditions = {
        "passport": is_passport_invalid(date_sql),
        "contract": is_contract_expired(date_sql),
    }
    return owners.filter(" OR ".join(conditions[name] for name in types))


def hits(scored_df: DataFrame, *also: str) -> DataFrame:
    """Return one row per transaction and triggered rule, with the extra columns in ``also``."""
    # With a plain explode, Spark would build the array for every transaction, flagged or not.
    return scored_df.selectExpr(
        "trans_id",
        "trans_date AS event_dt",
        "passport_num AS passport",
        "fio",
        "phone",
        "explode_outer(event_types) AS event_type",
        *also,
    ).filter(not_null_sql("event_type"))


def with_holder(rows: DataFrame) -> DataFrame:
    """Add a ``holder`` key derived from the passport, falling back to the transaction id."""
    return rows.withColumn("holder", expr("coalesce('p' || passport, 't' || trans_id)"))


def build_events(hits_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply event type labels and deduplicate by ``EVENT_KEY``, keeping the lowest ``trans_id``."""
    if rules.labels:
        hits_df = hits_df.replace(dict(rules.labels), subset="event_type")
    value_cols = ["trans_id", "passport", "fio", "phone"]
    return min_row_per_key(with_holder(hits_df), EVENT_KEY, value_cols)
