"""Cleaning and type conversion of raw rows from feed tables or files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from fraudmart.functions.columns import first_matching_label
from fraudmart.functions.parsing import parse_amount, parse_timestamp
from fraudmart.functions.text import empty_to_null, stripped
from fraudmart.operators.constraints import has_null_key, exceeds_column_width
from fraudmart.schema import FEED_TERMINALS, FEED_TRANSACTIONS, TRANSACTIONS


def clean_transactions(
    raw_df: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Conform raw transactions to the fact schema and validate them; extra columns pass through.

    ``reason`` is null for valid rows. An unparseable timestamp becomes null without rejecting the
    row. Amounts must never be silently lost, so an unparseable amount rejects the row and is
    preserved in ``bad_amount``.
    """
    typed_df = raw_df.select(
        *(name for name in raw_df.columns if name not in FEED_TRANSACTIONS.columns),
        empty_to_null("transaction_id").alias("trans_id"),
        parse_timestamp(col("transaction_date"), *time_formats).alias("trans_date"),
        stripped("card_num").alias("card_num"),
        empty_to_null("oper_type").alias("oper_type"),
        stripped("amount").alias("amount"),
        empty_to_null("oper_result").alias("oper_result"),
        stripped("terminal").alias("terminal"),
    ).withColumn("amt", parse_amount(col("amount")))
    has_invalid_amount = expr("amount IS NOT NULL AND amt IS NULL")
    reason = first_matching_label(
        {
            "null_key": has_null_key(TRANSACTIONS),
            "too_long": exceeds_column_width(TRANSACTIONS),
            "bad_amount": has_invalid_amount,
        }
    )
    validated_df = typed_df.withColumns(
        {"bad_amount": when(has_invalid_amount, col("amount")), "reason": reason}
    )
    return validated_df.drop("amount")


def clean_terminals(raw_df: DataFrame) -> DataFrame:
    """Trim whitespace from all four terminal columns."""
    return raw_df.withColumns({name: stripped(name) for name in FEED_TERMINALS.columns})


def clean_blacklist(raw_df: DataFrame) -> DataFrame:
    """Trim whitespace from ``passport`` and rename it to ``passport_num``."""
    return raw_df.withColumn("passport_num", stripped("passport")).drop("passport")
