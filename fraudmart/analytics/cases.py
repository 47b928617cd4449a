"""Summaries of flagged transactions for investigators. All take the output of ``scoring.score``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
    size,
)

from fraudmart.fraud.rules import EVENT_TYPES, SUCCEEDED
from fraudmart.functions.columns import sum_amounts, not_null_sql


def _sum_successful_amounts() -> Column:
    return sum_amounts(expr(f"if({SUCCEEDED}, amt, NULL)"))


def count_rule_combinations(flagged: DataFrame) -> DataFrame:
    """Count flagged transactions by day and exact combination of triggered rules."""
    return flagged.groupBy(
        expr("date(trans_date) AS event_day"),
        array_join("event_types", "+").alias("combination"),
    ).agg(
        count("*").alias("transaction_count"),
        count_distinct("card_num").alias("card_count"),
        _sum_successful_amounts().alias("success_amt"),
    )


def compute_client_exposure(flagged: DataFrame) -> DataFrame:
    """Compute each flagged client's hits per rule, event time range and total successful amount."""
    return flagged.groupBy("client_id").agg(
        *(
            count_if(array_contains("event_types", t)).alias(f"{t}_hits")
            for t in EVENT_TYPES
        ),
        count("*").alias("flagged"),
        count_distinct("card_num").alias("card_count"),
        _sum_successful_amounts().alias("exposure"),
        F.min("trans_date").alias("first_event"),
        F.max("trans_date").alias("last_event"),
    )


def rank_terminals_by_fraud(
    flagged: DataFrame, transactions: DataFrame, per_city: int
) -> DataFrame:
    """Return each city's top terminals by flagged card count, with total transaction counts."""
    terminal_hits = flagged.filter(not_null_sql("terminal_city")).groupBy(
        "terminal_city", "terminal"
    )
    terminal_hits = terminal_hits.agg(
        count_distinct("card_num").alias("flagged_cards"), count("*").alias("flagged")
    )
    rank_window = Window.partitionBy("terminal_city").orderBy(
        desc("flagged_cards"), desc("flagged"), "terminal"
    )
    # Spark applies this limit within each task before the shuffle, so large cities don't cause skew.
    top_terminals = terminal_hits.withColumn("position", row_number().over(rank_window))
    top_terminals = top_terminals.filter(col("position") <= per_city)
    transaction_counts = transactions.groupBy("terminal").agg(
        count("*").alias("transaction_count")
    )
    return top_terminals.join(transaction_counts, "terminal").selectExpr(
        "terminal_city",
        "position",
        "terminal AS terminal_id",
        "flagged_cards",
        "flagged",
        "transaction_count",
    )


def compute_fraud_rates(scored: DataFrame) -> DataFrame:
    """Compute transaction count, successful amount and fraud rate over a cube of day and city.

    ``scored`` must include unflagged transactions. Subtotals are derived from the (day, city)
    aggregates, so each transaction is aggregated once rather than once per grouping set.
    """
    daily_city_totals = scored.groupBy(
        expr("date(trans_date) AS trans_day"), "terminal_city"
    ).agg(
        count("*").alias("transaction_count"),
        _sum_successful_amounts().alias("success_amt"),
        count_if(size("event_types") > 0).alias("flagged"),
    )
    cube_totals = daily_city_totals.cube("trans_day", "terminal_city").agg(
        expr("array('day_city', 'day', 'city', 'all')[int(grouping_id())] AS grain"),
        F.sum("transaction_count").alias("transaction_count"),
        sum_amounts("success_amt").alias("success_amt"),
        F.sum("flagged").alias("flagged"),
    )
    return cube_totals.selectExpr(
        "grain", "* EXCEPT (grain)", "flagged / transaction_count AS fraud_rate"
    )
