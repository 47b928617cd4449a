"""Per-card transaction sequence analysis. Requires no owner or terminal data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lead, struct

from fraudmart.fraud.rules import DEFAULT_RULES, REJECTED, SUCCEEDED, Rules
from fraudmart.functions.columns import not_null_sql
from fraudmart.functions.times import interval_sql
from fraudmart.operators.skew import SkewProfile
from fraudmart.operators.timeline import Timeline
from fraudmart.operators.trailing import trailing_sums


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """Compute per-card rolling attempts (1h), spend (1h) and rejects (20m) at each transaction."""
    hour = timedelta(hours=1)
    twenty_minutes = timedelta(minutes=20)
    measures = {
        "attempts_1h": ("1L", hour),
        "success_amt_1h": (f"if({SUCCEEDED}, coalesce(amt, 0), 0)", hour),
        "rejects_20m": (f"if({REJECTED}, 1L, 0L)", twenty_minutes),
    }
    valid_transactions = transactions.filter(not_null_sql("card_num", "trans_date"))
    rolling_sums = trailing_sums(
        valid_transactions, "card_num", "trans_date", "trans_id", measures
    )
    return rolling_sums.withColumn(
        "success_amt_1h", col("success_amt_1h").cast("decimal(28,2)")
    )


def find_amount_guess_chains(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find maximal chains of at least ``rules.rejects`` rejects with decreasing amounts.

    Consecutive rejects are at most ``rules.guess_span`` apart. ``success_id`` identifies the
    successful transaction with an even lower amount that ended the chain, if any.

    A hot card's chain can span timeline slices, so chains are first aggregated within each slice.
    The boundary fragments (at most two per slice) are then merged.
    """
    valid_transactions = transactions.filter(not_null_sql("card_num", "trans_date"))
    fragments = _aggregate_chain_fragments(valid_transactions, rules.guess_span)
    # An interior fragment is already a complete chain, so it gets its own window partition.
    fragments = fragments.filter(f"at_edge OR rejects >= {rules.rejects}").withColumn(
        "alone", expr("if(at_edge, NULL, position.trans_id)")
    )
    chain_window = Window.partitionBy("card_num", "alone").orderBy("position")
    return (
        fragments.withColumn("chain", count_if(~col("continues")).over(chain_window))
        .groupBy("card_num", "alone", "chain")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rejects").alias("rejects"),
            F.max("success_id").alias("success_id"),
        )
        .filter(col("rejects") >= rules.rejects)
        .selectExpr(
            "card_num",
            "first.trans_id AS first_trans_id",
            "first.trans_date AS started_at",
            "last.trans_date AS ended_at",
            "rejects",
            "first.amt AS first_amt",
            "last.amt AS last_amt",
            "success_id",
        )
    )


def _aggregate_chain_fragments(
    transactions: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return one row per complete or partial chain within each timeline slice.

    ``continues`` is true if the chain started in an earlier slice. ``at_edge`` is true if it
    started in an earlier slice or may extend into the next one.
    """
    timeline = Timeline(
        SkewProfile(transactions, "trans_id"), "card_num", "trans_date", lookback=1
    )
    previous = timeline.lag(struct("trans_date", "amt", "oper_result"))
    ends_slice = timeline.is_cut & lead("trans_id").over(timeline.window).isNull()
    continues_chain = expr(
        f"(previous.{REJECTED} AND ({REJECTED} OR {SUCCEEDED}) AND amt < previous.amt"
        f" AND trans_date - previous.trans_date <= {interval_sql(max_gap)}) IS TRUE"
    )
    chain_transactions = (
        timeline.annotate(
            transactions, {"previous": previous, "ends_slice": ends_slice}
        )
        .withColumn("continues", continues_chain)
        .filter(f"continues OR ({REJECTED} AND amt IS NOT NULL)")
        .withColumn("run", count_if(~col("continues")).over(timeline.window))
    )
    reject_sql = f"if({REJECTED}, struct(trans_date, trans_id, amt), NULL)"
    return chain_transactions.groupBy(*timeline.partition, "run").agg(
        expr("min(struct(trans_date, trans_id)) AS position"),
        expr(f"min({reject_sql}) AS first"),
        expr(f"max({reject_sql}) AS last"),
        expr(f"count_if({REJECTED}) AS rejects"),
        expr(f"max(if({SUCCEEDED}, trans_id, NULL)) AS success_id"),
        expr("bool_and(continues) AS continues"),
        expr("bool_and(continues) OR bool_or(ends_slice) AS at_edge"),
    )
