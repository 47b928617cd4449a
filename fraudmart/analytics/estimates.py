"""Sketch-based aggregations, which shuffle a compact summary per group instead of raw rows."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from fraudmart.fraud import enrich
from fraudmart.functions.columns import not_null_sql
from fraudmart.operators.skew import lookup
from fraudmart.schema import MONEY_TYPE

# 2^13 registers: a standard error of about 1.2%.
_HLL_LOG_REGISTERS = 13
# A rank error of about 0.035% with 99% confidence.
_KLL_K = 8192
_KLL_PARTS = 512
# At most 1 in this many buckets can be heavy, which limits the fraction of non-heavy values counted.
_BUCKETS_PER_HEAVY_VALUE = 50


def estimate_active_cards(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Estimate distinct cards per city for each day and its trailing 7-day window.

    Weekly estimates come from the union of the daily HyperLogLog sketches.
    """
    valid_transactions = transactions.filter(not_null_sql("trans_date", "card_num"))
    with_city = lookup(
        valid_transactions,
        enrich.select_terminal_cities(terminals).dropna(),
        "terminal",
        row_id="trans_id",
    )
    daily_sketches = with_city.groupBy(
        "terminal_city", expr("date(trans_date) AS day")
    ).agg(
        count("*").alias("transaction_count"),
        hll_sketch_agg(xxhash64("card_num"), _HLL_LOG_REGISTERS).alias("cards"),
    )
    return (
        daily_sketches.withColumn("days_later", expr("explode(sequence(0, 6))"))
        .groupBy("terminal_city", date_add("day", "days_later").alias("trans_day"))
        .agg(
            expr(
                "max(transaction_count) FILTER (WHERE days_later = 0) AS transaction_count"
            ),
            expr(
                "max(hll_sketch_estimate(cards)) FILTER (WHERE days_later = 0) AS cards_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(cards)) AS cards_week"),
        )
        .filter(not_null_sql("transaction_count"))
    )


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per operation type and result.

    The KLL sketch uses integer cents, so every result is an amount present in the input.
    ``percentile_approx`` would convert amounts to doubles, losing precision on the largest ones.
    """
    group_cols = ["oper_type", "oper_result"]
    # Merge in two stages so that no single task receives a group's sketches from every scan task.
    sketches = (
        transactions.filter(not_null_sql(*group_cols, "amt"))
        .withColumn("part", pmod(spark_partition_id(), lit(_KLL_PARTS)))
        .groupBy(*group_cols, "part")
        .agg(expr(f"kll_sketch_agg_bigint(bigint(amt * 100), {_KLL_K}) AS cents"))
        .groupBy(*group_cols)
        .agg(expr(f"kll_merge_agg_bigint(cents, {_KLL_K}) AS cents"))
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {p / 100}D) * 0.01 AS {MONEY_TYPE}) AS p{p}"
        for p in percentiles
    )
    return sketches.selectExpr(
        *group_cols, "kll_sketch_get_n_bigint(cents) AS amount_count", *quantile_exprs
    )


def find_heavy_hitters(
    df: DataFrame, columns: Mapping[str, str], min_share: float
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null rows, by ``kind``.

    ``columns`` maps each kind to a column name. The first pass counts rows in a fixed number of
    hash buckets, like one row of a count-min sketch. A heavy hitter always falls in a heavy bucket,
    so the second pass only counts values in those few buckets. The resulting counts are exact.
    """
    bucket_count = math.ceil(_BUCKETS_PER_HEAVY_VALUE / min_share)
    stack_args = ", ".join(f"'{kind}', {name}" for kind, name in columns.items())
    values = (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (kind, key_value)")
        .filter(not_null_sql("key_value"))
        .withColumn("bucket", pmod(xxhash64("key_value"), lit(bucket_count)))
    )
    min_count = min_share * F.sum("count").over(Window.partitionBy("kind"))
    buckets = values.groupBy("kind", "bucket").count().withColumn("least", min_count)
    # Safe to broadcast: at most 1 / min_share buckets per kind can meet the threshold.
    heavy_buckets = broadcast(buckets.filter("count >= least").drop("count"))
    return (
        values.join(heavy_buckets, ["kind", "bucket"])
        .groupBy("kind", "key_value", "least")
        .agg(count("*").alias("estimated_rows"))
        .filter("estimated_rows >= least")
        .drop("least")
    )
