"""Behavioural segmentation of cards into peer groups for assessing unusual activity."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop

from fraudmart.functions.columns import not_null_sql
from fraudmart.session import run_concurrently
from fraudmart.storage.scratch import materialize

FEATURES = {
    "activity": "ln(count(*))",
    # Sum as decimals so that identical cards get identical values regardless of row order.
    "amount_level": "double(sum(CAST(log1p(abs(coalesce(amt, 0))) AS decimal(18, 15)))) / count(*)",
    "cash_share": "count_if(oper_type = 'WITHDRAW') / count(*)",
    "night_share": "count_if(hour(trans_date) < 6) / count(*)",
}


def segment_cards(
    transactions: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return each card's features and its ``segment`` from k-means on the standardised features.

    K-means can converge to a poor local optimum, so several seeds are fitted concurrently and the
    model with the lowest training cost is used.
    """
    by_card = transactions.filter(not_null_sql("trans_date", "card_num")).groupBy(
        "card_num"
    )
    card_features = by_card.agg(
        *(expr(sql).alias(name) for name, sql in FEATURES.items())
    )
    card_features = materialize(card_features, "card-features")
    stats = card_features.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev
    ]
    if not scaled_cols:
        return card_features.withColumn("segment", lit(0))

    assembled = card_features.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    kmeans = KMeans(k=num_segments, maxIter=50, tol=0.01, predictionCol="segment")
    runs = (
        partial(kmeans.fit, assembled, {kmeans.seed: seed}) for seed in range(num_runs)
    )
    models = run_concurrently(card_features.sparkSession, *runs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembled).drop("features")
