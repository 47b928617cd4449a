"""Queries that train and apply the models on a dataset's stored transactions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudmart.fraud.enrich import read_card_owners
from fraudmart.fraud.queries import score_dataset
from fraudmart.fraud.rules import SEQUENCE_TYPES
from fraudmart.fraud.scoring import score
from fraudmart.functions.times import end_of_day_datetime
from fraudmart.models import anomalies, forecast, rejects, segments
from fraudmart.schema import CARDS, TERMINALS, TRANSACTIONS
from fraudmart.storage.dataset import LOADED_THROUGH, Dataset

# The last stored week is held out from training.
CUTOFF = end_of_day_datetime(LOADED_THROUGH) - timedelta(days=7)


def reject_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the predicted reject probability and actual outcome of each held-out transaction."""
    dataset = Dataset(spark, data_dir)
    return rejects.score_reject_risk(
        dataset.read(TRANSACTIONS), dataset.read(TERMINALS), cutoff
    )


def card_fraud_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each card's sequence alert probability and actual outcome for the held-out week."""
    dataset = Dataset(spark, data_dir)
    scored = score_dataset(dataset, SEQUENCE_TYPES, keep_unflagged=True)
    return forecast.forecast_card_fraud(scored, dataset.read(CARDS), cutoff)


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's behavioural features and assign it to one of five segments."""
    return segments.segment_cards(Dataset(spark, data_dir).read(TRANSACTIONS))


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-card anomaly score, main cause and rule flag of each timestamped transaction.

    The stored tables include no blacklist, so the passport rule only checks expiry dates here.
    """
    dataset = Dataset(spark, data_dir)
    owners = read_card_owners(dataset).withColumn(
        "first_listed", lit(None).cast("date")
    )
    transactions = dataset.read(TRANSACTIONS)
    terminals = dataset.read(TERMINALS)
    scored = score(transactions, owners, terminals=terminals, keep_unflagged=True)
    return anomalies.compute_anomaly_scores(scored)
