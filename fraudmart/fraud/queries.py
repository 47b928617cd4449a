"""Fraud rule and feature queries over a dataset's stored transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from fraudmart.fraud import enrich, scoring
from fraudmart.fraud.history import CardHistory
from fraudmart.fraud.rules import EVENT_TYPES, OFFICIAL_LABELS, SUCCEEDED
from fraudmart.fraud.scope_preview import find_affected_cards_by_day
from fraudmart.functions.columns import not_null_sql
from fraudmart.schema import FEED_BLACKLIST, REPORT, TERMINALS, TRANSACTIONS
from fraudmart.sources.deliveries import FeedDeliveries
from fraudmart.sources.extract import read_sources
from fraudmart.sources.feeds import clean_blacklist
from fraudmart.storage.dataset import LOADED_THROUGH, Dataset


def read_delivered_blacklist(data: Dataset) -> DataFrame:
    """Read and clean all daily blacklists in a dataset."""
    return clean_blacklist(data.read(FEED_BLACKLIST))


def score_dataset(
    data: Dataset, types: Sequence[str] = EVENT_TYPES, keep_unflagged: bool = False
) -> DataFrame:
    """Run ``scoring.score`` on a dataset, reading only the tables the selected rules need."""
    return scoring.score(
        data.read(TRANSACTIONS),
        enrich.read_card_owners(
            data, read_delivered_blacklist(data) if "passport" in types else None
        ),
        terminals=data.read(TERMINALS) if "city" in types else None,
        types=types,
        keep_unflagged=keep_unflagged,
    )


def get_blacklisted_transactions(data: Dataset) -> DataFrame:
    """Run ``enrich.join_blacklist_as_of`` on a dataset, using all of its delivered blacklists."""
    blacklist_df = read_delivered_blacklist(data)
    owners_df = enrich.read_card_owners(data, blacklist_df)
    return enrich.join_blacklist_as_of(data.read(TRANSACTIONS), owners_df, blacklist_df)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that have an owner, with owner details, contract end date and city."""
    data = Dataset(spark, data_dir)
    return enrich.enrich(
        data.read(TRANSACTIONS), enrich.read_card_owners(data), data.read(TERMINALS)
    )


def blacklisted_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose owner's passport was blacklisted as of the transaction date."""
    blacklisted_df = get_blacklisted_transactions(Dataset(spark, data_dir))
    return blacklisted_df.select(
        "trans_id", "trans_date", "passport_num", "first_listed", "last_listed"
    )


def previous_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful transaction with the time and city of the card's previous success."""
    data = Dataset(spark, data_dir)
    successful_df = data.read(TRANSACTIONS).filter(
        f"{SUCCEEDED} AND card_num IS NOT NULL"
    )
    return CardHistory(
        successful_df, per_terminal=enrich.select_terminal_cities(data.read(TERMINALS))
    ).rows.selectExpr(
        "trans_id",
        "card_num",
        "trans_date",
        "terminal_city",
        "last_success.trans_date AS prev_dt",
        "last_success.terminal_city AS prev_city",
    )


def previous_attempts(
    spark: SparkSession, data_dir: str, attempts: int = 3
) -> DataFrame:
    """Return each transaction with the time, amount and result of the card's previous attempts."""
    transactions_df = (
        Dataset(spark, data_dir).read(TRANSACTIONS).filter(not_null_sql("card_num"))
    )
    alias_prefixes = {"trans_date": "dt", "amt": "amt", "oper_result": "res"}
    lag_exprs = [
        f"attempt_{offset}.{column} AS {prefix}_{offset}"
        for column, prefix in alias_prefixes.items()
        for offset in range(1, attempts + 1)
    ]
    return CardHistory(transactions_df, attempts=attempts).rows.selectExpr(
        "trans_id", "card_num", *lag_exprs
    )


def fraud_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made with an expired or blacklisted passport."""
    return scoring.hits(score_dataset(Dataset(spark, data_dir), ["passport"]))


def fraud_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions made after the account's contract ended."""
    return scoring.hits(score_dataset(Dataset(spark, data_dir), ["contract"]))


def fraud_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transactions in a different city within an hour of the card's last success."""
    return scoring.hits(score_dataset(Dataset(spark, data_dir), ["city"]))


def fraud_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successes that follow three rejections with decreasing amounts, all within 20 minutes."""
    return scoring.hits(score_dataset(Dataset(spark, data_dir), ["amount"]))


def fraud_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report events by type, with official labels, ranked by descending count."""
    event_keys_df = scoring.hits(score_dataset(Dataset(spark, data_dir))).select(
        *REPORT.key
    )
    counts_df = event_keys_df.dropna().distinct().groupBy("event_type").count()
    labelled_df = counts_df.selectExpr(
        "event_type", "event_type AS event_label", "count AS cnt"
    )
    labelled_df = labelled_df.replace(OFFICIAL_LABELS, subset="event_label")
    # An unpartitioned window is safe because there is only one row per rule.
    rank_window = Window.orderBy(desc("cnt"), "event_label")
    return labelled_df.withColumn("position", row_number().over(rank_window))


def rescore_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cards that each daily batch may require rescoring, with the reasons."""
    data = Dataset(spark, data_dir)
    return find_affected_cards_by_day(
        data, FeedDeliveries.of(data), read_sources(data), LOADED_THROUGH
    )
