"""Analytics queries that run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fraudmart import schema
from fraudmart.analytics import (
    activity,
    backtests,
    cases,
    estimates,
    networks,
    risk_spread,
)
from fraudmart.fraud import enrich
from fraudmart.fraud.queries import (
    read_delivered_blacklist,
    get_blacklisted_transactions,
    score_dataset,
)
from fraudmart.fraud.rules import SEQUENCE_TYPES
from fraudmart.functions.times import end_of_day
from fraudmart.operators import merge
from fraudmart.plans import seen_ids
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.sources import feeds
from fraudmart.storage.dataset import Dataset


def _history(data: Dataset) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        data.read(schema.TRANSACTIONS),
        enrich.read_card_owners(data),
        data.read(schema.TERMINALS),
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged transactions by day and rule combination."""
    return cases.count_rule_combinations(score_dataset(Dataset(spark, data_dir)))


def client_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the case list: hits per rule, event time range and exposure for each flagged client."""
    return cases.compute_client_exposure(score_dataset(Dataset(spark, data_dir)))


def top_fraud_terminals(
    spark: SparkSession, data_dir: str, per_city: int = 10
) -> DataFrame:
    """Return each city's top terminals by cards flagged for city changes or amount guessing."""
    data = Dataset(spark, data_dir)
    flagged = score_dataset(data, SEQUENCE_TYPES)
    return cases.rank_terminals_by_fraud(
        flagged, data.read(schema.TRANSACTIONS), per_city
    )


def fraud_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, turnover and fraud rate by day and city, with subtotals and a grand total."""
    return cases.compute_fraud_rates(
        score_dataset(Dataset(spark, data_dir), keep_unflagged=True)
    )


def backdated_blacklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions flagged retroactively by a backdated passport blacklist entry."""
    data = Dataset(spark, data_dir)
    first_file_date = data.read(schema.FEED_BLACKLIST).agg(F.min("file_dt")).scalar()
    return (
        get_blacklisted_transactions(data)
        .filter(col("known_on") > first_file_date)
        .selectExpr(
            "trans_id",
            "trans_date",
            "passport_num",
            "known_on",
            "date_diff(known_on, date(trans_date)) AS days_unnoticed",
        )
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the two sequence rules would raise over a grid of thresholds."""
    return backtests.sweep_thresholds(*_history(Dataset(spark, data_dir)))


def fraud_city_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the city-change rule per client to find hits that the per-card rule misses."""
    return backtests.find_city_changes_by_client(*_history(Dataset(spark, data_dir)))


def terminal_move_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical city-change alerts gained or lost after merging all terminal feed files."""
    data = Dataset(spark, data_dir)
    terminal_feed = feeds.clean_terminals(data.read(schema.FEED_TERMINALS))
    staged = merge.prepare_merge_source(
        terminal_feed, schema.TERMINALS, end_of_day("file_dt")
    )
    validated = merge.validate_staged_rows(staged, schema.TERMINALS)
    accepted = validated.filter("reason IS NULL")
    changes = merge.compute_scd1_changes(
        data.read(schema.TERMINALS), accepted, schema.TERMINALS
    )
    merged = merge.apply_changes(data.read(schema.TERMINALS), changes, schema.TERMINALS)
    return backtests.compute_city_change_impact(*_history(data), merged)


def fraud_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction sequence that triggered each city-change or amount-guessing alert."""
    return backtests.build_hit_evidence(*_history(Dataset(spark, data_dir)))


def amount_guess_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full-length amount-guessing chains, including those that never succeeded."""
    return activity.find_amount_guess_chains(
        Dataset(spark, data_dir).read(schema.TRANSACTIONS)
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's rolling 1-hour and 20-minute activity at every transaction."""
    return activity.compute_card_velocity(
        Dataset(spark, data_dir).read(schema.TRANSACTIONS)
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients connected through shared passports or phone numbers."""
    return networks.group_linked_clients(Dataset(spark, data_dir).read(schema.CLIENTS))


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count to the nearest blacklisted client via shared passports or phones."""
    data = Dataset(spark, data_dir)
    blacklist = read_delivered_blacklist(data)
    return networks.compute_blacklist_distances(data.read(schema.CLIENTS), blacklist)


def terminal_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score terminals by graph proximity to cards flagged for amount guessing."""
    data = Dataset(spark, data_dir)
    amount_guess_hits = score_dataset(data, ["amount"])
    return risk_spread.compute_terminal_risk(
        data.read(schema.TRANSACTIONS), amount_guess_hits
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards in each city, per day and over the trailing week."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_active_cards(
        data.read(schema.TRANSACTIONS), data.read(schema.TERMINALS)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per operation type and result, for threshold tuning."""
    return estimates.estimate_amount_quantiles(
        Dataset(spark, data_dir).read(schema.TRANSACTIONS)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find cards and terminals that account for a disproportionate share of transactions."""
    transactions = Dataset(spark, data_dir).read(schema.TRANSACTIONS)
    columns = {"card": "card_num", "terminal": "terminal"}
    return estimates.find_heavy_hitters(transactions, columns, min_share)


def approx_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming IDs that may already be in the fact table, using a persisted Bloom filter."""
    data = Dataset(spark, data_dir)
    with create_sandbox(data, [schema.TRANSACTIONS]).change() as draft:
        bloom_filter = seen_ids.refresh_bloom_filter(draft)
    incoming_ids = (
        data.read(schema.FEED_TRANSACTIONS).select("row_id", "transaction_id").dropna()
    )
    return bloom_filter.probe(
        incoming_ids, "transaction_id", "maybe_stored", row_id="row_id"
    )
