"""Streaming fraud alerts that handle out-of-order transactions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fraudmart.fraud import enrich, scope, scoring
from fraudmart.fraud.rules import DEFAULT_RULES, SEQUENCE_TYPES, Rules
from fraudmart.functions.columns import not_null_sql
from fraudmart.operators.rows import union_by_name, filter_new_rows
from fraudmart.operators.selective import (
    cluster_by_day,
    build_date_range_filter,
    selective_lookup,
    filter_new_log_rows,
)
from fraudmart.operators.skew import lookup
from fraudmart.plans import staging
from fraudmart.schema import (
    BLACKLIST,
    FEED_TRANSACTIONS,
    TIMESTAMP_TYPE,
    TRANSACTIONS,
    Field,
    Table,
)
from fraudmart.session import run_concurrently
from fraudmart.sources import feeds
from fraudmart.storage.scratch import cached
from fraudmart.storage.warehouse import Draft, Warehouse
from fraudmart.streaming import changelog
from fraudmart.streaming.runner import StreamJob

SEEN_TRANSACTIONS = Table(
    "seen_transactions", TRANSACTIONS.fields, key=TRANSACTIONS.key
)
SEQUENCE_ALERTS = Table(
    "sequence_alerts",
    (
        Field("trans_id"),
        Field("event_type"),
        Field("card_num"),
        Field("event_dt", TIMESTAMP_TYPE),
    ),
    lineage=(changelog.SIGN,),
)

SEEN_BLACKLIST_ENTRIES = Table("seen_listings", BLACKLIST.fields, key=BLACKLIST.key)
PASSPORT_USES = Table(
    "passport_uses",
    (Field("trans_id"), Field("event_dt", TIMESTAMP_TYPE), Field("passport")),
)
BLACKLIST_ALERTS = Table(
    "blacklist_alerts", PASSPORT_USES.fields, key=tuple(PASSPORT_USES.columns)
)


def build_sequence_alert_job(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    owners_df: DataFrame,
    terminals_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that maintains the changelog of city-change and amount-guessing alerts.

    The transaction stream must already be deduplicated. A new row can only affect alerts for the
    same card within a short window after its event time. Each micro-batch rescores those windows,
    emits new alerts and retracts any invalidated by late data. Stored transactions and alerts are
    read only for the affected days.
    """
    buckets = scope.CardTimeBuckets(replace(rules, custom={}).horizon)

    def detect_alerts(history_df: DataFrame) -> DataFrame:
        scored_df = scoring.score(
            history_df,
            owners_df,
            terminals=terminals_df,
            types=SEQUENCE_TYPES,
            rules=rules,
        )
        return scoring.hits(scored_df, "card_num")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        is_first_batch, log_df = not draft.has_files(SEEN_TRANSACTIONS), draft.read(
            SEQUENCE_ALERTS
        )
        valid_df = cluster_by_day(
            batch_df.filter(not_null_sql("card_num", "trans_date")), "trans_date"
        )
        appended_df = draft.append(SEEN_TRANSACTIONS, valid_df).read(SEEN_TRANSACTIONS)
        if is_first_batch:
            changelog.append_revisions(
                draft, SEQUENCE_ALERTS, log_df, detect_alerts(appended_df), "event_dt"
            )
            return
        date_filter = build_date_range_filter(
            appended_df, "trans_date", margin=2 * buckets.slot
        )
        seen_df = draft.read(SEEN_TRANSACTIONS).filter(date_filter)
        log_df = log_df.withColumn("trans_date", col("event_dt")).filter(date_filter)
        with (
            cached(buckets.affected_by(appended_df)) as affected_df,
            cached(
                buckets.rows_in(seen_df, buckets.needed_for(appended_df))
            ) as history_df,
        ):
            old_df, new_df = (
                buckets.rows_in(df, affected_df, "event_dt")
                for df in (log_df, detect_alerts(history_df))
            )
            changelog.append_revisions(
                draft, SEQUENCE_ALERTS, old_df, new_df, "event_dt"
            )

    return StreamJob("sequence_alerts", warehouse, transactions_df, process_batch)


def standing_sequence_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the sequence alerts that have not been retracted."""
    return changelog.get_active_rows(warehouse.read(SEQUENCE_ALERTS), SEQUENCE_ALERTS)


def build_blacklist_alert_job(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    blacklist_df: DataFrame,
    owners_df: DataFrame,
) -> StreamJob:
    """Build a job that alerts once per use of a blacklisted passport, regardless of arrival order.

    A stream-stream join would keep every transaction in the state store indefinitely and skew
    tasks on frequently used passports. Instead, each micro-batch joins its new passport uses to
    the full blacklist, and its new blacklist entries to previous uses.
    """

    def append_passport_uses(draft: Draft, raw_df: DataFrame) -> DataFrame:
        staged_df = staging.stage_transactions(draft, raw_df).filter(
            not_null_sql("trans_date")
        )
        uses_df = lookup(
            staged_df,
            owners_df.filter(not_null_sql("passport_num")),
            "card_num",
            row_id="row_id",
        )
        uses_df = uses_df.selectExpr(
            "trans_id", "trans_date AS event_dt", "passport_num AS passport"
        )
        return draft.append(PASSPORT_USES, uses_df.distinct()).read(PASSPORT_USES)

    def append_blacklist_entries(draft: Draft, raw_df: DataFrame) -> DataFrame:
        entries_df = (
            feeds.clean_blacklist(raw_df).select(*BLACKLIST.key).dropna().distinct()
        )
        new_entries_df = filter_new_rows(
            entries_df, draft.read(SEEN_BLACKLIST_ENTRIES), BLACKLIST.key
        )
        return draft.append(SEEN_BLACKLIST_ENTRIES, new_entries_df).read(
            SEEN_BLACKLIST_ENTRIES
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        previous_uses_df = draft.read(PASSPORT_USES)
        raw_df = batch_df.filter("is_listing IS NULL").select(
            *FEED_TRANSACTIONS.stored_columns
        )
        new_uses_df, new_entries_df = run_concurrently(
            draft.spark,
            lambda: append_passport_uses(draft, raw_df),
            lambda: append_blacklist_entries(draft, batch_df.filter("is_listing")),
        )
        matches_df = union_by_name(
            [
                _filter_blacklisted_uses(
                    new_uses_df, draft.read(SEEN_BLACKLIST_ENTRIES)
                ),
                _filter_blacklisted_uses(previous_uses_df, new_entries_df),
            ]
        )
        with cached(matches_df.distinct()) as alerts_df:
            log_df = draft.read(BLACKLIST_ALERTS)
            new_alerts_df = filter_new_log_rows(
                alerts_df, log_df, BLACKLIST_ALERTS.key, "event_dt"
            )
            draft.append(BLACKLIST_ALERTS, cluster_by_day(new_alerts_df, "event_dt"))

    combined_df = union_by_name(
        [transactions_df, blacklist_df.withColumn("is_listing", lit(True))]
    )
    return StreamJob("blacklist_alerts", warehouse, combined_df, process_batch)


def _filter_blacklisted_uses(uses_df: DataFrame, blacklist_df: DataFrame) -> DataFrame:
    first_listed_df = enrich.get_first_blacklist_dates(blacklist_df).withColumnRenamed(
        "passport_num", "passport"
    )
    matched_df = selective_lookup(
        uses_df, first_listed_df, "passport", row_id="trans_id, event_dt"
    )
    return matched_df.filter("date(event_dt) >= first_listed").select(
        *PASSPORT_USES.columns
    )
