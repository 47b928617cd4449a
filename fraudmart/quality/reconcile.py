"""Reconciliation reports for data that loads silently skip by design.

Fact tables keep the first version of an id, dimension rows are never deleted, and extraction
relies on the sources' update timestamps. These reports expose the resulting discrepancies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fraudmart.fraud.rules import SUCCEEDED
from fraudmart.functions.columns import first_matching_label, sum_amounts, not_null_sql
from fraudmart.operators.rows import union_by_name
from fraudmart.operators.selective import selective_lookup
from fraudmart.operators.skew import SkewProfile
from fraudmart.plans import facts
from fraudmart.schema import TRANSACTIONS, Table
from fraudmart.sources.extract import Extraction
from fraudmart.storage.scratch import materialize

# Operation types that debit or credit a card's account.
DEBIT_TYPES = ("PAYMENT", "WITHDRAW", "TRANSFER")
CREDIT_TYPES = ("DEPOSIT", "REFUND")


def reconcile_row_counts(
    cleaned_df: DataFrame, stored_df: DataFrame, cards: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Count each day's delivered rows by outcome: quarantined, unmatched, duplicate or loaded."""
    validated_df = facts.match_parents(cleaned_df, cards, terminals)
    received_counts = validated_df.groupBy("file_dt").agg(
        count("*").alias("received"),
        count("reason").alias("quarantined"),
        expr("count_if(reason IS NULL AND unknown IS NOT NULL) AS unmatched"),
    )
    matched_df = validated_df.filter("reason IS NULL AND unknown IS NULL")
    redelivered_df = facts.find_redelivered_transactions(
        stored_df, cleaned_df.filter("reason IS NULL")
    )
    new_df = facts.get_new_transactions(matched_df, redelivered_df)
    totals = (
        union_by_name([received_counts, new_df.select("file_dt", "trans_id", "amt")])
        .groupBy("file_dt")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("received", "quarantined", "unmatched")
            ),
            count("trans_id").alias("loaded"),
            sum_amounts("amt").alias("loaded_amt"),
        )
    )
    return totals.selectExpr(
        "file_dt",
        "received",
        "quarantined",
        "unmatched",
        "received - quarantined - unmatched - loaded AS repeated",
        "loaded",
        "loaded_amt",
    )


def find_unmatched_rows(
    cleaned_df: DataFrame,
    cards: DataFrame,
    terminals: DataFrame,
    incoming_cards: DataFrame,
    incoming_terminals: DataFrame,
) -> DataFrame:
    """Return the delivered rows with an ``unknown`` card or terminal.

    A row is ``retryable`` if all of its unknown keys are among the incoming cards and terminals.
    """
    skew = SkewProfile(cleaned_df, "row_id")
    card_status = _union_stored_and_incoming_keys(
        cards, incoming_cards, "card_num"
    ).toDF("card_num", "has_card")
    terminal_status = _union_stored_and_incoming_keys(
        terminals, incoming_terminals, "terminal_id"
    )
    joined_df = skew.lookup(cleaned_df, card_status, "card_num", "left")
    joined_df = skew.lookup(
        joined_df, terminal_status.toDF("terminal", "has_terminal"), "terminal", "left"
    )
    unknown = facts.classify_unknown_parents("has_card", "has_terminal")
    retryable = isnotnull("has_card") & isnotnull("has_terminal")
    return joined_df.withColumns({"unknown": unknown, "retryable": retryable}).filter(
        not_null_sql("unknown")
    )


def _union_stored_and_incoming_keys(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct keys of both tables, flagging those that are already stored."""
    keys = union_by_name(
        [stored_df.selectExpr(key, "true AS stored"), incoming_df.select(key)]
    )
    return keys.groupBy(key).agg(count("stored") > 0)


def find_conflicting_ids(cleaned_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return ids with more than one distinct version across valid delivered and stored rows."""
    # Stored ids are unique, so only redelivered ones can have multiple versions.
    valid_df = cleaned_df.filter("reason IS NULL")
    combined_df = union_by_name(
        [
            valid_df,
            facts.find_redelivered_transactions(stored_df, valid_df).withColumn(
                "stored", lit(True)
            ),
        ]
    )
    versions = combined_df.groupBy(*TRANSACTIONS.columns).agg(
        count("*").alias("copies"), count("stored").alias("stored_copies")
    )
    id_stats = versions.groupBy("trans_id").agg(
        F.sum("copies").alias("deliveries"),
        count("*").alias("versions"),
        (F.sum("stored_copies") > 0).alias("is_stored"),
        F.min("amt").alias("min_amt"),
        F.max("amt").alias("max_amt"),
    )
    return id_stats.filter("versions > 1")


def find_duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Return successful transactions duplicated under another id. The lowest id is the one kept.

    The fact table's key can't detect a transaction resent under a new id. Reversing a duplicate
    refunds ``overcharged_amt`` to the client or reclaims ``overcredited_amt``. Both are null if
    the ``direction`` can't be determined from the operation type.
    """
    content_columns = [
        name for name in TRANSACTIONS.attributes if name != "oper_result"
    ]
    successful_df = transactions.filter(SUCCEEDED).filter(
        not_null_sql("trans_date", "card_num", "amt")
    )
    successful_df = successful_df.select(
        "trans_id", struct(*content_columns).alias("content")
    )
    content_groups = successful_df.groupBy("content").agg(
        F.min("trans_id").alias("kept_trans_id"), count("*").alias("copies")
    )
    duplicate_groups = materialize(
        content_groups.filter("copies > 1"), "repeated-charges"
    )
    duplicates = selective_lookup(
        successful_df, duplicate_groups, "content", row_id="trans_id"
    )

    oper_type = col("content.oper_type")
    abs_amount = F.abs("content.amt")
    is_credit = oper_type.isin(*CREDIT_TYPES) | (
        oper_type.isin(*DEBIT_TYPES) & (col("content.amt") < 0)
    )
    is_debit = oper_type.isin(*DEBIT_TYPES) & ~is_credit
    return duplicates.filter("trans_id != kept_trans_id").select(
        "trans_id",
        "kept_trans_id",
        "content.*",
        first_matching_label({"debit": is_debit, "credit": is_credit}, "unknown").alias(
            "direction"
        ),
        when(is_debit, abs_amount).when(is_credit, 0).alias("overcharged_amt"),
        when(is_credit, abs_amount).when(is_debit, 0).alias("overcredited_amt"),
    )


def compute_delivery_lags(cleaned_df: DataFrame) -> DataFrame:
    """Return the lag and share of rows for each business date within each delivery."""
    daily_counts = (
        cleaned_df.groupBy("file_dt", col("trans_date").cast("date").alias("trans_day"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("card_num").alias("card_count"),
        )
        .filter(not_null_sql("trans_day"))
    )
    delivery_total = F.sum("row_count").over(Window.partitionBy("file_dt"))
    return daily_counts.select(
        "file_dt",
        "trans_day",
        date_diff("file_dt", "trans_day").alias("lag_days"),
        "row_count",
        "card_count",
        (col("row_count") / delivery_total).alias("share"),
    )


def find_missed_changes(
    source: DataFrame, extraction: Extraction, dimension: DataFrame, table: Table
) -> DataFrame:
    """Return keys that differ between source and dimension but that the extraction won't select.

    The ``problem`` is ``deleted``, ``never_loaded`` or ``stale``.
    """
    combined_df = union_by_name(
        [
            source.withColumns(
                {"offered": lit(True), "extracted": extraction.condition}
            ),
            dimension.select(*table.key, *table.attributes).withColumn(
                "stored", lit(True)
            ),
        ]
    )
    versions = combined_df.filter(not_null_sql(*table.key)).groupBy(
        *table.key, *table.attributes
    )
    versions = versions.agg(
        *(count_if(c).alias(c) for c in ("offered", "extracted", "stored"))
    )
    problem = first_matching_label(
        {
            "deleted": F.sum("offered") == 0,
            "never_loaded": F.sum("stored") == 0,
            "stale": expr("sum(offered * stored) = 0"),
        }
    )
    key_status = versions.groupBy(col(table.key[0]).alias("record_key")).agg(
        when(F.sum("extracted") == 0, problem).alias("problem"),
        F.sum("offered").alias("source_rows"),
    )
    return key_status.filter(not_null_sql("problem"))


def find_dropped_keys(
    feed_df: DataFrame, key: str, stored_df: DataFrame | None = None
) -> DataFrame:
    """Return keys in earlier lists or ``stored_df`` that are missing from the latest daily list."""
    latest_file_dt = feed_df.agg(F.max("file_dt")).scalar()
    occurrences = union_by_name(
        [feed_df.select(key, "file_dt")]
        + ([stored_df.select(key)] if stored_df else [])
    )
    grouped_by_key = occurrences.filter(not_null_sql(key)).groupBy(
        col(key).alias("entry_key")
    )
    return grouped_by_key.agg(
        F.max("file_dt").alias("last_listed"),
        count_distinct("file_dt").alias("days_listed"),
    ).filter(isnull("last_listed") | (col("last_listed") < latest_file_dt))
