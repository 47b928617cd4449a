"""Append to the two fact tables. Batches may span days; each key's earliest delivery is kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    isnotnull,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fraudmart.functions.columns import first_matching_label
from fraudmart.operators.constraints import has_null_key, exceeds_column_width
from fraudmart.operators.rows import (
    min_row_per_key,
    min_row_struct,
    union_by_name,
    filter_new_rows,
)
from fraudmart.operators.selective import selective_lookup
from fraudmart.operators.skew import SkewProfile
from fraudmart.plans.seen_ids import find_duplicate_candidates
from fraudmart.schema import BLACKLIST, CARDS, QUARANTINE, TERMINALS, TRANSACTIONS
from fraudmart.session import run_concurrently
from fraudmart.storage.warehouse import Draft


def classify_unknown_parents(has_card: str, has_terminal: str) -> Column:
    """Label which flag is false or null: ``card``, ``terminal`` or ``both``; null if both are true."""
    no_card, no_terminal = (
        expr(f"{flag} IS NOT TRUE") for flag in (has_card, has_terminal)
    )
    return first_matching_label(
        {"both": no_card & no_terminal, "card": no_card, "terminal": no_terminal}
    )


def match_parents(df: DataFrame, cards: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add ``unknown``, naming the card or terminal keys that are null or not in their dimension."""
    skew = SkewProfile(df, "trans_id, row_id" if "row_id" in df.columns else "trans_id")
    known_cards = cards.selectExpr("card_num", "true AS has_card")
    known_terminals = terminals.selectExpr(
        "terminal_id AS terminal", "true AS has_terminal"
    )
    df = skew.lookup(df, known_cards, "card_num", "left")
    df = skew.lookup(df, known_terminals, "terminal", "left")
    unknown = classify_unknown_parents("has_card", "has_terminal")
    return df.withColumn("unknown", unknown).drop("has_card", "has_terminal")


def find_redelivered_transactions(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the existing transactions whose id appears in the incoming batch.

    A redelivered id may have any timestamp, so all existing ids are scanned, but not all shuffled.
    """
    incoming_ids = incoming_df.select("trans_id")
    return selective_lookup(
        existing_df, incoming_ids, "trans_id", "left_semi", row_id="trans_id"
    )


def get_new_transactions(matched_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the earliest delivery of each new id, breaking ties by the lowest attribute values."""
    earliest_df = min_row_per_key(
        matched_df, TRANSACTIONS.key, ["file_dt", *TRANSACTIONS.attributes]
    )
    return filter_new_rows(earliest_df, existing_df, TRANSACTIONS.key)


def deduplicate_and_flag_unmatched(checked_df: DataFrame) -> DataFrame:
    """Keep each id's earliest match from ``match_parents``, and all unmatched rows with a ``reason``.

    A single aggregation produces both, so the dimensions are joined once. Identical unmatched rows
    are counted per partition, so no group explodes back into more rows than one task read.
    """
    value_cols = ["file_dt", *TRANSACTIONS.attributes]
    row_key = struct("unknown", *value_cols, spark_partition_id())
    unmatched_key = when(isnotnull("unknown"), row_key).alias("apart")
    # Lead with a hash: Spark sorts these groups fastest by an 8-byte prefix, which many ids share.
    hashed_df = checked_df.select(
        "*", unmatched_key, xxhash64("trans_id").alias("id_hash")
    )
    grouped_df = hashed_df.groupBy("id_hash", "trans_id", "apart").agg(
        min_row_struct(value_cols).alias("first"),
        expr("int(greatest(count(unknown), 1)) AS copies"),
    )
    return grouped_df.selectExpr("*", "explode(array_repeat(0, copies))").selectExpr(
        "trans_id",
        *(f"first.{name}" for name in value_cols),
        "'unknown_' || apart.unknown AS reason",
    )


def append_transactions(
    draft: Draft, staged_df: DataFrame, candidate_ids: DataFrame | None = None
) -> DataFrame:
    """Append and return the new transactions; quarantine those with an unknown card or terminal.

    ``candidate_ids`` avoids a full scan: a subset of existing ids that must include all staged ones.
    """

    def find_redelivered() -> DataFrame:
        if candidate_ids is not None:
            return find_redelivered_transactions(candidate_ids, staged_df)
        return find_redelivered_transactions(
            draft.read(TRANSACTIONS), find_duplicate_candidates(draft, staged_df)
        )

    checked_df, redelivered_df = run_concurrently(
        draft.spark,
        lambda: match_parents(staged_df, draft.read(CARDS), draft.read(TERMINALS)),
        find_redelivered,
    )
    is_duplicate = expr("trans_id = stored_id AND reason IS NULL")
    existing_ids = redelivered_df.selectExpr("trans_id AS stored_id")
    output_df = deduplicate_and_flag_unmatched(checked_df).join(
        existing_ids, is_duplicate, "left_anti"
    )
    return draft.append(TRANSACTIONS, output_df, QUARANTINE[TRANSACTIONS]).read(
        TRANSACTIONS
    )


def retry_unmatched(draft: Draft) -> DataFrame:
    """Append and return the quarantined transactions whose card and terminal now exist.

    The rest stay in quarantine. The report's next scoring run picks up the appended rows.
    """
    quarantined_df = draft.read(QUARANTINE[TRANSACTIONS]).drop("reason")
    draft.truncate(QUARANTINE[TRANSACTIONS])
    return append_transactions(draft, quarantined_df)


def validate_blacklist(cleaned_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each blacklist row, or null if the row is valid."""
    reasons = {
        "null_key": has_null_key(BLACKLIST),
        "too_long": exceeds_column_width(BLACKLIST),
    }
    return cleaned_df.withColumn("reason", first_matching_label(reasons))


def append_blacklist(draft: Draft, staged_df: DataFrame) -> None:
    """Append new (passport, date) pairs and quarantine invalid rows."""
    validated_df = validate_blacklist(staged_df)
    by_key = validated_df.filter("reason IS NULL").groupBy(*BLACKLIST.key)
    new_df = filter_new_rows(
        by_key.agg(F.min("file_dt").alias("file_dt")),
        draft.read(BLACKLIST),
        BLACKLIST.key,
    )
    rejected_df = validated_df.filter("reason IS NOT NULL")
    draft.append(BLACKLIST, union_by_name([new_df, rejected_df]), QUARANTINE[BLACKLIST])
