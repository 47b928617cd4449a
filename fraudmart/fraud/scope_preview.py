"""Preview which stored cards each daily batch would affect, before any batch is loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr

from fraudmart.fraud import enrich
from fraudmart.functions.columns import not_null_sql
from fraudmart.functions.text import stripped
from fraudmart.operators.rows import union_by_name, filter_new_rows
from fraudmart.operators.selective import selective_lookup
from fraudmart.schema import ACCOUNTS, BLACKLIST, CARDS, TERMINALS, TRANSACTIONS
from fraudmart.session import run_concurrently
from fraudmart.sources import extract
from fraudmart.sources.deliveries import FeedDeliveries
from fraudmart.sources.feeds import clean_blacklist, clean_terminals
from fraudmart.storage.dataset import TableReader


def find_affected_cards_by_day(
    reader: TableReader,
    feeds: FeedDeliveries,
    sources: extract.SourceRows,
    loaded_through: date,
) -> DataFrame:
    """Return one row per ``batch_dt`` and affected stored card, with a flag for each reason.

    Each batch is compared with the stored warehouse independently of the other batches.
    """
    cards_df = reader.read(CARDS)
    queries_by_reason = {
        "new_transaction": lambda: _find_cards_with_new_transactions(
            reader, feeds.transactions
        ),
        "owner_changed": lambda: _find_cards_with_changed_owners(
            reader, sources, loaded_through
        ),
        "passport_listed": lambda: _find_newly_blacklisted_cards(
            reader, clean_blacklist(feeds.blacklist)
        ),
        "terminal_moved": lambda: _find_moved_terminal_transactions(
            reader, clean_terminals(feeds.terminals)
        ),
    }
    affected_df = union_by_name(
        df.selectExpr("file_dt AS batch_dt", "card_num", f"'{reason}' AS cause")
        for reason, df in zip(
            queries_by_reason,
            run_concurrently(cards_df.sparkSession, *queries_by_reason.values()),
        )
    )
    flagged_df = affected_df.groupBy("batch_dt", "card_num").agg(
        *(
            expr(f"bool_or(cause = '{reason}') AS {reason}")
            for reason in queries_by_reason
        )
    )
    return flagged_df.join(cards_df, "card_num").select(
        "batch_dt", "card_num", *queries_by_reason
    )


def _join_changed_keys(
    df: DataFrame, row_id: str, join_key: str, changes_df: DataFrame
) -> DataFrame:
    """Return each row once per ``file_dt`` on which its join key appears in ``changes_df``."""
    change_dates_df = changes_df.groupBy(join_key).agg(
        collect_set("file_dt").alias("days")
    )
    return selective_lookup(df, change_dates_df, join_key, row_id=row_id).withColumn(
        "file_dt", explode("days")
    )


def _find_cards_with_new_transactions(
    reader: TableReader, feed_df: DataFrame
) -> DataFrame:
    incoming_df = feed_df.select(
        "file_dt",
        col("transaction_id").alias("trans_id"),
        stripped("card_num").alias("card_num"),
    ).filter(not_null_sql("trans_id"))
    already_loaded_df = selective_lookup(
        reader.read(TRANSACTIONS),
        incoming_df,
        "trans_id",
        "left_semi",
        row_id="trans_id",
    )
    return filter_new_rows(incoming_df.distinct(), already_loaded_df, ["trans_id"])


def _find_cards_with_changed_owners(
    reader: TableReader, sources: extract.SourceRows, watermark: date
) -> DataFrame:
    changed_clients_df, changed_accounts_df, changed_cards_df = (
        sources[source]
        .select(*source.dimension.key, extract.change_date().alias("file_dt"))
        .filter(col("file_dt") > watermark)
        for source in extract.SOURCES
    )
    stored_accounts_df = reader.read(ACCOUNTS).withColumnRenamed("client", "client_id")
    changed_accounts_df = union_by_name(
        [
            changed_accounts_df,
            _join_changed_keys(
                stored_accounts_df, "account_num", "client_id", changed_clients_df
            ),
        ]
    )
    return union_by_name(
        [
            changed_cards_df,
            _join_changed_keys(
                reader.read(CARDS), "card_num", "account_num", changed_accounts_df
            ),
        ]
    )


def _find_newly_blacklisted_cards(
    reader: TableReader, blacklist_df: DataFrame
) -> DataFrame:
    grouped_entries = blacklist_df.filter(not_null_sql(*BLACKLIST.key)).groupBy(
        *BLACKLIST.key
    )
    first_seen_df = grouped_entries.agg(F.min("file_dt").alias("file_dt"))
    return _join_changed_keys(
        enrich.read_card_owners(reader), "card_num", "passport_num", first_seen_df
    )


def _find_moved_terminal_transactions(
    reader: TableReader, terminal_feed_df: DataFrame
) -> DataFrame:
    moved_terminals_df = (
        terminal_feed_df.selectExpr(
            "terminal_id AS terminal", "file_dt", "terminal_city AS listed_city"
        )
        .distinct()
        .join(enrich.select_terminal_cities(reader.read(TERMINALS)), "terminal")
        .filter("NOT listed_city <=> terminal_city")
    )
    return _join_changed_keys(
        reader.read(TRANSACTIONS), "trans_id", "terminal", moved_terminals_df
    )
