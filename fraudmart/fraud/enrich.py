"""Enrich transactions with the owner, city and blacklist data that the fraud rules need.

The dimensions are joined to each other first, so the much larger fact table is joined only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from fraudmart.functions.columns import not_null_sql
from fraudmart.functions.text import full_name
from fraudmart.operators.rows import union_by_name
from fraudmart.operators.selective import selective_lookup
from fraudmart.operators.skew import SkewProfile, fits_broadcast, lookup
from fraudmart.schema import ACCOUNTS, CARDS, CLIENTS, TRANSACTIONS
from fraudmart.storage.dataset import TableReader
from fraudmart.storage.scratch import materialize

OWNER_COLUMNS = ("valid_to", "passport_num", "passport_valid_to", "fio", "phone")


def card_owners(
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame | None = None,
) -> DataFrame:
    """Return one row per card that has a matching account and client.

    If ``blacklist`` is given, add ``first_listed``, the passport's earliest blacklist date.
    If ``cards`` is too large to broadcast, spread skewed passport, client and account keys across
    tasks, and materialize the result because most jobs read it more than once.
    """
    is_small = fits_broadcast(cards)
    owners_df = join_owners(cards, accounts, clients, blacklist, is_small=is_small)
    return owners_df if is_small else materialize(owners_df, "owners")


def join_owners(
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame | None = None,
    *,
    is_small: bool,
) -> DataFrame:
    """Apply the ``card_owners`` joins, leaving materialization to the caller."""

    def join(
        left_df: DataFrame, row_id: str, right_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        if is_small:
            return left_df.join(right_df, key, how)
        return SkewProfile(left_df, row_id).join(left_df, right_df, key, how)

    client_details_df = clients.select(
        "client_id",
        "passport_num",
        "passport_valid_to",
        full_name().alias("fio"),
        "phone",
    )
    if blacklist is not None:
        client_details_df = join(
            client_details_df,
            "client_id",
            get_first_blacklist_dates(blacklist),
            "passport_num",
            "left",
        )
    account_owners_df = accounts.selectExpr(
        "account_num", "valid_to", "client AS client_id"
    )
    account_owners_df = join(
        account_owners_df, "account_num", client_details_df, "client_id", "inner"
    )
    card_owners_df = join(
        cards.select("card_num", "account_num"),
        "card_num",
        account_owners_df,
        "account_num",
        "inner",
    )
    return card_owners_df.drop("account_num")


def read_card_owners(
    reader: TableReader, blacklist: DataFrame | None = None
) -> DataFrame:
    """Build ``card_owners`` from the dimensions of a dataset or warehouse."""
    return card_owners(*map(reader.read, (CARDS, ACCOUNTS, CLIENTS)), blacklist)


def select_terminal_cities(terminals: DataFrame) -> DataFrame:
    """Select each terminal's city, renaming the join key to match the transactions table."""
    return terminals.selectExpr("terminal_id AS terminal", "terminal_city")


def enrich(
    transactions: DataFrame, owners: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Add owner details and the terminal city, if known. Drop transactions without an owner."""
    skew = SkewProfile(transactions, "trans_id")
    # Join the city first to avoid shuffling the wide owner columns.
    with_city_df = skew.lookup(
        transactions, select_terminal_cities(terminals), "terminal", "left"
    )
    enriched_df = skew.lookup(with_city_df, owners, "card_num")
    return enriched_df.select(*TRANSACTIONS.columns, "terminal_city", *OWNER_COLUMNS)


def get_first_blacklist_dates(blacklist: DataFrame) -> DataFrame:
    """Return each passport's ``first_listed`` date. Entries never expire, so ignore later ones."""
    entries_df = blacklist.filter(not_null_sql("passport_num", "entry_dt"))
    return entries_df.groupBy("passport_num").agg(
        F.min("entry_dt").alias("first_listed")
    )


def join_blacklist_as_of(
    transactions: DataFrame, owners: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return transactions whose owner's passport was blacklisted as of the transaction date.

    ``first_listed`` and ``last_listed`` are the earliest and latest entry dates on or before that
    date, and ``known_on`` is the earliest ``file_dt`` of those entries. ``owners`` must have been
    built with the same ``blacklist``.

    A direct join would be many-to-many per passport. Instead, compute running aggregates over each
    passport's transaction and entry dates (at most one row per calendar day), then join the
    transactions to the result on passport and date.
    """
    blacklisted_cards_df = owners.filter(not_null_sql("first_listed"))
    flagged_df = (
        selective_lookup(
            transactions, blacklisted_cards_df, "card_num", row_id="trans_id"
        )
        .filter("first_listed <= date(trans_date)")
        .select("trans_id", "trans_date", "passport_num", "first_listed")
    )
    flagged_df = materialize(flagged_df, "listed-uses").withColumn(
        "day", expr("date(trans_date)")
    )
    entries_df = blacklist.filter(not_null_sql("passport_num", "entry_dt"))
    passport_days_df = union_by_name(
        [entries_df.withColumn("day", col("entry_dt")), flagged_df]
    )
    running_window = Window.partitionBy("passport_num").orderBy("day")
    join_key = struct("passport_num", "day").alias("passport_day")
    daily_status_df = (
        passport_days_df.groupBy("passport_num", "day")
        .agg(F.max("entry_dt").alias("entry_dt"), F.min("file_dt").alias("file_dt"))
        .select(
            join_key,
            F.max("entry_dt").over(running_window).alias("last_listed"),
            F.min("file_dt").over(running_window).alias("known_on"),
        )
    )
    joined_df = lookup(
        flagged_df.select("*", join_key),
        daily_status_df,
        "passport_day",
        row_id="trans_id",
    )
    return joined_df.drop("passport_day", "day")
