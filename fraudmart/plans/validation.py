"""Strict-mode validation, where invalid rows fail the day's load instead of being quarantined."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, struct, to_json

from fraudmart.functions.columns import first_matching_label
from fraudmart.operators.constraints import (
    has_null_key,
    exceeds_column_width,
    find_duplicate_keys,
)
from fraudmart.operators.rows import union_by_name
from fraudmart.operators.skew import SkewProfile
from fraudmart.plans.facts import validate_blacklist
from fraudmart.schema import (
    FEED_TERMINALS,
    QUARANTINE,
    REJECTED_FILES,
    TERMINALS,
    TRANSACTIONS,
)
from fraudmart.sources import feeds
from fraudmart.sources.deliveries import Delivery, FeedDeliveries
from fraudmart.storage.warehouse import Snapshot

INPUTS = ("transactions", "terminals", "blacklist")


class InvalidDay(Exception):
    """A day failed validation. ``rows`` has each error's ``input``, ``reason`` and ``record``."""

    def __init__(self, day: date, rows: DataFrame):
        super().__init__(f"{day} has invalid rows and was not loaded")
        self.day = day
        self.rows = rows


def find_invalid_rows(delivery: Delivery | FeedDeliveries) -> DataFrame:
    """Return delivered rows that violate a constraint, with ``file_dt`` and a JSON ``record``.

    Unlike a lenient load, this rejects duplicate terminals within a day even if they are identical.
    """
    cleaned_terminals = feeds.clean_terminals(delivery.terminals)
    cleaned_terminals = cleaned_terminals.withColumn("key", struct(*FEED_TERMINALS.key))
    duplicate_keys = find_duplicate_keys(cleaned_terminals, ["key"])
    terminals = SkewProfile(cleaned_terminals, "row_id").join(
        cleaned_terminals, duplicate_keys, "key", "left"
    )
    reasons = {
        "null_key": has_null_key(TERMINALS),
        "repeated_key": isnotnull("row_count"),
        "too_long": exceeds_column_width(TERMINALS),
    }
    validated_dfs = (
        feeds.clean_transactions(delivery.transactions),
        terminals.withColumn("reason", first_matching_label(reasons)).drop(
            "key", "row_count"
        ),
        validate_blacklist(feeds.clean_blacklist(delivery.blacklist)),
    )
    return _format_invalid_rows(zip(INPUTS, validated_dfs), "file_dt")


def check_delivery(delivery: Delivery) -> None:
    """Raise ``InvalidDay`` if any delivered row is invalid, before anything is written."""
    invalid_df = find_invalid_rows(delivery)
    if not invalid_df.isEmpty():
        raise InvalidDay(delivery.day, invalid_df)


def check_quarantine(day: date, changes: Snapshot) -> None:
    """Fail if the day's load quarantined anything other than orphan transactions."""
    fatal_tables = [
        REJECTED_FILES,
        *(
            quarantine
            for table, quarantine in QUARANTINE.items()
            if table != TRANSACTIONS
        ),
    ]
    if quarantined := [
        (table.name, changes.read(table))
        for table in fatal_tables
        if changes.has_files(table)
    ]:
        invalid_df = _format_invalid_rows(quarantined)
        if not invalid_df.isEmpty():
            raise InvalidDay(day, invalid_df)


def _format_invalid_rows(
    named_dfs: Iterable[tuple[str, DataFrame]], *extra_columns: str
) -> DataFrame:
    return union_by_name(
        df.filter("reason IS NOT NULL").select(
            *extra_columns,
            lit(name).alias("input"),
            "reason",
            to_json(struct(*df.drop("reason").columns)).alias("record"),
        )
        for name, df in named_dfs
    )
