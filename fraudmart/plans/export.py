"""Incrementally export the current owner of each card affected by a change to downstream systems."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, struct

from fraudmart.operators.rows import create_literal_df
from fraudmart.operators.skew import lookup
from fraudmart.plans.control import INITIAL_WATERMARK
from fraudmart.schema import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    WATERMARKS,
    TIMESTAMP_TYPE,
    Field,
    Table,
)
from fraudmart.sources import extract
from fraudmart.storage.warehouse import Warehouse

EXPORTED_TABLES = (CARDS, ACCOUNTS, CLIENTS)
OWNER_CHANGES = Table(
    "export_owner_changes",
    (
        Field("card_num"),
        Field("account_num"),
        Field("valid_to", "date"),
        Field("client_id"),
        Field("passport_num"),
        Field("passport_valid_to", "date"),
        Field("phone"),
        Field("changed_at", TIMESTAMP_TYPE),
    ),
)
EXPORT_WATERMARKS = Table(
    "meta_owner_export", WATERMARKS.fields[:2], key=WATERMARKS.key
)


def export_owner_changes(
    sources: Mapping[Table, DataFrame],
    target: Warehouse,
    initial_watermark: datetime = INITIAL_WATERMARK,
) -> DataFrame:
    """Append and return cards whose card, account or client row changed after its table's watermark.

    ``sources`` holds the three ``EXPORTED_TABLES``, whose change columns may be dates or
    timestamps. A null or unmatched foreign key keeps the card and leaves the joined columns null.
    The watermarks advance to the latest changes and are published atomically with the export.
    """
    sources_by_name = {table.name: sources[table] for table in EXPORTED_TABLES}
    with target.change() as draft:
        watermarks = dict.fromkeys(sources_by_name, initial_watermark) | dict(
            draft.read(EXPORT_WATERMARKS).collect()
        )
        # Capture these first, so a change made during the export is re-exported rather than lost.
        next_watermarks = watermarks | extract.get_latest_change_times(sources_by_name)
        cards_df, accounts_df, clients_df = (
            _with_change_struct(sources[table], table, watermarks[table.name])
            for table in EXPORTED_TABLES
        )
        accounts_df = accounts_df.withColumnRenamed("client", "link")
        clients_df = clients_df.withColumn("link", col("client_id"))
        account_owners_df = lookup(
            accounts_df, clients_df, "link", "left", row_id="account_num"
        )
        card_owners_df = lookup(
            cards_df, account_owners_df, "account_num", "left", row_id="card_num"
        )
        changes_df = card_owners_df.filter(
            " OR ".join(f"{name}.is_after_mark" for name in sources_by_name)
        )
        changed_at = greatest(*(f"{name}.changed_at" for name in sources_by_name))
        appended = draft.append(
            OWNER_CHANGES, changes_df.withColumn("changed_at", changed_at)
        )
        watermarks_df = create_literal_df(
            draft.spark, list(next_watermarks.items()), EXPORT_WATERMARKS.ddl
        )
        draft.replace(EXPORT_WATERMARKS, watermarks_df.coalesce(1))
    return appended.read(OWNER_CHANGES)


def _with_change_struct(df: DataFrame, table: Table, watermark: datetime) -> DataFrame:
    """Add a struct, named after the table, with each row's change time and after-watermark flag."""
    change_struct = struct(
        extract.change_date().cast(TIMESTAMP_TYPE).alias("changed_at"),
        extract.changed_after(watermark, timed=extract.has_change_timestamps(df)).alias(
            "is_after_mark"
        ),
    )
    return df.select(*table.key, *table.attributes, change_struct.alias(table.name))
