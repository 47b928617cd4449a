"""Materialized card owners, reused across loads until a card, account or client changes.

The blacklist grows daily, so it is joined at read time instead of being materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fraudmart.fraud import enrich
from fraudmart.operators.skew import fits_broadcast, is_tiny, lookup
from fraudmart.schema import ACCOUNTS, BLACKLIST, CARDS, CLIENTS, Field, Table
from fraudmart.storage.warehouse import Draft, Snapshot

OWNERS = Table(
    "meta_card_owners",
    (
        *map(Field, ("card_num", "client_id", "passport_num", "fio", "phone")),
        Field("valid_to", "date"),
        Field("passport_valid_to", "date"),
    ),
    key=("card_num",),
)

_OWNERS_BOOKMARK = "card_owners"
_OWNER_SOURCE_TABLES = (CARDS, ACCOUNTS, CLIENTS)


def refresh_owners(draft: Draft) -> None:
    """Rebuild the owners table, unless it is up to date or the card dimension is tiny."""
    if not _is_current(draft) and not is_tiny(cards := draft.read(CARDS)):
        owners = enrich.join_owners(
            *map(draft.read, _OWNER_SOURCE_TABLES), is_small=fits_broadcast(cards)
        )
        draft.replace(OWNERS, owners)
        draft.bookmark(_OWNERS_BOOKMARK, (*_OWNER_SOURCE_TABLES, OWNERS))


def get_owners_with_blacklist(snapshot: Snapshot) -> DataFrame:
    """Return card owners with blacklist dates, using the materialized table if it is up to date."""
    if not _is_current(snapshot):
        return enrich.read_card_owners(snapshot, snapshot.read(BLACKLIST))
    return with_blacklist_dates(snapshot.read(OWNERS), snapshot)


def get_owners(snapshot: Snapshot) -> DataFrame:
    """Return owners without blacklist dates. Equal ``get_owner_folders`` imply equal results."""
    return (
        snapshot.read(OWNERS)
        if _is_current(snapshot)
        else enrich.read_card_owners(snapshot)
    )


def get_owner_folders(snapshot: Snapshot) -> tuple[str, ...]:
    """Return the folders of a snapshot's card, account and client tables."""
    return tuple(
        folder
        for table in _OWNER_SOURCE_TABLES
        for folder in snapshot.folders.get(table.name, [])
    )


def with_blacklist_dates(owners: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``first_listed``, the earliest date of each owner's passport in the snapshot's blacklist."""
    blacklist_dates = enrich.get_first_blacklist_dates(snapshot.read(BLACKLIST))
    return lookup(owners, blacklist_dates, "passport_num", "left", row_id="card_num")


def _is_current(snapshot: Snapshot) -> bool:
    current_folders = {
        table.name: snapshot.folders.get(table.name, [])
        for table in (*_OWNER_SOURCE_TABLES, OWNERS)
    }
    return snapshot.at(_OWNERS_BOOKMARK).folders == current_folders
