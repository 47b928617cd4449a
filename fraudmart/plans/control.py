"""Control tables for source extraction watermarks and daily load status.

They hold one row per source and one per calendar day, regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fraudmart.operators.rows import create_literal_df
from fraudmart.schema import LOAD_STATUS, WATERMARKS, Table
from fraudmart.sources.extract import SOURCES
from fraudmart.storage.warehouse import Draft, Snapshot

# The watermark of a source that has never been extracted, and the status of a completed load.
INITIAL_WATERMARK = datetime(1900, 1, 1)
SUCCESS = "SUCCESS"


def marks(snapshot: Snapshot) -> dict[str, datetime]:
    """Return each source's watermark, defaulting to ``INITIAL_WATERMARK``."""
    return {source.name: INITIAL_WATERMARK for source in SOURCES} | _read_watermarks(
        snapshot
    )


def set_watermarks(
    draft: Draft, watermarks: Mapping[str, datetime], load_time: datetime
) -> None:
    """Upsert the watermarks for the given sources."""
    _upsert(
        draft,
        WATERMARKS,
        [(name, watermark, load_time) for name, watermark in watermarks.items()],
    )


def add_missing_watermarks(draft: Draft, load_time: datetime) -> None:
    """Store ``INITIAL_WATERMARK`` for each source that has no watermark."""
    stored_watermarks = _read_watermarks(draft)
    set_watermarks(
        draft,
        {s.name: INITIAL_WATERMARK for s in SOURCES if s.name not in stored_watermarks},
        load_time,
    )


def loaded_tokens(snapshot: Snapshot) -> DataFrame:
    """Return the ``file_token`` of each successfully loaded day."""
    return (
        snapshot.read(LOAD_STATUS).filter(col("status") == SUCCESS).select("file_token")
    )


def set_statuses(
    draft: Draft, statuses: Mapping[str, str], load_time: datetime
) -> None:
    """Upsert the load status for the given day tokens."""
    _upsert(
        draft,
        LOAD_STATUS,
        [(token, load_time, status) for token, status in statuses.items()],
    )


def _read_watermarks(snapshot: Snapshot) -> dict[str, datetime]:
    return dict(
        snapshot.read(WATERMARKS).select("source_table", "last_update_dt").collect()
    )


def _upsert(draft: Draft, table: Table, rows: list[tuple]) -> None:
    if rows:
        unchanged_df = draft.read(table).filter(
            ~col(table.key[0]).isin([row[0] for row in rows])
        )
        draft.replace(
            table,
            unchanged_df.union(
                create_literal_df(draft.spark, rows, table.ddl)
            ).coalesce(1),
        )
