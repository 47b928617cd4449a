"""File ingestion jobs: load a landing area or replay its archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from fraudmart.plans import maintenance
from fraudmart.plans.daily import DailyLoad
from fraudmart.sources.deliveries import FileDeliverySource
from fraudmart.sources.extract import SourceRows
from fraudmart.sources.landing import LandingArea, restore_archived_files
from fraudmart.storage.warehouse import Warehouse


def load_landed_days(
    warehouse: Warehouse,
    landing: str,
    archive: str,
    sources: SourceRows | None,
    date_formats: Sequence[str] = (),
    **options: Any,
) -> list[date]:
    """Create missing tables, then load and archive each pending day in the landing area.

    ``date_formats`` is passed to ``FileDeliverySource``, and ``options`` to ``DailyLoad``.
    Returns the days that were loaded.
    """
    deliveries = FileDeliverySource(
        LandingArea(warehouse.spark, landing), archive, date_formats
    )
    maintenance.initialize(warehouse)
    return DailyLoad(warehouse, deliveries, sources, **options).backfill()


def replay_archive(
    warehouse: Warehouse,
    landing: str,
    archive: str,
    sources: SourceRows | None,
    **options: Any,
) -> list[date]:
    """Restore the archived files, truncate the file-derived tables, and reload every day."""
    restore_archived_files(warehouse.spark, archive, landing)
    # Open the landing area first, so a mistyped path fails before any table is truncated.
    LandingArea(warehouse.spark, landing)
    maintenance.reset(warehouse)
    return load_landed_days(warehouse, landing, archive, sources, **options)
