"""Read a business day's three inputs from feed tables or from a landing area."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fraudmart.functions.columns import not_null_sql
from fraudmart.functions.times import format_day
from fraudmart.operators.rows import union_by_name
from fraudmart.schema import FEED_BLACKLIST, FEED_TERMINALS, FEED_TRANSACTIONS
from fraudmart.session import run_concurrently
from fraudmart.sources import manifest
from fraudmart.sources.landing import LandingArea
from fraudmart.sources.workbooks import (
    read_blacklist_workbooks,
    read_terminal_workbooks,
)
from fraudmart.storage.dataset import TableReader


@dataclass(frozen=True)
class Delivery:
    """One day's rows in the feed table schemas, plus any rejected files."""

    day: date
    transactions: DataFrame
    terminals: DataFrame
    blacklist: DataFrame
    refused_files: DataFrame | None = None


class DeliverySource(Protocol):
    """Interface for discovering, reading and acknowledging daily deliveries."""

    def days(self) -> dict[date, bool]:
        """Map each day with delivered data to whether it is complete, oldest first."""

    def delivery(self, day: date) -> Delivery:
        """Return the delivery for the given day."""

    def acknowledge(self, day: date) -> None:
        """Acknowledge a day after it is published. Must be idempotent."""


def _get_completeness_by_day(kinds_by_day_df: DataFrame) -> dict[date, bool]:
    days_df = manifest.summarize_file_sets(
        kinds_by_day_df.filter(not_null_sql("file_dt")), "file_dt"
    )
    return dict(sorted(days_df.select("file_dt", "complete").collect()))


@dataclass(frozen=True)
class FeedDeliveries:
    """Delivery source backed by three feed tables, where ``file_dt`` identifies the delivery."""

    transactions: DataFrame
    terminals: DataFrame
    blacklist: DataFrame

    @classmethod
    def of(cls, reader: TableReader) -> FeedDeliveries:
        return cls(
            *map(reader.read, (FEED_TRANSACTIONS, FEED_TERMINALS, FEED_BLACKLIST))
        )

    @property
    def _feeds(self) -> tuple[DataFrame, ...]:
        return self.transactions, self.terminals, self.blacklist

    def days(self) -> dict[date, bool]:
        return _get_completeness_by_day(
            union_by_name(
                feed_df.select("file_dt", lit(kind.name).alias("kind"))
                for kind, feed_df in zip(manifest.KINDS, self._feeds)
            )
        )

    def delivery(self, day: date) -> Delivery:
        return Delivery(
            day, *(feed_df.filter(f"file_dt = DATE '{day}'") for feed_df in self._feeds)
        )

    def acknowledge(self, day: date) -> None:
        """Leave the feed tables unchanged; only the load status table tracks loaded days."""


class FileDeliverySource:
    """File-based delivery source. A day's files span all folders and are archived once loaded.

    Files that land after this object is created are left for the next run. ``date_formats`` are
    additional Spark datetime patterns for parsing blacklist dates.
    """

    def __init__(
        self, landing: LandingArea, archive: str, date_formats: Sequence[str] = ()
    ):
        self._landing = landing
        self._archive = archive
        self._date_formats = date_formats
        self._manifest = manifest.select_daily_files(landing.list_files())

    def days(self) -> dict[date, bool]:
        return _get_completeness_by_day(self._manifest)

    def delivery(self, day: date) -> Delivery:
        """Read the given day's delivery without opening files from other days."""
        landing = self._landing
        files_df = self._files_of(day)
        transaction_files_df, terminal_files_df, blacklist_files_df = (
            files_df.filter(kind.matches()) for kind in manifest.KINDS
        )
        results = run_concurrently(
            landing.spark,
            lambda: landing.read_delimited(
                transaction_files_df, FEED_TRANSACTIONS.columns
            ),
            lambda: read_terminal_workbooks(landing.contents(terminal_files_df)),
            lambda: read_blacklist_workbooks(
                landing.contents(blacklist_files_df), self._date_formats
            ),
        )
        feeds = (
            df.withColumnRenamed("row_no", "row_id").withColumn("file_dt", lit(day))
            for df, _ in results
        )
        return Delivery(
            day,
            *feeds,
            refused_files=union_by_name(rejected_df for _, rejected_df in results),
        )

    def acknowledge(self, day: date) -> None:
        self._landing.archive(self._files_of(day), self._archive)
        self._manifest = self._manifest.filter(col("file_token") != format_day(day))

    def _files_of(self, day: date) -> DataFrame:
        files_df = self._manifest.filter(col("file_token") == format_day(day))
        return files_df.select("folder", "file_name", "size_bytes")
