"""Incremental extraction from the operational client, account and card tables.

A row's change time is ``update_dt``, falling back to ``create_dt``. These may be timestamps or
dates, which are treated as midnight. Each source has a watermark, and only rows changed after it
are extracted. Deletes and changes dated on or before the watermark are not captured;
``quality.reconcile.find_missed_changes`` detects those.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from fraudmart import schema
from fraudmart.operators.rows import union_by_name
from fraudmart.schema import Table
from fraudmart.storage.dataset import Dataset


@dataclass(frozen=True)
class Source:
    """An operational table, and the staging table and dimension that it feeds."""

    name: str
    table: Table
    staging: Table
    dimension: Table

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename and cast source columns to the staging schema, preserving change timestamps."""
        type_overrides = (
            dict.fromkeys(schema.AUDIT_COLUMNS, schema.TIMESTAMP_TYPE)
            if has_change_timestamps(df)
            else {}
        )
        return df.selectExpr(
            *(
                f"CAST({name} AS {type_overrides.get(name, field.type)}) AS {field.name}"
                for name, field in zip(self.table.columns, self.staging.fields)
            )
        )


CLIENT_SOURCE = Source(
    "clients", schema.SRC_CLIENTS, schema.STG_CLIENTS, schema.CLIENTS
)
ACCOUNT_SOURCE = Source(
    "accounts", schema.SRC_ACCOUNTS, schema.STG_ACCOUNTS, schema.ACCOUNTS
)
CARD_SOURCE = Source("cards", schema.SRC_CARDS, schema.STG_CARDS, schema.CARDS)
# Listed in merge order, with parent tables first.
SOURCES = (CLIENT_SOURCE, ACCOUNT_SOURCE, CARD_SOURCE)

SourceRows = Mapping[Source, DataFrame]


def read_sources(dataset: Dataset, sources: Sequence[Source] = SOURCES) -> SourceRows:
    """Read the sources from a dataset's ``src_*`` tables. Fails if a table is missing."""
    return {
        source: source.conform(dataset.read_with_times(source.table))
        for source in sources
    }


def find_sources(
    spark: SparkSession, database: str | None = None, preferred: str = "public"
) -> SourceRows:
    """Read the ``clients``, ``accounts`` and ``cards`` tables from the current catalog.

    Uses ``database`` if given. Otherwise uses ``preferred`` if it has all three tables, falling
    back to the first database by name that does. Raises ``LookupError`` if none qualifies.
    """
    candidates = (
        [database] if database else [db.name for db in spark.catalog.listDatabases()]
    )
    for candidate in sorted(candidates, key=lambda name: (name != preferred, name)):
        table_names = {source: f"{candidate}.{source.name}" for source in SOURCES}
        if all(map(spark.catalog.tableExists, table_names.values())):
            return {
                source: source.conform(spark.table(name))
                for source, name in table_names.items()
            }
    raise LookupError(
        f"none of {candidates} has the tables clients, accounts and cards"
    )


def change_date() -> Column:
    """Return a source row's last change time, or null if both audit columns are null."""
    return coalesce("update_dt", "create_dt")


def has_change_timestamps(df: DataFrame) -> bool:
    """Return whether any of a source's audit columns has a timestamp type."""
    audit_types = (
        dtype for name, dtype in df.dtypes if name.lower() in schema.AUDIT_COLUMNS
    )
    return any(dtype.startswith("timestamp") for dtype in audit_types)


def get_latest_change_times(sources: Mapping[str, DataFrame]) -> dict[str, datetime]:
    """Return the latest change time by source name, omitting sources with no dated rows."""
    change_times_df = union_by_name(
        df.select(
            lit(name).alias("name"),
            change_date().cast(schema.TIMESTAMP_TYPE).alias("changed_at"),
        )
        for name, df in sources.items()
    )
    return dict(
        change_times_df.groupBy("name").agg(F.max("changed_at")).dropna().collect()
    )


def changed_after(
    watermark: datetime, inclusive: bool = False, timed: bool = False
) -> Column:
    """Whether a row changed after the mark, or with ``inclusive`` also on it.

    Unless the source is ``timed``, only the mark's date counts. The condition is spelled out
    without ``coalesce``, which Spark pushes down to neither Parquet nor JDBC.
    """
    literal = f"TIMESTAMP_NTZ '{watermark}'" if timed else f"DATE '{watermark.date()}'"
    comparison = f"{'>=' if inclusive else '>'} {literal}"
    return expr(
        f"update_dt {comparison} OR (update_dt IS NULL AND create_dt {comparison})"
    )


@dataclass(frozen=True)
class Extraction:
    """The rows to extract from one source, and the watermark to store after a successful merge."""

    condition: Column
    rows: DataFrame
    next_mark: datetime
    nothing_new: bool


def plan_extractions(
    sources: SourceRows, watermarks: Mapping[str, datetime], inclusive: bool = False
) -> dict[Source, Extraction]:
    """Plan each source's incremental extraction from its watermark.

    The next watermark is the source's latest change time, even if that moves it backwards. A source
    with no dated rows is extracted in full and keeps its watermark. ``inclusive`` re-reads the
    watermark date to capture later same-day changes, which is safe because merges are idempotent.
    """
    latest_by_name = get_latest_change_times(
        {source.name: df for source, df in sources.items()}
    )
    extractions = {}
    for source, df in sources.items():
        watermark = watermarks[source.name]
        latest = latest_by_name.get(source.name)
        if latest is None:
            extractions[source] = Extraction(
                lit(True), df, watermark, nothing_new=False
            )
        else:
            condition = changed_after(watermark, inclusive, has_change_timestamps(df))
            is_up_to_date = (
                latest.date() < watermark.date() if inclusive else latest <= watermark
            )
            extractions[source] = Extraction(
                condition, df.filter(condition), latest, is_up_to_date
            )
    return extractions
