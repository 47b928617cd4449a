"""Ingest each landed transaction file once, without waiting for that day's workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull

from fraudmart.functions.columns import sum_amounts
from fraudmart.functions.parsing import parse_day_token
from fraudmart.operators.rows import filter_new_rows
from fraudmart.schema import (
    FEED_TRANSACTIONS,
    QUARANTINE,
    REJECTED_FILES,
    STG_TRANSACTIONS,
    Field,
    Table,
)
from fraudmart.session import run_concurrently
from fraudmart.sources import feeds, manifest
from fraudmart.sources.landing import LandingArea
from fraudmart.storage.warehouse import Draft, Warehouse
from fraudmart.streaming.runner import StreamJob

INGESTED = Table(
    "ingested_transactions", STG_TRANSACTIONS.fields, lineage=STG_TRANSACTIONS.lineage
)
INGESTED_FILES = Table(
    "ingested_files",
    (Field("folder"), Field("file_name"), Field("size_bytes", "bigint")),
    key=("folder", "file_name"),
)

_ARCHIVED_FILES_KEY = "archived_files"


def ingest_landed_files(
    warehouse: Warehouse,
    landing: LandingArea,
    archive_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Append the records from all new transaction files, archive the files, and stop.

    Files must land atomically via a rename. A file redelivered to an ingested path is ignored.
    """

    def process_batch(draft: Draft, files_df: DataFrame) -> None:
        new_files_df = filter_new_rows(
            files_df, draft.read(INGESTED_FILES), INGESTED_FILES.key
        )
        if new_files_df.isEmpty():
            return
        new_files_df = draft.append(INGESTED_FILES, new_files_df).read(INGESTED_FILES)
        records_df, rejected_files_df = landing.read_delimited(
            new_files_df, FEED_TRANSACTIONS.columns
        )
        dated_df = records_df.withColumn(
            "file_dt", parse_day_token(manifest.file_token())
        )
        cleaned_df = feeds.clean_transactions(dated_df)
        run_concurrently(
            draft.spark,
            lambda: draft.append(INGESTED, cleaned_df, QUARANTINE[STG_TRANSACTIONS]),
            lambda: draft.append(REJECTED_FILES, rejected_files_df),
        )

    file_stream_df = landing.arrivals(manifest.TRANSACTION_FILES, files_per_batch)
    StreamJob("ingest", warehouse, file_stream_df, process_batch).drain()
    # The file stream skips empty files and files in hidden folders such as _branch or .branch.
    with warehouse.change() as draft:
        process_batch(
            draft, landing.list_files().filter(manifest.TRANSACTION_FILES.matches())
        )
    # Archive the files only once Spark can no longer replay a batch that needs them.
    with warehouse.change() as draft:
        unarchived = draft.minus(draft.at(_ARCHIVED_FILES_KEY))
        landing.archive(unarchived.read(INGESTED_FILES), archive_dir)
        draft.bookmark(_ARCHIVED_FILES_KEY, [INGESTED_FILES])


def summarize_ingested_files(ingested_df: DataFrame) -> DataFrame:
    """Return the row count, null timestamp count and total amount for each file with records."""
    return ingested_df.groupBy("folder", manifest.file_token()).agg(
        count("*").alias("row_count"),
        count_if(isnull("trans_date")).alias("untimed_rows"),
        sum_amounts("amt").alias("total_amt"),
    )
