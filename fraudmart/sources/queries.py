"""Queries that run the file readers on a dataset's ``raw_files`` table of names and contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from fraudmart import schema
from fraudmart.sources import delimited, feeds, manifest, workbooks
from fraudmart.sources.manifest import FileKind, FileReadResult
from fraudmart.storage.dataset import Dataset
from fraudmart.storage.warehouse import Warehouse


def _read_daily_files(data: Dataset) -> DataFrame:
    return manifest.select_daily_files(data.read(schema.RAW_FILES))


def _read_file_contents(data: Dataset, kind: FileKind) -> DataFrame:
    files_df = data.read(schema.RAW_FILES).filter(kind.matches())
    return files_df.select("folder", "file_name", "content")


def _quarantine_and_get_rows(result: FileReadResult) -> DataFrame:
    with Warehouse.temporary(result.rows.sparkSession).change() as txn:
        txn.append(schema.REJECTED_FILES, result.refused_files)
    return result.rows


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of recognized daily files with their kind, business day and size."""
    manifest_df = _read_daily_files(Dataset(spark, data_dir)).withColumn(
        "size_bytes", length("content")
    )
    with Warehouse.temporary(spark).change() as txn:
        return txn.replace(schema.MANIFEST, manifest_df).read(schema.MANIFEST)


def preferred_delivery(
    spark: SparkSession, data_dir: str, preferred: str = "branch_00001"
) -> DataFrame:
    """Return each day's source folder: ``preferred`` if complete, else the first complete one."""
    return manifest.choose_folders(
        _read_daily_files(Dataset(spark, data_dir)), preferred
    )


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed records from all transaction files and quarantine the rest."""
    files_df = _read_file_contents(Dataset(spark, data_dir), manifest.TRANSACTION_FILES)
    records_df = delimited.parse_delimited_files(
        files_df, schema.FEED_TRANSACTIONS.columns
    )
    # A rejected file is quarantined as one row, in the same pass as the invalid records.
    reason = coalesce("refusal", "reason")
    cleaned_df = feeds.clean_transactions(records_df).withColumn("reason", reason)
    staging = schema.STG_TRANSACTIONS
    with Warehouse.temporary(spark).change() as txn:
        txn.replace(staging, cleaned_df, schema.QUARANTINE[staging])
    return txn.read(staging).select("folder", manifest.file_token(), *staging.columns)


def read_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all terminal workbooks and quarantine unreadable files."""
    files_df = manifest.repartition_files(
        _read_file_contents(Dataset(spark, data_dir), manifest.TERMINAL_FILES)
    )
    df = _quarantine_and_get_rows(workbooks.read_terminal_workbooks(files_df))
    return df.select(
        "folder", manifest.file_token(), "row_no", *schema.FEED_TERMINALS.columns
    )


def read_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all blacklist workbooks and quarantine unreadable files."""
    files_df = manifest.repartition_files(
        _read_file_contents(Dataset(spark, data_dir), manifest.BLACKLIST_FILES)
    )
    df = feeds.clean_blacklist(
        _quarantine_and_get_rows(workbooks.read_blacklist_workbooks(files_df))
    )
    return df.select(
        "folder", manifest.file_token(), "row_no", *schema.BLACKLIST.columns
    )
