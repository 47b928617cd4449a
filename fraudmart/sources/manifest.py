"""Classify landed daily files and check each day's completeness, using file names only."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    row_number,
    when,
)

from fraudmart.functions.columns import first_matching_label
from fraudmart.functions.parsing import parse_day_token
from fraudmart.operators.rows import union_by_name


@dataclass(frozen=True)
class FileKind:
    """A kind of daily file, named ``<name>_DDMMYYYY.<extension>`` (case-sensitive)."""

    name: str
    extension: str

    def file_name(self, token: str) -> str:
        return f"{self.name}_{token}.{self.extension}"

    @property
    def glob(self) -> str:
        return self.file_name("[0-9]" * 8)

    def matches(self) -> Column:
        """Build a predicate that matches ``file_name`` against this kind's naming pattern."""
        return col("file_name").rlike(rf"\A{self.name}_[0-9]{{8}}\.{self.extension}\z")


TRANSACTION_FILES = FileKind("transactions", "txt")
TERMINAL_FILES = FileKind("terminals", "xlsx")
BLACKLIST_FILES = FileKind("passport_blacklist", "xlsx")
KINDS = (TRANSACTION_FILES, TERMINAL_FILES, BLACKLIST_FILES)


class FileReadResult(NamedTuple):
    """The parsed rows from a set of files, and the rejected files with their ``reason``."""

    rows: DataFrame
    refused_files: DataFrame

    def together(self) -> DataFrame:
        """Union the parsed rows with one row per rejected file, with its reason in ``refusal``."""
        return union_by_name(
            [self.rows, self.refused_files.withColumnRenamed("reason", "refusal")]
        )


def file_token() -> Column:
    """Extract the eight-digit date token from a daily file's ``file_name``."""
    return expr("right(substring_index(file_name, '.', 1), 8) AS file_token")


def repartition_files(files_df: DataFrame, *split_columns: str) -> DataFrame:
    """Repartition files or file splits across all cores.

    The rows are small, so Spark's size-based partitioning would use only a few tasks.
    """
    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(num_partitions, "folder", "file_name", *split_columns)


def select_daily_files(files_df: DataFrame) -> DataFrame:
    """Filter to recognized daily files and add ``kind``, ``file_token`` and ``file_dt``.

    ``file_dt`` is null if the token is not a valid date.
    """
    kind = first_matching_label({kind.name: kind.matches() for kind in KINDS})
    matched_df = files_df.select("*", kind.alias("kind"), file_token()).filter(
        "kind IS NOT NULL"
    )
    return matched_df.withColumn("file_dt", parse_day_token(col("file_token")))


def summarize_file_sets(manifest_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count the distinct file ``kinds`` per group and flag whether the set is ``complete``."""
    counts_df = manifest_df.groupBy(*group_columns).agg(
        count_distinct("kind").cast("int").alias("kinds")
    )
    return counts_df.withColumn("complete", col("kinds") == len(KINDS))


def get_batch_statuses(
    manifest_df: DataFrame, loaded_tokens_df: DataFrame
) -> DataFrame:
    """Return the ``status`` per folder and day, numbering pending batches in date order."""
    batches_df = summarize_file_sets(manifest_df, "folder", "file_token", "file_dt")
    batches_df = batches_df.join(
        loaded_tokens_df.withColumn("loaded", lit(True)), "file_token", "left"
    )
    status = first_matching_label(
        {
            "bad_date": isnull("file_dt"),
            "done": col("loaded"),
            "incomplete": ~col("complete"),
        },
        default="pending",
    )
    load_order = row_number().over(
        Window.partitionBy("folder", "status").orderBy("file_dt")
    )
    return batches_df.withColumn("status", status).select(
        "folder",
        "file_token",
        "kinds",
        "status",
        when(col("status") == "pending", load_order).alias("load_order"),
    )


def choose_folders(manifest_df: DataFrame, preferred: str) -> DataFrame:
    """Choose each day's folder: ``preferred`` if complete, else the first complete one by name."""
    complete_folder = expr("if(complete, folder, NULL)")
    preferred_folder = when(col("folder") == preferred, complete_folder)
    return (
        summarize_file_sets(manifest_df, "file_token", "folder")
        .groupBy("file_token")
        .agg(
            count_if("complete").alias("complete_folders"),
            coalesce(F.min(preferred_folder), F.min(complete_folder)).alias("folder"),
        )
    )
