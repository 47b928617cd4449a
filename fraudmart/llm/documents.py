"""Helpers for document DataFrames, which have ``doc_id``, ``text`` and optional extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"
ROW_KEY_DDL = f"row_key {_KEY_TYPE}"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key(*extra_cols: Column | str) -> Column:
    """Build the join key for per-row results: the id plus a hash of the text and ``extra_cols``.

    The key is never null, and rows with the same id but different text get different keys.
    """
    return struct(doc_id(), xxhash64(text(), *extra_cols).alias("version")).alias(
        "row_key"
    )


def without_text(docs_df: DataFrame) -> Column:
    """Return all columns as a struct, with ``text`` set to null."""
    fields = {name: col(f"`{name.replace('`', '``')}`") for name in docs_df.columns}
    fields["text"] = lit(None).cast("string")
    return struct(*(column.alias(name) for name, column in fields.items()))


def nest_documents(docs_df: DataFrame, *extra_key_cols: Column | str) -> DataFrame:
    """Nest each row in a ``doc`` struct to avoid column name collisions, and add ``row_key``."""
    # Match the stored key type so that a join needs no cast and shares its shuffle with a window.
    key = row_key(*extra_key_cols).cast(_KEY_TYPE).alias("row_key")
    # Select the key last, or Catalyst would double its constraints for each column in the key.
    return docs_df.select(struct("*").alias("doc"), key)


def join_on_row_key(
    rows: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Shuffle hash join documents to their much smaller results on ``row_key``, avoiding a sort."""
    return rows.join(results_df.hint("shuffle_hash"), "row_key", how)


def unnest_documents(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add ``columns``, replacing any fields with the same name."""
    doc_columns = {
        name.lower() if name.lower() in columns else name: col("doc")[name]
        for name in rows.schema["doc"].dataType.names
    }
    return rows.select(
        *(column.alias(name) for name, column in (doc_columns | columns).items())
    )


def deduplicate_by_row_key(rows: DataFrame) -> DataFrame:
    """Keep one row per ``row_key``. Each task drops its local duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return rows.withColumn("copy", row_number).filter("copy = 1").drop("copy")
