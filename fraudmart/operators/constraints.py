"""Predicates and validation checks for the constraints declared in ``fraudmart.schema``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, expr, xxhash64

from fraudmart.operators.rows import union_by_name
from fraudmart.operators.skew import fits_broadcast, is_tiny
from fraudmart.schema import Table
from fraudmart.storage.scratch import materialize


def has_null_key(table: Table) -> Column:
    """Return a predicate that is true if any key column is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in table.key))


def exceeds_column_width(table: Table) -> Column:
    """Return a predicate that is true if any string exceeds its declared column width."""
    return expr(
        " OR ".join(f"length({name}) > {width}" for name, width in table.widths.items())
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key that occurs more than once, with its ``row_count``."""
    return (
        df.groupBy(*key_cols).agg(count("*").alias("row_count")).filter("row_count > 1")
    )


def find_sparse_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Like ``find_duplicate_keys``, but optimised for a stored table with few or no duplicates.

    The first pass shuffles only key hashes. Rows with a duplicate hash are then counted by key. If
    there are too many duplicate hashes to broadcast, all rows are counted by key instead.
    """
    if is_tiny(df):
        return find_duplicate_keys(df, key_cols)
    hashed = df.select(*key_cols, xxhash64(*key_cols).alias("key_hash"))
    duplicate_hashes = materialize(
        find_duplicate_keys(hashed, ["key_hash"]).select("key_hash"), "repeats"
    )
    if fits_broadcast(duplicate_hashes):
        df = hashed.join(broadcast(duplicate_hashes), "key_hash", "left_semi")
    return find_duplicate_keys(df, key_cols)


def find_orphan_keys(foreign_keys: DataFrame, *parent_keys: DataFrame) -> DataFrame:
    """Return each foreign key found in no parent as ``missing_key``, with its ``row_count``.

    Each argument must have a single column. Null foreign keys are allowed. Foreign keys are
    aggregated before the join, so a hot key contributes only one row to it.
    """
    key_counts = foreign_keys.toDF("missing_key").dropna().groupBy("missing_key")
    key_counts = key_counts.agg(count("*").alias("row_count"))
    parents = union_by_name(keys.toDF("missing_key") for keys in parent_keys)
    return key_counts.join(parents.distinct(), "missing_key", "left_anti")
