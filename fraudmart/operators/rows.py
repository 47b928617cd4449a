"""Row-level set operations: unions, deduplication by key and anti-joins against existing keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small constant DataFrame. Using Arrow makes it a literal that needs no Python task."""
    schema = StructType.fromDDL(ddl)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def min_row_struct(order_cols: Sequence[str]) -> Column:
    """Return an aggregate that selects the minimum struct of ``order_cols``, with nulls last."""
    sort_fields = ", ".join(f"{name} IS NULL, {name}" for name in order_cols)
    return expr(f"min(struct({sort_fields}))")


def min_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the key and ordering columns of each key's first row by ``order_cols``, nulls last.

    Partial aggregation combines rows before the shuffle, so a key may have any number of duplicates.
    """
    min_rows = df.groupBy(*key_cols).agg(min_row_struct(order_cols).alias("winner"))
    return min_rows.selectExpr(*key_cols, *(f"winner.{name}" for name in order_cols))


def filter_new_rows(
    df: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, of which only the key columns are read."""
    return df.join(existing.select(*key_cols), list(key_cols), "left_anti")
