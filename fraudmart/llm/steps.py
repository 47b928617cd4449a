"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from fraudmart.operators.skew import SkewProfile
from fraudmart.session import ship_package
from fraudmart.storage.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str | StructType, **kwargs
) -> DataFrame:
    """Run ``func(batches, **kwargs)`` on each partition's Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(func, **kwargs), schema)


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and let Spark clean up its shuffle files.

    A multi-step job then needs only enough executor disk space for its largest step.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df, label)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def with_unique_ids(df: DataFrame, label: str) -> DataFrame:
    """Add a unique ``serial`` id to each row and materialize the result with ``settle``.

    Used as a sort tiebreaker or a salt, the id lets identical rows go to different tasks.
    Materializing it keeps it stable across task retries.
    """
    return settle(df.withColumn("serial", monotonically_increasing_id()), label)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner", *, row_id: str
) -> DataFrame:
    """Join a materialized DataFrame to a lookup table unique on ``key``, salting hot keys."""
    return SkewProfile(df, row_id).join(df, lookup_df, key, how)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows when sorted by ``order_by``.

    Each range partition is summed by its own task. Only the partition totals, at most one per
    shuffle partition, are moved to a single partition and broadcast.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = settle(partitioned, "ranges")
    totals = partitioned.groupBy("_range").agg(F.sum(value).alias("total"))
    offsets = totals.select(
        "_range", sum_preceding("total", Window.orderBy("_range")).alias("_base")
    )
    local_sum = sum_preceding(value, Window.partitionBy("_range").orderBy(*order_by))
    result = partitioned.join(broadcast(offsets), "_range").withColumn(
        output_col, col("_base") + local_sum
    )
    return result.drop("_range", "_base")


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number, like ``with_running_total`` but with a single shuffle."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    partitioned = settle(partitioned.withColumns(id_cols), "ranges")
    partition_stats = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("low")
    )
    offset = sum_preceding("size", Window.orderBy("_range")) - col("low")
    joined = partitioned.join(
        broadcast(partition_stats.select("_range", offset.alias("_shift"))), "_range"
    )
    return joined.withColumn(output_col, expr("_serial + _shift")).drop(
        *id_cols, "_shift"
    )


def repartition_for_compute(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Spread compute-heavy rows across all shuffle partitions, regardless of data size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    """Return the sum over the preceding rows in the window, or 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding), lit(0))
