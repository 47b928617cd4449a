"""Trailing window sums whose cost is independent of the number of rows in the window.

Spark recomputes a sliding range frame for each row, which is quadratic for a hot key. Here a
trailing sum is the difference of two running sums. When a key is split into slices, each slice
also receives per-timestamp totals of the rows from other slices that fall within its windows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from fraudmart.functions.columns import not_null_sql
from fraudmart.functions.times import ONE_MICROSECOND, interval_sql
from fraudmart.operators.rows import union_by_name
from fraudmart.operators.skew import SkewProfile
from fraudmart.operators.timeline import SLICE_COLUMN, Timeline


def trailing_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    measures: Mapping[str, tuple[str, timedelta]],
) -> DataFrame:
    """Return each row's ``row_id`` and ``key``, with one trailing sum per measure.

    A measure pairs a SQL expression of an exact numeric type with a window duration. The window
    ends at the row's timestamp and includes both bounds, so rows with the same timestamp have
    equal sums. ``time_col`` and ``row_id`` must not be null.
    """
    timeline = Timeline(SkewProfile(df, row_id), key, time_col)
    measures_df = df.selectExpr(
        key, time_col, row_id, *(f"{m[0]} AS {n}" for n, m in measures.items())
    )
    sliced_df = timeline.with_slice_number(measures_df, "number", time_col, row_id)
    if timeline.is_sliced:
        # A row contributes to every slice from its timestamp until it leaves the longest window.
        expiry_sql = f"{time_col} + {interval_sql(max(duration for _, duration in measures.values()) + ONE_MICROSECOND)}"
        overlap_df = timeline.with_slice_number(
            measures_df.filter(timeline.is_cut), "first", time_col, "NULL"
        )
        overlap_df = timeline.with_slice_number(
            overlap_df, "last", expiry_sql, "NULL"
        ).filter("first < last")
        replicated_df = (
            timeline.with_slice_number(overlap_df, "home", time_col, row_id)
            .groupBy(key, time_col, "first", "last", "home")
            .agg(*(F.sum(name).alias(name) for name in measures))
            .withColumn("number", explode(sequence("first", "last")))
            .filter("number != home")
        )
        sliced_df = union_by_name(
            [sliced_df, replicated_df.drop("home", "first", "last")]
        )
    sliced_df = sliced_df.withColumn(SLICE_COLUMN, timeline.slice_id(col("number")))
    sliced_df = sliced_df.repartition(*timeline.partition)

    def running_sum_sql(name: str, frame_end: str) -> str:
        return (
            f"coalesce(sum({name}) OVER (PARTITION BY {', '.join(timeline.partition)}"
            f" ORDER BY {time_col} RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}), 0)"
        )

    sum_exprs = [
        f"{running_sum_sql(name, 'CURRENT ROW')}"
        f" - {running_sum_sql(name, f'{interval_sql(duration + ONE_MICROSECOND)} PRECEDING')} AS {name}"
        for name, (_, duration) in measures.items()
    ]
    return sliced_df.selectExpr(row_id, key, *sum_exprs).filter(not_null_sql(row_id))
