"""Selective joins that look up a few keys in a large table without shuffling all of it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, struct

from fraudmart.functions.columns import any_of
from fraudmart.functions.times import (
    interval_literal,
    start_of_day,
    timestamp_ntz_literal,
)
from fraudmart.operators.bloom import KEYS_PER_BLOCK, BloomFilter
from fraudmart.operators.rows import filter_new_rows
from fraudmart.operators.skew import (
    SkewProfile,
    get_broadcast_row_limit,
    is_tiny,
    measure_table,
)

# A Bloom filter at twice its capacity still rejects about 96% of non-matching rows.
_MAX_BLOOM_LOAD_FACTOR = 2
_MAX_DAY_RANGES = 16
_DAY = timedelta(days=1)


def selective_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    row_id: str,
) -> DataFrame:
    """Like an inner or semi ``skew.lookup``, but optimised for when most rows have no match.

    ``lookup_df`` is measured and broadcast if it fits. Otherwise, a Bloom filter of its keys is
    broadcast and only the rows that pass it are shuffled. If the filter is also too large, all rows
    are shuffled. For a semi join, ``lookup_df`` may contain duplicate keys.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError(f"a {how} join needs the rows that don't match")
    candidates = df
    if get_broadcast_row_limit(df.sparkSession):
        key_count, can_broadcast = (
            (0, True) if is_tiny(lookup_df) else measure_table(lookup_df)
        )
        if can_broadcast:
            return df.join(broadcast(lookup_df), join_key, how)
        if bloom_filter := build_broadcast_bloom_filter(lookup_df, join_key, key_count):
            candidates = bloom_filter.probe(
                df, join_key, "_passes", row_id=row_id
            ).filter("_passes")
    if how == "left_semi":
        lookup_df = lookup_df.select(join_key).distinct()
    return SkewProfile(df, row_id).join(
        candidates.drop("_passes"), lookup_df, join_key, how
    )


def build_broadcast_bloom_filter(
    df: DataFrame, key: str, key_count: int
) -> BloomFilter | None:
    """Build a broadcastable Bloom filter, or return None if it would give too many false positives."""
    if not can_broadcast_bloom_filter(df.sparkSession, key_count):
        return None
    capacity = get_broadcast_row_limit(df.sparkSession) * KEYS_PER_BLOCK
    return BloomFilter.of(df, key, min(key_count, capacity))


def can_broadcast_bloom_filter(spark: SparkSession, key_count: int) -> bool:
    """Return whether ``build_broadcast_bloom_filter`` can build a filter for ``key_count`` keys."""
    capacity = get_broadcast_row_limit(spark) * KEYS_PER_BLOCK
    return capacity > 0 and key_count <= capacity * _MAX_BLOOM_LOAD_FACTOR


def build_date_range_filter(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> Column:
    """Build a predicate on ``time_col`` covering at least the dates in ``df``, padded by ``margin``.

    The bounds are literals, so the predicate is pushed down and the scan skips files for other dates.
    """
    days = sorted(
        day
        for (day,) in df.selectExpr(f"date({time_col})").dropna().distinct().collect()
    )
    return any_of(
        (
            col(time_col)
            >= timestamp_ntz_literal(start_of_day(first)) - interval_literal(margin)
        )
        & (
            col(time_col)
            < timestamp_ntz_literal(start_of_day(last))
            + interval_literal(_DAY + margin)
        )
        for first, last in _build_day_ranges(days)
    )


def cluster_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Rebalance by day and sort by time, so that each output file and row group spans few days."""
    rebalanced = df.withColumn("_day", expr(f"date({time_col})")).hint(
        "rebalance", "_day"
    )
    return rebalanced.drop("_day").sortWithinPartitions(time_col)


def filter_new_log_rows(
    df: DataFrame, log_df: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Like ``filter_new_rows``, for a log much larger than ``df`` whose key includes ``time_col``.

    The log scan is pruned to the dates in ``df``, and only keys from ``df`` are shuffled. ``df`` is
    read several times, so it should be materialised or cached.
    """
    key_struct = struct(*key_cols).alias("entry")
    log_keys = log_df.filter(build_date_range_filter(df, time_col)).select(key_struct)
    existing_keys = selective_lookup(
        log_keys, df.select(key_struct), "entry", "left_semi", row_id="entry"
    )
    return filter_new_rows(df, existing_keys.select("entry.*"), key_cols)


def _build_day_ranges(days: Sequence[date]) -> list[tuple[date, date]]:
    """Cover the sorted days with at most ``_MAX_DAY_RANGES`` ranges, splitting at the widest gaps."""
    widest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : _MAX_DAY_RANGES - 1
    ]
    gap_bounds = [day for gap in widest_gaps if gap[1] - gap[0] > _DAY for day in gap]
    bounds = sorted([*days[:1], *gap_bounds, *days[-1:]])
    return list(zip(bounds[::2], bounds[1::2]))
