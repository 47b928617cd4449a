"""Time-ordered lookback windows that avoid sorting a hot key in a single task.

A window partitioned by card sends all of a card's rows to one task, and adaptive execution can't
split a window. A ``Timeline`` splits each hot key into slices, using evenly spaced sample rows as
split points, and partitions the window by key and slice.

The first rows of a slice depend on the rows just before its split point, so those are replicated
into it as overlap and dropped after the window. The sample also determines the overlap: it is a
subset of the input, so the range from the n-th sampled row before a split point holds at least n
rows. The result is therefore exact for any sample, and takes one shuffle a few percent larger.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from fraudmart.functions.columns import collection_literal
from fraudmart.operators.skew import SkewProfile

# The slice number XORed with the key's hash. Spark compares the 8-byte prefix of a sort key
# without reading the row; card numbers share that prefix, but this column's values don't.
SLICE_COLUMN = "_slice"

_POSITION_TYPE = "struct<key string, untimed boolean, time timestamp_ntz, id string>"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class Timeline:
    """A skew-aware window per ``key``, ordered by ``time_col`` (nulls last), then ``skew.row_id``.

    ``lookback`` is the maximum ``lag`` offset. ``anchor`` is the SQL predicate for
    ``last_anchor``, whose lookback is unbounded. If the key isn't a column of the sampled
    table, ``add_key`` adds it to the sample. Keys and row IDs are strings.
    """

    def __init__(
        self,
        skew: SkewProfile,
        key: str,
        time_col: str,
        *,
        lookback: int = 0,
        anchor: str | None = None,
        add_key: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._key = key
        self._time = time_col
        self._row_id = skew.row_id
        self._skew = skew
        self._lookback = lookback
        self._anchor = anchor
        self.partition = [SLICE_COLUMN, key]
        self.window = self._ordered_within(self.partition)
        self._cuts: list[Row] = []
        if skew.sample is not None:
            self._cuts = self._choose_cuts(add_key(skew.sample), skew.samples_per_piece)
        # A boundary is the start position of a slice or of its overlap.
        boundaries = {
            _boundary_sort_key(split, b): b.position
            for split in self._cuts
            for b in split.marks
        }
        self._marks = dict(sorted(boundaries.items()))

    @property
    def is_sliced(self) -> bool:
        return bool(self._cuts)

    @cached_property
    def is_cut(self) -> Column:
        """Whether the row's key has more than one slice."""
        hot_keys = dict.fromkeys(split.key for split in self._cuts)
        is_hot = col(self._key).isin([key for key in hot_keys if key is not None])
        return (
            isnull(self._key) | is_hot
            if None in hot_keys
            else isnotnull(self._key) & is_hot
        )

    def lag(self, value: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows earlier, for use in ``annotate``."""
        if offset > self._lookback:
            raise ValueError(
                f"this timeline looks back {self._lookback} rows, not {offset}"
            )
        return F.lag(value, offset).over(self.window)

    def last_anchor(self, value_sql: str) -> Column:
        """Return a non-nullable SQL value from the previous anchor row, for use in ``annotate``."""
        if self._anchor is None:
            raise ValueError("this timeline has no anchor condition")
        return self._last_anchor(value_sql, self.partition)

    def annotate(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add columns built from ``lag`` and ``last_anchor``.

        ``df`` may have more columns than the sampled table and may omit entire keys. If it omits
        only some of a key's rows, lookback is exact only up to the nearest missing row. The
        result stays partitioned by ``partition``.
        """
        if not self._cuts:
            return df.withColumn(SLICE_COLUMN, self.slice_id(lit(0))).withColumns(
                dict(columns)
            )
        last_slice = self._passed("lead_in")
        if self._anchor is not None:
            last_slice = greatest(
                last_slice, when(expr(self._anchor), self._passed("anchor"))
            )
        slice_numbers = sequence(self._passed("cut"), last_slice)
        return (
            self._count_marks(df, self._time, self._row_id)
            .select("*", posexplode(slice_numbers).alias("_copy", "_number"))
            .withColumn(SLICE_COLUMN, self.slice_id(col("_number")))
            .repartition(self._skew.tasks, *self.partition)
            .withColumns(dict(columns))
            .filter("_copy = 0")
            .drop("_marks", "_copy", "_number")
        )

    def lookup(
        self, annotated_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join annotated rows to a lookup table with one row per key, without reshuffling them."""
        slices_by_key: dict[str, list[int]] = {}
        for slice_number, split in enumerate(self._cuts):
            if split.key is not None:
                slices_by_key.setdefault(split.key, [slice_number]).append(
                    slice_number + 1
                )
        key_slices = collection_literal(slices_by_key, "map<string, array<int>>")[
            col(self._key)
        ]
        slice_number = explode(
            coalesce(when(self.is_cut, key_slices), expr("array(0)"))
        )
        replicated_df = lookup_df.withColumn(SLICE_COLUMN, slice_number).withColumn(
            SLICE_COLUMN, self.slice_id(col(SLICE_COLUMN))
        )
        return annotated_df.join(replicated_df, self.partition, how).drop(SLICE_COLUMN)

    def slice_id(self, slice_number: Column) -> Column:
        """Return the ``SLICE_COLUMN`` value for the row's key and the given slice number."""
        return xxhash64(self._key).bitwiseXOR(slice_number.cast("bigint"))

    def with_slice_number(
        self, df: DataFrame, output_col: str, time_sql: str, row_id_sql: str
    ) -> DataFrame:
        """Add the number of the key's slice containing the position ``(time_sql, row_id_sql)``.

        A null row ID represents the position just before all rows with that timestamp.
        """
        # explode blocks predicate pushdown, which would double the filter's size per search step.
        slice_number = explode(array(self._passed("cut")))
        return (
            self._count_marks(df, time_sql, row_id_sql)
            .withColumn(output_col, slice_number)
            .drop("_marks")
        )

    def _ordered_within(self, partition_cols: list[str]) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(
            asc_nulls_last(self._time), self._row_id
        )

    def _last_anchor(self, value_sql: str, partition_cols: list[str]) -> Column:
        return expr(
            f"lag(if({self._anchor}, {value_sql}, NULL)) IGNORE NULLS OVER (PARTITION BY"
            f" {', '.join(partition_cols)} ORDER BY {self._time} NULLS LAST, {self._row_id})"
        )

    def _position(
        self, time_sql: str, row_id_sql: str, time_is_null_sql: str | None = None
    ) -> str:
        """Build a SQL struct expression that sorts in timeline order."""
        time_is_null_sql = time_is_null_sql or f"({time_sql}) IS NULL"
        return f"CAST(struct({self._key}, {time_is_null_sql}, {time_sql}, {row_id_sql}) AS {_POSITION_TYPE})"

    def _choose_cuts(self, sample_df: DataFrame, samples_per_slice: int) -> list[Row]:
        """Return split points in timeline order, with slice and overlap boundaries in ``marks``."""
        window = self._ordered_within([self._key])
        ranked_df = sample_df.withColumn("place", row_number().over(window))
        current_sql = (
            f"struct(place, {self._position(self._time, self._row_id)} AS position)"
        )
        key_start_sql = (
            f"struct(0 AS place, {self._position('NULL', 'NULL', 'NULL')} AS position)"
        )
        boundaries = {
            "cut": expr(current_sql),
            "lead_in": F.lag(expr(current_sql), self._lookback).over(window),
        }
        if self._anchor is not None:
            boundaries["anchor"] = self._last_anchor(current_sql, [self._key])

        def serialize_position(name: str) -> Column:
            position_json = to_json(f"{name}.position", _MICROSECOND_TIMESTAMP_OPTIONS)
            return col(name).withField("position", position_json).alias(name)

        split_points_df = (
            ranked_df.withColumns(
                {n: coalesce(b, expr(key_start_sql)) for n, b in boundaries.items()}
            )
            .filter(f"place > 1 AND (place - 1) % {samples_per_slice} = 0")
            .select(
                col(self._key).alias("key"),
                struct(*map(serialize_position, boundaries)).alias("marks"),
            )
        )
        return sorted(
            split_points_df.collect(),
            key=lambda split: _boundary_sort_key(split, split.marks.cut),
        )

    def _count_marks(self, df: DataFrame, time_sql: str, row_id_sql: str) -> DataFrame:
        """Add ``_marks``: the number of boundaries at or before a position, or 0 for unsplit keys.

        This is a binary search with one projection per step, which whole-stage codegen compiles
        into the scan loop. A higher-order function would be interpreted row by row.
        """
        boundaries_json = lit(f"[{','.join(self._marks.values())}]")
        columns = {
            "_all": from_json(
                boundaries_json,
                f"array<{_POSITION_TYPE}>",
                _MICROSECOND_TIMESTAMP_OPTIONS,
            ),
            "_here": when(self.is_cut, expr(self._position(time_sql, row_id_sql))),
            "_marks": lit(0),
        }
        df = df.withColumns(columns)
        for bit in reversed(range(len(self._marks).bit_length())):
            step_sql = f"if(get(_all, _marks + {2**bit - 1}) <= _here, {2**bit}, 0)"
            df = df.withColumn("_marks", expr(f"_marks + {step_sql}"))
        return df.drop("_all", "_here")

    def _passed(self, boundary_type: str) -> Column:
        """Use ``_marks`` to count split points whose given boundary is at or before the position."""
        sort_keys = [
            _boundary_sort_key(split, split.marks[boundary_type])
            for split in self._cuts
        ]
        counts = [0, *(bisect_right(sort_keys, sort_key) for sort_key in self._marks)]
        return get(collection_literal(counts, "array<int>"), "_marks")


def _boundary_sort_key(split: Row, boundary: Row) -> tuple[bool, str, int]:
    """Return a sort key that matches Spark's ordering of boundary positions."""
    return split.key is not None, split.key or "", boundary.place
