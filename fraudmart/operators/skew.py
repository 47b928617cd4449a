"""Skew-aware many-to-one joins that keep partitions balanced by salting hot keys."""

from __future__ import annotations

import math
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from fraudmart.functions.columns import collection_literal
from fraudmart.settings import BROADCAST_BYTES, BROADCAST_ROWS, SPLIT_ROWS, TASK_ROWS

# Several splits may hash to one partition, so keep each well below the average partition size.
_SPLITS_PER_PARTITION = 16
_MIN_SPLIT_ROWS = 1_000
_SAMPLES_PER_SPLIT = 64
# Caps the sample at about two million rows, and the rows collected to the driver at this value.
_MAX_SPLITS = 32_768
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for a broadcast, or 0 if the session disables broadcasts."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return 0 if broadcast_disabled else BROADCAST_ROWS.of(spark)


def is_tiny(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is small enough to skip counting rows.

    Spark would auto-broadcast such a table, and its size in bytes is within the broadcast row
    limit. PySpark has no public API for this estimate.
    """
    execution = df._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    limit = min(threshold, BROADCAST_ROWS.of(df.sparkSession))
    return int(str(execution.optimizedPlan().stats().sizeInBytes())) <= limit


def measure_table(df: DataFrame) -> tuple[int, bool]:
    """Return the row count and whether the table is within the broadcast row and byte limits."""
    variable_width_terms = (
        f" + coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if field.dataType.typeName() in _VARIABLE_WIDTH_TYPES
    )
    row_bytes_sql = f"{8 * (len(df.columns) + 1)}L{''.join(variable_width_terms)}"
    row_count, size_bytes = df.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
    ).first()
    spark = df.sparkSession
    return row_count, row_count <= get_broadcast_row_limit(
        spark
    ) and size_bytes <= BROADCAST_BYTES.of(spark)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the table can be broadcast, scanning it unless ``is_tiny`` is true."""
    return get_broadcast_row_limit(df.sparkSession) > 0 and (
        is_tiny(df) or measure_table(df)[1]
    )


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that keeps rows per task bounded as the input grows.

    Spark sizes tasks by compressed bytes, which is a poor guide for a high-cardinality
    aggregation where nearly every row is its own group.
    """
    return max(
        math.ceil(row_count / TASK_ROWS.of(spark)),
        spark.sparkContext.defaultParallelism,
    )


class SkewProfile:
    """A table's key distribution, estimated from a sample of bounded size.

    The sample only affects partitioning. Every row is processed, and results are the same for
    any sample. Sampling happens on first use, so ``rows`` should be cheap to rescan.
    ``row_id`` is a column, or comma-separated columns, that identifies a row within a key.
    ``drawn`` is an existing sample to reuse, returned by ``draw`` for the same ``piece_rows``.
    Pass ``row_count`` to skip counting the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_id: str,
        *,
        piece_rows: int = 0,
        drawn: DataFrame | None = None,
        row_count: int | None = None,
    ):
        self.rows = rows
        self.row_id = row_id
        self._given_piece_rows = piece_rows
        self._drawn = drawn
        self._counting = threading.Lock()
        self._count = row_count
        self._hot_keys: dict[str, dict[int, int]] = {}

    @property
    def row_count(self) -> int:
        """The row count, computed at most once."""
        with self._counting:
            if self._count is None:
                self._count = self.rows.count()
            return self._count

    @cached_property
    def piece_rows(self) -> int:
        """The target split size: the maximum rows of a single key that a task should receive."""
        if self._given_piece_rows:
            return self._given_piece_rows
        spark = self.rows.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows_per_split = self.row_count // (_SPLITS_PER_PARTITION * num_partitions)
        target_rows = SPLIT_ROWS.of(spark) or max(rows_per_split, _MIN_SPLIT_ROWS)
        return max(target_rows, math.ceil(self.row_count / _MAX_SPLITS))

    @property
    def tasks(self) -> int:
        """The partition count from ``estimate_num_partitions`` for the full input."""
        return estimate_num_partitions(self.rows.sparkSession, self.row_count)

    @property
    def samples_per_piece(self) -> int:
        """The number of sampled rows that represent one split."""
        return min(_SAMPLES_PER_SPLIT, self.piece_rows)

    @cached_property
    def sample(self) -> DataFrame | None:
        """A sample of the input, or None if the whole input fits in one split."""
        if self._drawn is not None:
            return self._drawn
        if not SPLIT_ROWS.of(self.rows.sparkSession) and is_tiny(self.rows):
            return None
        if self.row_count <= self.piece_rows:
            return None
        return self.draw()

    def draw(self) -> DataFrame:
        """Return a new sample, regardless of the input size."""
        return self.rows.sample(self.samples_per_piece / self.piece_rows, seed=0)

    def hot_keys(self, key: str) -> dict[int, int]:
        """Map the hash of each key that is too large for one task to its number of splits."""
        if key == self.row_id or self.sample is None:
            return {}
        if key not in self._hot_keys:
            num_splits = ceil(count("*") / self.samples_per_piece).alias("pieces")
            split_counts_df = self.sample.groupBy(xxhash64(key)).agg(num_splits)
            self._hot_keys[key] = dict(split_counts_df.filter("pieces > 1").collect())
        return self._hot_keys[key]

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join rows derived from the profiled table to a lookup table with one row per ``key``.

        Hot keys are salted across several tasks, and only their lookup rows are replicated. The
        salt is a deterministic hash rather than a random number, so a retried task sends each row
        to the same partition.
        """
        hot_keys = self.hot_keys(key)
        if not hot_keys:
            return rows.join(lookup_df, key, how)
        # Spark map lookups are linear scans, so put the most frequent keys first.
        sorted_hashes = sorted(hot_keys, key=hot_keys.get, reverse=True)
        hashes = collection_literal(sorted_hashes, "array<bigint>")
        split_counts = collection_literal(
            [hot_keys[key_hash] for key_hash in sorted_hashes], "array<bigint>"
        )
        is_hot = expr(f"xxhash64({key}) IN ({', '.join(f'{h}L' for h in hot_keys)})")
        num_splits = when(
            is_hot, map_from_arrays(hashes, split_counts)[xxhash64(key)]
        ).otherwise(1)
        salted_df = rows.withColumn(
            "_salt", pmod(expr(f"xxhash64({self.row_id})"), num_splits)
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_splits - 1))
        )
        if rows.schema[key].dataType == lookup_df.schema[key].dataType == StringType():
            # Mix in the key hash: Spark sorts fastest on an 8-byte prefix, which card numbers share.
            hashed_salt = xxhash64(key).bitwiseXOR(col("_salt"))
            salted_df, replicated_df = (
                df.withColumn("_salt", hashed_salt) for df in (salted_df, replicated_df)
            )
        return salted_df.join(replicated_df, ["_salt", key], how).drop("_salt")

    def lookup(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str = "inner",
        fits: bool | None = None,
    ) -> DataFrame:
        """Use a broadcast join if the lookup table is small enough, otherwise use ``join``.

        To skip the size check, pass ``fits``: the ``fits_broadcast`` result for a same-sized table.
        """
        if fits is None:
            fits = fits_broadcast(lookup_df)
        if fits:
            return rows.join(broadcast(lookup_df), key, how)
        return self.join(rows, lookup_df, key, how)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner", *, row_id: str
) -> DataFrame:
    """Run ``SkewProfile.lookup`` for a DataFrame that is only joined once."""
    return SkewProfile(rows, row_id).lookup(rows, lookup_df, key, how)
