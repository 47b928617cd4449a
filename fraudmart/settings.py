"""Library-specific Spark settings. They affect query plans but never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark session configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum row count and size in bytes for broadcasting a lookup table.
BROADCAST_ROWS = Setting("spark.fraudmart.broadcastRows", 1_000_000)
BROADCAST_BYTES = Setting("spark.fraudmart.broadcastBytes", 48 << 20)
# Maximum rows per task for a single key; 0 derives the limit from the data and the cluster.
SPLIT_ROWS = Setting("spark.fraudmart.pieceRows", 0)
# Target rows per task for steps that hold nearly all of their rows in memory.
TASK_ROWS = Setting("spark.fraudmart.taskRows", 250_000)
