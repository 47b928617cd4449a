"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch folder path under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/fraudmart/{purpose}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    if configured_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return configured_dir
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fraudmart-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    Like ``checkpoint()``, this truncates lineage. It also gives downstream plans accurate size
    statistics, column pruning and counts that only read file footers.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block and unpersist it on exit.

    Lineage is preserved, so Spark can recompute partitions if an executor is lost.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
