"""Append-only changelog of inserts and retractions for results that late data can invalidate.

Each micro-batch appends only its changes, so consumers can read the log as a change feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fraudmart.operators.rows import union_by_name
from fraudmart.operators.selective import cluster_by_day
from fraudmart.operators.skew import estimate_num_partitions
from fraudmart.schema import Field, Table
from fraudmart.storage.warehouse import Draft

# 1 for an insert, -1 for a retraction.
SIGN = Field("sign", "int")


def get_active_rows(log_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that have not been retracted. Triggers a count to size the partitions."""
    partitioned_df = log_df.repartition(
        estimate_num_partitions(log_df.sparkSession, log_df.count()), *table.columns
    )
    return _sum_signs(partitioned_df, table).filter("sign > 0").drop("sign")


def append_revisions(
    draft: Draft,
    table: Table,
    old_df: DataFrame,
    new_df: DataFrame,
    time_col: str,
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append the net changes that replace the log entries in ``old_df`` with ``new_df``.

    Identical rows cancel out. The output is clustered by the date of ``time_col``. ``repartition``
    may partition the rows by a subset of the table's columns before they are compared.
    """
    changes = [
        old_df.withColumn("sign", -col("sign")),
        new_df.withColumn("sign", lit(1)),
    ]
    draft.append(
        table,
        cluster_by_day(
            _sum_signs(repartition(union_by_name(changes)), table).filter("sign != 0"),
            time_col,
        ),
    )


def _sum_signs(log_df: DataFrame, table: Table) -> DataFrame:
    return log_df.groupBy(*table.columns).agg(F.sum("sign").alias("sign"))
