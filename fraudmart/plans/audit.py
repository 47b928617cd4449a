"""Audit trail of each day's load time and per-table row counts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fraudmart.functions.times import timestamp_ntz_literal
from fraudmart.operators.rows import union_by_name
from fraudmart.schema import (
    BLACKLIST,
    CHANGE_LOGS,
    DIMENSIONS,
    LOAD_AUDIT,
    REPORT,
    TRANSACTIONS,
    Table,
)
from fraudmart.storage.warehouse import Draft, Snapshot

AUDITED_TABLES = (*DIMENSIONS, TRANSACTIONS, BLACKLIST, REPORT)
_COUNT_COLUMNS = ("inserted", "updated", "rows_after")


def record_load(
    draft: Draft, load_delta: Snapshot, day: date, load_time: datetime
) -> None:
    """Append one audit row per table, based on the day's writes in ``load_delta``."""

    def get_row_counts(table: Table) -> DataFrame:
        if table in CHANGE_LOGS:
            count_exprs = (
                "count_if(is_new) AS inserted",
                "count_if(NOT is_new) AS updated",
            )
            change_counts_df = load_delta.read(CHANGE_LOGS[table]).selectExpr(
                *count_exprs
            )
        else:
            change_counts_df = load_delta.read(table).selectExpr(
                "count(*) AS inserted", "0L AS updated"
            )
        counts_df = union_by_name(
            [change_counts_df, draft.read(table).selectExpr("count(*) AS rows_after")]
        )
        return counts_df.withColumn("table_name", lit(table.name))

    audit_df = (
        union_by_name(map(get_row_counts, AUDITED_TABLES))
        .groupBy("table_name")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumns(
            {"file_dt": lit(day), "loaded_at": timestamp_ntz_literal(load_time)}
        )
    )
    draft.append(LOAD_AUDIT, audit_df)
