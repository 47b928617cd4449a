"""Read-only post-load checks that run against a single warehouse snapshot."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, row_number

from fraudmart import schema
from fraudmart.functions.columns import any_of
from fraudmart.operators import constraints
from fraudmart.operators.rows import create_literal_df, union_by_name
from fraudmart.operators.skew import estimate_num_partitions
from fraudmart.schema import (
    BLACKLIST,
    DIMENSIONS,
    LOAD_STATUS,
    WATERMARKS,
    REPORT,
    TRANSACTIONS,
    Table,
)
from fraudmart.session import ship_package
from fraudmart.storage.dataset import TableReader
from fraudmart.storage.warehouse import Warehouse

COUNTED_TABLES = (*DIMENSIONS, TRANSACTIONS, BLACKLIST, REPORT)
DUPLICATE_CHECKS = {
    "dup_trans_id": TRANSACTIONS,
    "dup_passport_blacklist": BLACKLIST,
    "dup_rep_fraud": REPORT,
}
_COLUMN_DEFINITION_SCHEMA = (
    "table_name string, column_name string, data_type string, in_key boolean, required boolean,"
    " parent_table string"
)


def row_counts(
    reader: TableReader, tables: Sequence[Table] = COUNTED_TABLES
) -> DataFrame:
    """Return each table's row count and ``column_count``, excluding lineage columns."""
    return union_by_name(
        reader.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{len(table.columns)} AS column_count",
            "count(*) AS cnt",
        )
        for table in tables
    )


def column_catalog(warehouse: Warehouse) -> DataFrame:
    """Return each stored column's definition, null count and distinct count.

    Both definitions and data are read from storage. Staging and lineage columns are excluded.
    Fails if any of the standard warehouse tables is missing.

    Values are pre-aggregated per Arrow batch, which collapses frequent values without holding a
    whole file in memory. The partial counts are repartitioned by value, sized by the row count.
    """
    snapshot = warehouse.snapshot()
    table_names = dict.fromkeys(
        [*(table.name for table in schema.WAREHOUSE_TABLES), *snapshot.folders]
    )
    tables = [
        table
        for table in map(snapshot.table, table_names)
        if not table.name.startswith("stg_")
    ]
    definitions = [
        (
            t.name,
            f.name,
            f.type,
            f.name in t.key,
            f.name in t.required,
            f.parent and f.parent.name,
        )
        for t in tables
        for f in t.fields
    ]
    ship_package(warehouse.spark)
    partial_counts = union_by_name(
        snapshot.read(table)
        .select(*(col(name).cast("string").cast("binary") for name in table.columns))
        .mapInArrow(_count_values, "column_name string, value binary, count bigint")
        .withColumn("table_name", lit(table.name))
        for table in tables
    )
    row_count = union_by_name(snapshot.read(table).select() for table in tables).count()
    group_keys = ["table_name", "column_name"]
    repartitioned_df = partial_counts.repartition(
        estimate_num_partitions(warehouse.spark, row_count), *group_keys, "value"
    )
    value_counts = repartitioned_df.groupBy(*group_keys, "value").agg(
        F.sum("count").alias("count")
    )
    column_stats = value_counts.groupBy(*group_keys).agg(
        expr("sum(if(value IS NULL, count, 0)) AS null_rows"),
        count("value").alias("distinct_values"),
    )
    return (
        create_literal_df(warehouse.spark, definitions, _COLUMN_DEFINITION_SCHEMA)
        .join(column_stats, group_keys, "left")
        .fillna(0)
    )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, column in zip(batch.schema.names, batch.columns):
            values, counts = column.value_counts().flatten()
            names = pa.repeat(name, len(values))
            yield pa.record_batch(
                [names, values, counts], ["column_name", "value", "count"]
            )


def duplicate_counts(reader: TableReader) -> DataFrame:
    """Count the duplicate keys in each fact table and in the report. All counts should be 0."""
    return union_by_name(
        constraints.find_sparse_duplicate_keys(
            reader.read(table), table.key
        ).selectExpr(f"'{name}' AS item", f"{position} AS sort_key", "count(*) AS cnt")
        for position, (name, table) in enumerate(DUPLICATE_CHECKS.items())
    )


def summary(reader: TableReader) -> DataFrame:
    """Return the six routine checks as rows of ``section``, ``item``, ``cnt`` and ``at_time``."""
    report = reader.read(REPORT)
    counts_by_type = report.groupBy("event_type").count()
    sections = {
        "row_counts": row_counts(reader).selectExpr("table_name AS item", "cnt"),
        "duplicates": duplicate_counts(reader),
        "fraud_types": counts_by_type.selectExpr(
            "event_type AS item", "-count AS sort_key", "count AS cnt"
        ),
        "latest_report": report.selectExpr(
            "'latest_report_dt' AS item", "max(report_dt) AS at_time"
        ),
        "source_marks": reader.read(WATERMARKS).selectExpr(
            "source_table AS item", "last_update_dt AS at_time"
        ),
        "file_loads": reader.read(LOAD_STATUS).selectExpr(
            "file_token AS item", "processed_dt AS at_time"
        ),
    }
    summary_df = union_by_name(
        df.withColumn("section", lit(name)) for name, df in sections.items()
    )
    position = row_number().over(
        Window.partitionBy("section").orderBy("sort_key", "item")
    )
    return summary_df.select(
        "section", "item", position.alias("position"), "cnt", "at_time"
    )


def constraint_violations(
    reader: TableReader, tables: Sequence[Table] = COUNTED_TABLES
) -> DataFrame:
    """Count the rows that violate each declared constraint of the tables.

    Loads enforce all constraints. Imported files may violate them, since Parquet enforces none.
    """
    checks = []
    for table in tables:
        df = reader.read(table)
        key_violations = {"unique_key": constraints.find_duplicate_keys(df, table.key)}
        for foreign_key, parent in table.parents.items():
            parent_keys = reader.read(parent).select(*parent.key)
            key_violations[f"parent_of_{foreign_key}"] = constraints.find_orphan_keys(
                df.select(foreign_key), parent_keys
            )
        key_checks = (
            keys.selectExpr(
                f"'{name}' AS constraint_name",
                "coalesce(sum(row_count), 0) AS violations",
            )
            for name, keys in key_violations.items()
        )
        row_checks = df.agg(
            count_if(any_of(map(isnull, table.required))).alias("required_values"),
            count_if(constraints.exceeds_column_width(table)).alias("text_widths"),
        ).unpivot([], None, "constraint_name", "violations")
        checks.append(
            union_by_name([row_checks, *key_checks]).select(
                lit(table.name).alias("table_name"), "*"
            )
        )
    return union_by_name(checks)


def quarantine_counts(reader: TableReader) -> DataFrame:
    """Count the quarantined rows or files by quarantine table and reason."""
    quarantined_df = union_by_name(
        reader.read(table).select(lit(table.name).alias("table_name"), "reason")
        for table in (*schema.QUARANTINE.values(), schema.REJECTED_FILES)
    )
    return quarantined_df.groupBy("table_name", "reason").agg(
        count("*").alias("row_count")
    )
