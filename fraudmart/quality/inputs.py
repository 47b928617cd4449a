"""Pre-load validation of the sources and feeds against the warehouse's constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fraudmart import schema
from fraudmart.functions.columns import any_of, not_null_sql
from fraudmart.functions.text import stripped
from fraudmart.operators.constraints import find_orphan_keys, find_duplicate_keys
from fraudmart.operators.rows import union_by_name
from fraudmart.schema import Table
from fraudmart.storage.dataset import TableReader

# For each input, the columns that a load strips before validation.
STRIPPED_COLUMNS = {
    schema.SRC_CLIENTS: (),
    schema.SRC_ACCOUNTS: (),
    schema.SRC_CARDS: (),
    schema.FEED_TRANSACTIONS: ("card_num", "terminal"),
    schema.FEED_TERMINALS: tuple(schema.FEED_TERMINALS.columns),
    schema.FEED_BLACKLIST: ("passport",),
}
INPUTS = tuple(STRIPPED_COLUMNS)

# The key columns, plus the passport number, which is needed to report a client's events.
REQUIRED_COLUMNS = {
    schema.SRC_CLIENTS: ("client_id", "passport_num"),
    schema.SRC_ACCOUNTS: ("account",),
    schema.SRC_CARDS: ("card_num",),
    schema.FEED_TRANSACTIONS: ("transaction_id",),
    schema.FEED_TERMINALS: ("terminal_id",),
    schema.FEED_BLACKLIST: ("passport", "entry_dt"),
}


def read_stripped(reader: TableReader, table: Table) -> DataFrame:
    """Read a table, stripping the same columns that a load would."""
    columns = STRIPPED_COLUMNS.get(table, ())
    return reader.read(table).withColumns({name: stripped(name) for name in columns})


def find_duplicate_input_keys(reader: TableReader) -> DataFrame:
    """Return the duplicate keys in each input, with composite keys concatenated using ``|``."""
    return union_by_name(
        find_duplicate_keys(
            read_stripped(reader, table).filter(not_null_sql(*table.key)), table.key
        ).select(
            lit(table.name).alias("table_name"),
            concat_ws("|", *table.key).alias("key_value"),
            "row_count",
        )
        for table in INPUTS
    )


def find_orphan_foreign_keys(reader: TableReader) -> DataFrame:
    """Return input foreign keys that have no parent row in either the warehouse or the inputs."""
    foreign_keys = {
        "account_client": (
            schema.SRC_ACCOUNTS,
            "client",
            schema.CLIENTS,
            schema.SRC_CLIENTS,
        ),
        "card_account": (
            schema.SRC_CARDS,
            "account",
            schema.ACCOUNTS,
            schema.SRC_ACCOUNTS,
        ),
        "transaction_card": (
            schema.FEED_TRANSACTIONS,
            "card_num",
            schema.CARDS,
            schema.SRC_CARDS,
        ),
        "transaction_terminal": (
            schema.FEED_TRANSACTIONS,
            "terminal",
            schema.TERMINALS,
            schema.FEED_TERMINALS,
        ),
    }
    return union_by_name(
        find_orphan_keys(
            read_stripped(reader, child).select(column),
            *(
                read_stripped(reader, parent).select(parent.key[-1])
                for parent in parents
            ),
        ).selectExpr(f"'{name}' AS link_name", "missing_key", "row_count")
        for name, (child, column, *parents) in foreign_keys.items()
    )


def _is_blank(name: str) -> Column:
    return isnotnull(name) & stripped(col(name).cast("string")).isNull()


def missing_value_counts(reader: TableReader) -> DataFrame:
    """Count the null and blank values in each required column."""
    return union_by_name(
        _aggregate_per_column(
            reader.read(table),
            table,
            {
                name: [
                    count("*").alias("total_rows"),
                    count_if(isnull(name)).alias("null_rows"),
                    count_if(_is_blank(name)).alias("blank_rows"),
                ]
                for name in columns
            },
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )


def find_rows_missing_values(reader: TableReader) -> DataFrame:
    """Return the rows with null or blank required values, as counted by ``missing_value_counts``."""
    return union_by_name(
        _find_violations(
            reader.read(table), table, {c: isnull(c) | _is_blank(c) for c in columns}
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )


def width_violation_counts(reader: TableReader) -> DataFrame:
    """Return each text column's width limit, maximum length and number of rows over the limit."""
    return union_by_name(
        _aggregate_per_column(
            read_stripped(reader, table),
            table,
            {
                name: [
                    expr(f"{width} AS max_allowed"),
                    expr(f"coalesce(max(length({name})), 0) AS longest"),
                    expr(f"count_if(length({name}) > {width}) AS violations"),
                ]
                for name, width in table.widths.items()
            },
        )
        for table in INPUTS
    )


def find_width_violations(reader: TableReader) -> DataFrame:
    """Return the rows that exceed a column width, as counted by ``width_violation_counts``."""
    return union_by_name(
        _find_violations(
            read_stripped(reader, table),
            table,
            {
                name: expr(f"length({name}) > {width}")
                for name, width in table.widths.items()
            },
        )
        for table in INPUTS
    )


def _aggregate_per_column(
    df: DataFrame, table: Table, metrics: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute one row of aggregates per column in a single scan."""
    metric_structs = [
        struct(lit(name).alias("column_name"), *aggs) for name, aggs in metrics.items()
    ]
    totals = df.agg(array(*metric_structs).alias("measured"))
    return totals.selectExpr(f"'{table.name}' AS table_name", "inline(measured)")


def _find_violations(
    df: DataFrame, table: Table, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return each violating row as a JSON ``record`` with the failing ``column_names``."""
    failed_columns = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return df.filter(any_of(conditions.values())).select(
        lit(table.name).alias("table_name"),
        failed_columns.alias("column_names"),
        expr("to_json(struct(*)) AS record"),
    )
