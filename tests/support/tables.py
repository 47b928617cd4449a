"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fraudmart import schema, settings

DATASET_TABLES = (
    *schema.DIMENSIONS,
    schema.TRANSACTIONS,
    schema.SRC_CLIENTS,
    schema.SRC_ACCOUNTS,
    schema.SRC_CARDS,
    schema.FEED_TRANSACTIONS,
    schema.FEED_TERMINALS,
    schema.FEED_BLACKLIST,
    schema.RAW_FILES,
)
# Force the large-data code paths on small tables: slicing, salting and no broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.SPLIT_ROWS.name: 90,
}
START_TIME = datetime(2024, 3, 10, 23, 30)
CREATED_AT = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    schema.TIMESTAMP_TYPE: pa.timestamp("us"),
    schema.MONEY_TYPE: pa.decimal128(18, 2),
}


def create_arrow_table(table, rows):
    """Convert dicts to an Arrow table of the declared schema, filling in defaults or nulls."""
    fields = table.fields if table == schema.TRANSACTIONS else table.stored_fields
    defaults = {"create_dt": CREATED_AT} if table in schema.DIMENSIONS else {}
    records = [
        {"row_id": n, "file_id": n, **defaults, **row} for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        records, pa.schema({f.name: _ARROW_TYPES[f.type] for f in fields})
    )


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_dataset(dataset_dir, tables):
    """Write a Parquet dataset and return its directory. Omitted tables are written empty."""
    Path(dataset_dir).mkdir(parents=True, exist_ok=True)
    for table in DATASET_TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            f"{dataset_dir}/{table.name}.parquet",
        )
    return str(dataset_dir)


def read_dataset_table(dataset_dir, table):
    return pq.read_table(f"{dataset_dir}/{table.name}.parquet").to_pylist()


def make_transaction(
    trans_id, offset_seconds, result="SUCCESS", amount=10, card="C1", terminal="T1"
):
    """Build a transaction fact row timestamped ``offset_seconds`` after START_TIME."""
    return {
        "trans_id": str(trans_id),
        "trans_date": (
            None
            if offset_seconds is None
            else START_TIME + timedelta(seconds=offset_seconds)
        ),
        "card_num": card,
        "oper_type": "PAYMENT",
        "amt": None if amount is None else Decimal(amount),
        "oper_result": result,
        "terminal": terminal,
    }


def to_multiset(rows):
    """Convert rows to a multiset of tuples.

    Doubles are rounded to nine significant digits because floating-point sums are order-dependent.
    """
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(dataset_dir, query):
    """Run a DuckDB query against a dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in DATASET_TABLES:
            connection.read_parquet(f"{dataset_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df, dataset_dir, query):
    columns, expected_rows = run_sql(dataset_dir, query)
    assert expected_rows, "an empty result proves nothing"
    assert actual_df.columns == columns, f"{actual_df.columns} aren't {columns}"
    actual = to_multiset(actual_df)
    expected = to_multiset(expected_rows)
    assert (
        actual == expected
    ), f"missing {[*(expected - actual)][:3]}, surplus {[*(actual - expected)][:3]}"
