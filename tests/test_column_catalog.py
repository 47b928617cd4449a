"""The column catalog reports exact counts and keeps task size bounded as tables grow."""

from __future__ import annotations

import re

import pytest

from fraudmart import schema
from fraudmart.quality.queries import warehouse_catalog
from tests.support.tables import make_transaction, write_dataset


@pytest.mark.parametrize("row_count", [10_000, 20_000])
def test_values_are_aggregated_only_in_bounded_partitions(
    spark, tmp_path, configure, plan_of, row_count
):
    configure({"spark.fraudmart.taskRows": 100})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    rows = [
        make_transaction(n, n % 900, card=f"C{n % 7}" if n % 2 else None)
        for n in range(row_count)
    ]
    catalog_df = warehouse_catalog(
        spark, write_dataset(tmp_path, {schema.TRANSACTIONS: rows})
    )

    plan = plan_of(catalog_df, "simple")
    shuffle_match = re.search(r"Exchange hashpartitioning\(.*value#\d+, (\d+)\)", plan)
    # The three source watermark rows require one extra task.
    assert int(shuffle_match[1]) == row_count // 100 + 1
    assert "Aggregate" not in plan[shuffle_match.end() :]
    fact_stats = catalog_df.filter(
        catalog_df.table_name == schema.TRANSACTIONS.name
    ).collect()
    assert {
        row.column_name: (row.null_rows, row.distinct_values) for row in fact_stats
    } == {
        **dict.fromkeys(schema.TRANSACTIONS.columns, (0, 1)),
        "trans_id": (0, row_count),
        "trans_date": (0, 900),
        "card_num": (row_count // 2, 7),
    }
