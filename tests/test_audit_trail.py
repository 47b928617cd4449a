"""Tests for audit trail row counts. All transactions are synthetic."""

from __future__ import annotations

from fraudmart import schema
from fraudmart.plans import audit
from fraudmart.storage.warehouse import Warehouse
from tests.support.tables import START_TIME, to_multiset, create_df, make_transaction


def test_fact_row_counts_use_global_aggregates(spark, append_plans):
    draft = Warehouse.temporary(spark).draft()
    fact_table = schema.TRANSACTIONS
    draft.append(
        fact_table,
        create_df(spark, fact_table, [make_transaction(n, 0) for n in range(5)]),
    )
    appended = draft.append(
        fact_table,
        create_df(spark, fact_table, [make_transaction(n, 0) for n in (5, 6)]),
    )
    audit.record_load(draft, appended, START_TIME.date(), START_TIME)

    audit_df = draft.read(schema.LOAD_AUDIT).select(
        "table_name", "inserted", "updated", "rows_after"
    )
    unchanged_counts = [
        (table.name, 0, 0, 0) for table in audit.AUDITED_TABLES if table != fact_table
    ]
    assert to_multiset(audit_df) == to_multiset(
        [(fact_table.name, 2, 0, 7), *unchanged_counts]
    )
    *plans_above_scans, _ = append_plans[schema.LOAD_AUDIT.name].split("FileScan")
    scan_aggregates = [
        plan.rpartition("HashAggregate")[2] for plan in plans_above_scans
    ]
    assert [aggregate.startswith("(keys=[],") for aggregate in scan_aggregates] == [
        True,
        True,
    ]
