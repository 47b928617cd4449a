"""Tests for appending a batch that is too large to broadcast. Card numbers are synthetic."""

from __future__ import annotations

import re

from fraudmart import schema
from fraudmart.plans import facts, seen_ids
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.settings import BROADCAST_ROWS
from fraudmart.storage.dataset import Dataset
from tests.support.tables import to_multiset, create_df, make_transaction, write_dataset


def test_append_skips_fact_bloom_filter_when_batch_filter_is_broadcastable(
    spark, tmp_path, configure, append_plans
):
    configure({BROADCAST_ROWS.name: 100, "spark.sql.autoBroadcastJoinThreshold": 1})
    tables = {
        schema.TRANSACTIONS: [make_transaction(n, 0) for n in range(3_000)],
        schema.CARDS: [{"card_num": "C1"}],
        schema.TERMINALS: [{"terminal_id": "T1"}],
    }
    draft = create_sandbox(Dataset(spark, write_dataset(tmp_path, tables))).draft()
    rows = [make_transaction(n, 60) for n in range(2_997, 4_000)]
    appended_df = facts.append_transactions(
        draft, create_df(spark, schema.STG_TRANSACTIONS, rows * 2)
    )

    assert to_multiset(appended_df.select("trans_id")) == to_multiset(
        (row["trans_id"],) for row in rows[3:]
    )
    assert not draft.has_files(seen_ids.BLOOM_FILTER_TABLE)
    plan = append_plans[schema.TRANSACTIONS.name]
    fact_scan_stage = plan[: plan.index("dwh_fact_transactions")].rpartition(
        "Exchange"
    )[2]
    assert re.search("BroadcastHashJoin .*block", fact_scan_stage)
