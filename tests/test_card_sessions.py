"""Card sessionization keeps task size bounded as the batch grows."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest

from fraudmart import schema
from fraudmart.streaming.monitors import SESSIONS
from fraudmart.streaming.queries import stream_card_sessions
from tests.support.tables import (
    START_TIME,
    to_multiset,
    make_transaction,
    write_dataset,
)


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_sessions_are_aggregated_only_in_bounded_partitions(
    spark, tmp_path, configure, append_plans, tasks_per_core
):
    configure({"spark.fraudmart.taskRows": 100})
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    cards = [f"C{n}" for n in range(50 * num_tasks)]
    rows = [
        make_transaction(f"{c} {s}", s, "REJECT", card=c)
        for c in cards
        for s in (0, 1_200)
    ]
    sessions_df = stream_card_sessions(
        spark, write_dataset(tmp_path, {schema.TRANSACTIONS: rows})
    )

    plan = append_plans[SESSIONS.name]
    assert set(re.findall(r"Exchange hashpartitioning\(card_num.*, (\d+)\)", plan)) == {
        str(num_tasks)
    }
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert to_multiset(sessions_df) == to_multiset(
        (c, START_TIME, START_TIME + timedelta(minutes=20), 2, 2) for c in cards
    )
