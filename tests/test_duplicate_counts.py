"""Tests for counting duplicate keys in large tables. All transactions are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import xxhash64

from fraudmart import schema
from fraudmart.operators import constraints
from fraudmart.quality import post_load
from fraudmart.settings import BROADCAST_ROWS
from fraudmart.storage.warehouse import Warehouse
from tests.support.tables import to_multiset, create_df, make_transaction


def test_only_duplicate_candidate_ids_are_shuffled(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    configure({"spark.sql.maxMetadataStringLength": 2000})
    draft = Warehouse.temporary(spark).draft()
    rows = [make_transaction(n, 0) for n in [*range(500), 7, 7, 8]]
    draft.append(schema.TRANSACTIONS, create_df(spark, schema.TRANSACTIONS, rows))
    counts_df = post_load.duplicate_counts(draft).select("item", "cnt")

    plan = plan_of(counts_df, "simple")
    fact_scan_stage = plan[: plan.index("dwh_fact_transactions")].rpartition(
        "Exchange"
    )[2]
    assert re.search("BroadcastHashJoin .*LeftSemi", fact_scan_stage)
    expected = {"dup_trans_id": 2, "dup_passport_blacklist": 0, "dup_rep_fraud": 0}
    assert dict(counts_df.collect()) == expected


@pytest.mark.parametrize("limit", [1, 100])
def test_hash_collisions_are_not_reported_as_duplicates(spark, configure, limit):
    configure({BROADCAST_ROWS.name: limit, "spark.sql.autoBroadcastJoinThreshold": 1})
    keys = [
        ("a", None),
        (None, "a"),
        ("b", "c"),
        ("b", "c"),
        (None, None),
        (None, None),
    ]
    df = spark.createDataFrame(keys, "one string, other string")
    assert df.select(xxhash64(*df.columns)).distinct().count() == 3
    duplicates_df = constraints.find_sparse_duplicate_keys(df, df.columns)
    assert to_multiset(duplicates_df) == to_multiset([("b", "c", 2), (None, None, 2)])
