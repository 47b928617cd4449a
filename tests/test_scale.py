"""Scalability tests for skew handling, broadcast limits and query plan efficiency."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import count, lit, repeat, spark_partition_id

from fraudmart import schema
from fraudmart.fraud.queries import score_dataset
from fraudmart.functions.times import timestamp_ntz_literal
from fraudmart.operators import merge
from fraudmart.operators.selective import build_date_range_filter, selective_lookup
from fraudmart.operators.skew import lookup
from fraudmart.plans import facts, seen_ids
from fraudmart.plans.maintenance import create_sandbox
from fraudmart.settings import BROADCAST_BYTES, BROADCAST_ROWS, SPLIT_ROWS
from fraudmart.sources.extract import changed_after
from fraudmart.storage.dataset import Dataset
from tests.support.tables import (
    START_TIME,
    to_multiset,
    create_df,
    make_transaction,
    write_dataset,
)


@pytest.fixture
def skewed(spark, configure):
    """A skewed DataFrame (1/3 hot key, 1/6 null keys) and a lookup table of the even keys."""
    # Prevent automatic broadcasts and partition coalescing to simulate large tables.
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": 1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            SPLIT_ROWS.name: 200,
        }
    )
    key_expr = "CASE WHEN id % 3 = 0 THEN 'k0' WHEN id % 6 != 1 THEN 'k' || id % 1999 END AS key"
    lookup_df = spark.range(0, 2000, 2).selectExpr("'k' || id AS key", "id AS value")
    return spark.range(24_000).selectExpr("id", key_expr), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, configure, how):
    configure({BROADCAST_ROWS.name: 999})
    df, lookup_df = skewed
    assert to_multiset(lookup(df, lookup_df, "key", how, row_id="id")) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_hot_and_null_keys_are_distributed_across_partitions(skewed, configure):
    configure({BROADCAST_ROWS.name: 999})
    df, lookup_df = skewed
    joined_df = lookup(df, lookup_df, "key", "left", row_id="id")
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("value"))
        .collect()
    )
    assert max(size for _, size, _ in partition_counts) < 24_000 / 5


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (999, False)])
def test_broadcast_respects_row_limit(skewed, configure, plan_of, limit, is_broadcast):
    configure({BROADCAST_ROWS.name: limit})
    assert ("Broadcast" in plan_of(lookup(*skewed, "key", row_id="id"))) == is_broadcast


def test_broadcast_respects_byte_limit(skewed, configure, plan_of):
    configure({BROADCAST_BYTES.name: 1_000_000})
    df, lookup_df = skewed
    for width, is_broadcast in ((900, True), (1000, False)):
        wide_df = lookup_df.withColumn("note", repeat(lit("x"), width))
        assert (
            "Broadcast" in plan_of(lookup(df, wide_df, "key", row_id="id"))
        ) == is_broadcast


@pytest.mark.parametrize(
    ("limit", "joins"),
    [
        (1000, {"BroadcastHashJoin"}),
        (40, {"BroadcastHashJoin", "SortMergeJoin"}),
        (30, {"SortMergeJoin"}),
    ],
    ids=["table is broadcast", "filter is broadcast", "nothing is broadcast"],
)
def test_selective_lookup_matches_plain_join_for_each_strategy(
    skewed, configure, plan_of, limit, joins
):
    configure({BROADCAST_ROWS.name: limit})
    df, lookup_df = skewed
    joined_df = selective_lookup(df, lookup_df, "key", row_id="id")
    assert set(re.findall(r"\w+Join\b", plan_of(joined_df))) == joins
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key"))


def test_all_four_rules_share_one_pruned_scan_and_one_window(spark, data_root, plan_of):
    scored_df = score_dataset(Dataset(spark, f"{data_root}/sf0.1"))
    plan = plan_of(scored_df.select("trans_id", "event_types"))
    (scan,) = re.findall(r"Location: .*dwh_fact_transactions.*\n(?:.+\n)+", plan)
    assert "IsNotNull(trans_date)" in scan and "oper_type" not in scan
    assert len(re.findall(r"\(\d+\) Window", plan)) == 1
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)


def test_owners_are_joined_without_another_shuffle(
    spark, data_root, as_if_large, plan_of
):
    plan = plan_of(score_dataset(Dataset(spark, f"{data_root}/sf0.001"), ["amount"]))
    assert "Exchange" not in plan[: plan.index("Window")]


def test_extraction_filter_is_pushed_down(spark, data_root, plan_of):
    cards_df = Dataset(spark, f"{data_root}/sf0.001").read(schema.SRC_CARDS)
    plan = plan_of(cards_df.filter(changed_after(datetime(2024, 3, 28))))
    assert "PushedFilters: [Or(GreaterThan(update_dt,2024-03-28)," in plan


def test_merge_distributes_hot_parent_and_null_keys_across_partitions(skewed):
    df, accounts_df = skewed
    cards_df = df.selectExpr(
        "if(id % 3 = 2, NULL, string(id)) AS card_num", "key AS account_num"
    )
    source_df = merge.prepare_merge_source(
        cards_df, schema.CARDS, timestamp_ntz_literal(START_TIME)
    )
    parents = {"account_num": accounts_df.withColumnRenamed("key", "account_num")}
    validated_df = merge.validate_staged_rows(source_df, schema.CARDS, parents)
    for result_df in (
        validated_df,
        merge.get_rejected_rows(source_df, validated_df, schema.CARDS),
    ):
        partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
            count("*"), count("reason")
        )
        sizes = [size for _, size, _ in partition_counts_df.collect()]
        assert max(sizes) < sum(sizes) / 4


def test_large_batch_is_appended_without_shuffling_existing_ids(
    spark, tmp_path, configure, append_plans
):
    # The batch has too many ids to broadcast, even as a Bloom filter.
    configure({BROADCAST_ROWS.name: 20, "spark.sql.autoBroadcastJoinThreshold": 1})
    tables = {
        schema.TRANSACTIONS: [make_transaction(n, 0) for n in range(3_000)],
        schema.CARDS: [{"card_num": "C1"}],
        schema.TERMINALS: [{"terminal_id": "T1"}],
    }
    draft = create_sandbox(Dataset(spark, write_dataset(tmp_path, tables))).draft()
    for first_id in (2_997, 3_994):
        # The first three ids duplicate existing ones. Rows are dated a year after the initial load.
        rows = [
            make_transaction(n, 365 * 86_400) for n in range(first_id, first_id + 1_000)
        ]
        appended_df = facts.append_transactions(
            draft, create_df(spark, schema.STG_TRANSACTIONS, rows)
        )
        assert to_multiset(appended_df.select("trans_id")) == to_multiset(
            (row["trans_id"],) for row in rows[3:]
        )

    plan = append_plans[schema.TRANSACTIONS.name]
    assert draft.has_files(seen_ids.BLOOM_FILTER_TABLE)
    assert plan.count("dwh_dim_cards") == plan.count("dwh_dim_terminals") == 1
    fact_scan_stage = plan[: plan.index("dwh_fact_transactions")].rpartition(
        "Exchange"
    )[2]
    assert re.search("BroadcastHashJoin .*LeftSemi", fact_scan_stage)


def test_date_range_filter_covers_sparse_days_with_few_false_positives(spark):
    def create_daily_transactions(day_offsets):
        return create_df(
            spark,
            schema.TRANSACTIONS,
            [make_transaction(n, n * 86_400) for n in day_offsets],
        )

    target_days = {n * n for n in range(30)}
    date_filter = build_date_range_filter(
        create_daily_transactions(target_days), "trans_date", margin=timedelta(hours=1)
    )
    matched_days = {
        int(row.trans_id)
        for row in create_daily_transactions(range(-5, 900))
        .filter(date_filter)
        .collect()
    }
    assert (
        matched_days >= target_days | {day - 1 for day in target_days}
        and len(matched_days) < 240
    )
