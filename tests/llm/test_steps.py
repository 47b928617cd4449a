from __future__ import annotations

import random
from itertools import accumulate, pairwise

from pyspark.sql.functions import col

from fraudmart.llm.components import with_component_id
from fraudmart.llm.steps import (
    with_row_number,
    with_running_total,
    settle,
    with_unique_ids,
)


def test_running_totals_span_partitions_and_handle_ties(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr("id % 2 AS hot", "id", "id % 7 AS amount")
    totals = with_running_total(df, ["hot", "id"], col("amount"), "before").collect()
    ordered = sorted(totals)
    assert [row.before for row in ordered] == [
        0,
        *accumulate(row.amount for row in ordered),
    ][:-1]
    numbered_rows = sorted(with_row_number(df, ["hot", "id"], "place").collect())
    assert [row.place for row in numbered_rows] == list(range(500))


def test_identical_rows_are_numbered_in_parallel(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = with_unique_ids(spark.range(800).selectExpr("'same' AS key"), "copies")
    numbered_df = with_row_number(df, ["key", "serial"], "place")
    assert sorted(row.place for row in numbered_df.collect()) == list(range(800))
    assert len(numbered_df.inputFiles()) == 8


def test_materialization_restores_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    assert settle(spark.range(9).distinct(), "numbers").count() == 9
    assert spark.conf.get(conf_key) == original_value


def test_chain_split_across_tasks_forms_one_component(spark, as_if_large):
    chain = random.Random(1).sample(range(-40, 40), 80)
    edges_df = spark.createDataFrame(
        [*pairwise(chain), (100, 101)], "src long, dst long"
    )
    nodes_df = spark.createDataFrame(
        [(n, -n) for n in [*chain, 100, 101, 200]], ["node", "least_id"]
    )
    actual = dict(with_component_id(nodes_df, edges_df, links_per_task=30).collect())
    assert actual == dict.fromkeys(chain, -39) | {100: -101, 101: -101, 200: -200}
