from __future__ import annotations

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from fraudmart.llm.steps import settle
from tests.llm.corpus import create_docs_df, sample
from tests.support.tables import to_multiset

CONFLICTING_COLUMNS = dict.fromkeys(
    ["score", "n_lines", "position", "doc", "row_key", "copy"], "mine"
)


def run_stages(spark, docs_df, data_dir):
    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = settle(stage(spark, docs_df, data_dir), name)
        stage_dfs.append(docs_df)
    return stage_dfs


def test_each_stage_processes_previous_stage_output(spark, data_root):
    rows = sample(data_root, "documents")
    labels = {row["doc_id"]: row["quality"] for row in sample(data_root, "labels")}
    original = max(
        (row for row in rows if labels.get(row["doc_id"])), key=lambda r: r["n_chars"]
    )
    rows += [
        original | {"doc_id": 5_000},
        original | {"doc_id": 5_001, "text": original["text"] + " more"},
        {"doc_id": 5_002},
        {"doc_id": None, "text": ""},
        original,
    ]
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist([row | CONFLICTING_COLUMNS for row in rows])
    )
    *stage_dfs, packed_df = run_stages(spark, docs_df, f"{data_root}/sf0.01")
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, cleaned, deduplicated, mixed = (df.collect() for df in stage_dfs)

    filtered_counts = Counter(labels.get(r.doc_id) for r in filtered)
    total_counts = Counter(labels.values())
    assert (
        filtered_counts[1] >= 0.99 * total_counts[1]
        and filtered_counts[0] <= 0.1 * total_counts[0]
    )

    assert Counter(row.doc_id for row in cleaned) == Counter(
        row.doc_id for row in filtered
    )
    assert all(row.n_chars == len(row.text) for row in cleaned if row.text is not None)
    assert sum(row.n_chars or 0 for row in cleaned) < sum(
        row.n_chars or 0 for row in filtered
    )

    id_counts = Counter(row.doc_id for row in deduplicated)
    assert set(deduplicated) < set(cleaned) and len(deduplicated) > 0.8 * len(cleaned)
    assert max(id_counts.values()) == 1 and not id_counts.keys() & {5_000, 5_001}

    assert set(mixed) < set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    first_chunks_df = packed_df.filter("start = 0").select("doc_id")
    assert to_multiset(first_chunks_df) == to_multiset((row.doc_id,) for row in mixed)


def test_full_run_matches_stage_by_stage_run(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").repartition(5)
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(
        run_stages(spark, docs_df, data_dir)[-1]
    )


def test_preserves_wide_table_columns_with_arbitrary_names(spark, data_root):
    column_names = [
        *CONFLICTING_COLUMNS,
        "a.b",
        "tick`mark",
        "N_Dropped",
        *(f"extra_{n}" for n in range(60)),
    ]
    extra_columns = {name: name for name in column_names}
    rows = [row | extra_columns for row in sample(data_root, "documents", "sf0.001")]
    docs_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    *stage_dfs, packed_df = run_stages(spark, docs_df, f"{data_root}/sf0.001")
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    mixed = stage_dfs[-1].collect()
    assert all(row.asDict().items() >= extra_columns.items() for row in mixed)
    assert packed_df.filter("start = 0").count() == len(mixed) > 0


def test_handles_empty_input(spark, data_root):
    stage_dfs = run_stages(
        spark, create_docs_df(spark, [], source=[]), f"{data_root}/sf0.001"
    )
    assert all(df.isEmpty() for df in stage_dfs)
