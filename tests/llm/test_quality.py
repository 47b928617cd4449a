from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fraudmart.llm import queries
from fraudmart.llm.quality import (
    QualityModel,
    filter_by_quality,
    compute_term_weights,
    vote_weight,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, generate_text, sample
from tests.support.tables import to_multiset

LABELS_SCHEMA = "doc_id long, label int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_documents_accurately(spark, data_root):
    rows = queries.quality_scores(spark, f"{data_root}/sf0.1").collect()
    scored = {row.doc_id: row for row in rows}
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored.values())
    assert all(row.predicted == (0.3 <= row.score <= 1) for row in scored.values())
    held_out = [
        row
        for row in sample(data_root, "labels", "sf0.1")
        if is_held_out(row["doc_id"])
    ]
    for label in (0, 1):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) / len(predictions) > 0.97


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in sample(data_root, "labels")
    ]
    docs = [
        row | {"lang": None, "source": None} for row in sample(data_root, "documents")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(docs[::-1]), tmp_path / "documents.parquet")
    baseline_df = queries.quality_scores(spark, f"{data_root}/sf0.01")
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        baseline_df
    )


def test_blockwise_scoring_matches_brute_force_knn(spark, data_root):
    model = queries.quality_model(spark, f"{data_root}/sf0.001")
    texts = pa.array([row["text"] for row in sample(data_root, "documents")])
    expected = []
    for latent in compute_term_weights(texts) @ model.projection:
        cosines = model.vectors @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-cosines)[: model.neighbours]
        weights = vote_weight(cosines[nearest]) * model.copies[nearest]
        expected.append(np.average(model.labels[nearest], weights=weights))
    assert model.scores_of(texts) == pytest.approx(expected, abs=1e-8)


def test_handles_edge_case_rows_max_examples_and_column_collisions(spark):
    rows = [
        (n, generate_text(n, 80) if n % 2 else f"BUY{n}!! " * 80) for n in range(100)
    ]
    labels = [(n, n % 2) for n in range(100)] + [(1, 1), (None, 0), (3, None), (999, 0)]
    train_df = create_docs_df(spark, rows + [(None, "no id"), *rows[:9]])
    model = QualityModel.fit(
        train_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=60
    )
    assert model.copies.sum() == 60

    scores = dict(
        model.score(create_docs_df(spark, list(enumerate(EDGE_CASE_TEXTS))))
        .drop("text")
        .collect()
    )
    assert all(0 <= score <= 1 for score in scores.values()) and len(scores) == len(
        EDGE_CASE_TEXTS
    )
    assert (
        scores[0]
        == scores[1]
        == pytest.approx(np.average(model.labels, weights=model.copies))
    )

    good_text = generate_text(500, 200_000)
    docs_df = create_docs_df(
        spark, [(None, good_text), (2, "WIN!! " * 50)], score=["mine", "mine"]
    )
    assert to_multiset(filter_by_quality(docs_df, model, 0.3)) == to_multiset(
        [(None, good_text, "mine")]
    )


def test_empty_training_set_gives_neutral_score(spark):
    model = QualityModel.fit(
        create_docs_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model.score(create_docs_df(spark, [(1, "any text")])).first().score == 0.5
    assert model.score(create_docs_df(spark, [])).isEmpty()


def test_empty_training_texts_fall_back_to_mean_label(spark):
    docs_df = create_docs_df(spark, [(1, ""), (2, None), (3, "some words")])
    model = QualityModel.fit(
        docs_df, spark.createDataFrame([(1, 0), (2, 0)], LABELS_SCHEMA)
    )
    assert {row.score for row in model.score(docs_df).collect()} == {0}
