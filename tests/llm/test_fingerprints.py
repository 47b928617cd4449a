from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fraudmart.llm.fingerprints import BottomKSketcher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_text,
    words_of,
)

SKETCHER = BottomKSketcher()


def shingles(text):
    words = words_of(text)
    return {
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def compute_exact_metrics(left, right):
    a, b = shingles(left), shingles(right)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def estimate_metrics(spark, pairs):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    df = spark.createDataFrame(indexed_pairs, "n int, a string, b string")
    df = df.select(
        "n", SKETCHER.sketch("a").alias("a"), SKETCHER.sketch("b").alias("b")
    )
    a, b = col("a"), col("b")
    metrics = (
        SKETCHER.resemblance(a, b),
        SKETCHER.containment(a, b),
        SKETCHER.distinct_shingles(a),
    )
    return np.array(
        [row[1:] for row in sorted(df.select("n", *metrics).collect())], float
    )


def test_metrics_are_exact_for_short_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60),
        replace_random_words(generate_text(1, 60), 2),
        generate_text(1, 120),
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert estimate_metrics(spark, pairs) == pytest.approx(
        np.array([compute_exact_metrics(*pair) for pair in pairs])
    )


def test_long_text_estimates_are_unbiased_and_within_error_bounds(spark):
    pairs = [
        (
            generate_text(n, 3_000),
            f"{generate_text(n, 30 * n)} {generate_text(n + 500, 2_000)}",
        )
        for n in range(100)
    ]
    estimated = estimate_metrics(spark, pairs)
    exact = np.array([compute_exact_metrics(*pair) for pair in pairs])
    errors = (estimated - exact) / np.maximum(exact, 1)
    assert np.abs(errors.mean(axis=0)).max() < 0.025
    assert errors.std(axis=0).max() < 1.2 / SKETCHER.k**0.5


def test_containment_is_undefined_for_tiny_excerpt_of_long_text(spark):
    ((resemblance, containment, _),) = estimate_metrics(
        spark, [(generate_text(1, 6), generate_text(1, 200_000))]
    )
    assert resemblance == 0 and np.isnan(containment)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(7, 2_004).split()
    chunks = [(1, " ".join(words[start : start + 54])) for start in range(0, 2_000, 50)]
    rows = [*chunks, *chunks[:3], (2, " ".join(words)), (None, None)]
    sketches_df = create_docs_df(spark, rows).select(
        "doc_id", SKETCHER.sketch("text").alias("hash")
    )
    merged = dict(SKETCHER.merge_groups(sketches_df, "doc_id", "hash").collect())
    assert (
        merged[1] == merged[2] and len(merged[1]) == SKETCHER.k and merged[None] == []
    )

    half_sketches = (
        SKETCHER.sketch(lit(" ".join(half))) for half in (words[:904], words[900:])
    )
    assert spark.range(1).select(SKETCHER.merge(*half_sketches)).first()[0] == merged[2]


def test_handles_empty_input(spark):
    sketches_df = create_docs_df(spark, []).withColumn(
        "sketch", SKETCHER.sketch("text")
    )
    assert SKETCHER.merge_groups(sketches_df, "doc_id").isEmpty()
