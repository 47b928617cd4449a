from __future__ import annotations

import math

import numpy as np
import pytest

from fraudmart.llm import queries
from fraudmart.llm.embeddings import SearchConfig, find_near_duplicate_groups
from tests.llm.corpus import brute_force_components, sample
from tests.support.tables import to_multiset

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_duplicate_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = brute_force_components(range(len(ids)), lambda a, b: adjacency[a, b])
    return [
        (ids[n], adjacency[n].sum() - 1, ids[roots[n]], n == roots[n])
        for n in range(len(ids))
    ]


def make_vector_with_cosine(vector, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_query_matches_brute_force_reference(spark, data_root):
    rows = sorted(tuple(row.values()) for row in sample(data_root, "embeddings"))
    assert to_multiset(
        queries.embedding_groups(spark, f"{data_root}/sf0.01")
    ) == to_multiset(reference_duplicate_groups(rows))


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(window=2, block_rows=60)]
)
def test_handles_dense_clusters_chains_and_near_threshold_pairs(
    spark, as_if_large, search
):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(200, 24)))
    vectors += [
        make_vector_with_cosine(vectors[n], (0.9801, 0.9799)[n % 2], rng)
        for n in range(120)
    ]
    vectors += [
        make_vector_with_cosine(vectors[0], rng.uniform(0.98, 1), rng)
        for _ in range(250)
    ]
    vectors += [vectors[2]] * 200 + [3 * vectors[2]]
    for _ in range(40):
        vectors.append(make_vector_with_cosine(vectors[-1], 0.982, rng))
    rows = [(n, vector.tolist(), int(n % 11 == 5)) for n, vector in enumerate(vectors)]
    result_df = find_near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), search)
    assert to_multiset(result_df) == to_multiset(reference_duplicate_groups(rows))


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1e300, 1e300], 1), (31, [1e-300, 1e-300], 1), (None, [2.0, 2.0], 1)]
    rows += [(32, [1.0, 1.0], 1)] * 2
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS point", "2 AS n_links"
    )
    duplicates = [(vec_id, 4, 30, vec_id == 30) for vec_id in (30, 31, None, 32, 32)]
    assert to_multiset(find_near_duplicate_groups(vectors_df)) == to_multiset(
        singletons + duplicates
    )


@pytest.mark.parametrize("vectors", [1, 10**4, 10**11])
def test_miss_probability_is_bounded_at_any_scale(vectors):
    search = SearchConfig()
    collision_probability = (1 - search.flip_chance) ** search.leading_bits(vectors)
    assert (1 - collision_probability) ** search.passes(
        vectors
    ) <= search.miss_chance / 2
    assert vectors / 2 ** search.leading_bits(vectors) <= search.window


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(spark.createDataFrame([], SCHEMA)).isEmpty()
