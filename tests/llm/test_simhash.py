from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from fraudmart.llm import queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_docs_df,
    replace_random_words,
    brute_force_components,
    generate_text,
    sample,
    words_of,
)
from tests.support.tables import to_multiset


def reference_simhash(text):
    words = words_of(ascii_lower(text or ""))
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_duplicate_groups(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    component_ids = brute_force_components(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4,
    )
    return [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]


def test_query_matches_brute_force_reference(spark, data_root):
    expected = reference_duplicate_groups(
        (row["doc_id"], row["text"]) for row in sample(data_root, "documents")
    )
    actual_df = queries.simhash_groups(spark, f"{data_root}/sf0.01")
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    )


def test_handles_large_duplicate_groups_and_edge_case_texts(spark, as_if_large):
    original = generate_text(1, 300)
    texts = [*EDGE_CASE_TEXTS, original.upper(), *[original] * 150]
    texts += [
        replace_random_words(original, seed, changes=1 + seed % 3)
        for seed in range(150)
    ]
    rows = list(enumerate(texts, start=-5))
    actual = simhash.near_copy_groups(
        create_docs_df(spark, rows), part_rows=4
    ).collect()
    assert to_multiset(
        (row[0], row[1] % 2**64, row[2]) for row in actual
    ) == to_multiset(reference_duplicate_groups(rows))
    assert 10 < len({row.component_id for row in actual}) < 150


@pytest.mark.parametrize(
    ("limit", "part_rows"), [(0, 99), (1, 99), (4, 99), (4, 2), (7, 99)]
)
def test_signatures_connect_all_pairs_within_hamming_distance(spark, limit, part_rows):
    rng = random.Random(limit)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(80):
        centre, bit_positions = rng.getrandbits(64), range(rng.choice([20, 64]))
        for num_flips in (0, limit, limit, limit + 1, limit + 1):
            fingerprints.add(
                (centre ^ sum(1 << bit for bit in rng.sample(bit_positions, num_flips)))
                - 2**63
            )
    nodes_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "node long"
    )
    edges = set(
        map(
            frozenset, simhash.find_spanning_links(nodes_df, limit, part_rows).collect()
        )
    )
    assert brute_force_components(
        fingerprints, lambda a, b: {a, b} in edges
    ) == brute_force_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= limit
    )


@pytest.mark.parametrize("limit", [1, 4, 5])
def test_skewed_signature_prunes_candidates_without_false_negatives(limit):
    rng = random.Random(limit)
    fingerprints = []
    sizes = np.array([40, 2_000, 8, 600])
    while len(fingerprints) < sizes.sum():
        centre = rng.getrandbits(43) << 21
        for num_flips in (0, limit, limit, limit + 1):
            fingerprints.append(
                centre ^ sum(1 << bit for bit in rng.sample(range(21, 64), num_flips))
            )
    bits = np.array(fingerprints, np.uint64)
    tile_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_candidate = np.eye(len(bits), dtype=bool)
    for left, right in simhash.generate_candidate_pairs(bits, sizes, limit):
        is_candidate[left, right] = is_candidate[right, left] = True
    same_tile = tile_ids[:, None] == tile_ids
    assert is_candidate[
        same_tile & (np.bitwise_count(bits[:, None] ^ bits) <= limit)
    ].all()
    assert not is_candidate[~same_tile].any()
    assert is_candidate.sum() < 0.06 * same_tile.sum()


def test_deduplication_keeps_one_full_row_per_group(spark, plan_of):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (7, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    docs_df = create_docs_df(
        spark, rows, copy=["c"] * 8, row_key=["k"] * 8, doc=["d"] * 8
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    plan = plan_of(deduped_df, "simple")
    assert plan.count("hashpartitioning") == 2, "texts are shuffled only once"
    assert "1, Partial" in plan, "repeated rows are dropped before that"
    expected = [(3, text_a), (5, text_b), (None, text_c), (8, None)]
    assert to_multiset(deduped_df) == to_multiset(
        (*row, "c", "k", "d") for row in expected
    )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(create_docs_df(spark, [])).isEmpty()
