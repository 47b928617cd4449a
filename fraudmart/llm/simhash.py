"""Near-duplicate document detection using SimHash and single-bit wildcard signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs in at most one bit, and masking that bit makes the two segments equal. Each distinct
fingerprint is therefore indexed under 64 signatures, one per bit, and fingerprints are joined on
signature and verified. There are no false negatives. The segments are nearly twice as long as the
k + 1 segments that exact matching would require, so there are far fewer chance collisions.

With billions of documents, thousands still share each signature. These large buckets are sorted
once for each of k + 1 interleaved bit masks. A near-duplicate pair must match under at least one
mask, so only matching fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from fraudmart.llm import documents
from fraudmart.llm.components import UnionFind, with_component_id
from fraudmart.llm.steps import (
    Batches,
    map_batches,
    salted_join,
    settle,
    repartition_for_compute,
)
from fraudmart.llm.words import Words, find_run_starts, slice_batches
from fraudmart.operators.skew import lookup

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

BITS = 64
SHINGLE_SEED = 42
PART_ROWS = 8192

_VERIFY_BATCH_SIZE = 1 << 17
# Up to this size, an all-pairs comparison of a tile's fingerprints is faster than sorting them.
_SMALL_TILE_ROWS = 128
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and near-duplicate ``component_id``.

    A fingerprint bit is set if it is set in the XXH64 of over half the text's shingles, after
    lower-casing A-Z. Documents are linked if their fingerprints are within Hamming distance
    ``max_distance``, and ``component_id`` is the minimum id in the connected component.

    A text shorter than a shingle counts as one shingle. Null and blank texts have fingerprint 0,
    which is matched like any other. Duplicate rows are preserved. A row with a null id still links
    other rows, and a group with only null ids has a null ``component_id``. ``part_rows`` limits the
    fingerprints a task holds per signature and doesn't affect the result.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, part_rows)
    return grouped.select("row_key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row, with the minimum id, from each ``near_copy_groups`` group."""
    grouped = _assign_groups(docs, shingle_words, max_distance, PART_ROWS)
    min_id_rows = grouped.filter("row_key.doc_id <=> component_id")
    canonical_keys = min_id_rows.groupBy("component_id").agg(
        F.min("row_key").alias("row_key")
    )
    unique_docs = documents.deduplicate_by_row_key(documents.nest_documents(docs))
    return documents.unnest_documents(
        documents.join_on_row_key(
            unique_docs, settle(canonical_keys, "kept"), "left_semi"
        )
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words = Words.of(pc.ascii_lower(texts))
    starts, lengths = words.shingles(shingle_words)
    hashes = map(
        xxhash.xxh64_intdigest, words.phrases(starts, lengths), repeat(SHINGLE_SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
    bin_offsets = words.owners[starts] * 256
    fingerprint_bytes = np.empty((len(texts), 8), np.uint8)
    for byte_index in range(8):
        byte_counts = np.bincount(
            bin_offsets + hash_bytes[:, byte_index], minlength=256 * len(texts)
        )
        byte_counts = byte_counts.reshape(-1, 256)
        is_set = 2 * (byte_counts @ _BITS_OF_BYTE) > byte_counts.sum(
            axis=1, keepdims=True
        )
        fingerprint_bytes[:, byte_index] = np.packbits(is_set, bitorder="little")
    return fingerprint_bytes.view("<i8").ravel()


def find_spanning_links(
    nodes: DataFrame, max_distance: int, part_rows: int = PART_ROWS
) -> DataFrame:
    """Return edges that span the near-duplicate components of the distinct ``node`` fingerprints.

    The self-join on signature is a sort-merge whose candidate pairs are never shuffled. A hot
    signature is hash-partitioned into parts, and each pair of parts is compared in its own tile.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    segments = repartition_for_compute(nodes, "node").select(
        "node", inline(_split_fingerprint(max_distance // 2 + 1))
    )
    hot_segments = (
        segments.groupBy("first_bit", "width", "value")
        .count()
        .filter(f"count > {part_rows}")
    )
    part_counts = (
        _generate_signatures(hot_segments, "count")
        .groupBy("signature")
        .agg(ceil(F.sum("count") / part_rows).alias("parts"))
    )
    signatures = _generate_signatures(segments, "node")
    signatures = lookup(
        signatures, settle(part_counts, "crowded"), "signature", "left", row_id="node"
    )
    tiled = (
        signatures.fillna({"parts": 1})
        .selectExpr("*", "pmod(xxhash64(node), parts) AS own")
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS other")
        .selectExpr(
            "signature",
            "least(own, other) * parts + greatest(own, other) AS tile",
            "node",
        )
    )
    sorted_tiles = tiled.repartition("signature", "tile").sortWithinPartitions(
        "signature", "tile"
    )
    return map_batches(
        sorted_tiles,
        _verify_candidates,
        "src bigint, dst bigint",
        max_distance=max_distance,
    )


def generate_candidate_pairs(
    fingerprints: np.ndarray, tile_sizes: np.ndarray, max_distance: int
) -> Pairs:
    """Yield row index pairs covering all matches within consecutive tiles of unsigned fingerprints."""
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    is_small = tile_sizes <= _SMALL_TILE_ROWS
    yield from _pairs_in_runs(np.flatnonzero(is_small[tile_ids]), tile_sizes[is_small])
    large_tile_rows = np.flatnonzero(~is_small[tile_ids])
    for first_bit in range(max_distance + 1):
        mask = np.uint64(
            sum(1 << bit for bit in range(first_bit, BITS, max_distance + 1))
        )
        sorted_rows = large_tile_rows[
            np.lexsort(
                (fingerprints[large_tile_rows] & mask, tile_ids[large_tile_rows])
            )
        ]
        yield from _pairs_in_runs(
            sorted_rows,
            _run_lengths(tile_ids[sorted_rows], fingerprints[sorted_rows] & mask),
        )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, part_rows: int
) -> DataFrame:
    texts = docs.select(documents.row_key(), documents.text())
    schema = f"{documents.ROW_KEY_DDL}, fingerprint bigint"
    fingerprints = settle(
        map_batches(texts, _fingerprint_batches, schema, shingle_words=shingle_words),
        "simhash",
    )
    nodes = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = settle(nodes.agg(F.min("row_key.doc_id").alias("least_id")), "fingerprints")
    links = settle(find_spanning_links(nodes, max_distance, part_rows), "links")
    groups = with_component_id(nodes, links).withColumnRenamed("node", "fingerprint")
    return salted_join(fingerprints, groups, "fingerprint", row_id="row_key")


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in slice_batches(batches):
        fingerprints = compute_fingerprints(batch["text"], shingle_words)
        yield pa.record_batch(
            {"row_key": batch["row_key"], "fingerprint": fingerprints}
        )


def _split_fingerprint(num_segments: int) -> Column:
    bounds = [BITS * i // num_segments for i in range(num_segments + 1)]
    return array(
        *(
            struct(
                lit(low).alias("first_bit"),
                lit(high - low).alias("width"),
                shiftrightunsigned(
                    shiftleft("node", BITS - high), BITS - high + low
                ).alias("value"),
            )
            for low, high in pairwise(bounds)
        )
    )


def _generate_signatures(segments: DataFrame, passthrough_col: str) -> DataFrame:
    """Generate one signature per segment bit: the segment with that bit masked, plus its index."""
    wildcards = segments.selectExpr("*", "explode(sequence(0, width - 1)) AS bit")
    signature = "shiftleft(value & ~shiftleft(1L, bit), 6) | (first_bit + bit)"
    return wildcards.selectExpr(f"{signature} AS signature", passthrough_col)


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    for signatures, tile_ids, fingerprints in _rebatch_by_tile(batches):
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        union_find = UnionFind(len(nodes))
        bits = fingerprints.view(np.uint64)
        for left, right in generate_candidate_pairs(
            bits, _run_lengths(signatures, tile_ids), max_distance
        ):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            union_find.link(node_indices[left[is_match]], node_indices[right[is_match]])
        yield union_find.links(nodes)


def _run_lengths(*columns: np.ndarray) -> np.ndarray:
    return np.diff(find_run_starts(*columns), append=len(columns[0]))


def _pairs_in_runs(row_indices: np.ndarray, lengths: np.ndarray) -> Pairs:
    """Yield all row pairs within each run: adjacent rows first, then rows two apart, and so on."""
    left = np.arange(len(row_indices))
    ends = np.repeat(np.cumsum(lengths), lengths)
    for gap in range(1, lengths.max(initial=0)):
        left = left[left + gap < ends[left]]
        yield row_indices[left], row_indices[left + gap]


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the columns of the sorted rows in chunks aligned to tile boundaries."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _VERIFY_BATCH_SIZE:
            last_tile_start = find_run_starts(buffer[0], buffer[1])[-1]
            yield buffer[:, :last_tile_start]
            buffer = buffer[:, last_tile_start:]
    yield buffer
