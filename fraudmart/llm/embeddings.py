"""Near-duplicate detection for embeddings using multi-pass random projection LSH.

Each pass sorts a label's vectors by the sign bits of 64 random projections (Charikar, "Similarity
estimation techniques from rounding algorithms", 2002). Each vector is compared with a bounded
window of neighbours, and the verified pairs from all passes are combined.

- A fixed window would miss pairs in dense buckets, so it is extended to all vectors with the same
  hash prefix. The sorted rows are split into blocks, and a task compares two blocks at a time.
- The prefix length and the number of passes grow with the dataset, so the false negative
  probability is the same at every size.
- Passes sort and prefilter hashes. Only vectors in a candidate pair are shuffled for verification.
- Each pair is assigned to the first pass that finds it. Tasks can therefore emit edge counts and a
  spanning forest without materialising the pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from fraudmart.llm.components import UnionFind, with_component_id
from fraudmart.llm.steps import with_row_number, salted_join, settle
from fraudmart.operators.selective import selective_lookup
from fraudmart.operators.skew import lookup
from fraudmart.session import ship_package

HASH_BITS = 64
# Number of hashes used to prefilter candidate pairs, in addition to the one hash per pass.
_SCREEN_HASHES = 2


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the near-duplicate search.

    ``window`` is the minimum number of neighbours compared on each side. ``miss_chance`` bounds the
    false negative probability at exactly ``min_cosine``; closer pairs are missed far less often.
    ``block_rows`` limits memory per task and doesn't affect the result.
    """

    min_cosine: float = 0.98
    window: int = 32
    miss_chance: float = 1e-4
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.miss_chance < 1):
            raise ValueError("min_cosine and miss_chance must lie between 0 and 1")

    @property
    def flip_chance(self) -> float:
        """Probability that a sign bit differs for a pair at the similarity threshold."""
        return math.acos(self.min_cosine) / math.pi

    def leading_bits(self, num_vectors: int) -> int:
        """Return the hash prefix length giving about one window of unrelated vectors per bucket."""
        return max((num_vectors // self.window).bit_length(), 1)

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes needed, leaving half of ``miss_chance`` for the prefilter."""
        pass_miss_prob = 1 - (1 - self.flip_chance) ** self.leading_bits(num_vectors)
        return math.ceil(math.log(self.miss_chance / 2, pass_miss_prob))

    @property
    def most_flips(self) -> int:
        """Maximum Hamming distance between the prefilter hashes of a candidate pair."""
        bits = _SCREEN_HASHES * HASH_BITS
        p = self.flip_chance
        probabilities = (
            math.comb(bits, n) * p**n * (1 - p) ** (bits - n) for n in range(bits + 1)
        )
        return sum(cdf < 1 - self.miss_chance / 2 for cdf in accumulate(probabilities))


def find_near_duplicate_groups(
    vectors_df: DataFrame, config: SearchConfig | None = None
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows match if they have the same ``label`` and their ``embedding`` cosine similarity, in
    double precision, is at least the threshold. ``n_links`` counts a row's matches.
    ``component_id`` is the minimum id in its connected component; ``kept`` marks the row with it.

    A row has no matches if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths never match. Duplicate rows match each other,
    and rows with a null id match normally but are never kept. Identical vectors are searched only
    once, but counting matches among n distinct near-duplicates takes n * n / 2 dot products.
    """
    config = config or SearchConfig()
    ship_package(vectors_df.sparkSession)
    keyed_df = vectors_df.select(
        col("vec_id").cast("bigint"), "label", "embedding", _vector_hash()
    )
    members_df = settle(keyed_df.select("vec_id", "point"), "members")
    points = keyed_df.filter("point IS NOT NULL").groupBy("point", "label", "embedding")
    points = points.agg(count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    blocking_key = struct("label", size("embedding").alias("length"))
    points = settle(points.withColumn("scope", blocking_key).drop("label"), "points")

    candidate_windows_df = _filter_candidates(
        _build_neighbour_windows(points, config), config
    )
    candidates_df = settle(points.join(candidate_windows_df, "point"), "suspects")
    verified_df = settle(_verify_candidates(candidates_df, config), "findings")
    edges_df = verified_df.filter("node != root").selectExpr(
        "node AS src", "root AS dst"
    )
    components_df = with_component_id(
        candidates_df.select("node", "point", "least_id"), edges_df
    )
    edge_counts_df = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    point_stats_df = points.join(
        components_df.join(edge_counts_df, "node"), "point", "left"
    ).selectExpr(
        "point",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component_id, least_id) AS component_id",
    )
    return (
        salted_join(members_df, point_stats_df, "point", "left", row_id="vec_id")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("(vec_id = component_id) IS TRUE"))
    )


def _vector_hash() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if either is invalid."""
    is_valid_sql = """label IS NOT NULL
        AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"""
    hash_parts = (
        xxhash64(lit(name), "label", "embedding").alias(name)
        for name in ("high", "low")
    )
    return when(expr(is_valid_sql), struct(*hash_parts)).alias("point")


def _build_neighbour_windows(points_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Compute each point's position (``place``) and window bounds (``first``, ``last``) per pass.

    Positions are numbered globally across passes, so earlier passes have lower positions.
    """
    num_points = points_df.count()
    num_passes = config.passes(num_points)
    suffix_bits = HASH_BITS - config.leading_bits(num_points)

    @arrow_udf("array<bigint>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        return _compute_sign_hashes(
            embeddings, _SCREEN_HASHES + num_passes, config.seed
        )

    hashed_df = settle(
        points_df.select(
            "point", "scope", hash_embeddings("embedding").alias("hashes")
        ),
        "signs",
    )
    exploded_df = hashed_df.select(
        "point",
        "scope",
        F.slice("hashes", 1, _SCREEN_HASHES).alias("screen"),
        posexplode(F.slice("hashes", _SCREEN_HASHES + 1, num_passes)).alias(
            "pass", "hash"
        ),
    )
    ranked_df = with_row_number(
        exploded_df, ["pass", "scope", "hash", "point"], "place"
    )
    bucket_key = struct(
        "pass", "scope", shiftright("hash", suffix_bits).alias("leading")
    )
    ranked_df = ranked_df.withColumn("crowd", bucket_key)
    buckets_df = ranked_df.groupBy("crowd").agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    )
    buckets_df = settle(buckets_df.filter(f"high - low > {config.window}"), "crowds")
    return lookup(ranked_df, buckets_df, "crowd", "left", row_id="place").selectExpr(
        "point",
        "pass",
        "scope",
        "screen",
        "place",
        f"greatest(least(low, place - {config.window}), 0) AS first",
        f"greatest(high, place + {config.window}) AS last",
    )


def _group_into_tiles(windows_df: DataFrame, block_rows: int) -> GroupedData:
    """Group rows into tiles: one per block, and one per pair of blocks spanned by a window."""
    other_block_sql = (
        f"explode(sequence(first DIV {block_rows}, last DIV {block_rows})) AS other"
    )
    block_pairs_df = windows_df.selectExpr(
        "*", f"place DIV {block_rows} AS block", other_block_sql
    )
    return block_pairs_df.groupBy(
        "pass", "scope", least("block", "other"), greatest("block", "other")
    )


def _filter_candidates(windows_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Return points that pass the Hamming distance prefilter, with ``windows`` in pass order."""
    max_distance = config.most_flips

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        left, right = _find_neighbour_pairs(tile)
        signatures = _to_matrix(tile["screen"].combine_chunks()).view(np.uint64)
        hamming_distances = sum(
            np.bitwise_count(column[left] ^ column[right]) for column in signatures.T
        )
        is_candidate = hamming_distances <= max_distance
        return tile.select(["point"]).take(
            np.union1d(left[is_candidate], right[is_candidate])
        )

    candidates_df = _group_into_tiles(windows_df, config.block_rows).applyInArrow(
        prefilter_tile, windows_df.select("point").schema
    )
    candidates_df = settle(candidates_df.distinct(), "plausible")
    return (
        selective_lookup(
            windows_df, candidates_df, "point", "left_semi", row_id="point"
        )
        .groupBy("point")
        .agg(expr("array_sort(collect_list(struct(place, first, last))) AS windows"))
        .withColumn("node", expr("windows[0].place"))
    )


def _verify_candidates(candidates_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Verify candidates by cosine similarity, skipping pairs covered by an earlier pass.

    Returns one row per tile and matched ``node``, with its edge count (``links``) and ``root``.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = _find_neighbour_pairs(tile)
        prior_windows = tile["earlier"].combine_chunks().flatten()
        positions, window_ends = (
            prior_windows.field(name).to_numpy().reshape(len(tile), -1).T
            for name in ("place", "last")
        )
        for position, window_end in zip(positions, window_ends, strict=True):
            is_new_pair = (position[right] > window_end[left]) | (
                position[left] > window_end[right]
            )
            left = left[is_new_pair]
            right = right[is_new_pair]
        vectors = _rescale_vectors(_to_matrix(tile["embedding"].combine_chunks()))
        dot_products = vectors @ vectors.T
        norms = np.sqrt(dot_products.diagonal())
        is_match = (
            dot_products[left, right] / (norms[left] * norms[right])
            >= config.min_cosine
        )
        return _summarise_links(tile, left[is_match], right[is_match])

    exploded_df = (
        candidates_df.selectExpr("*", "posexplode(windows) AS (pass, own)")
        .withColumn("earlier", expr("slice(windows, 1, pass)"))
        .select("node", "pass", "scope", "embedding", "copies", "own.*", "earlier")
    )
    schema = "node bigint, links bigint, root bigint"
    return _group_into_tiles(exploded_df, config.block_rows).applyInArrow(
        verify_tile, schema
    )


def _find_neighbour_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each unique pair in a tile that falls within a window."""
    position, window_end, block, other_block = (
        tile[c].to_numpy() for c in ("place", "last", "block", "other")
    )
    return np.nonzero(
        (position[:, None] < position)
        & (position <= window_end[:, None])
        & (other_block[:, None] == block)
    )


def _summarise_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    node_ids = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    edge_counts = np.zeros(len(node_ids), np.int64)
    np.add.at(edge_counts, left, row_counts[right])
    np.add.at(edge_counts, right, row_counts[left])
    union_find = UnionFind(len(node_ids))
    union_find.link(left, right)
    return pa.table(
        {"node": node_ids, "links": edge_counts, "root": node_ids[union_find.roots]}
    ).filter(edge_counts > 0)


def _compute_sign_hashes(embeddings: pa.Array, num_hashes: int, seed: int) -> pa.Array:
    dims = embeddings.value_lengths().to_numpy()
    hashes = np.empty((len(dims), num_hashes), np.int64)
    for dim in np.unique(dims):
        vectors = _rescale_vectors(_to_matrix(embeddings.filter(dims == dim)))
        for hash_index in range(num_hashes):
            hyperplanes = np.random.default_rng([seed, hash_index]).standard_normal(
                (dim, HASH_BITS)
            )
            sign_bits = np.packbits(vectors @ hyperplanes > 0, axis=1)
            hashes[dims == dim, hash_index] = sign_bits.view(">i8").ravel()
    return pa.FixedSizeListArray.from_arrays(hashes.ravel(), num_hashes).cast(
        pa.list_(pa.int64())
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale losslessly by powers of two to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
