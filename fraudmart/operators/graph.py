"""Connected components and nearest-seed search, in a logarithmic number of iterations on long chains.

Edges are undirected and given as ``src`` and ``dst``. Each iteration is materialised to the shared
scratch directory. Neighbours are only combined through aggregates or skew-safe lookups, so nodes
of any degree are supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fraudmart.operators.rows import union_by_name
from fraudmart.operators.selective import selective_lookup
from fraudmart.operators.skew import SkewProfile
from fraudmart.session import run_concurrently
from fraudmart.storage.scratch import materialize

# Above this limit, label tables from earlier iterations are compacted to keep query plans small.
_MAX_LABEL_TABLES = 16


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, which itself gets no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count.
    """
    oriented_edges = edges.selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    edges = materialize(oriented_edges.filter("src != dst").distinct(), "edges")
    while not _is_star_forest(edges):
        skew = SkewProfile(_symmetrise_edges(edges), "dst")
        edges = materialize(_small_star(_large_star(edges, skew), skew), "edges")
    return edges.toDF("node", "component")


def _with_min_neighbour(edges: DataFrame, skew: SkewProfile) -> DataFrame:
    min_neighbours = edges.groupBy("src").agg(expr("least(src, min(dst)) AS least"))
    return skew.join(edges, min_neighbours, "src")


def _large_star(edges: DataFrame, skew: SkewProfile) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(edges), skew).filter(
        "dst > src"
    )
    return larger_neighbours.selectExpr("dst AS src", "least AS dst").distinct()


def _small_star(edges: DataFrame, skew: SkewProfile) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = _with_min_neighbour(edges, skew)
    return edges_with_min.selectExpr(
        "if(dst = least, src, dst) AS src", "least AS dst"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has no other edge."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest ``seed`` and its ``distance`` for each reachable ``node``.

    ``seeds`` maps each starting ``node`` to a ``seed`` label; ties go to the smallest label. Each
    iteration propagates and writes only the labels that the previous one improved. Breadth-first
    search would take one iteration per edge of the longest path. Here each iteration also doubles
    the length of shortcuts along chains (path doubling), so a chain of n edges takes about log2(n)
    iterations, regardless of attached leaves. Every shortcut is a real walk of its recorded length,
    so distances stay exact.
    """
    edges = materialize(
        _symmetrise_edges(edges).filter("src != dst").distinct(), "edges"
    )
    edge_count = edges.count()
    shortcuts = [materialize(_build_initial_walks(edges), "walks")]
    labels = seeds.groupBy("node").agg(
        expr("struct(0L AS distance, min(seed) AS seed) AS label")
    )
    label_dfs = [materialize(labels, "labels")]
    while not label_dfs[-1].isEmpty():
        if len(label_dfs) > _MAX_LABEL_TABLES:
            label_dfs[:-1] = [
                materialize(
                    _min_label_per_node(union_by_name(label_dfs[:-1])), "best-labels"
                )
            ]
        jobs = [
            lambda: materialize(
                _propagate_improved_labels(label_dfs, union_by_name(shortcuts)),
                "labels",
            )
        ]
        # Cycles would allow doubling forever, but no shortest path has more edges than the graph.
        if 2 ** len(shortcuts) <= edge_count:
            jobs.append(lambda: materialize(_double_walks(shortcuts[-1]), "walks"))
        improved_labels, *new_shortcuts = run_concurrently(edges.sparkSession, *jobs)
        label_dfs.append(improved_labels)
        shortcuts += new_shortcuts
    return _min_label_per_node(union_by_name(label_dfs)).select("node", "label.*")


def _build_initial_walks(edges: DataFrame) -> DataFrame:
    """Convert each edge to a walk from ``src``, with first hop ``first`` and next hop ``onward``.

    Walks only continue through nodes that have exactly two non-leaf neighbours.
    """
    skew = SkewProfile(edges, "src")
    non_leaf_nodes = edges.groupBy("dst").count().filter("count > 1")
    neighbours = (
        skew.join(edges, non_leaf_nodes, "dst")
        .groupBy(col("src").alias("dst"))
        .agg(
            count("*").alias("degree"),
            F.min("dst").alias("low"),
            F.max("dst").alias("high"),
        )
    )
    next_hop_expr = "CASE src WHEN low THEN high WHEN high THEN low END AS onward"
    joined = skew.join(edges, neighbours.filter("degree = 2"), "dst", "left")
    return joined.selectExpr(
        "src", "dst AS first", "dst", next_hop_expr, "1L AS length"
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Double each extendable walk by appending the walk that continues it (a one-to-one join)."""
    continuations = walks.toDF("dst", "onward", "end", "beyond", "more")
    return walks.join(continuations, ["dst", "onward"]).selectExpr(
        "src", "first", "end AS dst", "beyond AS onward", "length + more AS length"
    )


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return labels.groupBy("node").agg(F.min("label").alias("label"))


def _propagate_improved_labels(
    label_dfs: list[DataFrame], walks: DataFrame
) -> DataFrame:
    """Propagate the latest labels along ``walks``, keeping those that improve a node's best label."""
    frontier = label_dfs[-1].selectExpr("node AS src", "label")
    candidates = selective_lookup(walks, frontier, "src", row_id="dst").selectExpr(
        "dst AS node",
        "struct(label.distance + length AS distance, label.seed) AS label",
    )
    candidates = materialize(_min_label_per_node(candidates), "offers")
    existing = selective_lookup(
        union_by_name(label_dfs),
        candidates.select("node"),
        "node",
        "left_semi",
        row_id="node",
    )
    is_not_improved = expr("node = holder AND label >= held")
    return candidates.join(
        existing.toDF("holder", "held"), is_not_improved, "left_anti"
    )
