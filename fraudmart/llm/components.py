"""Connected components. Tasks reduce their edges to a spanning forest before the global merge."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from fraudmart.llm.steps import salted_join, settle
from fraudmart.operators.graph import connected_components
from fraudmart.session import ship_package

LINKS_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over ``range(size)``; ``roots`` maps each element to the minimum of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of ``left`` and ``right`` elements."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, mapping indices to ``node_ids``."""
        is_non_root = self.roots != np.arange(len(node_ids))
        return pa.record_batch(
            {"src": node_ids[is_non_root], "dst": node_ids[self.roots[is_non_root]]}
        )


def with_component_id(
    nodes_df: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in each ``node``'s connected component.

    Both inputs should be materialised. The ``src``-``dst`` edges are hashed into buckets of about
    ``links_per_task``. Each bucket is contracted to star graphs, which are then merged by the
    distributed connected components algorithm.
    """
    ship_package(nodes_df.sparkSession)
    num_buckets = math.ceil(links.count() / links_per_task) or 1
    edge_buckets = links.groupBy(pmod(xxhash64("src", "dst"), lit(num_buckets)))
    roots_df = connected_components(
        edge_buckets.applyInArrow(_contract_edges, "src bigint, dst bigint")
    )
    components_df = nodes_df.join(roots_df, "node", "left")
    components_df = settle(
        components_df.withColumn("component", coalesce("component", "node")),
        "components",
    )
    min_ids_df = components_df.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return salted_join(components_df, min_ids_df, "component", row_id="node").drop(
        "component", "least_id"
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["src"].to_numpy(), links["dst"].to_numpy()])
    node_ids, node_indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(len(node_ids))
    union_find.link(*node_indices.reshape(2, -1))
    return pa.Table.from_batches([union_find.links(node_ids)])
