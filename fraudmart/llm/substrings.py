"""Exact substring deduplication across documents using a compacted De Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a
walk through one graph. A node is a junction unless every visit enters and leaves it the same way.
The graph doesn't branch between junctions, so a walk that uses one edge of such a path uses all.

1. A node's anchor (minimizer) is the minimum hash of its shorter n-grams, and a segment is a part
   of a walk with one anchor (Chikhi et al., "Compacting de Bruijn graphs from sequencing data
   quickly and in low memory", 2016). Nodes whose anchor occurs in only one document can't be
   duplicates and are filtered out. If all segments of an anchor are equal, the graph doesn't branch
   there, so they are compacted immediately.
2. An aggregation over the remaining visits finds the junctions. Joining them back splits the walks
   into nonbranching paths, one row each, and another join keeps paths shared by several documents.
3. The words at each path's source coordinates are read again and hashed. Only paths whose words
   are verified to match an earlier document are removed.

There is no sampling or capping, and rows are never collected by anchor, node or path, so a passage
may occur any number of times.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import blake2b
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lead, struct

from fraudmart.llm import documents
from fraudmart.llm.documents import ROW_KEY_DDL
from fraudmart.llm.steps import Batches, map_batches, salted_join, settle
from fraudmart.llm.words import (
    Words,
    combine_hashes,
    concat_ranges,
    hash_ngrams,
    find_run_starts,
    slice_batches,
)
from fraudmart.operators.selective import selective_lookup

_SEGMENTS_SCHEMA = f"{ROW_KEY_DDL}, anchor bigint, course bigint"
_VISITS_SCHEMA = f"{ROW_KEY_DDL}, position int, node bigint, turn bigint, enters boolean, leaves boolean"
_IS_SHARED = "min(row_key.doc_id) < max(row_key.doc_id) AS is_shared"
_WORD_AND_SPACE_PATTERN = re.compile(
    rf"{documents.WORD_PATTERN}[{documents.WHITE_SPACE}]*"
)


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find spans of at least ``window`` words that also occur in a document with a smaller id.

    Each row has the ``doc_id`` and ``row_key``, the ``start`` and ``length`` in words, and the
    ``source_id`` and ``source_start`` of the span's first occurrence. A passage is split where
    other documents start or stop matching it, so spans may overlap. Words are compared exactly.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = docs.filter("doc_id IS NOT NULL").select(
        documents.row_key(), documents.text()
    )
    candidates = settle(_with_shared_anchors(texts, window), "suspects")
    visits = settle(
        map_batches(
            candidates, _extract_boundary_visits, _VISITS_SCHEMA, window=window
        ),
        "visits",
    )
    paths = settle(_find_nonbranching_paths(visits, window), "paths")
    return _verify_spans(_filter_shared_paths(paths), candidates)


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove ``find_repeated_spans`` matches from ``text`` and add the word count ``n_removed``.

    Each word is removed with its trailing whitespace, and all other characters are preserved. Spans
    are detected on the input, and repeats within one document are kept. All rows are returned, with
    null, empty and short texts unchanged. Rows that share an id aren't matched with each other. A
    row with a null id is neither a source nor modified. Other columns are preserved, except an
    existing ``n_removed``.
    """
    spans = settle(_group_spans_by_row(find_repeated_spans(docs, window)), "spans")
    joined = documents.join_on_row_key(documents.nest_documents(docs), spans, "left")
    remove_spans_udf = arrow_udf(_remove_spans_batch, "text string, n_removed bigint")
    joined = joined.withColumn(
        "cut", remove_spans_udf(expr("if(spans IS NULL, NULL, doc.text)"), "spans")
    )
    text = coalesce("cut.text", "doc.text")
    return documents.unnest_documents(joined, text=text, n_removed=col("cut.n_removed"))


def _filter_shared_paths(paths: DataFrame) -> DataFrame:
    shared_paths = (
        paths.groupBy("path").agg(expr(_IS_SHARED)).filter("is_shared").select("path")
    )
    return salted_join(paths, shared_paths, "path", row_id="row_key, start")


def _with_shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return texts that share ``anchors`` with another document, with branching ones in ``forks``."""
    segments = settle(
        map_batches(texts, _extract_segments, _SEGMENTS_SCHEMA, window=window),
        "stretches",
    )
    anchors = segments.groupBy("anchor").agg(
        expr(_IS_SHARED), expr("min(course) < max(course) AS is_fork")
    )
    shared_anchors = (
        salted_join(segments, anchors.filter("is_shared"), "anchor", row_id="row_key")
        .groupBy("row_key")
        .agg(
            expr("collect_set(anchor) AS anchors"),
            expr("collect_set(anchor) FILTER (WHERE is_fork) AS forks"),
        )
    )
    shared_anchors = settle(shared_anchors, "shared-anchors")
    keys = shared_anchors.select("row_key")
    candidates = selective_lookup(texts, keys, "row_key", "left_semi", row_id="row_key")
    return documents.join_on_row_key(candidates, shared_anchors)


def _find_nonbranching_paths(visits: DataFrame, window: int) -> DataFrame:
    """Split each walk into paths between consecutive junctions or endpoints, and hash each path."""
    branch_flags = visits.groupBy("node").agg(expr("min(turn) < max(turn) AS branches"))
    junctions = settle(branch_flags.filter("branches").select("node"), "junctions")
    is_interior = col("enters") & col("leaves")
    junction_visits = selective_lookup(
        visits, junctions, "node", row_id="row_key, position"
    )
    boundaries = junction_visits.filter(is_interior).unionByName(
        visits.filter(~is_interior)
    )
    boundaries = boundaries.select("row_key", "position", "node", "leaves").distinct()
    next_boundary = lead(struct("position", "node"))
    paired = boundaries.withColumn(
        "end", next_boundary.over(Window.partitionBy("row_key").orderBy("position"))
    )
    return paired.filter("leaves").selectExpr(
        "row_key",
        "position AS start",
        f"end.position - position + {window - 1} AS length",
        "xxhash64(node, end.node, end.position - position) AS path",
    )


def _verify_spans(paths: DataFrame, texts: DataFrame) -> DataFrame:
    texts_with_spans = documents.join_on_row_key(
        texts.select("row_key", "text"), _group_spans_by_row(paths)
    )
    schema = f"{ROW_KEY_DDL}, start int, length int, digest binary"
    spans = settle(map_batches(texts_with_spans, _digest_spans, schema), "digests")
    sources = spans.groupBy("digest").agg(
        expr("min(struct(row_key.doc_id, start)) AS source")
    )
    return (
        salted_join(spans, sources, "digest", row_id="row_key, start")
        .filter("source.doc_id < row_key.doc_id")
        .selectExpr(
            "row_key.doc_id",
            "start",
            "length",
            "source.doc_id AS source_id",
            "source.start AS source_start",
            "row_key",
        )
    )


def _group_spans_by_row(spans: DataFrame) -> DataFrame:
    return spans.groupBy("row_key").agg(
        expr("collect_set(struct(start, length)) AS spans")
    )


class _Walks(NamedTuple):
    """Ordered node visits for a batch of texts. A turn is a hash of the previous and next nodes."""

    owners: np.ndarray
    positions: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> _Walks:
        words, ngram_size = Words.of(texts), window // 2
        ngram_hashes = hash_ngrams(words.hashes, ngram_size)
        minimizers, covered = ngram_hashes, 1
        while step := min(covered, window - ngram_size - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        visit_counts = np.where(words.counts >= window, words.counts - window + 2, 0)
        starts = concat_ranges(words.offsets[:-1], visit_counts)
        text_indices = words.owners[starts]
        nodes = combine_hashes(
            ngram_hashes[starts], ngram_hashes[starts + window - 1 - ngram_size]
        )
        is_edge = text_indices[:-1] == text_indices[1:]
        prev_nodes, next_nodes = np.zeros((2, len(nodes)), dtype=np.uint64)
        prev_nodes[1:], next_nodes[:-1] = nodes[:-1] * is_edge, nodes[1:] * is_edge
        positions = (starts - words.offsets[text_indices]).astype(np.int32)
        return cls(
            text_indices,
            positions,
            nodes,
            combine_hashes(prev_nodes, next_nodes),
            minimizers[starts].view(np.int64),
        )

    def anchored_in(self, anchors: pa.ListArray) -> np.ndarray:
        """Return a mask of the visits whose anchor appears in any of the given lists."""
        starts = find_run_starts(self.anchors)
        is_listed = np.isin(self.anchors[starts], anchors.flatten().to_numpy())
        return np.repeat(is_listed, np.diff(starts, append=len(self.anchors)))

    def returning(self, visit_indices: np.ndarray) -> np.ndarray:
        """Return a mask of duplicate (text, node) pairs among the given visits."""
        keys = combine_hashes(
            self.owners[visit_indices].astype(np.uint64), self.nodes[visit_indices]
        )
        sorted_keys = np.sort(keys)
        return np.isin(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])


def _extract_segments(batches: Batches, window: int) -> Batches:
    """Yield each segment's ``anchor`` and ``course``, a hash of its nodes and turns."""
    for batch in slice_batches(batches):
        walks = _Walks.of(batch["text"], window)
        starts = find_run_starts(walks.owners, walks.anchors)
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(walks.owners[starts]),
                "anchor": walks.anchors[starts],
                "course": np.add.reduceat(
                    combine_hashes(walks.nodes, walks.turns), starts
                ).view(np.int64),
            }
        )


def _extract_boundary_visits(batches: Batches, window: int) -> Batches:
    """Yield the visits where a path may end: walk endpoints, branching anchors and cycles."""
    for batch in slice_batches(batches):
        walks = _Walks.of(batch["text"], window)
        is_shared = walks.anchored_in(batch["anchors"])
        is_edge = (
            is_shared[:-1] & is_shared[1:] & (walks.owners[:-1] == walks.owners[1:])
        )
        has_in_edge, has_out_edge = np.zeros((2, len(is_shared)), dtype=bool)
        has_in_edge[1:] = has_out_edge[:-1] = is_edge
        may_end_path = (has_in_edge != has_out_edge) | walks.anchored_in(batch["forks"])
        visit_indices = np.flatnonzero(has_in_edge | has_out_edge)
        visit_indices = visit_indices[
            may_end_path[visit_indices] | walks.returning(visit_indices)
        ]
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(walks.owners[visit_indices]),
                "position": walks.positions[visit_indices],
                "node": walks.nodes[visit_indices].view(np.int64),
                "turn": walks.turns[visit_indices].view(np.int64),
                "enters": has_in_edge[visit_indices],
                "leaves": has_out_edge[visit_indices],
            }
        )


def _digest_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        text_indices = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths())
        starts, lengths = batch["spans"].flatten().flatten()
        phrases = words.phrases(
            words.offsets[text_indices] + starts.to_numpy(), lengths.to_numpy()
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(text_indices),
                "start": starts,
                "length": lengths,
                "digest": [
                    blake2b(phrase, digest_size=16).digest() for phrase in phrases
                ],
            }
        )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        (
            _remove_spans(
                text.as_py(),
                zip(*(c.tolist() for c in row_spans.values.flatten()), strict=True),
            )
            if row_spans.is_valid
            else (None, 0)
        )
        for text, row_spans in zip(texts, spans, strict=True)
    ]
    return pa.array(results, pa.struct({"text": pa.string(), "n_removed": pa.int64()}))


def _remove_spans(text: str, spans: Iterable[tuple[int, int]]) -> tuple[str, int]:
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    keep_mask = bytearray([True]) * len(words)
    for start, length in spans:
        keep_mask[start : start + length] = bytes(length)
    leading_whitespace = text[: len(text) - len(text.lstrip(documents.WHITE_SPACE))]
    return leading_whitespace + "".join(compress(words, keep_mask)), keep_mask.count(
        False
    )
