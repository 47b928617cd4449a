"""Pack tokenised documents into training sequences with first-fit decreasing bin packing.

``tokenize_and_chunk`` splits documents into pieces, ``pack_sequences`` assigns the pieces to
sequences and ``assemble_sequences`` concatenates them. ``pack_sequences`` only needs the piece
lengths, so callers can drop ``ids`` to avoid shuffling tokens.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    lit,
    pmod,
    repeat,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from fraudmart.llm import documents
from fraudmart.llm.steps import Batches, map_batches, with_row_number, with_unique_ids
from fraudmart.llm.tokens import Encoder
from fraudmart.llm.words import lengths_to_offsets, concat_ranges, slice_batches
from fraudmart.session import ship_package

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
MAX_PHASES = 100

# Larger batches have a lower proportion of distinct words to encode.
_ENCODE_BATCH_BYTES = 12 << 20


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each output row has the ``doc_id``, the piece's ``start`` offset and ``length``, the document's
    token count (``doc_tokens``), the token ``ids`` as little-endian 32-bit integers, and the
    pass-through columns listed in ``carried``. Null or empty text yields only ``end_id``. Rows
    with null or duplicate ids are processed too. ``tokenizer_file`` is a ``tokenizers`` JSON file,
    which is read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    texts = docs.select(documents.doc_id(), documents.text(), *carried)
    schema = StructType([*StructType.fromDDL(PIECES_SCHEMA), *texts.schema[2:]])
    return map_batches(
        texts,
        _chunk_batches,
        schema,
        definition=definition_bc,
        capacity=capacity,
        end_id=end_id,
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 1024,
    group_pieces: int = 16_384,
    seed: int = 0,
    order: str | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, preserving other columns.

    Pieces are bucketed by a seeded hash into groups of about ``group_pieces``, and each group is
    packed independently. Only a document's last piece can share a sequence, so this distributes
    documents randomly while spreading very long ones across groups. Duplicate documents are
    bucketed independently. The result doesn't depend on the order or partitioning of the input.
    Sequence ids aren't consecutive. A piece longer than ``capacity`` raises an error.

    To preserve a curriculum, pass its sort column as ``order``. The sorted pieces are split into
    up to ``MAX_PHASES`` equal phases and bucketed within each. Later phases get higher ids.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    content_hash = xxhash64(*(name for name in pieces.columns if name != order)).alias(
        "content"
    )
    nested = with_unique_ids(
        pieces.select(struct("*").alias("piece"), content_hash), "pieces"
    )
    num_pieces = nested.count()
    num_groups = math.ceil(num_pieces / group_pieces) or 1
    order_cols = [f"piece.{order}"] if order else []
    ranked = with_row_number(nested, [*order_cols, "content", "serial"], "rank")
    hashed = ranked.select("piece", "rank", xxhash64(lit(seed), "rank").alias("draw"))
    num_phases = min(num_groups, MAX_PHASES) if order else 1
    phase = expr(f"rank * {num_phases} DIV {max(num_pieces, 1)}")
    groups_per_phase = math.ceil(num_groups / num_phases)
    bucketed = hashed.withColumn(
        "lot", phase * groups_per_phase + pmod("draw", lit(groups_per_phase))
    )

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = group["piece"].combine_chunks().field("length").to_numpy()
        sort_indices = np.lexsort((group["draw"].to_numpy(), -lengths))
        bins, offsets = np.array(
            first_fit(lengths[sort_indices].tolist(), capacity), np.int64
        ).T
        sequence_ids = group["lot"][0].as_py() << 32 | bins
        assignments = {"sequence_id": sequence_ids, "offset": offsets}
        return pa.table({"piece": group["piece"].take(sort_indices), **assignments})

    schema = nested.selectExpr("piece", "0L AS sequence_id", "0L AS offset").schema
    packed = bucketed.groupBy("lot").applyInArrow(pack_group, schema)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` and piece start ``boundaries``.

    ``ids`` is padded to ``capacity``, unless the number of tokens is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        expr("array_sort(collect_list(struct(offset, ids))) AS parts"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = expr(f"int(if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens))")
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding).alias("ids"),
        "n_tokens",
        col("parts.offset").alias("boundaries"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item, in order, to the first bin it fits in and return its (bin, offset).

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in
    its subtree, so finding a bin and updating its free space both take log2(bins) steps.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than a sequence of {capacity}")
    num_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    assignments = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        assignments.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return assignments


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _chunk_batches(
    batches: Batches, definition: Broadcast, capacity: int, end_id: int
) -> Batches:
    for batch in slice_batches(batches, _ENCODE_BATCH_BYTES):
        ids, offsets = _get_encoder(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
        token_counts = np.diff(offsets) + 1
        pieces_per_doc = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(token_counts)), pieces_per_doc)
        starts = capacity * concat_ranges(np.zeros_like(token_counts), pieces_per_doc)
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        buffers = [
            None,
            pa.py_buffer(ID_TYPE.itemsize * lengths_to_offsets(lengths)),
            pa.py_buffer(ids),
        ]
        piece_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(doc_indices), buffers
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": piece_tokens.cast(pa.binary()),
                **{
                    name: batch[name].take(doc_indices)
                    for name in batch.schema.names[2:]
                },
            }
        )
