"""A persisted Bloom filter of the fact table's transaction ids, about two bytes per id.

A batch with too many ids to broadcast, even as a Bloom filter, is prefiltered against it so that
the duplicate check doesn't shuffle the existing ids. The first such load builds the filter,
and later loads update it incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fraudmart.operators.bloom import WORD_COLUMNS, BloomFilter
from fraudmart.operators.selective import can_broadcast_bloom_filter
from fraudmart.operators.skew import is_tiny
from fraudmart.schema import TRANSACTIONS, Field, Table
from fraudmart.storage.scratch import materialize
from fraudmart.storage.warehouse import Draft

BLOOM_FILTER_TABLE = Table(
    "meta_seen_ids",
    tuple(Field(name, "bigint") for name in ("block", *WORD_COLUMNS)),
    key=("block",),
)

_BLOOM_FILTER_STATE_KEY = "seen_ids"
# The filter is rebuilt at a larger size once the fact table has grown by this factor.
_MAX_GROWTH = 1.25


def refresh_bloom_filter(draft: Draft) -> BloomFilter:
    """Sync the Bloom filter with the fact table, hashing only new ids when possible."""
    transactions = draft.read(TRANSACTIONS)
    id_count = transactions.count()
    state = draft.notes.get(_BLOOM_FILTER_STATE_KEY)
    last_indexed = draft.at(_BLOOM_FILTER_STATE_KEY)
    if (
        not state
        or last_indexed.minus(draft).has_files(TRANSACTIONS)
        or id_count > state["capacity"]
    ):
        bloom_filter = BloomFilter.of(transactions, "trans_id", id_count)
        capacity = id_count * _MAX_GROWTH
    else:
        bloom_filter = BloomFilter(draft.read(BLOOM_FILTER_TABLE), state["blocks"])
        capacity = state["capacity"]
        added = draft.minus(last_indexed)
        if not added.has_files(TRANSACTIONS):
            return bloom_filter
        bloom_filter = bloom_filter.including(added.read(TRANSACTIONS), "trans_id")

    draft.replace(BLOOM_FILTER_TABLE, bloom_filter.blocks)
    draft.bookmark(_BLOOM_FILTER_STATE_KEY, [TRANSACTIONS])
    draft.notes[_BLOOM_FILTER_STATE_KEY] = {
        "blocks": bloom_filter.block_count,
        "capacity": capacity,
    }
    return BloomFilter(draft.read(BLOOM_FILTER_TABLE), bloom_filter.block_count)


def find_duplicate_candidates(draft: Draft, incoming_df: DataFrame) -> DataFrame:
    """Return every incoming id that may already exist, or all ids if they fit a broadcast filter."""
    ids = incoming_df.select("trans_id")
    if is_tiny(ids) or can_broadcast_bloom_filter(draft.spark, ids.count()):
        return ids
    probed_df = refresh_bloom_filter(draft).probe(
        ids.distinct(), "trans_id", "passes", row_id="trans_id"
    )
    return materialize(probed_df.filter("passes").drop("passes"), "possible-resends")
