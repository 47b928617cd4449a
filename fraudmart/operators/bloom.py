"""A distributed Bloom filter, stored as a DataFrame so that it scales to any number of keys.

Spark's built-in filter is a single object that one machine has to merge and hold in memory. This
one is split into blocks of four 64-bit words. A key sets two bits in each word of one block, so
building the filter is a ``bit_or`` aggregate and probing it is a join on the block index. At 16
bits per key the false positive rate is about 1 in 500.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast

from fraudmart.operators.skew import SkewProfile, get_broadcast_row_limit

WORD_COLUMNS = tuple(f"word_{i}" for i in range(4))
KEYS_PER_BLOCK = 16


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter.

    ``blocks`` holds the ``WORD_COLUMNS`` of each non-empty ``block``, an index below ``block_count``.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str, key_count: int) -> BloomFilter:
        """Build a filter from the ``key`` column, sized for ``key_count`` keys."""
        block_count = max(math.ceil(key_count / KEYS_PER_BLOCK), 1)
        return cls(_merge_blocks(_compute_key_masks(df, key, block_count)), block_count)

    def including(self, df: DataFrame, key: str) -> BloomFilter:
        """Return a copy of this filter with the values of the ``key`` column added."""
        combined = self.blocks.unionByName(
            _compute_key_masks(df, key, self.block_count)
        )
        return BloomFilter(_merge_blocks(combined), self.block_count)

    def probe(
        self, df: DataFrame, key: str, output_col: str, *, row_id: str
    ) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if the row's key is definitely absent."""
        hashed = _with_key_hashes(df, key, self.block_count)
        all_bits_set = " AND ".join(
            f"({word} & {mask}) = {mask}" for word, mask in _build_mask_exprs().items()
        )
        if self.block_count <= get_broadcast_row_limit(df.sparkSession):
            joined = hashed.join(broadcast(self.blocks), "block", "left")
        else:
            joined = SkewProfile(hashed, row_id).join(
                hashed, self.blocks, "block", "left"
            )
        return joined.selectExpr(
            *df.columns, f"({all_bits_set}) IS TRUE AS {output_col}"
        )


def _compute_key_masks(df: DataFrame, key: str, block_count: int) -> DataFrame:
    word_exprs = (f"{mask} AS {word}" for word, mask in _build_mask_exprs().items())
    return _with_key_hashes(df, key, block_count).selectExpr("block", *word_exprs)


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("block").agg(
        *(bit_or(word).alias(word) for word in WORD_COLUMNS)
    )


def _with_key_hashes(df: DataFrame, key: str, block_count: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({key}), {block_count}) AS block",
        f"xxhash64('bits', {key}) AS bits",
    )


def _build_mask_exprs() -> dict[str, str]:
    def bit_expr(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(bits, {6 * index}) & 63))"

    return {
        word: f"({bit_expr(2 * i)} | {bit_expr(2 * i + 1)})"
        for i, word in enumerate(WORD_COLUMNS)
    }
