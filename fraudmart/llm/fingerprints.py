"""Bottom-k sketches: the k smallest distinct hashes of a text's word shingles, in ascending order.

A sketch is a uniform sample of a text's shingles, and sampling is consistent across texts. Sketches
therefore merge losslessly, and estimate Jaccard similarity and containment (Broder, "On the
resemblance and containment of documents", 1997) and the distinct shingle count, with a relative
error of about 1 / sqrt(k). For texts with fewer than k shingles the estimates are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_sort,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    least,
    lit,
    row_number,
    size,
    try_divide,
    when,
)

from fraudmart.llm.words import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    slice_bounds,
)
from fraudmart.session import ship_package

# Hashes are 63 bits wide so that signed and unsigned sort orders agree.
MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares bottom-k sketches for a fixed k. Only ``sketch`` uses a Python UDF."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle at least one word"
            )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of the full text as an array column.

        Text shorter than a shingle counts as one shingle. Null or blank text gives an empty sketch.
        """
        ship_package(SparkSession.active())

        @arrow_udf("array<bigint>")
        def bottom_k(texts: pa.Array) -> pa.Array:
            chunks = [
                self._sketches(texts[start:end]) for start, end in slice_bounds(texts)
            ]
            return pa.chunked_array(chunks, pa.list_(pa.int64())).combine_chunks()

        return bottom_k(text)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles.

        Merging chunks that overlap by ``shingle_words - 1`` words gives the full text's sketch.
        """
        return F.slice(array_sort(array_union(left, right)), 1, self.k)

    def merge_groups(
        self, sketches_df: DataFrame, key_col: str, sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge any number of sketches into one per ``key_col`` value, including null.

        Each task emits only its local k smallest hashes per key.
        """
        hashes_df = sketches_df.select(
            col(key_col).alias("key"), explode_outer(sketch_col).alias("hash")
        )
        rank = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
        )
        bottom_k_df = (
            hashes_df.distinct().withColumn("rank", rank).filter(col("rank") <= self.k)
        )
        return (
            bottom_k_df.groupBy("key")
            .agg(array_sort(collect_list("hash")))
            .toDF(key_col, sketch_col)
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
        union_size = self._sampled(array_union(left, right), left, right)
        return when(union_size == 0, 1.0).otherwise(
            size(array_intersect(left, right)) / union_size
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` shingles in ``reference``; 1 if ``query`` is empty.

        Returns null if the reference is so much larger that no query hash is in its sampled range.
        """
        intersection_size = size(array_intersect(query, reference))
        fraction = try_divide(intersection_size, self._sampled(query, query, reference))
        return when(size(query) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        estimate = try_divide(
            lit((self.k - 1) * float(MAX_HASH)), get(sketch, self.k - 1)
        )
        return coalesce(estimate, size(sketch))

    def _sampled(self, hashes: Column, left: Column, right: Column) -> Column:
        """Count the hashes within the range fully covered by both sketches."""
        threshold = least(get(left, self.k - 1), get(right, self.k - 1), lit(MAX_HASH))
        return size(F.filter(hashes, lambda value: value <= threshold))

    def _sketches(self, texts: pa.Array) -> pa.ListArray:
        hashes, shingle_text_indices = Words.of(texts).shingle_hashes(
            self.shingle_words
        )
        hashes = (hashes >> np.uint64(1)).view(np.int64)
        text_indices = np.arange(len(texts) + 1)
        for start, end in pairwise(
            np.searchsorted(shingle_text_indices, text_indices).tolist()
        ):
            hashes[start:end].sort()
        distinct_indices = find_run_starts(shingle_text_indices, hashes)
        bounds = np.searchsorted(shingle_text_indices[distinct_indices], text_indices)
        sketch_sizes = np.minimum(np.diff(bounds), self.k)
        bottom_k_hashes = hashes[
            distinct_indices[concat_ranges(bounds[:-1], sketch_sizes)]
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sketch_sizes).astype(np.int32), bottom_k_hashes
        )
