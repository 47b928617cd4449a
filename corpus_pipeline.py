"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All stages
except the last preserve their input columns. See each stage's operator for how it handles null or
empty text, null or duplicate IDs, and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from fraudmart.llm import documents, lines, mixing, quality, queries, simhash
from fraudmart.llm.steps import settle
from fraudmart.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the dataset's labelled documents."""
    return quality.filter_by_quality(
        docs, queries.quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. No documents are dropped."""
    cleaned = lines.drop_repeated_lines(_nest_other_columns(docs, "doc_id"))
    updates = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return documents.unnest_documents(
        cleaned, **{c: updates[c] for c in docs.columns if c in updates}
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster (4-word shingles, linked at Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, in curriculum order, preserving its ID."""
    mixed = mixing.mix(
        _nest_other_columns(docs, "doc_id", "source"), queries.CURRICULUM
    )
    return documents.unnest_documents(mixed, text=col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per document segment.

    The input's storage order encodes the curriculum, and sequence IDs follow that order.
    """
    file_number = regexp_extract(input_file_name(), r"part-([0-9]+)[^/]*$", 1).try_cast(
        "long"
    )
    storage_position = struct(
        file_number, input_file_block_start(), monotonically_increasing_id()
    )
    docs_with_position = docs.select(
        "doc_id", "text", storage_position.alias("position")
    )
    return queries.build_packing_layout(docs_with_position, order="position")


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, writing each result to the checkpoint directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


def _nest_other_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and ``text``, nesting the rest in ``doc`` to avoid name collisions."""
    return docs.select(
        *required_cols, "text", documents.without_text(docs).alias("doc")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
