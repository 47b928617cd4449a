"""Queries that run each corpus operator with production settings on a full dataset table.

When an operator returns text or tokens, its query returns their digests instead, so that two runs
can be compared without transferring the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
)

from fraudmart.llm import (
    documents,
    embeddings,
    lines,
    mixing,
    packing,
    simhash,
    substrings,
)
from fraudmart.llm.pii.detect import detect_pii
from fraudmart.llm.quality import QualityModel
from fraudmart.llm.warc.archive import Archive
from fraudmart.storage.scratch import new_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
MIN_QUALITY = 0.3
# Source weights are assigned round-robin and average 3, 1 and 2 over training. They start closer
# together and diverge as training progresses.
CURRICULUM = mixing.schedule_round_robin((2.5, 3.5), (1.5, 0.5), (2, 2))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex(col("fingerprint")))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in 1,024-token training sequences."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embedding links and groups per label, at a cosine similarity of 0.98."""
    return embeddings.find_near_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document and return word counts and digests."""
    deduplicated = substrings.remove_repeated_spans(_read_texts(spark, data_dir))
    remaining_words = regexp_extract_all(
        documents.text(), lit(documents.WORD_PATTERN), 0
    )
    return deduplicated.withColumn("kept", remaining_words).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's well-formed PII, plus all detected spans."""
    detections = detect_pii(read_table(spark, data_dir, "documents"))
    counts = (
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    )
    return detections.withColumn(
        "base", expr("filter(spans, span -> span.is_certain)")
    ).select(
        "doc_id",
        *counts,
        sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines found in five or more documents and return line counts and digests."""
    deduplicated = lines.drop_repeated_lines(_read_texts(spark, data_dir))
    digest = sha2(documents.text(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document to sample, and when, for a mix of 150% of the corpus size."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), CURRICULUM).drop(
        "row_key"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = quality_model(spark, data_dir).score(_read_texts(spark, data_dir))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive in the scratch folder and read the records back."""
    archive = Archive.write(
        read_table(spark, data_dir, "pages"), new_scratch_folder(spark, "archive")
    )
    records = archive.read()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the dataset's labelled documents, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    labels = labels.selectExpr("doc_id", "quality AS label")
    return QualityModel.fit(_read_texts(spark, data_dir), labels)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, order: str | None = None
) -> DataFrame:
    """Tokenise and pack documents, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable. If ``order`` names a
    column, sequences follow its ordering.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    passthrough_cols = [order] if order else []
    pieces = packing.tokenize_and_chunk(
        docs, tokenizer_file, carried=passthrough_cols
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        *passthrough_cols,
    )
    return packing.pack_sequences(pieces, order=order).drop(*passthrough_cols)


def to_hex(number: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hex digits."""
    return lower(lpad(F.hex(number), 16, "0"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _format_spans(spans_col: str) -> Column:
    format_expr = f"transform({spans_col}, span -> span.kind || ':' || span.start || ':' || span.end)"
    return array_join(expr(format_expr), ",")
