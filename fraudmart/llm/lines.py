"""Line-level deduplication of boilerplate such as menus, footers and licence notices."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sha2,
    size,
    split,
    substring,
    translate,
    unhex,
    when,
)

from fraudmart.llm import documents
from fraudmart.llm.steps import salted_join, settle


def drop_repeated_lines(
    docs_df: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove boilerplate lines from ``text``, adding the original ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least
    ``min_length`` code points that appears in at least ``min_documents`` documents is kept only in
    the document with the highest id. Remaining lines keep their original order and content.

    Null or empty text counts as one empty line and is returned unchanged. Rows with the same id
    count as one document, and each is cleaned. Rows with a null id are neither counted nor changed.
    All rows and other columns are preserved, except columns with the same name as a new one.
    """
    lines_df = settle(_hash_long_lines(docs_df, min_length), "lines")
    boilerplate_df = (
        lines_df.groupBy("digest")
        .agg(expr("count(DISTINCT row_key.doc_id) AS holders"), F.max("row_key.doc_id"))
        .toDF("digest", "holders", "keeper")
        .filter(col("holders") >= min_documents)
    )
    drop_positions_df = (
        salted_join(lines_df, boilerplate_df, "digest", row_id="row_key, position")
        .filter("row_key.doc_id != keeper")
        .groupBy("row_key")
        .agg(collect_set("position").alias("dropped"))
    )
    joined_df = documents.join_on_row_key(
        documents.nest_documents(docs_df), settle(drop_positions_df, "dropped"), "left"
    )
    joined_df = joined_df.withColumn(
        "lines", split(coalesce("doc.text", lit("")), "\n")
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    is_changed = col("dropped").isNotNull()
    return documents.unnest_documents(
        joined_df,
        text=when(is_changed, array_join(remaining_lines, "\n")).otherwise(
            col("doc.text")
        ),
        n_lines=size("lines").cast("bigint"),
        n_dropped=when(is_changed, size("dropped")).otherwise(0).cast("bigint"),
    )


def _hash_long_lines(docs_df: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit digest of each trimmed line that meets ``min_length``."""
    texts_df = docs_df.filter("doc_id IS NOT NULL").select(
        documents.row_key(), documents.text()
    )
    lines_df = texts_df.select(
        "row_key", posexplode(split("text", "\n")).alias("position", "line")
    )
    lines_df = lines_df.withColumn("line", btrim("line", lit(documents.WHITE_SPACE)))
    digest = unhex(substring(sha2(_ascii_lower(col("line")), 256), 1, 32))
    long_lines_df = lines_df.filter(length("line") >= min_length)
    return long_lines_df.select("row_key", "position", digest.alias("digest"))


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only, using ``lower`` as a fast path for pure ASCII input."""
    translated = translate(line, ascii_uppercase, ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)
