"""Parser for semicolon-delimited files that resolves columns from each file's header.

Spark's CSV reader applies the same schema to every file by position, but branches use different
column orders and add extra columns. Files are therefore read as lines, and each field is selected
by its column's position in that file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    expr,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from fraudmart.functions.columns import first_matching_label
from fraudmart.functions.text import empty_to_null

_QUOTED_PATTERN = '"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = f";((?:{_QUOTED_PATTERN})?[^;]*)"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Only lines with a quote use the slower regex."""
    quoted_fields = regexp_extract_all(concat(lit(";"), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ";"))


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_delimited_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each file's ``content`` into records in a single pass, keeping its other columns.

    The first non-empty line is the header, and every later non-empty line is a record. Empty and
    missing fields are null. A file without a valid header yields one row with ``refusal`` set.
    """
    metadata_columns = files_df.drop("content").columns
    text = expr(rf"trim(LEADING '{_BYTE_ORDER_MARK}\r\n' FROM string(content))")
    header = expr(r"trim(TRAILING '\r' FROM substring_index(text, '\n', 1))")
    positions = array(*(array_position("names", name).cast("int") for name in columns))
    rejection_reason = first_matching_label(
        {"empty": col("header") == "", "bad_header": array_contains("places", 0)}
    )
    lines = split(when(isnull("refusal"), col("text")), "\n")
    tokenized_df = (
        files_df.withColumn("text", text)
        .withColumn("header", header)
        .withColumn("names", transform(_fields(col("header")), _unquote))
        .withColumn("places", positions)
        .withColumn("refusal", rejection_reason)
        .select(
            *metadata_columns,
            "places",
            "refusal",
            posexplode_outer(lines).alias("line_no", "line"),
        )
        .withColumn("line", expr(r"trim(TRAILING '\r' FROM line)"))
        .filter("line IS NULL OR (line_no > 0 AND line != '')")
        .withColumn("fields", _fields(col("line")))
    )
    raw_fields = (
        expr(f"get(fields, places[{index}] - 1)") for index in range(len(columns))
    )
    values = (
        empty_to_null(_unquote(field)).alias(name)
        for field, name in zip(raw_fields, columns)
    )
    return tokenized_df.select(*metadata_columns, *values, "refusal")
