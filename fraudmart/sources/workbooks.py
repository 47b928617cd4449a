"""Distributed readers for terminal and blacklist workbooks.

Spark has no XLSX reader, so tasks parse the files in Python and return the cells as strings.
Cleaning and casting are done in Spark. A workbook is not splittable, but the format limits it to
about a million rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fraudmart.functions.parsing import parse_date, parse_day_serial
from fraudmart.functions.text import stripped
from fraudmart.schema import FEED_TERMINALS
from fraudmart.session import ship_package
from fraudmart.sources import xlsx
from fraudmart.sources.manifest import FileReadResult
from fraudmart.storage.scratch import materialize

_BATCH_ROWS = 10_000
_SHEET_ROW_SCHEMA = pa.schema(
    {
        "reason": pa.string(),
        "row_no": pa.int32(),
        "texts": pa.list_(pa.string()),
        "are_numbers": pa.list_(pa.bool_()),
    }
)
_RAW_COLUMNS = ("reason", "texts", "are_numbers")


def read_terminal_workbooks(files_df: DataFrame) -> FileReadResult:
    """Read terminal rows from workbooks, trimming values and dropping fully blank rows."""
    columns = FEED_TERMINALS.columns
    cells_df, rejected_files_df = _read_sheets(files_df, columns)
    fields = (
        stripped(col("texts")[index]).alias(name) for index, name in enumerate(columns)
    )
    df = cells_df.select("*", *fields).drop(*_RAW_COLUMNS)
    return FileReadResult(df.dropna(how="all", subset=columns), rejected_files_df)


def read_blacklist_workbooks(
    files_df: DataFrame, date_formats: Sequence[str] = ()
) -> FileReadResult:
    """Read ``passport`` and ``entry_dt`` from workbooks, dropping rows where both are null.

    ``is_usual`` is true for Excel serial dates and ``yyyy-MM-dd`` strings. Other strings fall back
    to the Spark datetime patterns in ``date_formats``.
    """
    cells_df, rejected_files_df = _read_sheets(files_df, ["passport", "date"])
    raw_passport = col("texts")[0]
    raw_date = col("texts")[1]

    def parse_entry_date(*formats: str) -> Column:
        serial_date = when(col("are_numbers")[1], parse_day_serial(raw_date))
        return serial_date.otherwise(parse_date(stripped(raw_date), *formats))

    df = cells_df.select(
        "*",
        stripped(raw_passport).alias("passport"),
        parse_entry_date(*date_formats).alias("entry_dt"),
        parse_entry_date().isNotNull().alias("is_usual"),
    ).drop(*_RAW_COLUMNS)
    return FileReadResult(
        df.dropna(how="all", subset=["passport", "entry_dt"]), rejected_files_df
    )


def _read_sheets(files_df: DataFrame, headers: Sequence[str]) -> FileReadResult:
    """Extract the ``headers`` columns from each file's ``content``, keeping the file's metadata.

    Parsing costs far more than shuffling the compressed bytes, so the files should be distributed
    across all tasks. The result is materialized so that rows and rejected files come from one pass.
    """
    ship_package(files_df.sparkSession)
    metadata_schema = files_df.drop("content").schema
    schema = StructType([*metadata_schema, *from_arrow_schema(_SHEET_ROW_SCHEMA)])
    cells_df = materialize(
        files_df.mapInArrow(partial(_parse_workbook_batches, headers), schema),
        "sheet-rows",
    )
    return FileReadResult(
        cells_df.where("reason IS NULL"),
        cells_df.where("reason IS NOT NULL").select(*metadata_schema.names, "reason"),
    )


def _parse_workbook_batches(
    headers: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse workbooks, combining rows from small files to reduce Spark's per-batch overhead."""
    for batch in batches:
        metadata = batch.drop_columns("content")
        file_indices = []
        parts = []
        for file_index, content in enumerate(batch["content"]):
            for rows in _parse_or_reject_workbook(content.as_py(), headers):
                file_indices += [file_index] * len(rows)
                parts.append(rows)
                if len(file_indices) >= _BATCH_ROWS:
                    yield _concat_columns(metadata.take(file_indices), parts)
                    file_indices, parts = [], []
        if parts:
            yield _concat_columns(metadata.take(file_indices), parts)


def _concat_columns(
    metadata: pa.RecordBatch, parts: list[pa.RecordBatch]
) -> pa.RecordBatch:
    columns = (
        column.combine_chunks() for column in pa.Table.from_batches(parts).columns
    )
    names = [*metadata.schema.names, *_SHEET_ROW_SCHEMA.names]
    return pa.record_batch([*metadata.columns, *columns], names)


def _parse_or_reject_workbook(
    content: bytes, headers: Sequence[str]
) -> list[pa.RecordBatch]:
    """Return all rows of a workbook, or only a rejection reason if parsing fails at any point."""
    try:
        return _to_record_batches(_iter_sheet_rows(content, headers))
    except xlsx.CORRUPT_FILE_ERRORS:
        return _to_record_batches([{"reason": "unreadable" if content else "empty"}])


def _iter_sheet_rows(content: bytes, headers: Sequence[str]) -> Iterator[dict]:
    sheet = xlsx.read_first_sheet(content)
    row_no, header_cells = next(sheet, (0, {}))
    columns = {
        cell.text: column for column, cell in sorted(header_cells.items(), reverse=True)
    }
    if row_no != 1 or not columns.keys() >= set(headers):
        yield {"reason": "bad_header"}
        return
    for row_no, cells in sheet:
        texts, numeric_flags = zip(
            *(cells.get(columns[h], xlsx.Cell(None)) for h in headers)
        )
        yield {"row_no": row_no, "texts": texts, "are_numbers": numeric_flags}


def _to_record_batches(rows: Iterable[dict]) -> list[pa.RecordBatch]:
    chunks = map(list, batched(rows, _BATCH_ROWS))
    return [pa.RecordBatch.from_pylist(chunk, _SHEET_ROW_SCHEMA) for chunk in chunks]
