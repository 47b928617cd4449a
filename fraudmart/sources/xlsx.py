"""Parser for the first sheet of an XLSX workbook. Runs on executors, one file at a time."""

from __future__ import annotations

import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from functools import lru_cache
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that can be raised when a file is truncated, encrypted or not a workbook.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_MAX_ROW_NUMBER = 2**31 - 1
_MAX_NUMBER_DIGITS = 309


class Cell(NamedTuple):
    text: str | None
    is_number: bool = False


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield the row number and cells, keyed by column number, of each row in the first sheet.

    Rows that are not stored in the file are skipped.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, strings_path = _locate_parts(archive)
        shared_strings = [
            _join_text_runs(item)
            for item in _iter_elements(archive, strings_path, "si")
        ]
        row_number = 0
        for row in _iter_elements(archive, sheet_path, "row"):
            row_number = int(row.get("r", row_number + 1))
            if not 0 < row_number <= _MAX_ROW_NUMBER:
                raise ValueError(f"impossible row number {row_number}")
            cells, column = {}, 0
            for cell in _children(row, "c"):
                column = (
                    _column_number(cell.get("r", "").rstrip(string.digits))
                    or column + 1
                )
                cells[column] = _read_cell(cell, shared_strings)
            yield row_number, cells


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet (in tab order) and the shared string table."""
    members_by_id, strings_path = {}, None
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        member = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        members_by_id[rel.attrib["Id"]] = member
        if rel.attrib["Type"].endswith("/sharedStrings"):
            strings_path = member
    sheet_rel_ids = [
        value
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return members_by_id[sheet_rel_ids[0]], strings_path


def _iter_elements(
    archive: zipfile.ZipFile, member: str | None, tag: str
) -> Iterator[Element]:
    """Stream an archive member's ``tag`` elements in any namespace, clearing each after use."""
    if member is None:
        return
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


@lru_cache(maxsize=1024)
def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _children(parent: Element, tag: str) -> list[Element]:
    """Return the children matching ``tag`` in any namespace. Much faster than a wildcard XPath."""
    return [child for child in parent if _local_name(child.tag) == tag]


def _child_text(parent: Element, tag: str) -> str:
    for child in parent:
        if _local_name(child.tag) == tag:
            return child.text or ""
    return ""


@lru_cache(maxsize=1024)
def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number


def _join_text_runs(item: Element) -> str:
    runs = (_child_text(run, "t") for run in _children(item, "r"))
    return _child_text(item, "t") + "".join(runs)


def _read_cell(cell: Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return Cell("".join(map(_join_text_runs, _children(cell, "is"))))
    value = _child_text(cell, "v")
    if not value:
        return Cell(None)
    if cell_type == "s":
        return Cell(shared_strings[int(value)])
    if cell_type == "n":
        return Cell(_normalize_number(value), is_number=True)
    return Cell(value)


def _normalize_number(value: str) -> str:
    """Format an integer in any notation as plain digits. Return other values unchanged."""
    try:
        number = Decimal(value)
    except InvalidOperation:
        return value
    is_in_range = number.is_finite() and number.adjusted() < _MAX_NUMBER_DIGITS
    return (
        str(int(number))
        if is_in_range and number == number.to_integral_value()
        else value
    )
