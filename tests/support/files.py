"""Helpers for writing daily feed files, and pure-Python reference parsers for them."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

from fraudmart import schema
from tests.support.tables import read_dataset_table, write_dataset

HEADER = ";".join(schema.FEED_TRANSACTIONS.columns)
_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML for a cell's attributes and content, written without escaping."""


def build_workbook(rows, shared_strings=(), sheet_end="</sheetData></worksheet>"):
    """Build an XLSX workbook with the rows in its first sheet, which is stored as sheet2.xml.

    Rows and cells that are None are omitted.
    """

    def render_cell(address, value):
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    body = "".join(
        f'<row r="{n}">{"".join(render_cell(f"{c}{n}", v) for c, v in zip("ABCDEFG", row))}</row>'
        for n, row in enumerate(rows, start=1)
        if row is not None
    )
    parts = {
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{body}{sheet_end}",
        "xl/sharedStrings.xml": f'<sst {_SPREADSHEET_XMLNS}>{"".join(f"<si>{s}</si>" for s in shared_strings)}</sst>',
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return content.getvalue()


def make_raw_file(folder, file_name, content):
    content = content.encode() if isinstance(content, str) else content
    return {"folder": folder, "file_name": file_name, "content": content}


def write_raw_files(root, raw_files):
    """Write the raw files under ``root`` and return its path."""
    for file in raw_files:
        path = Path(root, file["folder"], file["file_name"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
    return str(root)


def read_directory_files(root):
    """Return the contents of all files under ``root``, keyed by relative path."""
    paths = filter(Path.is_file, Path(root).rglob("*"))
    return {path.relative_to(root).as_posix(): path.read_bytes() for path in paths}


def parse_feed_rows(raw_files):
    """Parse daily files into rows per feed table, tagged with folder, date token and file date."""
    parsers = {
        r"transactions_(\d{8})\.txt": (schema.FEED_TRANSACTIONS, _transactions),
        r"terminals_(\d{8})\.xlsx": (schema.FEED_TERMINALS, _terminals),
        r"passport_blacklist_(\d{8})\.xlsx": (schema.FEED_BLACKLIST, _listings),
    }
    feeds = {table: [] for table, _ in parsers.values()}
    for file in raw_files:
        for pattern, (table, parse) in parsers.items():
            if match := re.fullmatch(pattern, file["file_name"], re.ASCII):
                file_dt = _parse_date(match[1], "%d%m%Y")
                metadata = {
                    "folder": file["folder"],
                    "file_token": match[1],
                    "file_dt": file_dt,
                }
                feeds[table] += [row | metadata for row in parse(file["content"])]
    return feeds


def build_feed_dataset(source_dir, target_dir, from_nothing):
    """Build a dataset on which the backfill SQL gives the expected result of a raw file load.

    The feed tables hold the rows parsed from the source dataset's raw files, and the warehouse
    terminals and transactions are empty. With ``from_nothing`` (an initial load), the other
    dimensions are also empty and every dated source row is treated as new.
    """
    tables = parse_feed_rows(read_dataset_table(source_dir, schema.RAW_FILES))
    for source in (schema.SRC_CLIENTS, schema.SRC_ACCOUNTS, schema.SRC_CARDS):
        tables[source] = read_dataset_table(source_dir, source)
        for row in tables[source]:
            if from_nothing and (row["update_dt"] or row["create_dt"]):
                row["update_dt"] = date(2024, 4, 1)
    if not from_nothing:
        for dimension in (schema.CLIENTS, schema.ACCOUNTS, schema.CARDS):
            tables[dimension] = read_dataset_table(source_dir, dimension)
    return write_dataset(target_dir, tables)


def _parse_date(text, date_format):
    try:
        return datetime.strptime(text, date_format).date()
    except (TypeError, ValueError):
        return None


def _transactions(content):
    reader = csv.DictReader(io.StringIO(content.decode("utf-8-sig")), delimiter=";")
    columns = schema.FEED_TRANSACTIONS.columns
    if set(columns) <= set(reader.fieldnames or []):
        yield from ({name: record[name] for name in columns} for record in reader)


def _terminals(content):
    columns = schema.FEED_TERMINALS.columns
    for row_no, cells in _read_sheet(content, columns):
        if any(values := [_strip_to_none(cell) for cell in cells]):
            yield {"row_no": row_no, **dict(zip(columns, values))}


def _listings(content):
    for row_no, (passport, raw_date) in _read_sheet(content, ["passport", "date"]):
        if isinstance(raw_date, Decimal):
            entry_dt = date(1899, 12, 30) + timedelta(days=int(raw_date))
        else:
            entry_dt = _parse_date(_strip_to_none(raw_date), "%Y-%m-%d")
        if _strip_to_none(passport) or entry_dt:
            yield {
                "row_no": row_no,
                "passport": _strip_to_none(passport),
                "entry_dt": entry_dt,
            }


def _strip_to_none(cell):
    if isinstance(cell, Decimal):
        return str(int(cell))
    return (cell or "").strip() or None


def _read_sheet(content, columns):
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(member, tag):
        xml = archive.read(member) if member in archive.namelist() else "<none/>"
        return minidom.parseString(xml).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            part.data for t in node.getElementsByTagName(tag) for part in t.childNodes
        )

    def parse_cell(cell):
        if cell.getAttribute("t") == "s":
            return shared_strings[int(get_text(cell, "v"))]
        return (
            Decimal(get_text(cell, "v")) if get_text(cell, "v") else get_text(cell, "t")
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    rows = {
        int(row.getAttribute("r")): {
            c.getAttribute("r")[0]: parse_cell(c) for c in row.childNodes
        }
        for row in find_elements(f"xl/{sheet_path.removeprefix('/xl/')}", "row")
    }
    column_letters = {header: letter for letter, header in rows.pop(1, {}).items()}
    if not set(columns) <= set(column_letters):
        return []
    return [
        (row_no, [row.get(column_letters[name]) for name in columns])
        for row_no, row in rows.items()
    ]
