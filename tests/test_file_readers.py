"""Tests for the daily file readers. Corrupt files and passport numbers are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pyarrow as pa
import pytest

from fraudmart import schema
from fraudmart.plain_sql import get_query_sql
from fraudmart.plans.queries import stage_transactions
from fraudmart.quality.landed import FINDINGS, LandingAudit
from fraudmart.quality.queries import landing_audit
from fraudmart.sources import delimited, manifest, queries, workbooks
from fraudmart.sources.landing import LandingArea
from fraudmart.storage.warehouse import Warehouse
from tests.support.files import (
    HEADER,
    RawCell,
    parse_feed_rows,
    write_raw_files,
    read_directory_files,
    make_raw_file,
    build_workbook,
)
from tests.support.tables import (
    to_multiset,
    create_df,
    read_dataset_table,
    run_sql,
    write_dataset,
)

VALID_TEXT_FILES = {
    "plain": ("a;b\n1;2\n1;2\n", [("1", "2"), ("1", "2")]),
    "reordered": ("b;note;a\n2;x;1", [("1", "2")]),
    "windows": ("\N{ZERO WIDTH NO-BREAK SPACE}a;b\r\n\r\n1;2\r\n\r\n", [("1", "2")]),
    "quoted": (
        '"a";"b"\n"x;y";"say ""hi"""\n"";5"\n',
        [("x;y", 'say "hi"'), (None, '5"')],
    ),
    "ragged": (
        "a;b\n1\n;\n 1 ;2;3\n \n",
        [("1", None), (None, None), (" 1 ", "2"), (" ", None)],
    ),
    "cut off": ('a;b\n"1";"2;', [("1", "2;")]),
    "blank first line": ("\n\r\na;b\n1;2", [("1", "2")]),
    "a+b 100%/nested=1": ("a;b\n1;x\ry\n", [("1", "x\ry")]),
    "": ("a;b\nЯ;😀\n", [("Я", "😀")]),
    "_not/.hidden": ("a;b\n1;2\n", [("1", "2")]),
    "header again": ("a;b\n1;2\na;b\n3;4\n", [("1", "2"), ("a", "b"), ("3", "4")]),
    "header only": ("a;b\n", []),
    "large": (
        "b;a\n" + "".join(f"{n};x\n" for n in range(3000)),
        [("x", str(n)) for n in range(3000)],
    ),
}
INVALID_TEXT_FILES = {
    "wrong case": ("A;b\na;b\n1;2\n", "bad_header"),
    "commas": ("a,b\n1,2\n", "bad_header"),
    "binary": (bytes(range(128, 256)), "bad_header"),
    "blank": ("\r\n", "empty"),
    "no bytes": ("", "empty"),
}


def contents(spark, files):
    return create_df(spark, schema.RAW_FILES, files).select(
        "folder", "file_name", "content"
    )


@pytest.mark.parametrize(
    ("held_in", "piece_bytes"),
    [("table", None), ("landing area", 4096), ("landing area", 3)],
)
def test_delimited_files(spark, tmp_path, held_in, piece_bytes):
    cases = (VALID_TEXT_FILES | INVALID_TEXT_FILES).items()
    files = [
        make_raw_file(folder, "transactions_01022024.txt", text)
        for folder, (text, _) in cases
    ]
    if held_in == "table":
        result_df = delimited.parse_delimited_files(contents(spark, files), ["a", "b"])
    else:
        area = LandingArea(
            spark, f"file:{write_raw_files(tmp_path / 'in box', files)}//plain/.."
        )
        result_df = area.read_delimited(
            area.list_files(), ["a", "b"], piece_bytes
        ).together()

    expected = [
        (folder, *row, None)
        for folder, (_, rows) in VALID_TEXT_FILES.items()
        for row in rows
    ]
    rejected = [
        (folder, None, None, reason)
        for folder, (_, reason) in INVALID_TEXT_FILES.items()
    ]
    assert to_multiset(result_df.drop("file_name")) == to_multiset(expected + rejected)


def test_lines_are_read_once_and_never_shuffled(spark, tmp_path, data_root, plan_of):
    area = LandingArea(spark, str(tmp_path))
    plan = plan_of(area.read_delimited(area.list_files(), ["a"]).rows, "simple")
    assert "Exchange" not in plan[: plan.index("MapInArrow")] and "Join" not in plan
    raw_files_df = spark.read.parquet(f"{data_root}/sf0.001/raw_files.parquet")
    assert (
        plan_of(delimited.parse_delimited_files(raw_files_df, ["a"]), "simple").count(
            "FileScan"
        )
        == 1
    )


def test_blacklist_workbooks(spark):
    shared_strings = [
        "<r><t>12</t></r><r><rPr><b/></rPr><t> 34</t></r><rPh><t>hint</t></rPh>"
    ]
    rows = [
        ["note", "date", None, "passport"],
        ["x", 45292.75, None, RawCell('t="s"><v>0</v>')],
        None,
        [None, " 2024-02-29\N{NO-BREAK SPACE}", None, RawCell("><v>4.510123456E9</v>")],
        [None, "45292", None, 12.0],
        ["only a note", "2024-02-30", None, " "],
        [None, 1, None, RawCell('s="1">')],
    ]
    workbook_bytes = {
        "good": build_workbook(rows, shared_strings),
        "empty": b"",
        "cut off": build_workbook(rows, shared_strings)[:-40],
        "breaks half-way": build_workbook(rows, shared_strings, sheet_end="<row"),
        "lost strings": build_workbook(rows),
        "header too low": build_workbook([None, *rows], shared_strings),
        "padded header": build_workbook([["date ", "passport"], [1, "a"]]),
    }
    files_df = contents(
        spark, [make_raw_file(k, "b.xlsx", v) for k, v in workbook_bytes.items()]
    )
    result = workbooks.read_blacklist_workbooks(files_df)

    assert to_multiset(result.rows.drop("file_name", "is_usual")) == to_multiset(
        [
            ("good", 2, "12 34", date(2024, 1, 1)),
            ("good", 4, "4510123456", date(2024, 2, 29)),
            ("good", 5, "12", None),
            ("good", 7, None, date(1899, 12, 31)),
        ]
    )
    assert dict(result.refused_files.drop("file_name").collect()) == {
        "empty": "empty",
        **dict.fromkeys(["cut off", "breaks half-way", "lost strings"], "unreadable"),
        **dict.fromkeys(["header too low", "padded header"], "bad_header"),
    }


@pytest.mark.parametrize("held_in", ["table", "landing area"])
def test_audit_covers_every_daily_file(spark, tmp_path, held_in):
    transactions_file, terminals_file, blacklist_file = (
        kind.file_name("31022024") for kind in manifest.KINDS
    )
    timestamps = [
        "2024-02-01 10:00:00",
        "31.03.2024 02:30",
        "1.2.2024 10:00",
        "01.02.0000 10:00",
        "",
    ]
    lines = [HEADER, *(f"1;{ts};5" for ts in timestamps), HEADER, ";01.02.2024 10:00"]
    dates = [45292, "2024-02-01", " 01.02.2024 ", "30.02.2024"]
    blacklist_rows = [
        ["passport", "date"],
        *(["P", day] for day in dates),
        [None, dates[2]],
        [" ", "x"],
    ]
    terminal_rows = [
        schema.FEED_TERMINALS.columns,
        ["T1"],
        [" ", "POS"],
        ["T3", "POS", "Я" * 65],
        [" "],
    ]
    expected = {
        ("_a", transactions_file, "\n".join(lines)): ("ok", 7, 2, 2, 4),
        ("b", transactions_file, HEADER): ("ok", 0, 0, 0, 0),
        ("c", transactions_file, "\r\n"): ("bad_header", 0, 0, 0, 0),
        ("d", transactions_file, ""): ("empty", 0, 0, 0, 0),
        ("e", terminals_file, build_workbook(terminal_rows)): ("ok", 3, 2, 0, 0),
        ("f", terminals_file, build_workbook(blacklist_rows)): (
            "bad_header",
            0,
            0,
            0,
            0,
        ),
        ("g", blacklist_file, build_workbook(blacklist_rows)): ("ok", 5, 2, 2, 1),
        ("h", blacklist_file, build_workbook(blacklist_rows)[:-40]): (
            "unreadable",
            0,
            0,
            0,
            0,
        ),
        ("i", blacklist_file, ""): ("empty", 0, 0, 0, 0),
    }
    files = [make_raw_file(*file) for file in expected] + [
        make_raw_file("j", "notes.txt", "stray")
    ]
    audit = LandingAudit(
        Warehouse.temporary(spark), ["dd.MM.yyyy HH:mm"], ["dd.MM.yyyy"]
    )
    files_before = read_directory_files(write_raw_files(tmp_path, files))
    if held_in == "table":
        result_df = audit.of_table(create_df(spark, schema.RAW_FILES, files))
    else:
        result_df = audit.of_location(str(tmp_path))

    counts_df = result_df.drop("file_id", "kind", "file_token")
    assert to_multiset(counts_df) == to_multiset(
        (file[0], *summary) for file, summary in expected.items()
    )
    findings_df = audit.warehouse.read(FINDINGS)
    assert findings_df.count() == 11 and findings_df.dropna().count() == 6
    assert read_directory_files(tmp_path) == files_before


def test_manifest_selects_daily_files_and_pending_batches(spark):
    def make_daily_files(folder, token, kinds=manifest.KINDS):
        return [make_raw_file(folder, kind.file_name(token), "") for kind in kinds]

    invalid_names = [
        "Terminals_02022024.xlsx",
        "terminals_02022024.xlsx\n",
        "terminals_02022024_xlsx",
    ]
    invalid_names += [
        "terminals_٠٢٠٢٢٠٢٤.xlsx",
        "~$terminals_02022024.xlsx",
        "terminals_02022024.txt",
    ]
    files = [make_raw_file("b", name, "") for name in invalid_names] + make_daily_files(
        "b", "02022024", manifest.KINDS[::2]
    )
    files += [
        f
        for token in ("30012024", "01022024", "31012024", "31022024")
        for f in make_daily_files("b", token)
    ]
    files += (
        make_daily_files("a", "30012024")
        + make_daily_files("a", "01022024")
        + make_daily_files("c", "30012024")
    )
    daily_files_df = manifest.select_daily_files(
        create_df(spark, schema.RAW_FILES, files)
    )

    loaded_df = spark.sql("SELECT '30012024' AS file_token")
    assert to_multiset(
        manifest.get_batch_statuses(daily_files_df, loaded_df)
        .filter("folder = 'b'")
        .drop("folder")
    ) == to_multiset(
        [
            ("30012024", 3, "done", None),
            ("31012024", 3, "pending", 1),
            ("01022024", 3, "pending", 2),
            ("02022024", 2, "incomplete", None),
            ("31022024", 3, "bad_date", None),
        ]
    )
    folder_by_token = {
        row.file_token: row.folder
        for row in manifest.choose_folders(daily_files_df, "c").collect()
    }
    assert [
        folder_by_token[token] for token in ("30012024", "01022024", "02022024")
    ] == ["c", "a", None]


@pytest.fixture(scope="module")
def sample(data_root):
    folder = f"{data_root}/sf0.1"
    return folder, parse_feed_rows(read_dataset_table(folder, schema.RAW_FILES))


def test_sample_transaction_files(spark, sample, tmp_path):
    folder, feeds = sample
    records = feeds[schema.FEED_TRANSACTIONS]
    feed_dir = write_dataset(tmp_path, {schema.FEED_TRANSACTIONS: records})
    _, staged_rows = run_sql(feed_dir, get_query_sql(stage_transactions))
    expected = [
        (records[n]["folder"], records[n]["file_token"], *row)
        for n, _, *row in staged_rows
    ]
    assert expected and to_multiset(
        queries.read_transactions(spark, folder)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.read_terminals, schema.FEED_TERMINALS),
        (queries.read_blacklist, schema.FEED_BLACKLIST),
    ],
)
def test_sample_workbooks(spark, sample, query, table):
    folder, feeds = sample
    columns = ["folder", "file_token", "row_no", *table.columns]
    expected = [[row[name] for name in columns] for row in feeds[table]]
    assert expected and to_multiset(query(spark, folder)) == to_multiset(expected)


def test_sample_audit_counts_match_reference_reader(spark, sample):
    folder, feeds = sample
    expected = Counter(
        (row["folder"], kind.name, row["file_token"])
        for kind, rows in zip(manifest.KINDS, feeds.values())
        for row in rows
    )
    audit_rows = landing_audit(spark, folder).collect()
    assert len(audit_rows) == queries.file_manifest(spark, folder).count()
    for row in audit_rows:
        # The reference reader has no fallback date formats, so it skips blacklist rows
        # whose only value is a date in one of those formats.
        tolerance = row.other_format if row.kind == manifest.BLACKLIST_FILES.name else 0
        assert 0 <= row.records - expected[row[1:4]] <= tolerance


def test_rows_from_small_workbooks_are_combined_into_batches(monkeypatch):
    monkeypatch.setattr(workbooks, "_BATCH_ROWS", 40)
    workbook_bytes = [build_workbook([["id"], [f"a{n}"], [f"b{n}"]]) for n in range(50)]
    files = pa.record_batch(
        {"file_id": list(range(51)), "content": [*workbook_bytes, b""]}
    )
    batches = list(workbooks._parse_workbook_batches(["id"], iter([files])))
    assert [len(batch) for batch in batches] == [40, 40, 21]
    rows = (
        pa.Table.from_batches(batches)
        .select(["file_id", "texts", "reason"])
        .to_pylist()
    )
    expected = [(n, [f"{letter}{n}"], None) for n in range(50) for letter in "ab"]
    assert [tuple(row.values()) for row in rows] == [*expected, (50, None, "empty")]
