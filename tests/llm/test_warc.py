from __future__ import annotations

import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from fraudmart.llm import queries
from fraudmart.llm.warc.archive import Archive, Location, coalesce_reads
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, sample
from tests.support.tables import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def reference_warc_records(pages):
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_fields)
        )
    return records


def test_query_round_trips_all_pages(spark, data_root):
    pages = [tuple(page.values()) for page in sample(data_root, "pages")]
    assert to_multiset(
        queries.warc_round_trip(spark, f"{data_root}/sf0.01")
    ) == to_multiset(reference_warc_records(pages))


def test_round_trip_preserves_duplicate_and_edge_case_pages(
    spark, as_if_large, tmp_path
):
    # The last payload is crafted to look like the start of another record.
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ] * 2
    bodies += [generate_text(1, 40)] * 300
    pages = [
        (900 - n, f"https://example.org/é/{n}", body) for n, body in enumerate(bodies)
    ]
    pages += [
        (None, None, generate_text(1, 40)),
        (None, "", generate_text(2, 40)),
        pages[-1],
        (-3, None, None),
    ]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS original"
    )
    archive = Archive.write(pages_df, str(tmp_path / "an archive"), file_bytes=3_000)
    assert archive.index.select("file").distinct().count() > 20
    assert to_multiset(archive.read().select(METADATA_COLUMNS)) == to_multiset(
        reference_warc_records(pages)
    )
    assert to_multiset(archive.index.select(METADATA_COLUMNS)) == to_multiset(
        reference_warc_records(pages)
    )
    assert to_multiset(archive.pages()) == to_multiset(
        (*page[:2], page[2] or "") for page in pages
    )
    selected_df = archive.pages(archive.index.filter("url LIKE '%/100'"))
    assert to_multiset(selected_df) == to_multiset([pages[100]])


def test_writes_valid_warc_and_decodes_only_selected_ranges(spark, tmp_path):
    pages = [
        (1, "http://a.example/x y\r\nZ: 1", "<p>" * 40),
        (2, "http://b.example", "<p>" * 40),
    ]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1)
    archive = Archive.write(
        pages_df, str(tmp_path), datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    )
    response, revisit = archive.index.orderBy("page_id").collect()
    warc_path = tmp_path / "records" / response.file
    content = warc_path.read_bytes()
    header, block = gzip.decompress(content[: response.length]).split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert (
        b"WARC-Date: 2024-05-06T07:08:09Z" in header
        and b"/x%20y%0D%0AZ:%201\r\n" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK") and block.endswith(b"<p>\r\n\r\n")
    assert b"<p>" not in gzip.decompress(content[revisit.offset :])

    # Corrupt the first record, and add a truncated orphan file to simulate a failed task.
    warc_path.write_bytes(content[:40] + bytes(20) + content[60:])
    warc_path.with_name("abandoned.warc.gz").write_bytes(content[:-9])
    assert to_multiset(
        archive.read(archive.index.filter("page_id = 2")).select("page_id")
    ) == to_multiset([(2,)])
    with pytest.raises(PythonException, match="is damaged at 0"):
        archive.read().collect()
    with pytest.raises(AnalysisException, match="already exists"):
        Archive.write(pages_df, str(tmp_path))


def test_indexes_and_reads_third_party_warc_files(spark, tmp_path):
    def build_record(record_type, block, *headers):
        lines = [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *headers,
            f"Content-Length: {len(block)}",
        ]
        return gzip.compress("\r\n".join([*lines, "", block, "", ""]).encode())

    # The digest is a dummy value.
    common_headers = "Content-Type: application/http", "WARC-Payload-Digest: sha1:AB"
    body = generate_text(1, 90_000)
    members = [
        build_record("warcinfo", "software: any"),
        build_record(
            "response",
            f"HTTP/1.1 200 OK\r\n\r\n{body}",
            "WARC-Target-URI: http://a",
            *common_headers,
        ),
        build_record("revisit", "", "WARC-Target-URI: http://b", *common_headers),
    ]
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "crawl 1.warc.gz").write_bytes(b"".join(members))
    archive = Archive.adopt(spark, str(tmp_path))
    assert [row.length for row in archive.index.orderBy("offset").collect()] == [
        *map(len, members)
    ]
    assert to_multiset(archive.pages()) == to_multiset(
        [(None, "http://a", body), (None, "http://b", body)]
    )


def test_coalesces_nearby_byte_ranges():
    ranges = [
        (0, 10),
        (10, 10),
        (25, 10),
        (41, 10),
        (51, 30),
        (81, 20),
        (101, 90),
        (191, 1),
    ]
    reads = coalesce_reads(
        (Location("f", *byte_range) for byte_range in ranges), max_gap=5, max_read=50
    )
    offsets = [[location.offset for location in read] for read in reads]
    assert offsets == [[0, 10, 25], [41, 51], [81], [101], [191]]


def test_handles_empty_input(spark, tmp_path):
    archive = Archive.write(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert archive.read().isEmpty() and archive.pages().isEmpty()
