"""Distributed reads and writes of a folder of WARC files and their index.

The index is a Parquet table with each record's file, offset, length, URL and payload digest. To
read records, select them in the index with any Spark filter or join. Their byte ranges are sorted,
and nearby ranges are coalesced into a single request.

The index is the source of truth for the archive's contents. Spark commits the index rows of only
one attempt per task, so orphan files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, nullif, when
from pyspark.sql.pandas.types import from_arrow_schema

from fraudmart.llm.steps import (
    Batches,
    map_batches,
    salted_join,
    settle,
    repartition_for_compute,
)
from fraudmart.llm.warc import records
from fraudmart.llm.warc.records import RESPONSE, REVISIT, Record
from fraudmart.operators.skew import lookup
from fraudmart.storage import files

_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
RECORDS_SCHEMA = pa.schema(_PAGE_FIELDS | {"payload": pa.binary()})
INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)

# Files are read in stripes of this size, each of which may be assigned to a different task.
_STRIPE_BYTES = 16 << 20
_BATCH_ROWS = 128


class Location(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


@dataclass(frozen=True)
class Archive:
    """WARC ``records`` and their ``index``, in a folder accessible to both Spark and PyArrow."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1 << 30,
        compression: int = 3,
    ) -> Archive:
        """Write a record for each row's ``page_id``, ``url`` and ``html`` to a new archive.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        minimum id becomes a response record and the others become revisit records. A null ``html``
        is an empty payload. Null ids and URLs read back as null, and spaces and control characters
        in a URL are percent-encoded. Duplicate rows are all written. Records are dated
        ``captured_at``, which defaults to now. A task rolls over to a new file after
        ``file_bytes``. Fails if the folder already has an index.
        """
        spark = pages.sparkSession
        archive = cls(spark, files.qualify_uri(spark, folder))
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        index = map_batches(
            _plan_records(pages, min_revisit_bytes),
            _write_files,
            from_arrow_schema(INDEX_SCHEMA),
            folder=f"{archive.folder}/records",
            date=date,
            file_bytes=file_bytes,
            compression=compression,
        )
        index.write.parquet(f"{archive.folder}/index")
        return archive

    @classmethod
    def adopt(cls, spark: SparkSession, folder: str) -> Archive:
        """Index externally written ``.warc.gz`` files in the folder's ``records`` directory.

        Each file is streamed once by one task. Every record must be a separate gzip member.
        """
        archive = cls(spark, files.qualify_uri(spark, folder))
        records_uri = f"{archive.folder}/records"
        warc_files = spark.read.load(
            records_uri, "binaryFile", pathGlobFilter="*.warc.gz"
        )
        file_names = warc_files.select("_metadata.file_name")
        index = map_batches(
            file_names,
            _index_files,
            from_arrow_schema(INDEX_SCHEMA),
            folder=records_uri,
        )
        index.write.parquet(f"{archive.folder}/index")
        return archive

    @property
    def index(self) -> DataFrame:
        """The index table, with one row per record and the columns of ``INDEX_SCHEMA``."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(
        self,
        selection: DataFrame | None = None,
        max_gap: int = 64 << 10,
        max_read: int = 8 << 20,
    ) -> DataFrame:
        """Read the records for the selected index rows (all by default) as ``RECORDS_SCHEMA``.

        Every value comes from the files, and payloads are verified against their digests. A request
        spans gaps of up to ``max_gap`` bytes, and exceeds ``max_read`` only for a single record.
        """
        locations = (self.index if selection is None else selection).select(
            *Location._fields
        )
        striped = repartition_for_compute(
            locations, "file", expr(f"offset DIV {_STRIPE_BYTES}")
        )
        return map_batches(
            striped.sortWithinPartitions("file", "offset"),
            _read_files,
            from_arrow_schema(RECORDS_SCHEMA),
            folder=f"{files.qualify_uri(self.spark, self.folder)}/records",
            max_gap=max_gap,
            max_read=max_read,
        )

    def pages(self, selection: DataFrame | None = None) -> DataFrame:
        """Return the ``page_id``, ``url`` and ``html`` of the selected responses and revisits."""
        selection = self.index if selection is None else selection
        selection = selection.where(col("record_type").isin(RESPONSE, REVISIT))
        responses = self.index.where(col("record_type") == RESPONSE)
        matched_responses = responses.join(
            selection.select("payload_digest").distinct(), "payload_digest"
        )
        payloads = self.read(matched_responses.dropDuplicates(["payload_digest"]))
        payloads = payloads.selectExpr(
            "payload_digest", "make_valid_utf8(string(payload)) AS html"
        )
        joined = salted_join(
            selection, payloads, "payload_digest", "left", row_id="file, offset"
        )
        return joined.select("page_id", "url", "html")


def coalesce_reads(
    locations: Iterable[Location], max_gap: int, max_read: int
) -> Iterator[list[Location]]:
    """Group one file's sorted locations so that each group is fetched by a single range request."""
    group: list[Location] = []
    for location in locations:
        if group and (
            location.offset - group[-1].end > max_gap
            or location.end - group[0].offset > max_read
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    records_df = pages.selectExpr(
        "bigint(page_id)",
        "string(url)",
        "binary(coalesce(string(html), '')) AS payload",
    ).selectExpr(
        "*",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    originals = (
        records_df.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(expr("if(count(*) > 1, min(page_id), NULL) AS original"))
        .where("original IS NOT NULL")
    )
    records_df = lookup(
        records_df,
        settle(originals, "originals"),
        "payload_digest",
        "left",
        row_id="page_id",
    )
    is_response = col("refers_to").isNull()
    return (
        records_df.withColumn("refers_to", nullif("original", "page_id"))
        .withColumn("record_type", when(is_response, RESPONSE).otherwise(REVISIT))
        .withColumn("payload", when(is_response, col("payload")))
        .select(*RECORDS_SCHEMA.names)
    )


def _write_files(
    batches: Batches, folder: str, date: str, file_bytes: int, compression: int
) -> Batches:
    fs, path = files.resolve_file_system(folder)
    pending_records = map(Record._make, _batches_to_rows(batches))

    def write_and_index_records() -> Iterator[tuple]:
        for first_record in pending_records:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{file_name}", compression=None
            ) as stream:
                for record in chain([first_record], pending_records):
                    record = record._replace(url=records.clean_url(record.url))
                    member = records.encode(record, date, compression)
                    yield *record[: len(_PAGE_FIELDS)], file_name, stream.tell(), len(
                        member
                    )
                    stream.write(member)
                    if stream.tell() >= file_bytes:
                        break

    return _rows_to_batches(write_and_index_records(), INDEX_SCHEMA)


def _index_files(batches: Batches, folder: str) -> Batches:
    fs, path = files.resolve_file_system(folder)

    def iter_index_rows() -> Iterator[tuple]:
        for file_name in (
            unquote(encoded_name) for (encoded_name,) in _batches_to_rows(batches)
        ):
            location = Location(file_name, 0, 0)
            with fs.open_input_stream(
                f"{path}/{file_name}", compression=None
            ) as stream:
                for member in records.iter_gzip_members(stream):
                    location = Location(file_name, location.end, len(member))
                    yield *_decode_record(member, location.offset, location)[
                        : len(_PAGE_FIELDS)
                    ], *location

    return _rows_to_batches(iter_index_rows(), INDEX_SCHEMA)


def _read_files(batches: Batches, folder: str, max_gap: int, max_read: int) -> Batches:
    fs, path = files.resolve_file_system(folder)

    def fetch_records() -> Iterator[Record]:
        for file_name, locations in groupby(
            map(Location._make, _batches_to_rows(batches)), attrgetter("file")
        ):
            with fs.open_input_file(f"{path}/{file_name}") as stream:
                for group in coalesce_reads(locations, max_gap, max_read):
                    start = group[0].offset
                    content = stream.read_at(group[-1].end - start, start)
                    yield from (
                        _decode_record(content, start, location) for location in group
                    )

    return _rows_to_batches(fetch_records(), RECORDS_SCHEMA)


def _decode_record(content: bytes, start: int, location: Location) -> Record:
    try:
        return records.decode(content[location.offset - start : location.end - start])
    except ValueError as error:
        raise ValueError(
            f"{location.file} is damaged at {location.offset}: {error}"
        ) from error


def _batches_to_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from zip(
                *batch.slice(start, _BATCH_ROWS).to_pydict().values(), strict=True
            )


def _rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    for chunk in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), schema=schema)
