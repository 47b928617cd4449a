"""List, read, archive and restore files in a landing area on a shared file system.

Daily files are stored at the root or in folders of any depth and name, usually one per branch.
``folder`` is the path relative to the root. Spark's built-in file readers would list everything in
one process and skip empty files and folders named like ``_branch``. Instead, tasks list the folders
and read the bytes of only the requested files, which Spark then parses.
"""

from __future__ import annotations

import codecs
import io
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    left,
    lit,
    regexp_extract,
    replace,
    url_decode,
)

from fraudmart.operators.rows import union_by_name
from fraudmart.session import ship_package
from fraudmart.sources import delimited
from fraudmart.sources.manifest import FileKind, FileReadResult, repartition_files
from fraudmart.storage import files
from fraudmart.storage.dataset import stream_options
from fraudmart.storage.scratch import materialize

ARCHIVE_SUFFIX = ".backup"
SPLIT_BYTES = 8 << 20

_LISTING_SCHEMA = "folder string, file_name string, size_bytes bigint, is_file boolean"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_BATCH_SIZE = 10_000


class LandingArea:
    """The files under a root location. Raises ``FileNotFoundError`` if it doesn't exist."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = files.qualify_uri(spark, location)
        if not files.exists(self.root):
            raise FileNotFoundError(f"there is no landing area at {location}")
        ship_package(spark)

    def list_files(self) -> DataFrame:
        """Return a snapshot of every file's ``folder``, ``file_name`` and ``size_bytes``.

        Traversal is breadth-first: each level's folders are distributed across tasks, which list
        them one at a time.
        """
        folders_df = self.spark.sql("SELECT '' AS folder, '' AS file_name")
        levels = []
        while not folders_df.isEmpty():
            entries_df = repartition_files(folders_df).mapInArrow(
                partial(_list_folders, self.root), _LISTING_SCHEMA
            )
            levels.append(materialize(entries_df, "landed-files"))
            folders_df = levels[-1].filter("NOT is_file")
        return union_by_name(levels).filter("is_file").drop("is_file")

    def arrivals(self, kind: FileKind, files_per_batch: int | None = None) -> DataFrame:
        """Stream the files visible to Spark's file listing, with the ``list_files`` schema."""
        reader = self.spark.readStream.options(**stream_options(files_per_batch))
        reader = reader.options(recursiveFileLookup=True, pathGlobFilter=kind.glob)
        stream_df = reader.load(self.root, "binaryFile", _BINARY_FILE_SCHEMA)
        # The path is a URI, so a plus sign is literal and must not be decoded as a space.
        uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        depth = files.get_uri_path(self.root).count("/")
        folder_pattern = (
            rf"(?s)\A[^:]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/(?:(.*)/)?[^/]+\z"
        )
        folder = regexp_extract(uri, folder_pattern, 1).alias("folder")
        return stream_df.select(
            folder, "_metadata.file_name", col("length").alias("size_bytes")
        )

    def contents(self, files_df: DataFrame) -> DataFrame:
        """Read each listed file into a ``content`` column. Fails if a file no longer exists."""
        return self._fetch(
            repartition_files(files_df), lambda stream, file: stream.read()
        )

    def pieces(self, files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Split text files on line boundaries so that large files can be read in parallel.

        Each split's ``content`` starts with the file's header, so it parses as a standalone file.
        """
        offsets = expr(
            f"explode(sequence(0, greatest(size_bytes - 1, 0), {split_bytes}))"
        )
        splits_df = repartition_files(files_df.withColumn("start", offsets), "start")
        return self._fetch(splits_df, partial(_read_split, split_bytes)).drop("start")

    def read_delimited(
        self,
        files_df: DataFrame,
        columns: Sequence[str],
        split_bytes: int = SPLIT_BYTES,
    ) -> FileReadResult:
        """Parse the listed text files. Only headers are read to identify rejected files."""
        records_df = delimited.parse_delimited_files(
            self.pieces(files_df, split_bytes), columns
        )
        headers_df = self._fetch(
            repartition_files(files_df), lambda stream, file: _read_header(stream)
        )
        rejected_df = delimited.parse_delimited_files(headers_df, columns).drop(
            *columns
        )
        return FileReadResult(
            records_df.filter("refusal IS NULL").drop("refusal"),
            rejected_df.withColumnRenamed("refusal", "reason"),
        )

    def archive(self, files_df: DataFrame, location: str) -> None:
        """Move files to an archive, preserving the folder structure and appending ``.backup``."""
        target = files.qualify_uri(self.spark, location)
        _move_files(
            files_df, self.root, target, concat("file_name", lit(ARCHIVE_SUFFIX))
        )

    def _fetch(self, files_df: DataFrame, read: Callable) -> DataFrame:
        files_df = files_df.drop("size_bytes")
        schema = files_df.withColumn("content", lit(b"")).schema
        return files_df.mapInArrow(
            partial(_read_file_contents, self.root, read), schema
        )


def restore_archived_files(spark: SparkSession, archive: str, landing: str) -> int:
    """Restore all archived files under their original names and return the file count.

    An existing file with the same name is replaced, but a copy of it is kept in the same folder.
    """
    if not files.exists(files.qualify_uri(spark, archive)):
        return 0
    source = LandingArea(spark, archive)
    archived_df = source.list_files().filter(col("file_name").endswith(ARCHIVE_SUFFIX))
    original_name = left("file_name", F.length("file_name") - len(ARCHIVE_SUFFIX))
    _move_files(
        archived_df, source.root, files.qualify_uri(spark, landing), original_name
    )
    return archived_df.count()


def _move_files(
    files_df: DataFrame, source: str, target: str, new_name: Column
) -> None:
    moves = files_df.select("folder", "file_name", new_name.alias("new_name"))
    repartition_files(moves).foreachPartition(
        partial(_move_partition_files, source, target)
    )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folders = (
        posixpath.join(row["folder"], row["file_name"])
        for batch in batches
        for row in batch.to_pylist()
    )
    entries = (
        {
            "folder": path,
            "file_name": e.base_name,
            "size_bytes": e.size or 0,
            "is_file": e.is_file,
        }
        for path in folders
        for e in files.list_entries(posixpath.join(root, path))
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in batched(entries, _LISTING_BATCH_SIZE)
    )


def _read_file_contents(
    root: str, read: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, file in enumerate(batch.to_pylist(), start=1):
            fs, path = files.resolve_file_system(
                posixpath.join(root, file["folder"], file["file_name"])
            )
            with io.BufferedReader(fs.open_input_file(path), 1 << 16) as stream:
                contents.append(read(stream, file))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= SPLIT_BYTES or rows_read == len(batch):
                batch_slice = batch[rows_read - len(contents) : rows_read]
                yield batch_slice.append_column("content", pa.array(contents))
                contents, buffered_bytes = [], 0


def _read_header(stream: io.BufferedReader) -> bytes:
    return next(
        (line for line in stream if line.removeprefix(codecs.BOM_UTF8).strip(b"\r\n")),
        b"",
    )


def _read_split(length: int, stream: io.BufferedReader, file: dict) -> bytes:
    """Read the header and the data lines that begin within ``length`` bytes from ``start``."""
    header = _read_header(stream)
    end = file["start"] + length
    if file["start"] > stream.tell():
        stream.seek(file["start"] - 1)
        stream.readline()
    if stream.tell() >= end:
        return header
    return header + stream.read(end - 1 - stream.tell()) + stream.readline()


def _move_partition_files(source: str, target: str, moves: Iterable[Row]) -> None:
    for folder, file_name, new_name in moves:
        files.move(
            posixpath.join(source, folder, file_name),
            posixpath.join(target, folder, new_name),
        )
