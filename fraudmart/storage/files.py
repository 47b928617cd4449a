"""File system operations that Spark's readers and writers don't provide.

These use Arrow's file systems, so they also work on executors and support local and mounted disks,
HDFS and object stores. No operation discards file contents.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from functools import cache

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(//(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Resolve a location as Spark does, returning a fully qualified URI with a normalized path."""
    location = str(location)
    if not _URI_PATTERN.fullmatch(location):
        default_fs = _default_file_system(spark)
        if default_fs.startswith("file:"):
            location = f"file://{posixpath.abspath(location)}"
        elif location.startswith("/"):
            location = default_fs + location
        else:
            raise ValueError(
                f"{location!r} must be an absolute path or a URI on {default_fs}"
            )
    parts = _URI_PATTERN.fullmatch(location)
    path = posixpath.normpath("/" + parts["path"].lstrip("/")).rstrip("/")
    return f"{parts['scheme']}://{parts['authority'] or ''}{path}"


@cache
def _default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


def get_uri_path(uri: str) -> str:
    """Return the path of a URI, without its scheme and authority."""
    return _URI_PATTERN.fullmatch(uri)["path"]


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a URI and the path within it."""
    parts = _URI_PATTERN.fullmatch(uri)
    file_system, prefix = _connect(parts["scheme"], parts["authority"] or "")
    return file_system, prefix + parts["path"]


@cache
def _connect(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    file_system, prefix = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, prefix.rstrip("/")


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at the URI."""
    file_system, path = resolve_file_system(uri)
    return file_system.get_file_info(path).type != fs.FileType.NotFound


def list_entries(folder: str) -> list[fs.FileInfo]:
    """List a folder's entries non-recursively. Return an empty list if it doesn't exist."""
    file_system, path = resolve_file_system(folder)
    return file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))


def read_parquet_column_types(uri: str) -> dict[str, pa.DataType]:
    """Map lowercase column names to Parquet footer types. For a folder, use its first file."""
    file_system, path = resolve_file_system(uri)
    if file_system.get_file_info(path).is_file:
        return {
            f.name.lower(): f.type
            for f in parquet.read_schema(path, filesystem=file_system)
        }
    visible_names = (
        e.base_name for e in list_entries(uri) if not e.base_name.startswith(("_", "."))
    )
    for name in visible_names:
        if column_types := read_parquet_column_types(f"{uri}/{name}"):
            partition_col, is_partition, _ = name.lower().partition("=")
            return (
                column_types | {partition_col: pa.string()}
                if is_partition
                else column_types
            )
    return {}


def read_bytes(uri: str) -> bytes:
    """Read a small file into memory."""
    file_system, path = resolve_file_system(uri)
    with file_system.open_input_file(path) as stream:
        return stream.read()


def create(uri: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, path = resolve_file_system(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    if exists(uri):
        raise FileExistsError(uri)
    file_system.move(temp_path, path)


def move(source: str, target: str) -> None:
    """Move a file within one file system. Idempotent, so task retries are safe.

    An existing target is backed up in the same folder, with ``.replaced-`` and a random suffix
    appended to its name.
    """
    if not exists(source):
        return
    source_fs, source_path = resolve_file_system(source)
    target_fs, target_path = resolve_file_system(target)
    if not source_fs.equals(target_fs):
        raise ValueError(f"{source} and {target} are on different file systems")
    source_fs.create_dir(posixpath.dirname(target_path))
    if exists(target):
        source_fs.copy_file(target_path, f"{target_path}.replaced-{uuid.uuid4().hex}")
    source_fs.move(source_path, target_path)
