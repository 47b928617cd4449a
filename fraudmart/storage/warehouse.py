"""Versioned Parquet tables with atomic multi-table commits.

Spark commits each write separately, but a daily load updates a dozen tables. Every write therefore
goes to a new folder, and a numbered JSON manifest in ``_versions`` records each table's definition
and folders. Creating the manifest commits the load. Readers never see uncommitted data, and a
failed load leaves only orphaned folders. A single writer at a time is assumed.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from fraudmart.operators.rows import union_by_name
from fraudmart.schema import REASON, Table
from fraudmart.storage import files
from fraudmart.storage.scratch import new_scratch_folder

# Maps table names to data folders: paths relative to the warehouse root, or URIs if attached.
Folders = dict[str, list[str]]

_FOLDER_NAME_PATTERN = re.compile(r"([0-9]{8,})-[0-9a-f]{12}")


@dataclass
class Snapshot:
    """A view of all tables as of one version.

    Jobs persist state between runs in ``notes`` and track read progress in ``bookmarks``.
    """

    spark: SparkSession
    root: str
    version: int = 0
    folders: Folders = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    bookmarks: dict[str, Folders] = field(default_factory=dict)
    definitions: dict[str, Any] = field(default_factory=dict)

    def table(self, name: str) -> Table:
        """Return the stored table definition. Raise if the table or its definition is missing."""
        if name not in self.folders or name not in self.definitions:
            raise LookupError(f"the warehouse at {self.root} has no table {name}")
        return Table.from_definitions(name, self.definitions)

    def exists(self, table: Table) -> bool:
        return table.name in self.folders

    def has_files(self, table: Table) -> bool:
        """Check for data folders without a Spark job. A table with files may still have no rows."""
        return bool(self.folders.get(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        if not self.has_files(table):
            null_exprs = [
                f"CAST(NULL AS {f.type}) AS {f.name}" for f in table.stored_fields
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        folders = self.folders[table.name]
        managed_paths = [
            f"{self.root}/{folder}" for folder in folders if ":" not in folder
        ]
        # Attached files may be partitioned, and Spark can't read two layouts in one scan.
        path_groups = [[uri] for uri in folders if ":" in uri] + [managed_paths]
        dfs = (
            self.spark.read.schema(table.ddl).parquet(*paths)
            for paths in path_groups
            if paths
        )
        return union_by_name(dfs).selectExpr(*table.stored_columns)

    def at(self, bookmark: str) -> Snapshot:
        """Return the tables as of a bookmark. All are empty if the bookmark doesn't exist."""
        return self._view(self.bookmarks.get(bookmark, {}))

    def minus(self, other: Snapshot) -> Snapshot:
        """Return a view of each table that excludes the folders it has in ``other``."""
        folders = {
            name: sorted(set(table_folders) - set(other.folders.get(name, [])))
            for name, table_folders in list(self.folders.items())
        }
        return self._view(folders)

    def parts(self, table: Table) -> list[Snapshot]:
        """Return a separate view for each write that makes up the table."""
        return [
            self._view({table.name: [folder]})
            for folder in self.folders.get(table.name, [])
        ]

    def _view(self, folders: Folders) -> Snapshot:
        return Snapshot(self.spark, self.root, folders=folders)


class Draft(Snapshot):
    """The next, uncommitted version. It reads its own writes, which other readers can't see.

    Different tables may be written from different threads.
    """

    def create(self, table: Table) -> None:
        """Register an empty table and its definition if they don't already exist."""
        self.folders.setdefault(table.name, [])
        self.definitions.setdefault(table.name, table.definition())

    def truncate(self, table: Table) -> None:
        self.create(table)
        self.folders[table.name] = []

    def discard(self, part: Snapshot) -> None:
        """Remove a write returned by ``parts`` from its table."""
        for name, folders in part.folders.items():
            self.folders[name] = [
                folder for folder in self.folders[name] if folder not in folders
            ]

    def bookmark(self, name: str, tables: Iterable[Table]) -> None:
        """Record the current state of the given tables for later reads with ``at``."""
        self.bookmarks[name] = {
            t.name: list(self.folders.get(t.name, [])) for t in tables
        }

    def attach(self, table: Table, location: str) -> None:
        """Attach external Parquet files to an empty table without copying or modifying them."""
        uri = files.qualify_uri(self.spark, location)
        if self.has_files(table):
            raise ValueError(f"{table.name} already has rows")
        if not files.exists(uri):
            raise FileNotFoundError(location)
        self.create(table)
        self.folders[table.name] = [uri]

    def append(
        self, table: Table, df: DataFrame, quarantine: Table | None = None
    ) -> Snapshot:
        """Append rows to a table and return a view of only the appended data.

        If ``quarantine`` is given, rows with a non-null ``reason`` are routed to that table in the
        same pass. Lineage columns missing from ``df`` are read back as null.
        """
        written = self._write(table, df, quarantine)
        self._add(written)
        return written

    def replace(
        self, table: Table, df: DataFrame, quarantine: Table | None = None
    ) -> Snapshot:
        """Like ``append``, but overwrite the table. ``df`` may be derived from the same table."""
        written = self._write(table, df, quarantine)
        self.truncate(table)
        self._add(written)
        return written

    def _add(self, written: Snapshot) -> None:
        for name, folders in written.folders.items():
            self.folders.setdefault(name, []).extend(folders)

    def _write(self, table: Table, df: DataFrame, quarantine: Table | None) -> Snapshot:
        for target in filter(None, (table, quarantine)):
            self.create(target)
        folder = f"{table.name}/{self.version:08d}-{uuid.uuid4().hex[:12]}"
        input_cols = df.columns
        fields = [*table.fields, *(f for f in table.lineage if f.name in input_cols)]
        fields += quarantine.fields if quarantine else ()
        cast_exprs = {f.name: f"CAST({f.name} AS {f.type}) AS {f.name}" for f in fields}
        df = df.selectExpr(*cast_exprs.values())
        if not quarantine:
            df.write.parquet(f"{self.root}/{folder}")
            return self._view({table.name: [folder]})

        flagged_df = df.withColumn("refused", isnotnull(REASON.name))
        flagged_df.write.partitionBy("refused").parquet(f"{self.root}/{folder}")
        partition_paths = {
            table.name: f"{folder}/refused=false",
            quarantine.name: f"{folder}/refused=true",
        }
        return self._view(
            {
                name: [path] if files.exists(f"{self.root}/{path}") else []
                for name, path in partition_paths.items()
            }
        )


class Warehouse:
    """A collection of versioned tables under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = files.qualify_uri(spark, location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent view of all tables as of ``version``, defaulting to the latest."""
        if version is None:
            names = [
                entry.base_name
                for entry in files.list_entries(f"{self.root}/_versions")
            ]
            versions = [
                name.removesuffix(".json") for name in names if name.endswith(".json")
            ]
            version = max(map(int, versions), default=0)
        if not version:
            return Snapshot(self.spark, self.root)
        state = json.loads(files.read_bytes(self._version_file(version)))
        return Snapshot(self.spark, self.root, version, **state)

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of the table."""
        return self.snapshot().read(table)

    def draft(self) -> Draft:
        """Start a draft of the next version. It has no effect until committed with ``publish``."""
        latest = self.snapshot()
        return Draft(
            self.spark, self.root, latest.version + 1, **_snapshot_to_dict(latest)
        )

    def publish(self, draft: Draft) -> None:
        """Commit a draft's changes atomically. Raise if another writer committed first."""
        state = _snapshot_to_dict(draft)
        if state != _snapshot_to_dict(self.snapshot(draft.version - 1)):
            files.create(
                self._version_file(draft.version), json.dumps(state, indent=1).encode()
            )

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft and commit it if the block exits without an exception."""
        draft = self.draft()
        yield draft
        self.publish(draft)

    def stale_folders(self) -> list[str]:
        """List the folders used only by earlier versions or left behind by failed loads.

        This does not delete them. They are safe to delete once no reader uses an earlier version.
        """
        latest = self.snapshot()
        referenced_folders = {
            folder.partition("/refused=")[0]
            for folders in (latest.folders, *latest.bookmarks.values())
            for folder in chain.from_iterable(folders.values())
        }
        # Folder names start with their version. Skip later versions, whose load may be in progress.
        written_folders = {
            f"{table}/{entry.base_name}"
            for table in latest.folders
            for entry in files.list_entries(f"{self.root}/{table}")
            if (match := _FOLDER_NAME_PATTERN.fullmatch(entry.base_name))
            and int(match[1]) <= latest.version
        }
        return sorted(
            f"{self.root}/{folder}" for folder in written_folders - referenced_folders
        )

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"


def _snapshot_to_dict(snapshot: Snapshot) -> dict[str, Any]:
    field_names = ("folders", "notes", "bookmarks", "definitions")
    return {name: getattr(snapshot, name) for name in field_names}
