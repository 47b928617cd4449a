"""A folder of input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fraudmart.schema import TIMESTAMP_TYPE, Table
from fraudmart.storage import files

log = logging.getLogger(__name__)

# Default last business date loaded into a dataset's ``dwh_*`` tables. Queries can override it.
LOADED_THROUGH = date(2024, 3, 28)


class TableReader(Protocol):
    """Interface for reading declared tables from a dataset, warehouse or snapshot."""

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in a folder, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the table's path. Raise on missing columns, which Spark would read as null."""
        path = f"{self.folder}/{table.name}.parquet"
        if (stored_types := self._types_in(path)) and (
            missing := set(table.columns) - stored_types.keys()
        ):
            raise ValueError(f"{path} lacks the columns {sorted(missing)}")
        return path

    def read(self, table: Table) -> DataFrame:
        """Read the table. Raise if it does not exist in the folder."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def read_with_times(self, table: Table) -> DataFrame:
        """Like ``read``, but preserve the time of date columns that are stored as timestamps."""
        stored_types = self._types_in(self.path(table)).items()
        timestamp_cols = {
            name for name, dtype in stored_types if pa.types.is_timestamp(dtype)
        }
        fields = (
            replace(f, type=TIMESTAMP_TYPE) if f.name in timestamp_cols else f
            for f in table.fields
        )
        return self.read(replace(table, fields=tuple(fields)))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly added files as a stream."""
        reader = self.spark.readStream.schema(table.ddl).options(
            **stream_options(files_per_batch)
        )
        # A glob lets the path match either a single file or a folder.
        return reader.parquet(self.path(table).removesuffix(".parquet") + "{.parquet}")

    def _types_in(self, path: str) -> dict[str, pa.DataType]:
        try:
            return files.read_parquet_column_types(files.qualify_uri(self.spark, path))
        except (OSError, ValueError) as error:
            # Spark supports file systems that Arrow doesn't, and reports corrupt files itself.
            log.warning("couldn't check the columns of %s: %s", path, error)
            return {}


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that include old files, which Spark skips by default."""
    rate_limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}
