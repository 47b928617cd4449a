"""Pre-load audit of every daily file in the landing area."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from fraudmart.functions.columns import first_matching_label
from fraudmart.functions.parsing import parse_timestamp
from fraudmart.operators.constraints import has_null_key, exceeds_column_width
from fraudmart.operators.rows import union_by_name
from fraudmart.plans.facts import validate_blacklist
from fraudmart.schema import (
    BLACKLIST,
    FEED_TRANSACTIONS,
    MANIFEST,
    REASON,
    TERMINALS,
    Field,
    Table,
)
from fraudmart.session import run_concurrently
from fraudmart.sources import delimited, feeds, manifest, workbooks
from fraudmart.sources.landing import LandingArea
from fraudmart.sources.manifest import (
    BLACKLIST_FILES,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    FileKind,
)
from fraudmart.storage.scratch import materialize
from fraudmart.storage.warehouse import Warehouse

_COUNT_COLUMNS = ("records", "invalid", "other_format", "undated")
_LINEAGE_COLUMNS = ("file_id", "folder", "file_name")

AUDIT = Table(
    "landing_audit",
    (
        *MANIFEST.fields[:4],
        Field("status"),
        *(Field(name, "bigint") for name in _COUNT_COLUMNS),
    ),
    key=MANIFEST.key,
)
# One row per invalid record (as JSON) or rejected file (with a null record).
FINDINGS = Table(
    "landing_findings",
    (*MANIFEST.fields[:2], Field("file_name"), REASON, Field("record")),
)


@dataclass(frozen=True)
class LandingAudit:
    """Parses files as a load would, and writes ``AUDIT`` and ``FINDINGS`` to a warehouse.

    ``time_formats`` and ``date_formats`` are additional Spark datetime patterns to accept for
    transaction timestamps and blacklist dates, respectively. No file is moved or modified.
    """

    warehouse: Warehouse
    time_formats: Sequence[str] = ()
    date_formats: Sequence[str] = ()

    def of_location(self, location: str) -> DataFrame:
        """Audit a landing area. Each ``file_id`` is a hash of the file's relative path."""
        landing = LandingArea(self.warehouse.spark, location)
        files = landing.list_files().withColumn(
            "file_id", xxhash64("folder", "file_name")
        )
        contents = {
            kind: landing.contents(files.filter(kind.matches()))
            for kind in manifest.KINDS
        }
        contents[TRANSACTION_FILES] = landing.pieces(
            files.filter(TRANSACTION_FILES.matches())
        )
        return self._write(files, contents)

    def of_table(self, raw_files: DataFrame) -> DataFrame:
        """Audit files stored in a table with a ``content`` column."""
        files = raw_files.select(*_LINEAGE_COLUMNS, "content")
        contents = {
            kind: manifest.repartition_files(files.filter(kind.matches()))
            for kind in manifest.KINDS
        }
        return self._write(files.withColumn("size_bytes", length("content")), contents)

    def _write(
        self, files: DataFrame, contents: dict[FileKind, DataFrame]
    ) -> DataFrame:
        audit_records = run_concurrently(
            self.warehouse.spark,
            lambda: materialize(
                self._transactions(contents[TRANSACTION_FILES]), "judged-records"
            ),
            lambda: self._terminals(contents[TERMINAL_FILES]),
            lambda: self._listings(contents[BLACKLIST_FILES]),
        )
        audit_records = union_by_name(audit_records)
        file_stats = audit_records.groupBy("file_id").agg(
            F.max("refusal").alias("refusal"),
            count_if(isnull("refusal")).alias("records"),
            count("reason").alias("invalid"),
            expr("count_if(dating = 'other_format') AS other_format"),
            expr("count_if(dating = 'undated') AS undated"),
        )
        # A text file containing only newlines has a nonzero size but no header.
        status = expr(
            "CASE WHEN size_bytes = 0 THEN 'empty' WHEN refusal = 'empty' THEN 'bad_header'"
            " ELSE coalesce(refusal, 'ok') END"
        )
        audit = manifest.select_daily_files(files).join(file_stats, "file_id", "left")
        audit = audit.withColumn("status", status).fillna(0, subset=_COUNT_COLUMNS)
        findings = audit_records.withColumn("reason", coalesce("refusal", "reason"))
        with self.warehouse.change() as txn:
            run_concurrently(
                txn.spark,
                lambda: txn.replace(AUDIT, audit),
                lambda: txn.replace(FINDINGS, findings.filter("reason IS NOT NULL")),
            )
        return txn.read(AUDIT)

    def _transactions(self, files: DataFrame) -> DataFrame:
        parsed_df = delimited.parse_delimited_files(
            files, FEED_TRANSACTIONS.columns
        ).withColumns(
            {
                "written": struct(*FEED_TRANSACTIONS.columns),
                "is_usual": parse_timestamp(col("transaction_date")).isNotNull(),
            }
        )
        cleaned_df = feeds.clean_transactions(parsed_df, self.time_formats)
        return _build_audit_records(
            cleaned_df, col("written"), _classify_date_format("trans_date")
        )

    def _terminals(self, files: DataFrame) -> DataFrame:
        parsed_df = workbooks.read_terminal_workbooks(files).together()
        reasons = {
            "null_key": has_null_key(TERMINALS),
            "too_long": exceeds_column_width(TERMINALS),
        }
        validated_df = parsed_df.withColumn("reason", first_matching_label(reasons))
        record = struct("row_no", *TERMINALS.key, *TERMINALS.attributes)
        return _build_audit_records(validated_df, record, lit(None).cast("string"))

    def _listings(self, files: DataFrame) -> DataFrame:
        parsed_df = workbooks.read_blacklist_workbooks(
            files, self.date_formats
        ).together()
        validated_df = validate_blacklist(feeds.clean_blacklist(parsed_df))
        return _build_audit_records(
            validated_df,
            struct("row_no", *BLACKLIST.columns),
            _classify_date_format("entry_dt"),
        )


def _classify_date_format(column: str) -> Column:
    return first_matching_label(
        {"undated": isnull(column), "other_format": ~col("is_usual")}
    )


def _build_audit_records(
    df: DataFrame, record: Column, date_status: Column
) -> DataFrame:
    """Return each rejected file's ``refusal``, or each record's ``dating`` and error ``reason``."""
    is_record = isnull("refusal")
    return df.select(
        *_LINEAGE_COLUMNS,
        "refusal",
        when(is_record, col("reason")).alias("reason"),
        when(is_record, date_status).alias("dating"),
        when(is_record & isnotnull("reason"), to_json(record)).alias("record"),
    )
