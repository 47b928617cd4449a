"""Merge staged rows into the four dimension tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lit

from fraudmart.functions.columns import not_null_sql
from fraudmart.functions.times import timestamp_ntz_literal
from fraudmart.operators import merge
from fraudmart.operators.rows import union_by_name
from fraudmart.operators.selective import selective_lookup
from fraudmart.plans import staging
from fraudmart.schema import CHANGE_LOGS, QUARANTINE, TIMESTAMP_TYPE, Table
from fraudmart.session import run_concurrently
from fraudmart.sources.extract import SOURCES, Source, SourceRows
from fraudmart.storage.dataset import TableReader
from fraudmart.storage.warehouse import Draft, Snapshot


def merge_into(
    draft: Draft,
    table: Table,
    staged_df: DataFrame,
    load_time: Column,
    check_parents: bool = True,
) -> None:
    """Upsert the staged rows that satisfy the table's constraints, and quarantine the rest.

    Only existing rows that match a staged key are compared. Changed rows are logged in
    ``CHANGE_LOGS``, and if there are none the dimension isn't rewritten. ``load_time`` may vary
    by row to apply several loads at once, oldest first.
    """
    parent_dfs = _read_parent_tables(draft, table) if check_parents else {}
    if (
        merged_df := _merge_dimension(draft, table, staged_df, load_time, parent_dfs)
    ) is not None:
        draft.replace(table, merged_df)


def sync_sources(
    draft: Draft, sources: SourceRows, load_time: datetime, inclusive: bool = False
) -> None:
    """Extract, stage and merge the changed clients, accounts and cards, parent tables first.

    Once all changes are computed, the dimensions are rewritten concurrently.
    """
    staging.stage_sources(draft, sources, load_time, inclusive)
    pending_writes: dict[Table, DataFrame] = {}
    for source in SOURCES:
        if source in sources and draft.has_files(source.staging):
            table, staged_df = source.dimension, draft.read(source.staging)
            parent_dfs = _read_parent_tables(draft, table)
            parent_dfs |= {
                foreign_key: pending_writes[p]
                for foreign_key, p in table.parents.items()
                if p in pending_writes
            }
            merged_df = _merge_dimension(
                draft, table, staged_df, timestamp_ntz_literal(load_time), parent_dfs
            )
            if merged_df is not None:
                pending_writes[table] = merged_df
    run_concurrently(
        draft.spark,
        *(partial(draft.replace, *rewrite) for rewrite in pending_writes.items()),
    )


def _read_parent_tables(snapshot: Snapshot, table: Table) -> dict[str, DataFrame]:
    return {
        foreign_key: snapshot.read(parent)
        for foreign_key, parent in table.parents.items()
    }


def _merge_dimension(
    draft: Draft,
    table: Table,
    staged_df: DataFrame,
    load_time: Column,
    parent_dfs: dict[str, DataFrame],
) -> DataFrame | None:
    """Log changed and rejected rows, and return the merged dimension, or None if unchanged."""
    (key,), target_df = table.key, draft.read(table)
    source_df = merge.prepare_merge_source(staged_df, table, load_time)
    validated_df = merge.validate_staged_rows(source_df, table, parent_dfs)
    keys_df = staged_df.select(key).filter(length(key) <= table.widths[key])
    matched_df = selective_lookup(target_df, keys_df, key, "left_semi", row_id=key)
    changes_df = merge.compute_scd1_changes(
        matched_df, validated_df.filter("reason IS NULL"), table
    )
    rejected_df = merge.get_rejected_rows(source_df, validated_df, table)
    appended = draft.append(
        CHANGE_LOGS[table], union_by_name([changes_df, rejected_df]), QUARANTINE[table]
    )
    if not appended.has_files(CHANGE_LOGS[table]):
        return None
    return merge.apply_changes(target_df, appended.read(CHANGE_LOGS[table]), table)


def get_sync_outcomes(
    before: TableReader, after: Snapshot, source: Source
) -> DataFrame:
    """Return the sync outcome for each key staged from a source.

    The ``outcome`` is ``inserted``, ``updated``, ``unchanged`` or the quarantine reason.
    """
    table = source.dimension
    staged_df = after.read(source.staging).filter(not_null_sql(*table.key))
    source_df = merge.prepare_merge_source(
        staged_df, table, lit(None).cast(TIMESTAMP_TYPE)
    )
    validated_df = merge.validate_staged_rows(
        source_df, table, _read_parent_tables(after, table)
    )
    classified_df = merge.classify_key_changes(
        before.read(table), validated_df, table
    ).filter("change_kind != 'absent'")
    outcomes_df = classified_df.selectExpr(
        f"'{source.name}' AS source_table",
        f"{table.key[0]} AS record_key",
        "coalesce(reason, change_kind) AS outcome",
    )
    return outcomes_df.replace(
        {"new": "inserted", "changed": "updated"}, subset="outcome"
    )
