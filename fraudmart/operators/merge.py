"""Dimension maintenance: validation of incoming rows, SCD Type 1 upserts and SCD Type 2 history.

Attributes are compared as structs, so string comparisons are exact and equality is null-safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, isnull, lag, lead, row_number, when

from fraudmart.functions.columns import any_of, first_matching_label
from fraudmart.operators.constraints import has_null_key, exceeds_column_width
from fraudmart.operators.rows import union_by_name, filter_new_rows
from fraudmart.operators.skew import SkewProfile
from fraudmart.schema import Table


def _attributes_struct_expr(table: Table) -> str:
    return f"struct({', '.join(table.attributes)})"


def _unpack_attribute_exprs(table: Table, struct_col: str) -> list[str]:
    return [f"{struct_col}.{name} AS {name}" for name in table.attributes]


def _row_id_expr(table: Table) -> str:
    return f"struct({', '.join(table.key)}, load_dt) AS identity"


def prepare_merge_source(df: DataFrame, table: Table, load_time: Column) -> SkewProfile:
    """Add ``load_time`` and a row ID, and prepare for joins on skewed primary or foreign keys."""
    source = df.withColumn("load_dt", load_time).selectExpr("*", _row_id_expr(table))
    return SkewProfile(source, ", ".join([*table.key, *table.attributes]))


def deduplicate_by_key(
    df: DataFrame, table: Table, extra_key_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key and ``extra_key_cols``, setting ``conflict`` where attributes differ.

    Duplicates conflict exactly when their minimum and maximum differ, so one aggregate with partial
    aggregation before the shuffle is enough, however many rows a key has.
    """
    attrs_expr = _attributes_struct_expr(table)
    min_max = df.groupBy(*table.key, *extra_key_cols).agg(
        expr(f"min({attrs_expr}) AS low"), expr(f"max({attrs_expr}) AS high")
    )
    return min_max.selectExpr(
        *table.key,
        *extra_key_cols,
        *_unpack_attribute_exprs(table, "low"),
        "low != high AS conflict",
    )


def validate_staged_rows(
    staged: SkewProfile, table: Table, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return one row per key and ``load_dt``, with a rejection ``reason`` that is null if valid.

    ``parents`` maps each foreign key to be enforced to the rows of its parent table.
    """
    df = deduplicate_by_key(staged.rows, table, ["load_dt"])
    orphan_conditions = []
    for fk_col, parent in (parents or {}).items():
        parent_keys = parent.selectExpr(
            f"{table.parents[fk_col].key[0]} AS {fk_col}", f"true AS has_{fk_col}"
        )
        df = staged.join(df, parent_keys, fk_col, "left")
        orphan_conditions.append(expr(f"{fk_col} IS NOT NULL AND has_{fk_col} IS NULL"))
    reason = first_matching_label(
        {
            "null_key": has_null_key(table),
            "conflict": col("conflict"),
            "too_long": exceeds_column_width(table),
            "orphan": any_of(orphan_conditions),
        }
    )
    return df.select(*table.key, "load_dt", *table.attributes, reason.alias("reason"))


def get_rejected_rows(
    staged: SkewProfile, validated: DataFrame, table: Table
) -> DataFrame:
    """Return all staged rows for the keys ``validate_staged_rows`` rejected, with the ``reason``."""
    rejected_keys = validated.filter("reason IS NOT NULL").selectExpr(
        _row_id_expr(table), "reason"
    )
    df = staged.rows.selectExpr(*table.key, *table.attributes, "load_dt", "identity")
    return staged.join(df, rejected_keys, "identity").drop("identity")


def drop_unchanged_versions(
    versions: DataFrame, table: Table, time_col: str
) -> DataFrame:
    """Drop rows whose attributes match the previous version of the same key.

    ``versions`` has one row per key and ``time_col``, so the number of loads bounds each window.
    """
    attrs = expr(_attributes_struct_expr(table))
    previous_attrs = lag(attrs).over(Window.partitionBy(*table.key).orderBy(time_col))
    return (
        versions.withColumn("same", attrs.eqNullSafe(previous_attrs))
        .filter("NOT same")
        .drop("same")
    )


def build_scd2_history(versions: DataFrame, table: Table, time_col: str) -> DataFrame:
    """Build an SCD Type 2 history with ``valid_from``, ``valid_until`` and ``version_no``."""
    window = Window.partitionBy(*table.key).orderBy(time_col)
    return drop_unchanged_versions(versions, table, time_col).select(
        *table.key,
        col(time_col).alias("valid_from"),
        lead(time_col).over(window).alias("valid_until"),
        row_number().over(window).alias("version_no"),
        *table.attributes,
    )


def compute_scd1_changes(
    current: DataFrame, accepted: DataFrame, table: Table
) -> DataFrame:
    """Return the rows to upsert in an SCD Type 1 merge of ``accepted``; ``is_new`` marks inserts.

    A new key gets its load time as ``create_dt``. A changed key takes all incoming attributes and
    the time of its last change as ``update_dt``. ``accepted`` has one row per key and ``load_dt``,
    and is applied in load order. A single join handles any number of loads.
    """
    attrs_expr = _attributes_struct_expr(table)
    source = (
        drop_unchanged_versions(accepted, table, "load_dt")
        .groupBy(*table.key)
        .agg(
            expr(f"min_by({attrs_expr}, load_dt) AS first_state"),
            expr(f"max_by({attrs_expr}, load_dt) AS last_state"),
            expr("min(load_dt) AS first_dt"),
            expr("max(load_dt) AS last_dt"),
        )
    )
    target = current.selectExpr(*table.key, f"{attrs_expr} AS stored", "create_dt")
    merged = source.join(target, list(table.key), "left").selectExpr(
        *table.key,
        *_unpack_attribute_exprs(table, "last_state"),
        "coalesce(create_dt, first_dt) AS create_dt",
        "if(last_dt > first_dt OR first_state != stored, last_dt, NULL) AS update_dt",
        "stored IS NULL AS is_new",
    )
    return merged.filter("is_new OR update_dt IS NOT NULL")


def apply_changes(current: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Return ``current`` with ``changes`` upserted by key."""
    return union_by_name(
        [filter_new_rows(current, changes, table.key), changes.select(*current.columns)]
    )


def classify_key_changes(
    current: DataFrame, incoming: DataFrame, table: Table
) -> DataFrame:
    """Assign each key a ``change_kind`` and, for changed keys, list the ``changed_columns``.

    The kinds are ``new``, ``absent``, ``changed`` and ``unchanged``. ``incoming`` has one row per
    key; its other columns are passed through.
    """
    attrs_expr = _attributes_struct_expr(table)
    target = current.selectExpr(*table.key, f"{attrs_expr} AS stored")
    joined = incoming.selectExpr("*", f"{attrs_expr} AS offered").join(
        target, list(table.key), "full"
    )
    changed_columns_sql = ", ".join(
        f"if(stored.{name} <=> offered.{name}, NULL, '{name}')"
        for name in sorted(table.attributes)
    )
    change_conditions = {
        "new": isnull("stored"),
        "absent": isnull("offered"),
        "changed": expr("stored != offered"),
    }
    return joined.withColumns(
        {
            "change_kind": first_matching_label(change_conditions, default="unchanged"),
            "changed_columns": when(
                change_conditions["changed"],
                expr(f"concat_ws(',', {changed_columns_sql})"),
            ),
        }
    ).drop("stored", "offered")
