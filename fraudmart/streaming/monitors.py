"""Streaming aggregations over transactions: terminal reject bursts and card sessions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    struct,
    window,
)

from fraudmart.fraud.rules import REJECTED
from fraudmart.functions.columns import sum_amounts, not_null_sql
from fraudmart.functions.times import (
    ONE_MICROSECOND,
    interval_literal,
    timestamp_ntz_literal,
)
from fraudmart.operators.rows import union_by_name
from fraudmart.operators.selective import (
    cluster_by_day,
    build_date_range_filter,
    selective_lookup,
)
from fraudmart.operators.skew import estimate_num_partitions
from fraudmart.schema import TIMESTAMP_TYPE, Field, Table
from fraudmart.storage.warehouse import Draft, Warehouse
from fraudmart.streaming import changelog
from fraudmart.streaming.runner import StreamJob

# Windows are one hour long and slide by one slot.
_SLOT = timedelta(minutes=20)
_SLOTS_PER_WINDOW = 3

_COUNT_FIELDS = (Field("attempts", "bigint"), Field("rejects", "bigint"))
_TOTAL_FIELDS = (*_COUNT_FIELDS, Field("rejected_amt", "decimal(28,2)"))
SLOT_TOTALS = Table(
    "terminal_slots",
    (Field("terminal"), Field("slot_start", TIMESTAMP_TYPE), *_TOTAL_FIELDS),
)
REJECT_BURSTS = Table(
    "reject_bursts",
    (Field("terminal"), Field("window_start", TIMESTAMP_TYPE), *_TOTAL_FIELDS),
)
SESSIONS = Table(
    "card_sessions",
    (
        Field("card_num"),
        Field("session_start", TIMESTAMP_TYPE),
        Field("session_end", TIMESTAMP_TYPE),
        *_COUNT_FIELDS,
    ),
    lineage=(changelog.SIGN,),
)


def reject_monitor(
    warehouse: Warehouse, transactions: DataFrame, min_rejects: int = 3
) -> StreamJob:
    """Log each terminal's sliding one-hour windows that have at least ``min_rejects`` rejects.

    A window is logged again whenever its totals grow. Windows must never be evicted by a watermark,
    so Spark's windowed aggregation would accumulate unbounded state. Instead, each micro-batch
    appends its 20-minute slot totals to a table and re-aggregates only the affected windows,
    reading only the affected days.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        slot_start = window(
            "trans_date", f"{_SLOT // ONE_MICROSECOND} microseconds"
        ).start
        slots_df = (
            batch_df.filter(not_null_sql("trans_date", "terminal"))
            .groupBy("terminal", slot_start.alias("slot_start"))
            .agg(
                count("*").alias("attempts"),
                expr(f"count_if({REJECTED}) AS rejects"),
                sum_amounts(expr(f"if({REJECTED}, amt, NULL)")).alias("rejected_amt"),
            )
        )
        existing_df = draft.read(SLOT_TOTALS) if draft.has_files(SLOT_TOTALS) else None
        appended_df = draft.append(
            SLOT_TOTALS, cluster_by_day(slots_df, "slot_start")
        ).read(SLOT_TOTALS)
        partials_df = _explode_slots_to_windows(appended_df)
        if existing_df is not None:
            in_range_df = existing_df.filter(
                build_date_range_filter(
                    appended_df, "slot_start", _SLOT * (_SLOTS_PER_WINDOW - 1)
                )
            )
            affected_df = selective_lookup(
                _explode_slots_to_windows(in_range_df),
                partials_df.select("span"),
                "span",
                "left_semi",
                row_id="span",
            )
            partials_df = union_by_name([partials_df, affected_df])
        windows_df = partials_df.groupBy("span").agg(
            *(F.sum(f.name).alias(f.name) for f in _TOTAL_FIELDS)
        )
        bursts_df = windows_df.filter(col("rejects") >= min_rejects)
        draft.append(REJECT_BURSTS, bursts_df.select("span.*", "*"))

    return StreamJob("reject_bursts", warehouse, transactions, process_batch)


def _explode_slots_to_windows(slots_df: DataFrame) -> DataFrame:
    """Return one row per slot and enclosing window, keyed by ``span`` (terminal, window start)."""
    starts = (
        col("slot_start") - interval_literal(offset * _SLOT)
        for offset in range(_SLOTS_PER_WINDOW)
    )
    window_keys = (struct("terminal", start.alias("window_start")) for start in starts)
    return slots_df.withColumn("span", explode(array(*window_keys)))


def reject_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the latest totals for each logged window."""
    latest = F.max(struct("attempts", "rejects", "rejected_amt")).alias("latest")
    windows_df = (
        warehouse.read(REJECT_BURSTS).groupBy("terminal", "window_start").agg(latest)
    )
    return windows_df.select("terminal", "window_start", "latest.*")


def session_tracker(
    warehouse: Warehouse,
    transactions: DataFrame,
    gap: timedelta = timedelta(minutes=20),
) -> StreamJob:
    """Maintain a changelog of each card's sessions, split on inactivity longer than ``gap``.

    Without a watermark, ``session_window`` would have to re-emit every session on each micro-batch,
    and it sorts all of a card's rows in one task. Instead, rows are pre-aggregated by card and
    tumbling window of length ``gap``, which can never span two sessions. This reduces even the
    busiest card to a few dozen rows per day, which are merged with the stored sessions they could
    extend. Most sessions are a single row, so each step is repartitioned according to its row
    count before aggregating.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        existing_df = draft.read(SESSIONS)
        if draft.has_files(SESSIONS):
            cards_df = batch_df.groupBy("card_num").agg(
                F.min("trans_date").alias("since")
            )
            batch_start = timestamp_ntz_literal(
                batch_df.agg(F.min("trans_date")).first()[0] or datetime.max
            )
            existing_df = existing_df.filter(
                col("session_end") >= batch_start - interval_literal(gap)
            )
            existing_df = selective_lookup(
                existing_df, cards_df, "card_num", row_id="session_start"
            )
            existing_df = existing_df.filter(
                col("session_end") >= col("since") - interval_literal(gap)
            )
        num_partitions = estimate_num_partitions(
            draft.spark, batch_df.count() + existing_df.count()
        )

        def repartition_by_card(df: DataFrame) -> DataFrame:
            return df.repartition(num_partitions, "card_num")

        sessions_df = union_by_name(
            [
                changelog.get_active_rows(existing_df, SESSIONS),
                _build_partial_sessions(batch_df, gap, num_partitions),
            ]
        )
        merged_df = _merge_sessions(repartition_by_card(sessions_df), gap)
        changelog.append_revisions(
            draft, SESSIONS, existing_df, merged_df, "session_end", repartition_by_card
        )

    return StreamJob("card_sessions", warehouse, transactions, process_batch)


def sessions(warehouse: Warehouse) -> DataFrame:
    """Return every card's sessions so far, including open sessions."""
    return changelog.get_active_rows(warehouse.read(SESSIONS), SESSIONS)


def _build_partial_sessions(
    transactions: DataFrame, gap: timedelta, num_partitions: int
) -> DataFrame:
    """Aggregate transactions into one partial session per card and tumbling window of length ``gap``."""
    slot_start = window("trans_date", f"{gap // ONE_MICROSECOND} microseconds").start
    return (
        transactions.filter(not_null_sql("card_num", "trans_date"))
        .select(
            "card_num",
            "trans_date",
            expr(f"{REJECTED} AS rejected"),
            slot_start.alias("slot"),
        )
        .repartition(num_partitions, "card_num", "slot")
        .groupBy("card_num", "slot")
        .agg(
            F.min("trans_date").alias("session_start"),
            F.max("trans_date").alias("session_end"),
            count("*").alias("attempts"),
            count_if("rejected").alias("rejects"),
        )
        .select(*SESSIONS.columns)
    )


def _merge_sessions(sessions_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each card's sessions that overlap or are at most ``gap`` apart."""
    card_window = Window.partitionBy("card_num").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "opens", col("session_start") > max_previous_end + interval_literal(gap)
        )
        .withColumn("session", count_if("opens").over(card_window))
        .groupBy("card_num", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("attempts").alias("attempts"),
            F.sum("rejects").alias("rejects"),
        )
    )
