"""Select the history affected by a load for incremental rescoring.

Every load evaluates historical transactions against the current dimensions, so scoring only the new
day would miss events. However, a rule depends only on a card's owner, its transactions within the
lookback horizon, and their terminal cities. If none of these changed, there can be no new hit.

Time is divided into slots at least as long as the horizon, and each (card, slot) pair is a bucket,
stored in the ``cell`` column. A change affects its own bucket and the next, and scoring those also
requires the previous bucket. Any set of complete buckets can be scored without false positives,
because no rule's lookback spans a missing bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, struct

from fraudmart.fraud import enrich
from fraudmart.functions.columns import any_of, not_null_sql
from fraudmart.functions.times import (
    ONE_MICROSECOND,
    interval_literal,
    interval_sql,
    start_of_day,
    timestamp_ntz_literal,
)
from fraudmart.operators.rows import union_by_name, filter_new_rows
from fraudmart.operators.selective import build_broadcast_bloom_filter, selective_lookup
from fraudmart.schema import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CHANGE_LOGS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from fraudmart.session import run_concurrently
from fraudmart.storage.scratch import materialize
from fraudmart.storage.warehouse import Snapshot

_MIN_SLOT_DURATION = timedelta(minutes=1)


@dataclass(frozen=True)
class CardTimeBuckets:
    """Buckets rows by ``card_num`` and ``trans_date`` for rules with the given lookback horizon."""

    horizon: timedelta

    @property
    def slot(self) -> timedelta:
        return max(self.horizon, _MIN_SLOT_DURATION)

    def affected_by(self, changes_df: DataFrame) -> DataFrame:
        """Return the buckets whose scoring results the changes can affect."""
        return self._around(changes_df, "0, 1")

    def needed_for(self, changes_df: DataFrame) -> DataFrame:
        """Return the affected buckets plus the preceding ones needed to score them."""
        return self._around(changes_df, "-1, 0, 1")

    def rows_in(
        self, df: DataFrame, buckets_df: DataFrame, time_col: str = "trans_date"
    ) -> DataFrame:
        """Filter ``df``, which must have ``trans_id`` and ``card_num``, to the given buckets.

        A bucket with a null slot covers the card's full history and must be its only bucket.
        """
        bucket_keys = explode(
            array(_bucket_key(self._slot_of(time_col)), _bucket_key("NULL"))
        )
        keyed_df = df.filter(not_null_sql(time_col)).withColumn("cell", bucket_keys)
        return selective_lookup(
            keyed_df, buckets_df, "cell", "left_semi", row_id="trans_id"
        ).drop("cell")

    def covering(
        self, df: DataFrame, buckets_df: DataFrame, also: Column | None = None
    ) -> DataFrame:
        """Return ``rows_in``, possibly with extra complete buckets that don't affect scoring results.

        Allowing extra buckets lets a Bloom filter select the rows in one scan without a shuffle.
        ``also`` is a predicate selecting additional complete buckets. ``buckets_df`` is read twice,
        so it should be materialized.
        """
        also = lit(False) if also is None else also
        hashes_df = buckets_df.selectExpr("xxhash64(cell.card_num, cell.slot) AS cell")
        bloom_filter = build_broadcast_bloom_filter(
            hashes_df, "cell", buckets_df.count()
        )
        if bloom_filter is None:
            return union_by_name(
                [df.filter(also), self.rows_in(df.filter(~also), buckets_df)]
            )
        probed_df = df.filter(not_null_sql("trans_date"))
        for flag, slot in {
            "in_cell": self._slot_of("trans_date"),
            "of_card": "NULL",
        }.items():
            probed_df = probed_df.withColumn(
                "cell", expr(f"xxhash64(card_num, bigint({slot}))")
            )
            probed_df = bloom_filter.probe(probed_df, "cell", flag, row_id="trans_id")
        return probed_df.filter(also | col("in_cell") | col("of_card")).select(
            *df.columns
        )

    def covers(self, day: date, margin: int = 0) -> Column:
        """Build a ``trans_date`` predicate for the day's slots plus ``margin`` slots on each side."""
        day_offset = start_of_day(day) - datetime.min
        first_slot = day_offset // self.slot
        last_slot = (day_offset + timedelta(days=1) - ONE_MICROSECOND) // self.slot
        slot_bounds = max(first_slot - margin, 0), last_slot + 1 + margin
        start_ts, end_ts = (
            timestamp_ntz_literal(datetime.min) + interval_literal(n * self.slot)
            for n in slot_bounds
        )
        return (col("trans_date") >= start_ts) & (col("trans_date") < end_ts)

    def _slot_of(self, time_col: str) -> str:
        return f"({time_col} - TIMESTAMP_NTZ '{datetime.min}') DIV {interval_sql(self.slot)}"

    def _around(self, changes_df: DataFrame, offsets_sql: str) -> DataFrame:
        valid_df = changes_df.filter(not_null_sql("card_num", "trans_date"))
        exploded_df = valid_df.selectExpr(
            "*", f"explode(array({offsets_sql})) AS shift"
        )
        return exploded_df.select(
            _bucket_key(f"{self._slot_of('trans_date')} + shift")
        ).distinct()


def select_affected_history(
    before: Snapshot,
    after: Snapshot,
    owners_df: DataFrame,
    horizon: timedelta,
    candidates_df: DataFrame | None = None,
) -> DataFrame:
    """Select the transactions to rescore to find every hit in ``after`` but not in ``before``.

    ``owners_df`` must come from ``after``. Between the snapshots, facts must be append-only and
    dimensions must change only through merges. Tables with unchanged folders are not read. Pass
    ``candidates_df`` to avoid a full scan of the fact table: it must consist of complete buckets,
    including all those needed to score the changes.
    """
    buckets = CardTimeBuckets(horizon)
    delta = after.minus(before)
    transactions_df = (
        after.read(TRANSACTIONS) if candidates_df is None else candidates_df
    )
    new_df = delta.read(TRANSACTIONS)
    main_day, changed_cards_df, moved_terminal_txns_df = run_concurrently(
        after.spark,
        lambda: new_df.selectExpr("mode(date(trans_date))").first()[0],
        lambda: _find_cards_with_changed_owners(delta, after, owners_df),
        lambda: _find_moved_terminal_transactions(delta, before),
    )
    # Most new rows fall on the day being loaded, so select its buckets by filter to avoid a join.
    on_main_day, near_main_day = (
        buckets.covers(main_day, margin) if main_day else lit(False)
        for margin in (0, 1)
    )
    required_buckets_df = buckets.needed_for(
        union_by_name([new_df, moved_terminal_txns_df]).filter(~on_main_day)
    ).select("*", "cell.card_num")
    unchanged_card_buckets_df = filter_new_rows(
        required_buckets_df, changed_cards_df, ["card_num"]
    ).select("cell")
    rescore_buckets_df = union_by_name(
        [changed_cards_df.select(_bucket_key("NULL")), unchanged_card_buckets_df]
    )
    return buckets.covering(
        transactions_df, materialize(rescore_buckets_df, "cells"), also=near_main_day
    )


def select_surrounding_history(
    history_df: DataFrame, new_df: DataFrame, days: Sequence[date], horizon: timedelta
) -> DataFrame:
    """Select complete buckets of ``history_df``, including all needed after adding any new row.

    ``days`` are the dates of most rows in ``new_df``. A filter selects their buckets without a join.
    """
    buckets = CardTimeBuckets(horizon)
    on_days, near_days = (
        any_of(buckets.covers(day, margin) for day in days) for margin in (0, 1)
    )
    required_buckets_df = materialize(
        buckets.needed_for(new_df.filter(~on_days)), "cells"
    )
    return buckets.covering(history_df, required_buckets_df, also=near_days)


def _bucket_key(slot_expr: str) -> Column:
    return expr(f"struct(card_num, bigint({slot_expr}) AS slot) AS cell")


def _find_cards_with_changed_owners(
    delta: Snapshot, after: Snapshot, owners_df: DataFrame
) -> DataFrame:
    """Find cards with an upserted card, account or client row, or a new blacklist entry."""
    join_specs = [
        (CHANGE_LOGS[ACCOUNTS], after.read(CARDS), "account_num"),
        (CHANGE_LOGS[CLIENTS], owners_df, "client_id"),
        (BLACKLIST, owners_df, "passport_num"),
    ]
    affected_dfs = (
        selective_lookup(
            cards_df, delta.read(table).select(key), key, "left_semi", row_id="card_num"
        )
        for table, cards_df, key in join_specs
        if delta.has_files(table)
    )
    return union_by_name(
        df.select("card_num") for df in [delta.read(CHANGE_LOGS[CARDS]), *affected_dfs]
    )


def _find_moved_terminal_transactions(delta: Snapshot, before: Snapshot) -> DataFrame:
    history_df = before.read(TRANSACTIONS)
    if not delta.has_files(CHANGE_LOGS[TERMINALS]):
        return history_df.limit(0)
    new_cities_df, old_cities_df = (
        enrich.select_terminal_cities(terminals_df).select(
            "terminal", struct("terminal_city").alias("place")
        )
        for terminals_df in (delta.read(CHANGE_LOGS[TERMINALS]), before.read(TERMINALS))
    )
    moved_terminals_df = filter_new_rows(
        new_cities_df, old_cities_df, ["terminal", "place"]
    ).select("terminal")
    return selective_lookup(
        history_df, moved_terminals_df, "terminal", "left_semi", row_id="trans_id"
    )
