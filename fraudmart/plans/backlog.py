"""Load several staged days in sequence without a full fact table scan for each day.

Each day needs two subsets of the fact table: its redelivered IDs and its surrounding history.
Both are materialized once for all days, which then read only those and the rows appended since.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fraudmart.fraud import scope
from fraudmart.fraud.rules import Rules
from fraudmart.functions.times import end_of_day_datetime
from fraudmart.operators.rows import union_by_name
from fraudmart.operators.selective import build_broadcast_bloom_filter
from fraudmart.plans import facts, report
from fraudmart.plans.seen_ids import find_duplicate_candidates
from fraudmart.schema import TRANSACTIONS
from fraudmart.storage.scratch import materialize
from fraudmart.storage.warehouse import Draft, Snapshot, Warehouse

# Each day rereads the rows of the preceding days, so split longer backlogs into batches.
MAX_DAYS = 16


@dataclass(frozen=True)
class _FactSubset:
    """A subset of the fact table and the snapshot it was read from."""

    rows: DataFrame
    source: Snapshot

    def up_to(self, draft: Draft) -> DataFrame:
        """Return the subset plus all rows appended since its snapshot."""
        appended_df = draft.minus(self.source).read(TRANSACTIONS)
        return union_by_name([self.rows, appended_df.select(*self.rows.columns)])


class Backlog:
    """A batch of days staged together. No other writer may modify the warehouse between loads.

    After an interruption, a new backlog for the same days can resume from any of them.
    """

    def __init__(self, warehouse: Warehouse, days: Sequence[date], rules: Rules):
        self._warehouse = warehouse
        self._days = list(days)
        self._rules = rules
        self._ids: _FactSubset | None = None
        self._history: _FactSubset | None = None

    def load(self, draft: Draft, staged_df: DataFrame, day: date) -> None:
        """Append one day's staged transactions to the fact table, and its events to the report."""
        self._set_aside(draft, staged_df, self._days[self._days.index(day) :])
        candidates_df = self._ids and self._ids.up_to(draft)
        facts.append_transactions(
            draft, staged_df.filter(col("file_dt") == day), candidates_df
        )
        history_df = self._history and self._history.up_to(draft)
        report.update_report(draft, end_of_day_datetime(day), self._rules, history_df)

    def _set_aside(self, draft: Draft, staged_df: DataFrame, days: list[date]) -> None:
        """Materialize the IDs on the first day and the history on the second, if more days follow.

        The first scoring run needs the full fact table to pick up changes from before the backlog.
        """
        if len(days) < 2:
            return
        snapshot = self._warehouse.snapshot()
        pending_df = staged_df.filter(col("file_dt").isin(days))
        if self._ids is None:
            self._ids = _FactSubset(
                materialize(
                    _find_stored_duplicate_candidates(draft, pending_df), "resent-ids"
                ),
                snapshot,
            )
        elif self._history is None and (horizon := self._rules.horizon) is not None:
            history_df = scope.select_surrounding_history(
                draft.read(TRANSACTIONS), pending_df, days, horizon
            )
            self._history = _FactSubset(
                materialize(history_df, "surroundings"), snapshot
            )


def _find_stored_duplicate_candidates(
    draft: Draft, incoming_df: DataFrame
) -> DataFrame:
    """Return the stored IDs that were redelivered, possibly with a few false positives.

    Allowing false positives lets us broadcast a Bloom filter instead of several days' IDs.
    """
    stored_ids_df = draft.read(TRANSACTIONS).select("trans_id")
    candidates_df = find_duplicate_candidates(draft, incoming_df)
    bloom_filter = build_broadcast_bloom_filter(
        candidates_df, "trans_id", candidates_df.count()
    )
    if bloom_filter is None:
        return facts.find_redelivered_transactions(stored_ids_df, candidates_df)
    probed_df = bloom_filter.probe(
        stored_ids_df, "trans_id", "passes", row_id="trans_id"
    )
    return probed_df.filter("passes").drop("passes")
