"""Maintain the append-only fraud report. Existing events are never updated or deleted."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from fraudmart.fraud import scope, scoring
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.times import timestamp_ntz_literal
from fraudmart.operators.rows import union_by_name
from fraudmart.operators.selective import cluster_by_day, filter_new_log_rows
from fraudmart.plans.fact_sample import refresh_skew_profile
from fraudmart.plans.owners import get_owners_with_blacklist, refresh_owners
from fraudmart.schema import (
    BLACKLIST,
    CHANGE_LOGS,
    DIMENSIONS,
    QUARANTINE,
    REPORT,
    TERMINALS,
    TRANSACTIONS,
)
from fraudmart.session import run_concurrently
from fraudmart.storage.scratch import cached
from fraudmart.storage.warehouse import Draft, Snapshot, Warehouse

_SCORING_STATE_KEY = "scoring"
_APPEND_ONLY_TABLES = (TRANSACTIONS, BLACKLIST, REPORT, *CHANGE_LOGS.values())


def append_events(
    draft: Draft,
    scored_df: DataFrame,
    load_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Append new events from scored transactions to the report.

    A hit whose client has no passport number can't be reported, and is quarantined once.
    """

    def write_events(new_events: DataFrame) -> None:
        reason = when(isnull("passport"), "no_passport")
        report_df = new_events.withColumns(
            {"report_dt": timestamp_ntz_literal(load_time), "reason": reason}
        )
        draft.append(REPORT, cluster_by_day(report_df, "event_dt"), QUARANTINE[REPORT])

    events = scoring.build_events(scoring.hits(scored_df), rules)
    event_tables = (REPORT, QUARANTINE[REPORT])
    if not any(map(draft.has_files, event_tables)):
        write_events(events)
        return
    existing_events = scoring.with_holder(union_by_name(map(draft.read, event_tables)))
    with cached(events):
        write_events(
            filter_new_log_rows(events, existing_events, scoring.EVENT_KEY, "event_dt")
        )


def update_report(
    draft: Draft,
    load_time: datetime,
    rules: Rules = DEFAULT_RULES,
    nearby: DataFrame | None = None,
) -> None:
    """Score all stored transactions against the current warehouse state and append new events.

    If the rules are unchanged since the last update and all have a known time horizon, scoring is
    incremental: only the affected history is scored, which yields exactly the same new events.
    That history is selected from ``nearby``, if given; see ``scope.select_affected_history``.
    """
    skew, _ = run_concurrently(
        draft.spark, lambda: refresh_skew_profile(draft), lambda: refresh_owners(draft)
    )
    owners = get_owners_with_blacklist(draft)
    history = draft.read(TRANSACTIONS)
    if rules.horizon is not None and (
        last_scored := _get_last_scored_snapshot(draft, rules)
    ):
        history = scope.select_affected_history(
            last_scored, draft, owners, rules.horizon, nearby
        )
    scored_df = scoring.score(
        history, owners, terminals=draft.read(TERMINALS), rules=rules, skew=skew
    )
    append_events(draft, scored_df, load_time, rules)
    draft.bookmark(_SCORING_STATE_KEY, DIMENSIONS + _APPEND_ONLY_TABLES)
    draft.notes[_SCORING_STATE_KEY] = {
        "rules": repr(rules),
        "load_time": load_time.isoformat(),
        "version": draft.version,
    }


def iter_scoring_runs(warehouse: Warehouse) -> Iterator[tuple[datetime, Snapshot]]:
    """Yield the load time and snapshot of each update to the current report, latest first."""
    snapshot = warehouse.snapshot()
    while snapshot.has_files(REPORT) and (
        state := snapshot.notes.get(_SCORING_STATE_KEY)
    ):
        yield datetime.fromisoformat(state["load_time"]), warehouse.snapshot(
            state["version"]
        )
        snapshot = warehouse.snapshot(state["version"] - 1)


def _get_last_scored_snapshot(draft: Draft, rules: Rules) -> Snapshot | None:
    """Return the last scored snapshot, or None if later changes can't be tracked incrementally."""
    last_scored = draft.at(_SCORING_STATE_KEY)
    added = draft.minus(last_scored)
    removed = last_scored.minus(draft)
    can_score_incrementally = (
        draft.notes.get(_SCORING_STATE_KEY, {}).get("rules") == repr(rules)
        and not any(map(removed.has_files, _APPEND_ONLY_TABLES))
        and all(
            added.has_files(CHANGE_LOGS[table])
            for table in DIMENSIONS
            if added.has_files(table)
        )
    )
    return last_scored if can_score_incrementally else None
