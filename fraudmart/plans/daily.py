"""Load each business day into the warehouse atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql.functions import lit

from fraudmart import schema
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.times import (
    format_day,
    end_of_day_datetime,
    timestamp_ntz_literal,
)
from fraudmart.operators.rows import union_by_name
from fraudmart.plans import (
    audit,
    control,
    dimensions,
    facts,
    report,
    staging,
    validation,
)
from fraudmart.session import run_concurrently
from fraudmart.sources.deliveries import DeliverySource, Delivery
from fraudmart.sources.extract import SourceRows
from fraudmart.storage.warehouse import Draft, Snapshot, Warehouse

log = logging.getLogger(__name__)

_UNACKNOWLEDGED_DAY_KEY = "unacknowledged_day"


@dataclass(frozen=True)
class DailyLoad:
    """Daily job that loads deliveries and sources into dimensions, facts and the fraud report.

    ``sources``: the operational tables; None leaves clients, accounts and cards unchanged.
    ``rules``: the fraud scoring rules; None leaves the report unchanged.
    ``strict``: fail the day's load on an invalid row instead of quarantining the row.
    ``inclusive``: re-extract source rows dated on the watermark.
    ``time_formats``: Spark patterns for transaction timestamps besides ``yyyy-MM-dd HH:mm:ss``.
    ``clock``: called once per day for its load time, e.g. ``datetime.now``; None uses end of day.
    ``keep_audit``: publish per-table row counts to ``LOAD_AUDIT`` with each day's load.
    """

    warehouse: Warehouse
    deliveries: DeliverySource
    sources: SourceRows | None = None
    rules: Rules | None = DEFAULT_RULES
    strict: bool = False
    inclusive: bool = False
    time_formats: Sequence[str] = ()
    clock: Callable[[], datetime] | None = None
    keep_audit: bool = False

    def loaded_tokens(self) -> set[str]:
        """Return the days marked as loaded in the load status table, as ``DDMMYYYY``."""
        return {
            token
            for (token,) in control.loaded_tokens(self.warehouse.snapshot()).collect()
        }

    def pending_days(self) -> list[date]:
        """Return complete days not yet loaded, oldest first. Incomplete days don't block others."""
        loaded_tokens = self.loaded_tokens()
        days = self.deliveries.days().items()
        return [
            day
            for day, is_complete in days
            if is_complete and format_day(day) not in loaded_tokens
        ]

    def backfill(self, before: date = date.max) -> list[date]:
        """Load and return the pending days. An error stops the run; earlier days stay committed.

        Days can't be combined: each day's events depend on the dimensions as of that day.
        ``before`` is an exclusive upper bound on the days to load.
        """
        self._finish_interrupted_day()
        pending_days = [day for day in self.pending_days() if day < before]
        for day in pending_days:
            self._load(day)
        return pending_days

    def load(
        self,
        day: date,
        load_time: datetime | None = None,
        *,
        even_if_incomplete: bool = False,
    ) -> bool:
        """Load one day, or return False if already loaded. ``load_time`` overrides the clock.

        A day missing any of its three inputs raises an error unless ``even_if_incomplete`` is set,
        because late-arriving data is ignored once the day is marked as loaded.
        """
        self._finish_interrupted_day()
        if format_day(day) in self.loaded_tokens():
            log.info("%s is already loaded", day)
            return False
        if not (even_if_incomplete or self.deliveries.days().get(day)):
            raise LookupError(f"{day} isn't in all three feeds")
        self._load(day, load_time)
        return True

    def write(self, draft: Draft, day: date, load_time: datetime) -> None:
        """Write a day's load to a draft without updating the load status or publishing it."""
        delivery = self.deliveries.delivery(day)
        if self.strict:
            validation.check_delivery(delivery)
        base_snapshot = self.warehouse.snapshot(draft.version - 1)

        staged_df, *_ = run_concurrently(
            draft.spark,
            lambda: staging.stage_transactions(
                draft, delivery.transactions, self.time_formats
            ),
            lambda: self._sync_sources(draft, load_time),
            lambda: _load_terminals(draft, delivery, load_time),
            lambda: _load_blacklist(draft, delivery),
            lambda: _quarantine_files(draft, delivery),
        )
        facts.append_transactions(draft, staged_df)
        run_concurrently(
            draft.spark,
            lambda: self._update_report(draft, load_time),
            lambda: _log_counts(day, draft.minus(base_snapshot)),
        )
        if self.strict:
            validation.check_quarantine(day, draft.minus(base_snapshot))
        if self.keep_audit:
            audit.record_load(draft, draft.minus(base_snapshot), day, load_time)

    def _load(self, day: date, load_time: datetime | None = None) -> None:
        load_time = load_time or (
            self.clock() if self.clock else end_of_day_datetime(day)
        )
        with self.warehouse.change() as draft:
            run_concurrently(
                draft.spark,
                lambda: self.write(draft, day, load_time),
                lambda: control.set_statuses(
                    draft, {format_day(day): control.SUCCESS}, load_time
                ),
            )
            draft.notes[_UNACKNOWLEDGED_DAY_KEY] = day.isoformat()
        self._acknowledge(day)

    def _acknowledge(self, day: date) -> None:
        self.deliveries.acknowledge(day)
        with self.warehouse.change() as draft:
            del draft.notes[_UNACKNOWLEDGED_DAY_KEY]

    def _finish_interrupted_day(self) -> None:
        """Archive the files of a day whose run failed between publishing and acknowledging it."""
        if unacknowledged_day := self.warehouse.snapshot().notes.get(
            _UNACKNOWLEDGED_DAY_KEY
        ):
            day = date.fromisoformat(unacknowledged_day)
            if format_day(day) in self.loaded_tokens():
                self._acknowledge(day)

    def _sync_sources(self, draft: Draft, load_time: datetime) -> None:
        if self.sources is not None:
            dimensions.sync_sources(draft, self.sources, load_time, self.inclusive)

    def _update_report(self, draft: Draft, load_time: datetime) -> None:
        if self.rules is not None:
            report.update_report(draft, load_time, self.rules)


def _load_terminals(draft: Draft, delivery: Delivery, load_time: datetime) -> None:
    staged_df = staging.stage_terminals(draft, delivery.terminals)
    dimensions.merge_into(
        draft, schema.TERMINALS, staged_df, timestamp_ntz_literal(load_time)
    )


def _load_blacklist(draft: Draft, delivery: Delivery) -> None:
    facts.append_blacklist(draft, staging.stage_blacklist(draft, delivery.blacklist))


def _quarantine_files(draft: Draft, delivery: Delivery) -> None:
    if delivery.refused_files is not None:
        draft.append(schema.REJECTED_FILES, delivery.refused_files)


def _log_counts(day: date, load_delta: Snapshot) -> None:
    if not log.isEnabledFor(logging.INFO):
        return
    tables = {
        "valid transactions": schema.STG_TRANSACTIONS,
        "invalid transactions": schema.QUARANTINE[schema.STG_TRANSACTIONS],
        "terminals": schema.STG_TERMINALS,
        "blacklist entries": schema.STG_BLACKLIST,
    }
    labels_df = union_by_name(
        load_delta.read(t).select(lit(name).alias("name")) for name, t in tables.items()
    )
    counts = dict(labels_df.groupBy("name").count().collect())
    log.info(
        "%s delivered %s", day, ", ".join(f"{counts.get(n, 0)} {n}" for n in tables)
    )
