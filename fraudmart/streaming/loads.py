"""Warehouse load steps driven by streaming feeds instead of a daily schedule."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.times import end_of_day
from fraudmart.plans import dimensions, facts, staging
from fraudmart.plans.backlog import MAX_DAYS, Backlog
from fraudmart.schema import STG_TRANSACTIONS, TERMINALS
from fraudmart.storage.warehouse import Draft, Warehouse
from fraudmart.streaming.runner import Step, StreamJob


def build_transaction_load_job(warehouse: Warehouse, feed_df: DataFrame) -> StreamJob:
    """Build a job that appends transactions, deduplicating by ID against the full fact table."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        facts.append_transactions(draft, staging.stage_transactions(draft, batch_df))

    return StreamJob("transactions", warehouse, feed_df, process_batch)


def build_terminal_load_job(warehouse: Warehouse, feed_df: DataFrame) -> StreamJob:
    """Build a job that upserts daily terminal snapshots. Each batch must contain complete days."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        staged_df = staging.stage_terminals(draft, batch_df)
        dimensions.merge_into(draft, TERMINALS, staged_df, end_of_day("file_dt"))

    return StreamJob("terminals", warehouse, feed_df, process_batch)


def build_fraud_report_job(
    warehouse: Warehouse, feed_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Build a job that loads transactions and appends to the report, one delivery date at a time.

    An event is reported even if a later day's data would have suppressed it, so each day is a
    separate batch. Days that arrive together are loaded, scored and committed in date order.
    """
    job_name = "fraud_report"

    def stage_batch(draft: Draft, batch_df: DataFrame) -> None:
        staging.stage_transactions(draft, batch_df)
        draft.bookmark(job_name, [STG_TRANSACTIONS])

    def load_day(backlog: Backlog, day: date, draft: Draft) -> None:
        backlog.load(draft, draft.at(job_name).read(STG_TRANSACTIONS), day)

    def iter_daily_steps(batch_df: DataFrame) -> Iterator[Step]:
        delivery_dates = sorted(
            day for (day,) in batch_df.select("file_dt").distinct().collect()
        )
        for days in batched(delivery_dates, MAX_DAYS):
            backlog = Backlog(warehouse, days, rules)
            yield from (partial(load_day, backlog, day) for day in days)

    return StreamJob(job_name, warehouse, feed_df, stage_batch, then=iter_daily_steps)
