"""A fail-fast backfill in which any invalid row fails its day, with a per-day status summary."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fraudmart.functions.times import format_day
from fraudmart.operators.rows import create_literal_df, union_by_name
from fraudmart.plans import validation
from fraudmart.plans.daily import DailyLoad
from fraudmart.schema import TRANSACTIONS
from fraudmart.session import run_concurrently

log = logging.getLogger(__name__)


def backfill_or_stop(job: DailyLoad, invalid_rows_folder: str) -> DataFrame:
    """Backfill from feed tables in strict mode; return daily status and invalid and added row counts.

    A day is ``skipped`` (already loaded), ``incomplete``, ``loaded``, ``failed``, or
    ``blocked`` by an earlier failure. Invalid rows from all days are written to a new folder
    so they can be fixed in one pass. A failed day commits nothing to the warehouse.
    """
    spark = job.warehouse.spark
    before = job.warehouse.snapshot()
    loaded_days, failed_day = job.loaded_tokens(), date.max
    invalid_df = validation.find_invalid_rows(job.deliveries)
    completeness_by_day, _ = run_concurrently(
        spark,
        job.deliveries.days,
        lambda: invalid_df.write.parquet(invalid_rows_folder),
    )
    try:
        replace(job, strict=True).backfill()
    except validation.InvalidDay as exc:
        log.warning("%s; the rows are in %s", exc, invalid_rows_folder)
        failed_day = exc.day

    def get_status(day: date) -> str:
        if format_day(day) in loaded_days:
            return "skipped"
        if not completeness_by_day[day]:
            return "incomplete"
        if day == failed_day:
            return "failed"
        return "loaded" if day < failed_day else "blocked"

    summary_inputs = [
        create_literal_df(
            spark,
            [(day, get_status(day)) for day in completeness_by_day],
            "file_dt date, status string",
        ),
        spark.read.schema(invalid_df.schema).parquet(invalid_rows_folder),
        job.warehouse.snapshot().minus(before).read(TRANSACTIONS),
    ]
    return (
        union_by_name(summary_inputs)
        .groupBy("file_dt")
        .agg(
            *(
                expr(f"count_if(input = '{name}') AS bad_{name}")
                for name in validation.INPUTS
            ),
            F.max("status").alias("status"),
            count("trans_id").alias("added"),
        )
    )
