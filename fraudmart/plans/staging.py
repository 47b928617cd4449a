"""Overwrite the staging tables.

Downstream steps read a day's rows several times. Staging parses and cleans them once, and captures
a stable snapshot of each live source's extract.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from fraudmart.plans import control
from fraudmart.schema import QUARANTINE, STG_BLACKLIST, STG_TERMINALS, STG_TRANSACTIONS
from fraudmart.session import run_concurrently
from fraudmart.sources import feeds
from fraudmart.sources.extract import Source, SourceRows, plan_extractions
from fraudmart.storage.warehouse import Draft


def stage_transactions(
    draft: Draft, raw_df: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Stage and return the valid transactions, and quarantine the invalid ones."""
    cleaned_df = feeds.clean_transactions(raw_df, time_formats)
    draft.replace(STG_TRANSACTIONS, cleaned_df, QUARANTINE[STG_TRANSACTIONS])
    return draft.read(STG_TRANSACTIONS)


def stage_terminals(draft: Draft, raw_df: DataFrame) -> DataFrame:
    """Stage and return the cleaned terminal list."""
    return draft.replace(STG_TERMINALS, feeds.clean_terminals(raw_df)).read(
        STG_TERMINALS
    )


def stage_blacklist(draft: Draft, raw_df: DataFrame) -> DataFrame:
    """Stage and return the cleaned blacklist."""
    return draft.replace(STG_BLACKLIST, feeds.clean_blacklist(raw_df)).read(
        STG_BLACKLIST
    )


def stage_sources(
    draft: Draft, sources: SourceRows, load_time: datetime, inclusive: bool = False
) -> None:
    """Stage the rows changed since each source's watermark, and advance the watermarks.

    The new watermarks take effect only when the draft is committed, atomically with its merges.
    """
    extractions = plan_extractions(sources, control.marks(draft), inclusive)
    next_watermarks = {
        source.name: extraction.next_mark for source, extraction in extractions.items()
    }

    def stage_source(source: Source) -> None:
        if extractions[source].nothing_new:
            draft.truncate(source.staging)
        else:
            draft.replace(source.staging, extractions[source].rows)

    run_concurrently(
        draft.spark,
        *(partial(stage_source, source) for source in sources),
        lambda: control.set_watermarks(draft, next_watermarks, load_time),
    )
