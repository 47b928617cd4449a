"""Detection of reported events that can no longer be reproduced from current warehouse data."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from fraudmart.fraud import scope, scoring
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.times import timestamp_ntz_literal
from fraudmart.operators.rows import union_by_name, filter_new_rows
from fraudmart.operators.selective import build_date_range_filter, selective_lookup
from fraudmart.plans import report
from fraudmart.plans.fact_sample import get_cached_skew_profile
from fraudmart.plans.owners import (
    get_owners_with_blacklist,
    get_owner_folders,
    get_owners,
    with_blacklist_dates,
)
from fraudmart.schema import (
    REPORT,
    TERMINALS,
    TIMESTAMP_TYPE,
    TRANSACTIONS,
    Field,
    Table,
)
from fraudmart.session import run_concurrently
from fraudmart.storage.scratch import materialize
from fraudmart.storage.warehouse import Snapshot, Warehouse

STALE_EVENTS = Table(
    "stale_report_events",
    (*REPORT.fields, Field("stale_since", TIMESTAMP_TYPE)),
    key=REPORT.key,
)


def find_stale_events(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return stored events that rescoring doesn't reproduce, with the load time each went stale.

    Earlier loads are rescored from their published snapshots, whose folders must still exist,
    using only the stale events' cards around the event times. ``stale_since`` is null if the last
    load still produced the event, or if no load produced it.
    """
    latest = warehouse.snapshot()
    current_keys = _compute_event_keys(
        latest, latest.read(TRANSACTIONS), get_owners_with_blacklist(latest), rules
    )
    stale_events = materialize(
        filter_new_rows(latest.read(REPORT), current_keys, REPORT.key), "stale-events"
    )

    loads = sorted(
        report.iter_scoring_runs(warehouse), key=lambda load: load[1].version
    )
    # Skip loads whose snapshot matches the current tables, since they produce no stale events.
    load_pairs = pairwise([*loads, (None, latest)])
    earlier_loads = [
        (snapshot, next_load_time)
        for (_, snapshot), (next_load_time, _) in load_pairs
        if snapshot.folders != latest.folders
    ]
    snapshots = [snapshot for snapshot, _ in earlier_loads]
    owners = _get_owners_by_folders(stale_events, snapshots)
    histories = _get_event_histories(
        stale_events, snapshots, list(owners.values()), rules
    )

    def rescore_snapshot(
        tables: Snapshot, next_load_time: datetime | None, history: DataFrame
    ) -> DataFrame:
        next_load = (
            timestamp_ntz_literal(next_load_time)
            if next_load_time
            else lit(None).cast(TIMESTAMP_TYPE)
        )
        event_owners = with_blacklist_dates(owners[get_owner_folders(tables)], tables)
        keys = _compute_event_keys(tables, history, event_owners, rules)
        return keys.withColumns(
            {"version": lit(tables.version), "next_load": next_load}
        )

    tasks = (
        partial(rescore_snapshot, *load, history)
        for load, history in zip(earlier_loads, histories)
    )
    fallback_df = stale_events.withColumns(
        {"version": lit(0), "next_load": lit(None).cast(TIMESTAMP_TYPE)}
    )
    grouped_by_event = union_by_name(
        [fallback_df, *run_concurrently(warehouse.spark, *tasks)]
    ).groupBy(*REPORT.key)
    stale_since_df = grouped_by_event.agg(
        max_by("next_load", "version").alias("stale_since")
    )
    return stale_events.join(stale_since_df, list(REPORT.key)).select(
        *STALE_EVENTS.columns
    )


def _compute_event_keys(
    tables: Snapshot, transactions: DataFrame, owners: DataFrame, rules: Rules
) -> DataFrame:
    terminals = tables.read(TERMINALS)
    skew = get_cached_skew_profile(tables)
    scored_df = scoring.score(
        transactions, owners, terminals=terminals, rules=rules, skew=skew
    )
    return scoring.build_events(scoring.hits(scored_df), rules).select(*REPORT.key)


def _get_owners_by_folders(
    events: DataFrame, snapshots: list[Snapshot]
) -> dict[tuple[str, ...], DataFrame]:
    """Run ``_get_event_owners`` once per group of snapshots with equal ``get_owner_folders``."""
    snapshot_by_folders = {
        get_owner_folders(snapshot): snapshot for snapshot in snapshots
    }
    tasks = (
        partial(_get_event_owners, events, snapshot)
        for snapshot in snapshot_by_folders.values()
    )
    return dict(zip(snapshot_by_folders, run_concurrently(events.sparkSession, *tasks)))


def _get_event_owners(events: DataFrame, tables: Snapshot) -> DataFrame:
    """Return the cards and owners that match the events' passports in one snapshot."""
    passports = events.selectExpr("passport AS passport_num").distinct()
    owners = get_owners(tables)
    event_owners = selective_lookup(
        owners, passports, "passport_num", "left_semi", row_id="card_num"
    )
    return materialize(event_owners, "named-owners")


def _get_event_histories(
    events: DataFrame, snapshots: list[Snapshot], owners: list[DataFrame], rules: Rules
) -> list[DataFrame]:
    """Return the transaction history needed to rescore the events in each snapshot.

    Events are matched to transactions on passport and time, because time alone matches more
    unrelated clients as volume grows. Snapshots share most of their folders, so each folder is
    searched once for all of them.
    """
    parts = {
        p.folders[TRANSACTIONS.name][0]: p
        for s in snapshots
        for p in s.parts(TRANSACTIONS)
    }
    if rules.horizon is None or not parts:
        return [snapshot.read(TRANSACTIONS) for snapshot in snapshots]
    buckets = scope.CardTimeBuckets(rules.horizon)
    event_times = events.selectExpr("event_dt AS trans_date")
    transactions = union_by_name(
        part.read(TRANSACTIONS).withColumn("part", lit(folder))
        for folder, part in parts.items()
    )
    transactions = transactions.filter(
        build_date_range_filter(event_times, "trans_date", 2 * buckets.slot)
    )
    cards = union_by_name(
        df.select("card_num", "passport_num") for df in owners
    ).distinct()
    card_transactions = selective_lookup(
        transactions, cards, "card_num", row_id="trans_id"
    )
    join_keys = events.selectExpr("passport AS passport_num", "event_dt AS trans_date")
    required_buckets = materialize(
        buckets.needed_for(
            card_transactions.join(join_keys, join_keys.columns, "left_semi")
        ),
        "cells",
    )
    history = materialize(
        buckets.covering(transactions, required_buckets), "surroundings"
    )
    snapshot_folders = (
        snapshot.folders.get(TRANSACTIONS.name, []) for snapshot in snapshots
    )
    return [history.filter(col("part").isin(folders)) for folders in snapshot_folders]
