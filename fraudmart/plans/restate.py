"""Apply a corrected delivery for a previously loaded day without reprocessing other days."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from fraudmart.fraud import enrich, scope, scoring
from fraudmart.fraud.rules import DEFAULT_RULES, Rules
from fraudmart.functions.times import end_of_day_datetime
from fraudmart.operators import merge
from fraudmart.operators.rows import union_by_name
from fraudmart.operators.selective import build_date_range_filter
from fraudmart.plans import facts, report
from fraudmart.schema import (
    BLACKLIST,
    CARDS,
    QUARANTINE,
    STG_TRANSACTIONS,
    TERMINALS,
    TRANSACTIONS,
)
from fraudmart.session import run_concurrently
from fraudmart.sources import feeds
from fraudmart.storage.scratch import materialize
from fraudmart.storage.warehouse import Draft, Snapshot, Warehouse


def restate(
    warehouse: Warehouse,
    feed: DataFrame,
    day: date,
    load_time: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert one day's feed rows as the source of truth for their ids, and return the changes.

    New ids are inserted and existing ones overwritten. Resulting events are appended to the report;
    none are removed. Both tables are committed atomically, and the operation is idempotent. The
    result has a row for each transaction that was ``added``, ``corrected`` or only ``rescored``.
    """
    before = warehouse.snapshot()
    with warehouse.change() as draft:
        changed_df = _find_changed_rows(before, _select_corrections(draft, feed, day))
        _upsert_transactions(draft, before.parts(TRANSACTIONS), changed_df)
        old_scores, new_scores = _score_affected_transactions(
            changed_df, before, draft, rules
        )
        report.append_events(
            draft, new_scores, load_time or end_of_day_datetime(day), rules
        )
    return _compute_restatement_effects(changed_df, old_scores, new_scores)


def _select_corrections(draft: Draft, feed: DataFrame, day: date) -> DataFrame:
    """Return one valid row per id, and quarantine rejected rows that aren't already quarantined."""
    day_filter = col("file_dt") == day
    cleaned_df = materialize(
        feeds.clean_transactions(feed.filter(day_filter)), "corrections"
    )
    valid_df = cleaned_df.filter("reason IS NULL")
    checked_df = facts.match_parents(valid_df, draft.read(CARDS), draft.read(TERMINALS))
    deduped_df = materialize(
        facts.deduplicate_and_flag_unmatched(checked_df), "chosen-corrections"
    )
    for table, df in ((STG_TRANSACTIONS, cleaned_df), (TRANSACTIONS, deduped_df)):
        quarantined_df = draft.read(QUARANTINE[table]).filter(day_filter)
        rejected_df = df.filter("reason IS NOT NULL").exceptAll(
            quarantined_df.select(*df.columns)
        )
        if not rejected_df.isEmpty():
            draft.append(QUARANTINE[table], rejected_df)
    return deduped_df.filter("reason IS NULL").drop("reason")


def _find_changed_rows(snapshot: Snapshot, corrections: DataFrame) -> DataFrame:
    """Return new or changed rows, with their existing values (``stored``) and ``part`` index."""
    attributes = struct(*TRANSACTIONS.attributes)
    existing_df = union_by_name(
        part.read(TRANSACTIONS).select(
            "trans_id", attributes.alias("stored"), lit(i).alias("part")
        )
        for i, part in enumerate(snapshot.parts(TRANSACTIONS) or [snapshot])
    )
    joined_df = corrections.join(
        facts.find_redelivered_transactions(existing_df, corrections),
        "trans_id",
        "left",
    )
    return materialize(
        joined_df.filter(~attributes.eqNullSafe(col("stored"))), "changed-rows"
    )


def _upsert_transactions(
    draft: Draft, parts: list[Snapshot], changed_df: DataFrame
) -> None:
    """Rewrite only the fact table parts that contain a corrected id, and append new ids."""
    for (part_index,) in changed_df.select("part").distinct().collect():
        part_df = changed_df.filter(col("part").eqNullSafe(part_index))
        if part_index is not None:
            part_df = merge.apply_changes(
                parts[part_index].read(TRANSACTIONS), part_df, TRANSACTIONS
            )
            draft.discard(parts[part_index])
        draft.append(TRANSACTIONS, part_df)


def _score_affected_transactions(
    changed_df: DataFrame, before: Snapshot, after: Snapshot, rules: Rules
) -> list[DataFrame]:
    """Return flagged transactions before and after, near the changed rows' old and new versions."""
    owners = enrich.read_card_owners(before, before.read(BLACKLIST))
    histories = [snapshot.read(TRANSACTIONS) for snapshot in (before, after)]
    if rules.horizon is not None:
        buckets = scope.CardTimeBuckets(rules.horizon)
        row_versions = union_by_name([changed_df, changed_df.select("stored.*")])
        in_range_df = histories[0].filter(
            build_date_range_filter(row_versions, "trans_date", 2 * buckets.slot)
        )
        context_df = materialize(
            buckets.rows_in(in_range_df, buckets.needed_for(row_versions)),
            "surroundings",
        )
        histories = [
            context_df,
            merge.apply_changes(context_df, changed_df, TRANSACTIONS),
        ]

    def score_history(history: DataFrame) -> DataFrame:
        scored_df = scoring.score(
            history, owners, terminals=before.read(TERMINALS), rules=rules
        )
        projected_df = scored_df.select(
            *TRANSACTIONS.columns, *enrich.OWNER_COLUMNS, "event_types"
        )
        return materialize(projected_df, "verdicts")

    return run_concurrently(
        before.spark,
        lambda: score_history(histories[0]),
        lambda: score_history(histories[1]),
    )


def _compute_restatement_effects(
    changed_df: DataFrame, old_scores: DataFrame, new_scores: DataFrame
) -> DataFrame:
    row_expr = "struct(card_num, trans_date, amt)"
    event_types_expr = "concat_ws('+', event_types)"
    old_scores, new_scores = (
        df.selectExpr(
            "trans_id", f"{row_expr} AS {label}", f"{event_types_expr} AS rules_{label}"
        )
        for df, label in ((old_scores, "before"), (new_scores, "after"))
    )
    effect_expr = "if(stored IS NULL, 'added', 'corrected') AS effect"
    upserted_df = changed_df.selectExpr(
        "trans_id", f"{row_expr} AS written", "stored", effect_expr
    )
    return (
        upserted_df.join(old_scores, "trans_id", "full")
        .join(new_scores, "trans_id", "full")
        .filter("effect IS NOT NULL OR NOT rules_before <=> rules_after")
        .withColumn("now", coalesce("written", "after", "before"))
        .selectExpr(
            "trans_id",
            "coalesce(effect, 'rescored') AS effect",
            "now.card_num",
            "now.trans_date",
            "if(effect IS NULL, now.amt, stored.amt) AS amt_before",
            "now.amt AS amt_after",
            "rules_before",
            "rules_after",
        )
    )
