"""A persisted sample of the fact table, used to handle card and terminal skew during scoring.

The sample only affects partitioning, never which rows are scored. Each load extends it from its own
rows, so the scored history is read only once and doesn't need to be counted, sampled or cached.
"""

from __future__ import annotations

from fraudmart.operators.skew import SkewProfile
from fraudmart.schema import TIMESTAMP_TYPE, TRANSACTIONS, Field, Table
from fraudmart.storage.warehouse import Draft, Snapshot

SAMPLE = Table(
    "meta_fact_sample",
    (
        *map(Field, ("trans_id", "card_num", "oper_result", "terminal")),
        Field("trans_date", TIMESTAMP_TYPE),
    ),
    key=("trans_id",),
)

_SAMPLE_STATE_KEY = "fact_sample"
_COVERED_ROWS_KEY = "fact_sample_covered_rows"
# Resample once the number of fact rows per task has changed by this factor.
_MAX_DRIFT = 1.5


def refresh_skew_profile(draft: Draft) -> SkewProfile:
    """Refresh the sample and return the fact table's ``SkewProfile``. Small tables aren't sampled."""
    transactions = draft.read(TRANSACTIONS)
    profile = SkewProfile(
        transactions, "trans_id", row_count=_count_rows_incrementally(draft)
    )
    if profile.sample is None:
        return profile

    rows_per_task = draft.notes.get(_SAMPLE_STATE_KEY, 0)
    last_sampled = draft.at(_SAMPLE_STATE_KEY)
    within_tolerance = (
        rows_per_task / _MAX_DRIFT <= profile.piece_rows <= rows_per_task * _MAX_DRIFT
    )
    if not within_tolerance or any(
        map(last_sampled.minus(draft).has_files, (TRANSACTIONS, SAMPLE))
    ):
        rows_per_task = profile.piece_rows
        draft.replace(SAMPLE, profile.sample.hint("rebalance"))
    elif (added := draft.minus(last_sampled)).has_files(TRANSACTIONS):
        sample_df = SkewProfile(
            added.read(TRANSACTIONS), "trans_id", piece_rows=rows_per_task
        ).draw()
        draft.append(SAMPLE, sample_df.hint("rebalance"))

    draft.bookmark(_SAMPLE_STATE_KEY, (TRANSACTIONS, SAMPLE))
    draft.notes[_SAMPLE_STATE_KEY] = rows_per_task
    draft.notes[_COVERED_ROWS_KEY] = profile.row_count
    return _load_skew_profile(draft)


def get_cached_skew_profile(snapshot: Snapshot) -> SkewProfile | None:
    """Return the profile saved by ``refresh_skew_profile``, or None if it is missing or stale."""
    current_folders = {
        table.name: snapshot.folders.get(table.name, [])
        for table in (TRANSACTIONS, SAMPLE)
    }
    return (
        _load_skew_profile(snapshot)
        if snapshot.at(_SAMPLE_STATE_KEY).folders == current_folders
        else None
    )


def _load_skew_profile(snapshot: Snapshot) -> SkewProfile:
    return SkewProfile(
        snapshot.read(TRANSACTIONS),
        "trans_id",
        piece_rows=snapshot.notes[_SAMPLE_STATE_KEY],
        drawn=snapshot.read(SAMPLE),
        row_count=snapshot.notes.get(_COVERED_ROWS_KEY),
    )


def _count_rows_incrementally(snapshot: Snapshot) -> int | None:
    """Return the saved row count plus new rows, or None if none was saved or files were removed."""
    saved_count = snapshot.notes.get(_COVERED_ROWS_KEY)
    last_sampled = snapshot.at(_SAMPLE_STATE_KEY)
    if saved_count is None or last_sampled.minus(snapshot).has_files(TRANSACTIONS):
        return None
    return saved_count + snapshot.minus(last_sampled).read(TRANSACTIONS).count()
