"""Per-card lag features for the two sequence rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, when

from fraudmart.fraud.rules import SUCCEEDED
from fraudmart.operators.skew import SkewProfile
from fraudmart.operators.timeline import Timeline
from fraudmart.session import run_concurrently


class CardHistory:
    """Transactions enriched with the preceding transactions on the same card.

    ``rows`` has the lag structs ``attempt_1`` to ``attempt_<attempts>``. ``per_terminal`` is a
    lookup table keyed by ``terminal``, such as terminal cities. Its columns are added, along with a
    ``last_success`` struct holding their values for the previous successful transaction. Each
    struct contains the fields the rules need, plus ``details``. If the SQL condition
    ``attempts_if`` is given, non-matching attempts keep their lag position but are set to null,
    which is much cheaper to process.

    This takes a single shuffle by card, with skewed cards spread across many tasks. Pass ``skew``
    to avoid sampling the transactions. If it profiles a superset of them, the structs are accurate
    only as far back as the nearest missing row.
    """

    def __init__(
        self,
        transactions: DataFrame,
        *,
        attempts: int = 0,
        attempts_if: str | None = None,
        per_terminal: DataFrame | None = None,
        details: tuple[str, ...] = (),
        skew: SkewProfile | None = None,
    ):
        skew = skew or SkewProfile(transactions, "trans_id")
        anchor_condition = None if per_terminal is None else SUCCEEDED

        def join_terminals() -> DataFrame:
            if per_terminal is None:
                return transactions
            return skew.lookup(transactions, per_terminal, "terminal", "left")

        enriched_df, timeline = run_concurrently(
            transactions.sparkSession,
            join_terminals,
            lambda: Timeline(
                skew,
                "card_num",
                "trans_date",
                lookback=attempts,
                anchor=anchor_condition,
            ),
        )
        attempt_struct = struct(
            *dict.fromkeys(["trans_date", "amt", "oper_result", *details])
        )
        if attempts_if is not None:
            attempt_struct = when(expr(attempts_if), attempt_struct)
        lag_columns = {
            f"attempt_{n}": timeline.lag(attempt_struct, n)
            for n in range(1, attempts + 1)
        }
        if per_terminal is not None:
            success_fields = dict.fromkeys(
                ["trans_date", *per_terminal.drop("terminal").columns, *details]
            )
            lag_columns["last_success"] = timeline.last_anchor(
                f"struct({', '.join(success_fields)})"
            )
        self._timeline = timeline
        self.rows = timeline.annotate(enriched_df, lag_columns)

    def join_cards(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to a table with one row per card, reusing the existing shuffle."""
        return self._timeline.lookup(self.rows, lookup_df, how)
