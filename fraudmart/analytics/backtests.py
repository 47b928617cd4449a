"""Backtests and hit evidence for the two sequence rules: city change and amount guessing.

Each analysis shuffles the transactions once, regardless of how many variants it evaluates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
)

from fraudmart.fraud import enrich
from fraudmart.fraud.history import CardHistory
from fraudmart.fraud.rules import (
    DEFAULT_RULES,
    SUCCEEDED,
    Rules,
    is_city_changed,
    city_change_interval,
    amount_guess_duration,
)
from fraudmart.functions.columns import not_null_sql
from fraudmart.operators.rows import create_literal_df
from fraudmart.operators.skew import SkewProfile
from fraudmart.operators.timeline import Timeline


def sweep_thresholds(
    transactions: DataFrame,
    owners: DataFrame,
    terminals: DataFrame,
    *,
    city_minutes: Sequence[int] = (15, 30, 60, 120, 240),
    rejects: Sequence[int] = (2, 3, 4),
    guess_minutes: Sequence[int] = (5, 10, 20, 60),
) -> DataFrame:
    """Count hits and flagged cards for each threshold setting of both rules, including zeros."""
    grid = [("city", 0, limit) for limit in city_minutes]
    grid += [("amount", count, limit) for count in rejects for limit in guess_minutes]
    settings = create_literal_df(
        transactions.sparkSession,
        grid,
        "event_type string, rejects int, max_minutes int",
    )
    duration_exprs = {"'city', 0": city_change_interval()}
    duration_exprs |= {
        f"'amount', {count}": amount_guess_duration(count) for count in rejects
    }
    stack_args = ", ".join(
        f"{pattern}, {duration}" for pattern, duration in duration_exprs.items()
    )

    valid_transactions = transactions.filter(not_null_sql("trans_date"))
    counts = (
        CardHistory(
            valid_transactions,
            attempts=max(rejects),
            per_terminal=enrich.select_terminal_cities(terminals),
        )
        .join_cards(owners)
        .filter(f"coalesce({', '.join(duration_exprs.values())}) IS NOT NULL")
        .selectExpr(
            "card_num",
            f"stack({len(duration_exprs)}, {stack_args}) AS (event_type, rejects, took)",
        )
        .join(broadcast(settings), ["event_type", "rejects"])
        .filter("took <= make_dt_interval(0, 0, max_minutes)")
        .groupBy(*settings.columns)
        .agg(F.count("*").alias("hits"), count_distinct("card_num").alias("card_count"))
    )
    return settings.join(counts, settings.columns, "left").fillna(0)


def compute_city_change_impact(
    transactions: DataFrame,
    owners: DataFrame,
    old_terminals: DataFrame,
    new_terminals: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the city-change hits ``gained`` or ``lost`` when terminal cities are replaced."""
    new_cities = enrich.select_terminal_cities(new_terminals).withColumnRenamed(
        "terminal_city", "new_city"
    )
    cities = enrich.select_terminal_cities(old_terminals).join(
        new_cities, "terminal", "full"
    )
    old_hit_sql = f"({is_city_changed(rules.city_gap)} IS TRUE)"
    new_hit_sql = f"({is_city_changed(rules.city_gap, 'new_city')} IS TRUE)"
    return (
        CardHistory(
            transactions.filter(not_null_sql("trans_date")), per_terminal=cities
        )
        .join_cards(owners)
        .filter(f"{old_hit_sql} != {new_hit_sql}")
        .selectExpr(
            "trans_id",
            "card_num",
            "trans_date AS event_dt",
            f"if({new_hit_sql}, 'gained', 'lost') AS effect",
        )
    )


def find_city_changes_by_client(
    transactions: DataFrame,
    owners: DataFrame,
    terminals: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find city changes across each client's cards, with the previous successful transaction."""
    successes = transactions.filter(f"{SUCCEEDED} AND trans_date IS NOT NULL")
    clients = owners.select("card_num", "client_id")
    skew = SkewProfile(successes, "trans_id")
    timeline = Timeline(
        skew,
        "client_id",
        "trans_date",
        lookback=1,
        add_key=lambda sample: sample.join(clients, "card_num"),
    )
    with_city = skew.lookup(
        successes, enrich.select_terminal_cities(terminals), "terminal", "left"
    )
    previous = timeline.lag(
        struct("trans_id", "trans_date", "card_num", "terminal_city")
    )
    return (
        timeline.annotate(
            skew.lookup(with_city, clients, "card_num"), {"last_success": previous}
        )
        .filter(is_city_changed(rules.city_gap))
        .selectExpr(
            "trans_id",
            "client_id",
            "trans_date AS event_dt",
            "terminal_city",
            "last_success.trans_id AS prev_trans_id",
            "last_success.terminal_city AS prev_city",
            "last_success.card_num = card_num AS same_card",
        )
    )


def build_hit_evidence(
    transactions: DataFrame,
    owners: DataFrame,
    terminals: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the transactions that make up each sequence-rule hit, numbered by ``step``."""
    detail_cols = ("trans_id", "trans_date", "amt", "oper_result", "terminal_city")
    step_prefixes = {
        "city": ["last_success.", ""],
        "amount": [
            *(f"attempt_{offset}." for offset in range(rules.rejects, 0, -1)),
            "",
        ],
    }

    def build_chain(event_type: str) -> Column:
        step_structs = [
            struct(
                lit(event_type).alias("event_type"),
                lit(step).alias("step"),
                *(prefix + name for name in detail_cols),
            )
            for step, prefix in enumerate(step_prefixes[event_type], start=1)
        ]
        return when(expr(rules.conditions[event_type]), array(*step_structs)).otherwise(
            array()
        )

    history = CardHistory(
        transactions.filter(not_null_sql("trans_date")),
        attempts=rules.rejects,
        per_terminal=enrich.select_terminal_cities(terminals),
        details=detail_cols,
    )
    flagged = history.join_cards(owners).filter(
        " OR ".join(rules.conditions[t] for t in step_prefixes)
    )
    chains = concat(*map(build_chain, step_prefixes))
    return flagged.select(col("trans_id").alias("hit_trans_id"), inline(chains))
