"""Risk propagation from seed cards over the bipartite card-terminal graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, monotonically_increasing_id

from fraudmart.functions.columns import not_null_sql
from fraudmart.operators.skew import SkewProfile, fits_broadcast
from fraudmart.session import run_concurrently
from fraudmart.storage.scratch import materialize

# Materialize scores at this interval to limit plan size and recomputation after executor loss.
_ITERATIONS_PER_PLAN = 5


def compute_terminal_risk(
    transactions: DataFrame,
    seed_cards: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute ``card_count`` and personalised PageRank ``risk`` for each terminal used.

    The initial score is uniform over the seed cards. Each iteration propagates scores from cards
    to terminals and back, and redistributes a fraction ``1 - damping`` to the seeds.

    Distinct card-terminal pairs are materialized once, with numeric IDs replacing the string keys.
    Every iteration runs the same two joins, so Spark reuses the edge shuffles and only exchanges
    scores.
    """
    spark = transactions.sparkSession
    card_terminals = transactions.filter(not_null_sql("card_num", "terminal")).select(
        "card_num", "terminal"
    )
    pairs, seeds = run_concurrently(
        spark,
        lambda: materialize(card_terminals.distinct(), "pairs"),
        lambda: materialize(seed_cards.select("card_num").distinct(), "seeds"),
    )
    (cards, can_broadcast_cards), (terminals, can_broadcast_terminals), seed_count = (
        run_concurrently(
            spark,
            lambda: _index_nodes(pairs, "card_num", "card_no"),
            lambda: _index_nodes(pairs, "terminal", "terminal_no"),
            seeds.count,
        )
    )

    # Each edge stores its share of the card's initial score, so the restart needs no extra join.
    seeded = cards.join(
        seeds.withColumn("base", lit(1 / max(seed_count, 1))), "card_num", "left"
    )
    initial_shares = seeded.selectExpr(
        "card_num", "card_no", "coalesce(base, 0) / degree AS start"
    )
    skew = SkewProfile(pairs, "card_num, terminal")
    edges = skew.lookup(pairs, initial_shares, "card_num", fits=can_broadcast_cards)
    edges = skew.lookup(edges, terminals, "terminal", fits=can_broadcast_terminals)
    edges = materialize(edges.select("card_no", "terminal_no", "start"), "edges")

    # A node's share is its score divided by its degree, i.e. the mean incoming contribution.
    skew = SkewProfile(edges, "card_no, terminal_no")
    damped_share = damping * col("share") + (1 - damping) * col("start")
    shares = edges.groupBy("terminal_no").agg(avg("start").alias("share"))
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            shares = materialize(shares, "shares")
        contribs_to_cards = skew.lookup(
            edges, shares, "terminal_no", fits=can_broadcast_terminals
        )
        shares = contribs_to_cards.groupBy("card_no").agg(
            avg(damped_share).alias("share")
        )
        contribs_to_terminals = skew.lookup(
            edges, shares, "card_no", fits=can_broadcast_cards
        )
        shares = contribs_to_terminals.groupBy("terminal_no").agg(
            avg("share").alias("share")
        )
    return terminals.join(shares, "terminal_no").selectExpr(
        "terminal", "degree AS card_count", "share * degree AS risk"
    )


def _index_nodes(pairs: DataFrame, key_col: str, id_col: str) -> tuple[DataFrame, bool]:
    """Return each key's ``degree`` and numeric ID, and whether the result can be broadcast.

    The IDs are materialized before use, so they stay stable across task retries.
    """
    degrees = pairs.groupBy(key_col).agg(count("*").alias("degree"))
    nodes = materialize(
        degrees.withColumn(id_col, monotonically_increasing_id()), "nodes"
    )
    return nodes, fits_broadcast(nodes)
