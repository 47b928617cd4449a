"""Mix data sources according to a weight schedule over training time, using only Spark SQL.

Training time runs from 0 to 1, and each source has a weight curve over that range. The curve's
total integral sets the source's share of the word budget, and its integral up to a given time is
the cumulative demand. Each source's documents are concatenated in a seeded random order, repeated
every epoch. A document is scheduled when the cumulative demand reaches its midpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fraudmart.functions.columns import collection_literal
from fraudmart.llm import documents
from fraudmart.llm.steps import (
    with_running_total,
    settle,
    sum_preceding,
    with_unique_ids,
)
from fraudmart.operators.skew import SkewProfile

# Maps a source's name and zero-based index (ordered by name, nulls last) to its weights.
# The weights are evenly spaced from the start to the end of training and linearly interpolated.
Schedule = Callable[[Column, Column], Column]

# Maps must be serialised to JSON for hashing, which truncates times to milliseconds by default.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def schedule_by_name(
    weights: Mapping[str, Sequence[float]], default_weights: Sequence[float] = (0,)
) -> Schedule:
    """Build a schedule keyed by source name. Unlisted and null sources use ``default_weights``."""
    curves = {name: _to_weight_curve(values) for name, values in weights.items()}
    default_curve = _to_weight_curve(default_weights)
    return lambda source, index: coalesce(
        collection_literal(curves, "map<string, array<double>>")[source],
        collection_literal(default_curve, "array<double>"),
    )


def schedule_round_robin(*weights: Sequence[float]) -> Schedule:
    """Build a schedule that assigns the weight curves to sources in round-robin order."""
    curves = [_to_weight_curve(values) for values in weights]
    return lambda source, index: collection_literal(curves, "array<array<double>>")[
        index % len(curves)
    ]


def plan_mix(
    docs_df: DataFrame,
    schedule: Schedule,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``positions`` in training time at which each row is sampled.

    The total word budget is ``budget`` times the corpus word count. Each source is capped at
    ``max_epochs`` times its own word count, and the excess is redistributed by weight. Documents
    are never split, so a source misses its target by at most half a document. The output also has
    ``doc_id``, ``source``, ``row_key`` and four word counts: the document's ``size``, the
    ``source_size``, the source's ``target`` and the words sampled (``taken``). Rows are sorted by
    their first position, with unsampled rows last.

    Null is treated as a separate source. Null or blank text has size 0 and is never sampled, nor is
    a source whose weights are all 0. Rows with null or duplicate ids are treated as normal
    documents. The result is independent of input order and partitioning. Each source's documents
    are distributed across all tasks; only the per-source totals are sorted in a single task.
    """
    plan_df = _build_mix_plan(
        docs_df, documents.row_key("source"), schedule, budget, max_epochs, seed
    )
    return plan_df.orderBy(
        get("positions", 0).asc_nulls_last(), "row_key", "serial"
    ).selectExpr(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "origin.source",
        "positions",
        "row_key",
    )


def mix(
    docs_df: DataFrame,
    schedule: Schedule,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the full rows sampled by ``plan_mix``, one per ``position`` and range-sorted by it.

    Identical rows are scheduled independently. They are deduplicated before the join to their
    positions, and heavily duplicated keys are spread across tasks to avoid skew.
    """
    metadata_json = to_json(documents.without_text(docs_df), _LOSSLESS_JSON_OPTIONS)
    plan_df = _build_mix_plan(
        docs_df, documents.row_key(metadata_json), schedule, budget, max_epochs, seed
    )
    positions_df = settle(
        plan_df.select("row_key", explode("positions").alias("position")), "turns"
    )
    deduplicated_df = documents.deduplicate_by_row_key(
        documents.nest_documents(docs_df, metadata_json)
    )
    sampled_df = SkewProfile(positions_df, "position").join(
        positions_df.hint("shuffle_hash"), deduplicated_df, "row_key"
    )
    return documents.unnest_documents(
        sampled_df.orderBy("position", "row_key"), position=col("position")
    )


def _build_mix_plan(
    docs_df: DataFrame,
    key: Column,
    schedule: Schedule,
    budget: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    word_count = regexp_count(documents.text(), lit(documents.WORD_PATTERN)).cast(
        "bigint"
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source"))
    random_key = xxhash64(lit(seed), documents.row_key("source"))
    doc_sizes_df = docs_df.select(
        key,
        source_key.alias("origin"),
        word_count.alias("size"),
        random_key.alias("draw"),
    )
    doc_sizes_df = with_unique_ids(doc_sizes_df, "sizes")
    sources_df = settle(
        _allocate_word_budget(
            _summarise_sources(doc_sizes_df, schedule), budget, max_epochs
        ),
        "targets",
    )

    offsets_df = with_running_total(
        doc_sizes_df, ["origin", "draw", "row_key", "serial"], col("size"), "before"
    )
    offsets_df = SkewProfile(doc_sizes_df, "serial").lookup(
        offsets_df, sources_df, "origin"
    )
    midpoint = expr("before - source_start + size / 2")
    epoch_midpoints = array(
        *(
            midpoint + epoch * col("source_size")
            for epoch in range(math.ceil(max_epochs))
        )
    )
    sampled_midpoints = F.filter(
        epoch_midpoints, lambda words: (words < col("target")) & (col("size") > 0)
    )
    return offsets_df.withColumn(
        "positions", transform(sampled_midpoints, _solve_demand_time)
    )


def _to_weight_curve(weights: Sequence[float]) -> list[float]:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(f"weights must be finite and not negative, but are {weights}")
    return [float(weight) for weight in weights] * (2 if len(weights) == 1 else 1)


def _summarise_sources(doc_sizes_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Compute each source's word count, ``weights`` and cumulative integral at each breakpoint."""
    source_index = (
        row_number().over(Window.orderBy(col("origin.source").asc_nulls_last())) - 1
    )
    totals_df = doc_sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted_df = totals_df.select(
        "*",
        sum_preceding("source_size", Window.orderBy("origin")).alias("source_start"),
        schedule(col("origin.source"), source_index).alias("weights"),
    )
    integrals_sql = """aggregate(
        sequence(1, size(weights) - 1),
        array(0d),
        (sums, i) -> sums || array(sums[i - 1] + (weights[i - 1] + weights[i]) / 2 * step))"""
    return (
        weighted_df.withColumn("step", 1 / (size("weights") - 1))
        .withColumn("integrals", expr(integrals_sql))
        .withColumn("weight", element_at("integrals", -1))
    )


def _allocate_word_budget(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling: in proportion to weight, up to each source's cap.

    Sources saturate in order of cap per unit weight. Assuming that only the preceding sources are
    saturated gives a candidate water level for the rest; the true level is the maximum of these.
    """
    weight = col("weight")
    global_window = Window.partitionBy()
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    saturation_window = Window.orderBy(try_divide(cap, weight), "origin")
    remaining_words = F.sum("source_size").over(global_window) * float(
        budget
    ) - sum_preceding(cap, saturation_window)
    remaining_weight = F.sum(weight).over(global_window) - sum_preceding(
        weight, saturation_window
    )
    levels_df = sources_df.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    target = least(cap, F.max("level").over(global_window) * weight)
    return levels_df.withColumn("target", target).drop("level")


def _solve_demand_time(words: Column) -> Column:
    """Find when a source's demand reaches ``words`` by solving a quadratic within one segment."""
    area = words / col("target") * col("weight")
    segment_index = size(F.filter("integrals", lambda integral: integral < area)) - 1
    remaining_area = area - get("integrals", segment_index)
    step = col("step")
    start_weight = get("weights", segment_index)
    slope = (get("weights", segment_index + 1) - start_weight) / step
    interpolated_weight = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return segment_index * step + 2 * remaining_area / (
        start_weight + interpolated_weight
    )
