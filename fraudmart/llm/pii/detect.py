"""Spark jobs that detect and redact PII in a corpus without shuffling any text."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, explode, expr, struct, transform
from pyspark.sql.pandas.types import from_arrow_type

from fraudmart.llm import documents
from fraudmart.llm.pii.candidates import FINDERS, find_spans
from fraudmart.llm.pii.model import NUM_FEATURES, SpanClassifier, extract_features
from fraudmart.llm.steps import settle
from fraudmart.session import ship_package

MIN_PROBABILITY = 0.65

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_certain": pa.bool_(),
            "features": pa.list_(pa.int8()),
        }
    )
)


def train_classifier(docs: DataFrame) -> SpanClassifier:
    """Train a classifier on the labelers' votes for every candidate span in the corpus."""
    return _fit_classifier(_with_candidates(docs))


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's ``doc_id`` and its PII ``spans``, sorted by kind and then start offset.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``probability``.
    Well-formed email addresses, IP addresses, card numbers and international phone numbers are
    flagged ``is_certain`` and always returned. Other candidates are returned if they score at
    least ``min_probability``. If no classifier is given, one is trained on ``docs`` in the same
    scan. Null and empty texts have no spans. Every input row produces an output row, even if its
    id is null or duplicated.
    """
    candidates = _with_candidates(docs, documents.doc_id())
    if classifier is None:
        candidates = settle(candidates, "candidates")
        classifier = _fit_classifier(candidates)
    return candidates.select(
        "doc_id", _filter_accepted_spans(classifier, min_probability).alias("spans")
    )


def redact(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null text stays null, and other columns are
    preserved.
    """
    df = _with_candidates(docs, struct("*").alias("doc"))
    df = df.withColumn("spans", _filter_accepted_spans(classifier, min_probability))
    masked = arrow_udf(_mask_batch, "string")(
        expr("if(size(spans) > 0, doc.text, NULL)"), "spans"
    )
    return documents.unnest_documents(df, text=coalesce(masked, "doc.text"))


def _with_candidates(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    ship_package(docs.sparkSession)
    candidates_udf = arrow_udf(_find_candidates, from_arrow_type(_CANDIDATES_TYPE))
    return docs.select(
        *passthrough_cols, candidates_udf(documents.text()).alias("candidates")
    )


def _fit_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit a classifier on candidate counts per distinct feature vector.

    Fewer than 80,000 feature vectors are possible, so the counts are safe to collect.
    """
    features = candidates.select(explode("candidates.features").alias("features"))
    counts = sorted(features.groupBy("features").count().collect())
    matrix = np.array([row["features"] for row in counts], np.float64).reshape(
        -1, NUM_FEATURES
    )
    return SpanClassifier.from_counts(
        matrix, np.array([row["count"] for row in counts], float)
    )


def _filter_accepted_spans(
    classifier: SpanClassifier, min_probability: float
) -> Column:
    def score_span(span: Column) -> Column:
        probability = classifier.probability(span["features"])
        return span.withField("probability", probability).dropFields("features")

    return F.filter(
        transform("candidates", score_span),
        lambda span: span["is_certain"] | (span["probability"] >= min_probability),
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    finders_by_row = defaultdict(list)
    for finder in FINDERS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, finder.hint)
        ).to_pylist():
            finders_by_row[row].append(finder)
    candidates = [[]] * len(texts)
    for row, finders in finders_by_row.items():
        candidates[row] = [
            (span.kind, span.start, span.end, span.is_certain, extract_features(span))
            for span in find_spans(texts[row].as_py(), finders)
        ]
    return pa.array(candidates, _CANDIDATES_TYPE)


def _mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [text and _mask_text(text, doc_spans) for text, doc_spans in pairs], pa.string()
    )


def _mask_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
