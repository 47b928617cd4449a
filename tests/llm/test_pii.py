"""Tests for PII detection. All addresses, numbers, names and credentials are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudmart.llm import queries
from fraudmart.llm.pii.candidates import FINDERS, find_spans
from fraudmart.llm.pii.detect import detect_pii, redact, train_classifier
from fraudmart.llm.pii.model import estimate_accuracies
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, sample
from tests.support.tables import to_multiset

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._-+() é🙂0",
    "1.",
    "255",
    "256",
    "4111",
    "1111",
    "a@b.c",
    "+1 ",
    "4" + "1" * 15,
]
PII_EXAMPLES = {
    "Please call (415) 555-0132 today": ("phone", "(415) 555-0132"),
    "write to jo.bloggs [at] example [dot] org": (
        "email",
        "jo.bloggs [at] example [dot] org",
    ),
    "my Amex card 3782 822463 10005 expires": ("card", "3782 822463 10005"),
    "their SSN is 219-09-9999.": ("ssn", "219-09-9999"),
    "IBAN: DE89 3704 0044 0532 0130 00": ("iban", "DE89 3704 0044 0532 0130 00"),
    'token = "9f2c41d7e0b35a68c1d4f7a2"': ("secret", "9f2c41d7e0b35a68c1d4f7a2"),
    "Dear Dr. Okonkwo, thank you": ("name", "Okonkwo"),
    "signed by Maria Lindqvist on Monday": ("name", "Maria Lindqvist"),
}
NON_PII_EXAMPLES = [
    "order 1234567890123 has shipped",
    "fixed in commit 9f2c41d7e0b35a68c1d4f7a29f2c41d7e0b35a68",
    "upgrade to version 10.300.2.1",
    "meet at the John Lennon Airport",
    "enter 000-00-0000 if unknown",
    "parcels 4111111111111112 and 4111 1111 1111 1113 are on their way",
    "pi is 3.14159265358979",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + n % 2)) for n, digit in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@settings(deadline=None, max_examples=1_500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_spans_marked_certain_match_reference_patterns(text):
    applicable_finders = [
        finder for finder in FINDERS[:4] if re.search(finder.hint, text)
    ]
    certain_spans = [
        (s.kind, s.start, s.end)
        for s in find_spans(text, applicable_finders)
        if s.is_certain
    ]
    assert certain_spans == reference_pii_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "a.", "+1(", "(", "Ab ", "A1"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(f"+1{unit * 100_000} x@{unit * 100_000} [at]")
    assert time.process_time() - start_time < 10


def test_query_detects_all_well_formed_pii_and_ignores_clean_texts(spark, data_root):
    rows = queries.personal_data(spark, f"{data_root}/sf0.01").collect()
    rows_by_id = {row.doc_id: row for row in rows}
    for doc in sample(data_root, "documents"):
        row, expected = rows_by_id.pop(doc["doc_id"]), reference_pii_spans(doc["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", doc["text"]) or not row.spans
    assert not rows_by_id


def test_estimates_accuracies_from_votes_without_labels():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    labels = rng.choice([-1, 1], size=(20_000, 1))
    votes = np.where(rng.random((20_000, 5)) < accuracies, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated, posteriors = estimate_accuracies(votes, np.ones(len(votes)))
    assert estimated == pytest.approx(accuracies, abs=0.02)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (labels.ravel() > 0))
    assert (
        np.mean((posteriors > 0.5) == (labels.ravel() > 0))
        > majority_vote_accuracy + 0.02
    )


def test_classifier_detects_pii_missed_by_patterns_without_false_positives(spark):
    texts = [*PII_EXAMPLES, *NON_PII_EXAMPLES]
    detections = detect_pii(create_docs_df(spark, list(enumerate(texts)))).collect()
    pii_by_text = {
        texts[n]: [(span.kind, texts[n][span.start : span.end]) for span in spans]
        for n, spans in detections
        if spans
    }
    assert pii_by_text == {text: [span] for text, span in PII_EXAMPLES.items()}


def test_redact_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "🙂 a@10.0.0.1, +44 20 7946 0958!")] * 2,
    ]
    docs_df = create_docs_df(
        spark, rows, spans=["s"] * len(rows), candidates=["c"] * len(rows)
    )
    expected = [*enumerate(EDGE_CASE_TEXTS), *[(None, "🙂 [EMAIL], [PHONE]!")] * 2]
    assert to_multiset(redact(docs_df, train_classifier(docs_df))) == to_multiset(
        (*row, "s", "c") for row in expected
    )


def test_handles_empty_input(spark):
    assert detect_pii(create_docs_df(spark, [])).isEmpty()
