"""Find candidate PII spans in text and flag those that are always treated as PII.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import regex

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "name")

# Common given names and honorifics in English, German, French and Spanish.
GIVEN_NAMES = """Alice Ana Andreas Anna Antonio Camille Carlos Carmen Claire Daniel David Elizabeth
    Emma Francisco Hans James Jane Jean Jennifer John Jose Juan Julia Klaus Laura Linda Lucia Lukas
    Manuel Maria Marie Mary Michael Michel Monika Nathalie Patricia Paul Peter Philippe Pierre
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William""".split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Mlle Sr Sra".split()


@dataclass(frozen=True)
class Span:
    """A candidate PII span covering code points ``start`` to ``end`` (exclusive) of ``text``."""

    text: str
    kind: str
    start: int
    end: int
    is_certain: bool

    @property
    def value(self) -> str:
        return self.text[self.start : self.end]

    def before(self, length: int) -> str:
        return self.text[max(self.start - length, 0) : self.start]

    def after(self, length: int) -> str:
        return self.text[self.end : self.end + length]


@dataclass(frozen=True)
class SpanFinder:
    """A rule that selects the leftmost matches of ``pattern`` passing ``plausible`` or ``certain``.

    ``hint`` is a cheap regex used to prefilter texts in bulk. It must match every text that
    contains a candidate.
    """

    kind: str
    hint: str
    pattern: regex.Pattern
    certain: Callable[[str], bool] = lambda value: False
    plausible: Callable[[str], bool] = lambda value: True


def extract_digits(value: str) -> str:
    return regex.sub("[^0-9]+", "", value)


def passes_luhn(value: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_valid_octets(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _make_digit_count_check(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(extract_digits(value)) <= max_digits


_GIVEN = "|".join(GIVEN_NAMES)
_TITLE = "|".join(TITLES)
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,30}\b"

FINDERS = (
    SpanFinder(
        "email",
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
        certain=lambda value: True,
    ),
    SpanFinder(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        certain=has_valid_octets,
        plausible=_make_digit_count_check(4, 12),
    ),
    SpanFinder(
        "card",
        "[0-9]([ -]?[0-9]){12}",
        regex.compile("[0-9]++(?:[ -][0-9]++)*"),
        certain=lambda value: _make_digit_count_check(16, 19)(value)
        and passes_luhn(value),
        plausible=_make_digit_count_check(13, 19),
    ),
    SpanFinder(
        "phone",
        r"\+[0-9]",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        certain=_make_digit_count_check(8, 15),
        plausible=_make_digit_count_check(7, 15),
    ),
    # Email addresses obfuscated with "[at]" or "(at)" to evade scrapers.
    SpanFinder(
        "email",
        r"(?i)[\[(]at[\])]",
        regex.compile(
            r"(?i)\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}"
            r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,5}"
        ),
    ),
    # Phone numbers without a country code.
    SpanFinder(
        "phone",
        "[0-9]{2}[ ./-][0-9]{2}",
        regex.compile(
            r"(?:\([0-9]{3}\) ?|(?<![0-9][ .-]?)[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
            r"|(?<![0-9][ .-]?)0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])"
        ),
        plausible=_make_digit_count_check(10, 12),
    ),
    SpanFinder(
        "ssn",
        "[0-9]-[0-9]{2}-[0-9]{4}",
        regex.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    ),
    SpanFinder(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
    ),
    SpanFinder(
        "secret",
        "[A-Za-z][0-9]|[0-9][A-Za-z]",
        regex.compile(r"(?<![\w-])[A-Za-z0-9_-]{20,200}+(?![\w-])"),
        plausible=lambda value: bool(
            regex.search("[A-Za-z][0-9]|[0-9][A-Za-z]", value)
        ),
    ),
    SpanFinder(
        "name",
        rf"({_GIVEN}|({_TITLE})\.?) \p{{Lu}}",
        regex.compile(
            rf"(?<=\b(?:{_TITLE})\.? ){_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN})?"
            rf"|\b(?:{_GIVEN}) {_CAPITALISED_WORD_PATTERN}"
        ),
    ),
)


def find_spans(text: str, finders: Iterable[SpanFinder] = FINDERS) -> list[Span]:
    """Return candidate spans sorted by kind and then start offset.

    Uncertain spans that are fully covered by ``is_certain`` spans are dropped.
    """
    spans = [
        Span(text, finder.kind, *match.span(), is_certain)
        for finder in finders
        for match in finder.pattern.finditer(text)
        if (is_certain := finder.certain(match[0])) or finder.plausible(match[0])
    ]
    is_uncovered = bytearray([True]) * len(text)
    for span in spans:
        if span.is_certain:
            is_uncovered[span.start : span.end] = bytes(span.end - span.start)
    filtered = (
        span
        for span in spans
        if span.is_certain or any(is_uncovered[span.start : span.end])
    )
    return sorted(
        filtered, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )
