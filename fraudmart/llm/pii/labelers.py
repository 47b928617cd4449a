"""Heuristic labeling functions that vote on whether a span is PII. Each one may be noisy."""

from __future__ import annotations

import regex

from fraudmart.llm.pii.candidates import (
    GIVEN_NAMES,
    TITLES,
    Span,
    extract_digits,
    has_valid_octets,
    passes_luhn,
)

FOR, ABSTAIN, AGAINST = 1, 0, -1
CONTEXT_CHARACTERS, CONTEXT_WORDS = 60, 4

# The standard format for each kind of value.
FORMAT_PATTERNS = {
    "email": r"(?i)[\w.%+-]+(@| ?[\[(]at[\])] ?).+\W[a-z]{2,10}",
    "ip": r"((0|[1-9][0-9]{0,2})\.){3}(0|[1-9][0-9]{0,2})",
    "card": r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{3}([ -]?)[0-9]{6}\2[0-9]{5}",
    "phone": r"(\+[0-9]{1,3} ?)?(\([0-9]{2,4}\) ?|[0-9]{2,4}-)[0-9]{3}-[0-9]{4}|\+[0-9 ]{9,}",
    "ssn": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}( [A-Z0-9]{4})+( [A-Z0-9]{1,3})?",
    "secret": r"[A-Z]{4}[A-Z0-9]{16}|[a-z]{2,6}[_-][A-Za-z0-9_-]{24,}",
}
# Known prefixes: card issuers, calling codes, IBAN countries, API keys and given names.
KNOWN_PREFIXES = {
    "card": tuple("34 35 37 4 51 52 53 54 55 6011 62 65".split()),
    "phone": tuple(
        "+1 +7 +31 +33 +34 +39 +41 +43 +44 +49 +52 +55 +61 +81 +86 +91".split()
    ),
    "iban": tuple("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()),
    "secret": tuple("AKIA ASIA AIza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-".split()),
    "name": tuple(f"{name} " for name in GIVEN_NAMES),
}
# Common top-level domains.
KNOWN_DOMAINS = frozenset("com org net edu gov io de fr es uk ru".split())
# Prefixes of non-personal values: shared mailboxes, local IP addresses and toll-free numbers.
NON_PERSONAL_PREFIXES = {
    "email": ("admin@", "info@", "noreply@", "no-reply@", "sales@", "support@"),
    "ip": ("0.", "10.", "127.", "192.168.", "255."),
    "phone": ("800", "(800)", "888", "(888)", "0800"),
}
# Keywords indicating that a name refers to a place or an organisation.
INSTITUTIONS = frozenset(
    "airport avenue bank college hospital hotel inc ltd park road school street university".split()
)
# Context keywords that typically precede each kind of value.
POSITIVE_CUES = {
    kind: frozenset(words.lower().split())
    for kind, words in {
        "email": "email mail contact write correo courriel",
        "ip": "ip host address client login",
        "card": "card visa mastercard amex credit debit karte carte tarjeta",
        "phone": "phone tel call mobile cell fax telefon téléphone teléfono",
        "ssn": "ssn social security taxpayer",
        "iban": "iban account transfer konto compte cuenta",
        "secret": "token key apikey secret password passwd bearer credential",
        "name": " ".join([*TITLES, "dear name signed regards"]),
    }.items()
}
# Context keywords that typically precede a non-PII number or identifier.
NEGATIVE_CUES = frozenset(
    "build checksum commit digest hash invoice isbn order serial sha sku tracking version".split()
)


def usual_form(span: Span) -> int:
    """Pattern: vote for a value in the standard format, unless it fails digit validation."""
    pattern = FORMAT_PATTERNS.get(span.kind)
    return (
        FOR
        if pattern
        and regex.fullmatch(pattern, span.value)
        and _passes_check_digits(span)
        else ABSTAIN
    )


def check_digits(span: Span) -> int:
    """Pattern: vote on checksum or octet validity, abstaining for kinds with no validator."""
    validator = {
        "card": passes_luhn,
        "ip": has_valid_octets,
        "iban": _passes_mod_97,
    }.get(span.kind)
    if validator is None:
        return ABSTAIN
    return FOR if validator(span.value) else AGAINST


def placeholder(span: Span) -> int:
    """Pattern: vote against a long number with at most two distinct digits."""
    digits = extract_digits(span.value)
    return AGAINST if len(digits) >= 8 and len(set(digits)) <= 2 else ABSTAIN


def known_value(span: Span) -> int:
    """Gazetteer: vote for a known prefix or top-level domain, unless digit validation fails."""
    if span.kind == "email":
        return (
            ABSTAIN
            if KNOWN_DOMAINS.isdisjoint(_extract_words(span.value)[-1:])
            else FOR
        )
    has_known_prefix = span.value.startswith(KNOWN_PREFIXES.get(span.kind, ()))
    return FOR if has_known_prefix and _passes_check_digits(span) else ABSTAIN


def impersonal_value(span: Span) -> int:
    """Gazetteer: vote against a value that belongs to a service, place or organisation."""
    if span.kind == "name":
        words = (
            _extract_words(span.value)
            + _extract_words(span.after(CONTEXT_CHARACTERS))[:1]
        )
        return ABSTAIN if INSTITUTIONS.isdisjoint(words) else AGAINST
    return (
        AGAINST
        if span.value.startswith(NON_PERSONAL_PREFIXES.get(span.kind, ()))
        else ABSTAIN
    )


def cue(span: Span) -> int:
    """Context: vote for a span preceded by a positive cue, and against a secret without one."""
    if not POSITIVE_CUES[span.kind].isdisjoint(_extract_preceding_words(span)):
        return FOR
    return AGAINST if span.kind == "secret" else ABSTAIN


def counter_cue(span: Span) -> int:
    """Context: vote against a span preceded by a negative cue."""
    return (
        ABSTAIN if NEGATIVE_CUES.isdisjoint(_extract_preceding_words(span)) else AGAINST
    )


def fragment(span: Span) -> int:
    """Context: vote against a span that is part of a longer identifier, path or decimal number."""
    extends_left = regex.search(r"([\w/]|[0-9][.,])\Z", span.before(2))
    extends_right = regex.match(r"\w|[.,][0-9]", span.after(2))
    return AGAINST if extends_left or extends_right else ABSTAIN


LABELERS = (
    usual_form,
    check_digits,
    placeholder,
    known_value,
    impersonal_value,
    cue,
    counter_cue,
    fragment,
)


def _passes_check_digits(span: Span) -> bool:
    return check_digits(span) != AGAINST


def _extract_words(text: str) -> list[str]:
    return regex.findall(r"\p{L}+", text.lower())


def _extract_preceding_words(span: Span) -> list[str]:
    return _extract_words(span.before(CONTEXT_CHARACTERS))[-CONTEXT_WORDS:]


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )
