"""Detect plain and obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned twice: in its original form, and after the transducers have normalized homoglyphs,
spelled-out digits and at/dot obfuscation. Matches in the normalized text are mapped back to source offsets.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame

from gridloom.llm.texts import map_text
from gridloom.llm.transducers import DEOBFUSCATION, Cascade

Span = tuple[int, int]

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, value: string, disguised: boolean>>"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches. It keeps the search linear on long runs of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``spans`` column of the PII in each text, sorted by start offset and then in ``KINDS`` order.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points of the source text,
    the deobfuscated ``value``, and a ``disguised`` flag for obfuscated matches. An obfuscated span may
    overlap a plain one but never replaces it. Use ``spans.redact`` to mask the spans.

    Each row is scanned independently and in full, in linear time and without a shuffle, so duplicate rows
    get identical spans. A null or empty text has no spans. An existing ``spans`` column is overwritten,
    and all other columns pass through.
    """
    return docs.withColumn("spans", map_text(text, identifiers, _SPANS_TYPE))


def identifiers(text: str) -> list[tuple[str, int, int, str, bool]]:
    """Return the PII spans in a single text. See ``find_personal_data`` for the fields."""
    normalized = Cascade(text, DEOBFUSCATION)
    spans = []
    for kind, detect in _DETECTORS.items():
        plain_spans = list(detect(text))
        spans += [
            (kind, start, end, text[start:end], False) for start, end in plain_spans
        ]
        for start, end in detect(normalized.text) if normalized.text != text else ():
            source_span = normalized.source_span(start, end)
            if not _is_contained(source_span, plain_spans):
                spans.append((kind, *source_span, normalized.text[start:end], True))
    return sorted(spans, key=lambda span: span[1])


def _is_contained(span: Span, sorted_spans: list[Span]) -> bool:
    index = bisect_right(sorted_spans, span[0], key=lambda other: other[0])
    return index > 0 and span[1] <= sorted_spans[index - 1][1]


def _find_emails(text: str) -> Iterator[Span]:
    """Find email spans by scanning left from each ``@``. Matching the local part first is quadratic on long words."""
    scan_start = 0
    for domain in _DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            scan_start = domain.end()
        else:
            scan_start = domain.start()


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 10 <= len(_extract_digits(match[0])) <= 15
    )


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
KINDS = tuple(_DETECTORS)
