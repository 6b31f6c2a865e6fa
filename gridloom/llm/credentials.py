"""Detect secrets and credentials whose parts appear close together.

A credential has up to three parts: an *identifier* (user or account), a *secret* (password or key) and
an *endpoint* (host). *Strong* candidates are always reported. *Weak* candidates, such as a username, a
short password, a high-entropy token or a host, are harmless alone. They are reported only if an
interval join finds a complementary part within ``reach`` characters in the same scope: a secret for an
identifier or an endpoint, and either of those for a secret.

Scopes end at blank lines, ``[section]`` headers and ``---`` lines, and between objects in a JSON array.
They never span documents, so the join runs locally on each row and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridloom.llm.texts import map_text

STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("identifier", "secret", "endpoint")
_KIND_ORDER = {kind: index for index, kind in enumerate(STRONG_KINDS + WEAK_KINDS)}
_SECRET_KINDS = ("assign", "hex", "secret")

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, weak: boolean, scope: int, partner_start: long>>"

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    _IGNORE_CASE_FLAGS,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# Setting name suffixes that mark the value as a weak candidate, by kind.
_SETTING_NAMES = {
    "identifier": "user(?:_?name|_?id)?|login|uid|account(?:_?name|_?sid)?|(?:client|app|tenant|key)[_-]?id",
    "secret": "pass(?:word|wd|phrase)?|pwd|secret|token|(?:access|account|api|private|secret)[_-]?key",
    "endpoint": "host(?:name)?|server|endpoint",
}
_SETTING = re.compile(
    "(?<![a-z])(?:"
    + "|".join(f"(?P<{kind}>{names})" for kind, names in _SETTING_NAMES.items())
    + ")"
    r"""["']? *[:=] *["']?(?P<value>[^\s"',;&]{3,})""",
    _IGNORE_CASE_FLAGS,
)
_URL = re.compile(
    r"://(?:(?P<identifier>[^\s:/@]+):(?P<secret>[^\s/@]+)@)?(?P<endpoint>[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)"
)
_LONG_WORD = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
_SESSION_KEY_ID = re.compile(r"ASIA[A-Z0-9]{16}")
_PLACEHOLDER = re.compile(
    r"[$%<{\[].*|[x*.]+|none|null|true|false|redacted|your[_-].*", _IGNORE_CASE_FLAGS
)
_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .:-]+\][ \t\r]*\n|---)|\}\s*,\s*\{")

# Minimum Shannon entropy, in bits per character, for a mixed-case token with digits to count as random.
_ENTROPY_THRESHOLD = 3.8


class _Candidate(NamedTuple):
    start: int
    end: int
    kind: str


class _IntervalIndex:
    """Index for nearest-interval lookups over candidates sorted by start offset."""

    def __init__(self, candidates: list[_Candidate]) -> None:
        self._parts = candidates
        self._starts = [candidate.start for candidate in candidates]
        self._furthest = list(
            accumulate(candidates, lambda acc, x: x if x.end > acc.end else acc)
        )

    def nearest(self, candidate: _Candidate, reach: int) -> _Candidate | None:
        """Return the nearest candidate within ``reach`` characters, or None. Overlaps have negative distance."""
        index = bisect_left(self._starts, candidate.end)
        gaps = [
            (candidate.start - other.end, other)
            for other in self._furthest[max(index - 1, 0) : index]
        ]
        gaps += [
            (other.start - candidate.end, other)
            for other in self._parts[index : index + 1]
        ]
        gap, other = min(gaps, default=(math.inf, None))
        return other if gap <= reach else None


def find_secrets(docs: DataFrame, text: str = "text", reach: int = 300) -> DataFrame:
    """Add a ``spans`` column of the secrets and linked credential parts in each text, sorted by start and kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``weak`` flag,
    a ``scope`` index, and ``partner_start``: the start offset of the nearest complementary part within
    ``reach`` characters, if any. Use ``spans.redact`` to mask the spans.

    Strong kinds are ``assign`` (a password, token or key set to 12 or more characters, name included),
    ``access`` (an AKIA key ID) and ``hex`` (16 or more hex digits).

    Each row is scanned independently and in full, so duplicate rows get identical spans. A text with n
    candidates takes O(n log n) time. A null or empty text has no spans. An existing ``spans`` column is
    overwritten, and all other columns pass through.
    """
    return docs.withColumn(
        "spans", map_text(text, partial(credential_parts, reach=reach), _SPANS_TYPE)
    )


def credential_parts(
    text: str, reach: int
) -> list[tuple[str, int, int, bool, int, int | None]]:
    """Return the credential spans in a single text. See ``find_secrets`` for the fields."""
    candidates = _find_candidates(text)
    scope_ends = (
        [match.end() for match in _SCOPE_END.finditer(text)] if candidates else []
    )
    spans = []
    for scope, scope_candidates in groupby(
        candidates, key=lambda candidate: bisect_right(scope_ends, candidate.start)
    ):
        for candidate, partner in _link_candidates(list(scope_candidates), reach):
            is_weak = candidate.kind in WEAK_KINDS
            if partner or not is_weak:
                spans.append(
                    (
                        candidate.kind,
                        candidate.start,
                        candidate.end,
                        is_weak,
                        scope,
                        partner and partner.start,
                    )
                )
    return spans


def _link_candidates(
    candidates: list[_Candidate], reach: int
) -> Iterator[tuple[_Candidate, _Candidate | None]]:
    """Run the interval join for one scope, pairing each candidate with its nearest complement or None."""
    secrets = _IntervalIndex(
        [candidate for candidate in candidates if candidate.kind in _SECRET_KINDS]
    )
    non_secrets = _IntervalIndex(
        [candidate for candidate in candidates if candidate.kind not in _SECRET_KINDS]
    )
    for candidate in candidates:
        yield candidate, (
            non_secrets if candidate.kind in _SECRET_KINDS else secrets
        ).nearest(candidate, reach)


def _find_candidates(text: str) -> list[_Candidate]:
    """Return candidates sorted by start and kind, dropping weak ones that overlap a higher-priority match."""
    candidates: list[_Candidate] = []
    for rule in (
        _find_strong_candidates,
        _find_url_candidates,
        _find_setting_candidates,
        _find_high_entropy_candidates,
    ):
        accepted = _IntervalIndex(candidates)
        new_candidates = [
            candidate for candidate in rule(text) if not accepted.nearest(candidate, -1)
        ]
        candidates = sorted(
            candidates + new_candidates, key=lambda c: (c.start, _KIND_ORDER[c.kind])
        )
    return candidates


def _find_strong_candidates(text: str) -> Iterator[_Candidate]:
    if _has_assignment_operator(text):
        yield from (
            _Candidate(*match.span(), "assign")
            for match in _ASSIGN.finditer(text)
            if len(match[2]) >= 12
        )
    yield from (_Candidate(*match.span(), "access") for match in _ACCESS.finditer(text))
    yield from (_Candidate(*match.span(), "hex") for match in _HEX.finditer(text))


def _find_url_candidates(text: str) -> Iterator[_Candidate]:
    for match in _URL.finditer(text):
        for kind in WEAK_KINDS:
            if match[kind] and not _PLACEHOLDER.fullmatch(match[kind]):
                yield _Candidate(*match.span(kind), kind)


def _find_setting_candidates(text: str) -> Iterator[_Candidate]:
    for match in _SETTING.finditer(text) if _has_assignment_operator(text) else ():
        if not _PLACEHOLDER.fullmatch(match["value"]):
            yield _Candidate(
                *match.span("value"), next(kind for kind in WEAK_KINDS if match[kind])
            )


def _find_high_entropy_candidates(text: str) -> Iterator[_Candidate]:
    for match in _LONG_WORD.finditer(text):
        if _SESSION_KEY_ID.fullmatch(match[0]):
            yield _Candidate(*match.span(), "identifier")
        elif _is_high_entropy(match[0]):
            yield _Candidate(*match.span(), "secret")


def _has_assignment_operator(text: str) -> bool:
    return "=" in text or ":" in text


def _is_high_entropy(token: str) -> bool:
    counts = Counter(token)
    if not all(
        any(map(predicate, counts))
        for predicate in (str.isdigit, str.islower, str.isupper)
    ):
        return False
    return -sum(
        count * math.log2(count / len(token)) for count in counts.values()
    ) >= _ENTROPY_THRESHOLD * len(token)
