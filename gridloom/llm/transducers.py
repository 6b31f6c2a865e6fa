"""Text rewriting with source offset tracking, and transducers that deobfuscate text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence

# An edit replaces text[start:end]. A transducer yields its edits from left to right, without overlaps.
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic, Greek and punctuation homoglyphs, keyed by the ASCII character they resemble.
_HOMOGLYPHS = {
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "a": "аα",
    "c": "сϲ",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хχ",
    "y": "у",
    "-": "‐‑‒–—−",
    ".": "·。｡",
}
_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char for ascii_char, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}

# Digit names that are also common words. They are converted only in a run with an unambiguous digit name.
_AMBIGUOUS_DIGIT_NAMES = {"null", "oh", "un", "uno"}

_DIGIT_NAME = rf"(?:{'|'.join(_DIGITS)})(?![^\W\d_])"
_DIGIT_RUN = re.compile(rf"(?<![^\W\d_]){_DIGIT_NAME}(?:[ ,-]{{1,2}}{_DIGIT_NAME})*")
_WORD_OR_SEPARATOR = re.compile(r"\w+|\W+")

# Skip accented Latin letters: they are ordinary text, and too common to inspect individually.
_UNUSUAL_CHARACTER = re.compile(r"[^\x00-\x7f\xc0-\u017f]")
_NUMBER_WITH_LETTERS = re.compile(r"[0-9OolI](?<!\w.)[0-9OolI]+(?![\w@])")

_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_DOT_NAME = "(?:dot|punkt|point|punto)"
_BRACKETED_DOT = rf" ?{_OPEN}(?:{_DOT_NAME}|\.){_CLOSE} ?"
_OBFUSCATED_DOT = rf"{_BRACKETED_DOT}| {_DOT_NAME} |_dot_| \. |&#46;"
_DOT = re.compile(_OBFUSCATED_DOT)
_MARKED_AT = re.compile(
    rf" ?{_OPEN}(?:at|ät|arobase|arroba|@){_CLOSE} ?|_at_| @ |&#64;|%40"
)
_PLUS = re.compile(r"plus(?<!\wplus) ?(?=[0-9])")

# The bare word "at" is treated as "@" only before a domain with one of these TLDs.
_TOP_LEVEL_DOMAINS = (
    "biz|ch|co|com|de|edu|es|eu|example|fr|gov|info|io|net|nl|org|uk|us"
)
_BARE_AT = re.compile(
    rf" at (?=((?:[a-z0-9-]{{1,63}}(?:\.|{_OBFUSCATED_DOT})){{1,8}})(?:{_TOP_LEVEL_DOMAINS})(?!\.?[\w@]))"
)
_MAILBOX_LIKE = re.compile(r"[a-z0-9][._][a-z0-9]+$|[a-z][0-9]+$")


class Rewrite:
    """The output of one transducer, with a mapping back to source offsets."""

    def __init__(self, source: str, edits: Iterable[Edit]) -> None:
        # Per edit: its start offset in the output, and (output end, source start, source end).
        self._starts, self._edits = [0], [(0, 0, 0)]
        parts, source_offset, output_offset = [], 0, 0
        for start, end, replacement in edits:
            parts += source[source_offset:start], replacement
            self._starts.append(output_offset + start - source_offset)
            source_offset = end
            output_offset = self._starts[-1] + len(replacement)
            self._edits.append((output_offset, start, end))
        self.text = "".join([*parts, source[source_offset:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced ``text[start:end]``."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        output_end, start, end = self._edits[bisect_right(self._starts, position) - 1]
        if position < output_end:
            return start, end
        return end + position - output_end, end + position - output_end + 1


class Cascade:
    """The output of several transducers applied in sequence, with a mapping back to source offsets."""

    def __init__(self, source: str, transducers: Sequence[Transducer]) -> None:
        self.text = source
        self._steps: list[Rewrite] = []
        for transducer in transducers:
            self._steps.append(Rewrite(self.text, transducer(self.text)))
            self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced ``text[start:end]``."""
        for step in reversed(self._steps):
            start, end = step.source_span(start, end)
        return start, end


def homoglyphs(text: str) -> Iterator[Edit]:
    """Normalize homoglyphs, styled or full-width forms and Unicode digits to ASCII; drop format and combining marks."""
    for match in _UNUSUAL_CHARACTER.finditer(text):
        glyph = match[0]
        if unicodedata.category(glyph) in ("Cf", "Mn", "Me"):
            replacement = ""
        elif glyph.isdecimal():
            replacement = str(int(glyph))
        else:
            replacement = _HOMOGLYPH_TO_ASCII.get(glyph) or unicodedata.normalize(
                "NFKC", glyph
            )
        if replacement.isascii():
            yield *match.span(), replacement


def spelled_digits(text: str) -> Iterator[Edit]:
    """Replace spelled-out digits with numerals, e.g. ``four one-five`` with ``415``."""
    lowered = _lower_preserving_offsets(text)
    for run in _DIGIT_RUN.finditer(lowered):
        tokens = list(_WORD_OR_SEPARATOR.finditer(lowered, *run.span()))
        if any(word[0] not in _AMBIGUOUS_DIGIT_NAMES for word in tokens[::2]):
            yield from ((*token.span(), _DIGITS.get(token[0], "")) for token in tokens)


def letters_as_digits(text: str) -> Iterator[Edit]:
    """Replace ``O`` or ``o`` with 0, and ``l`` or ``I`` with 1, in otherwise numeric tokens."""
    if any(digit in text for digit in "0123456789"):
        for number in _NUMBER_WITH_LETTERS.finditer(text):
            if not number[0].isalpha():
                letter_offsets = [i for i in range(*number.span()) if text[i].isalpha()]
                yield from (
                    (i, i + 1, "0" if text[i] in "Oo" else "1") for i in letter_offsets
                )


def marked_at_signs(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(at)``, ``_at_`` and a space-padded, HTML-escaped or URL-encoded ``@`` with ``@``."""
    return (
        (*match.span(), "@")
        for match in _MARKED_AT.finditer(_lower_preserving_offsets(text))
    )


def bare_at_signs(text: str) -> Iterator[Edit]:
    """Replace the word ``at`` with ``@`` in likely email addresses, but not in prose like ``look at example.com``."""
    lowered = _lower_preserving_offsets(text)
    for match in _BARE_AT.finditer(lowered):
        start, end = match.span()
        follows_mailbox = _MAILBOX_LIKE.search(lowered, max(0, start - 64), start)
        if follows_mailbox or _DOT.search(match[1]) or text[start:end].isupper():
            yield start, end, "@"


def dots(text: str) -> Iterator[Edit]:
    """Replace ``[dot]``, ``(.)``, the word ``dot`` and a space-padded ``.`` with ``.``."""
    return (
        (*match.span(), ".") for match in _DOT.finditer(_lower_preserving_offsets(text))
    )


def plus_signs(text: str) -> Iterator[Edit]:
    """Replace the word ``plus`` before a number with ``+``."""
    return (
        (*match.span(), "+")
        for match in _PLUS.finditer(_lower_preserving_offsets(text))
    )


DEOBFUSCATION = (
    homoglyphs,
    spelled_digits,
    marked_at_signs,
    bare_at_signs,
    dots,
    letters_as_digits,
    plus_signs,
)


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase text without shifting offsets. The dotted capital I is the only character that would expand."""
    return text.replace("İ", "I").lower()
