"""Column expressions for extracting the host and visible text of a raw web page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"

# HTML elements whose tags are converted to line breaks.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    "|section|table|td|th|title|tr|ul"
)

# The most common HTML entities. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info, port or a leading ``www.``, or null if it has none."""
    host = F.regexp_extract(F.lower(url), _HOST, 1)
    return F.nullif(host, F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract text with one line per block element, stripping scripts, styles and comments. Preserves nulls."""
    text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)", ""
    )
    text = F.regexp_replace(text, rf"(?i)</?(?:{_BLOCK_ELEMENTS})\b[^<>]*+>", "\n")
    text = F.regexp_replace(text, r"<[a-zA-Z/!][^<>]*+>", "")
    text = F.btrim(F.regexp_replace(text, r"\n\s++", "\n"), F.lit(" \n"))
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
