"""Column expressions for parsing and formatting the CSV lines, fields and values of result files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.reuse import reusable

# The strings that pandas treats as missing values by default.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BYTE_ORDER_MARK = "\ufeff"

# Quantifiers are possessive throughout, so that cells of any length match without backtracking.
_NUMBER = r"^ *+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:infinity|inf)) *+\z"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_OUTER_SPACE = r"^\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"^[ \t]*+\z")


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def split_fields(line: Column, sep: str) -> Column:
    """Split a line on unquoted separators, preserving the quotes in each field.

    Most lines contain no quotes and take a fast path that splits without a regular expression.
    """
    escaped_sep = "\\" + sep if sep.isascii() and not sep.isalnum() else sep
    field = rf'\G((?:"{_QUOTED_TEXT}")?+[^{escaped_sep}]*+){escaped_sep}'
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(sep)), F.lit(field), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, escaped_sep, -1)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unquoted = F.regexp_replace(field, f'^"({_QUOTED_TEXT})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def quote(text: Column, sep: str) -> Column:
    """Format ``text`` as a CSV field, quoting only when needed. Null becomes an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = (
        text.contains(sep)
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(text, F.lit("")))


def join_fields(values: Column, sep: str) -> Column:
    """Format a string array as a CSV line. A single null or empty field is quoted to avoid a blank line."""
    line = F.array_join(F.transform(values, lambda text: quote(text, sep)), sep)
    return F.coalesce(F.nullif(line, F.lit("")), F.lit('""'))


def cell_text(field: Column) -> Column:
    """Return the unquoted, untrimmed text of a field, or null if it is a null marker."""
    text = unquote(field)
    return F.when(~text.isin(*_null_marker_literals()), text)


def coerce_numeric(text: Column) -> Column:
    """Parse ``text`` as a decimal number or infinity, returning null for anything else.

    The pattern is needed because Spark's cast also accepts ``3d``, ``0x1p3`` and ``NaN``.
    Adding zero normalises negative zero to zero.
    """
    return F.when(text.rlike(_NUMBER), text.try_cast("double") + 0.0)


def is_lost_in_coercion(text: Column) -> Column:
    """Return whether ``text`` is non-null but not numeric, and so would be coerced to null."""
    return text.isNotNull() & ~text.rlike(_NUMBER)


def is_integer_literal(text: Column) -> Column:
    """Return whether ``text`` is an optional sign followed by digits, ignoring surrounding spaces."""
    return ~text.contains(".") & text.rlike(r"^ *+[+-]?+[0-9]++ *+\z")


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` as 1 and ``false`` as 0, ignoring case. Return null for anything else."""
    return F.when(text.rlike(r"(?i)^true\z"), 1.0).when(
        text.rlike(r"(?i)^false\z"), 0.0
    )


def parse_numeric(text: Column, type_class: Column) -> Column:
    """Parse a cell as a double. Boolean literals are accepted only in all-boolean columns."""
    return F.when(type_class == "boolean", parse_boolean(text)).otherwise(
        coerce_numeric(text)
    )


@reusable
def _null_marker_literals() -> tuple[Column, ...]:
    return tuple(map(F.lit, NULL_MARKERS))
