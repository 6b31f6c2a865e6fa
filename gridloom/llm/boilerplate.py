"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.texts import (
    map_bytes,
    pack_columns,
    slice_by_bytes,
    unpack_columns,
    utf8,
)
from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize

# Every page also emits this sentinel, so the same aggregation yields each site's total page count.
_PAGE_SENTINEL_HASH = -1

_CLEANED_PAGE_TYPE = pa.struct(
    [("text", pa.binary()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]
)


def drop_boilerplate(
    pages: DataFrame,
    site_col: str = "host",
    text_col: str = "text",
    max_share: float = 0.05,
    min_pages: int = 4,
) -> DataFrame:
    """Remove lines from ``text_col`` that appear on more than ``max_share`` of a site's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all their text.
    Lines are split on line feeds and compared by 63-bit hash after trimming ASCII whitespace. Each line
    is counted at most once per page. Blank lines are always kept, and line order is preserved.

    Every row is returned, with ``n_lines`` (non-blank lines before removal) and ``n_dropped``. A page that
    is all boilerplate becomes empty. Null text stays null but counts as a page, as does each duplicate
    row. Pages with a null site are grouped as one site. Existing columns with the output names are
    overwritten, and all others pass through.

    Counting shuffles only line hashes, after map-side aggregation. Page text is not shuffled unless
    the per-site hash lists are too large to broadcast, in which case large sites are salted.
    """
    lines = find_boilerplate_lines(pages, site_col, text_col, max_share, min_pages)
    # Each list is bounded by the site's mean lines per page divided by max_share, regardless of page count.
    lines_by_site = materialize(
        lines.groupBy("site").agg(F.collect_list("line").alias("lines")), "boilerplate"
    )
    joined = lookup_join(
        pack_columns(pages, site=_site_key(site_col)), lines_by_site, ["site"], "left"
    )
    original_text = F.col("row")[text_col]
    clean_udf = F.arrow_udf(
        _clean_page_batches, "struct<text: binary, n_lines: long, n_dropped: long>"
    )
    return unpack_columns(
        joined.withColumn("new", clean_udf(utf8(original_text), "lines")),
        **{
            text_col: F.when(
                original_text.isNotNull(), F.col("new.text").cast("string")
            )
        },
        n_lines=F.col("new.n_lines"),
        n_dropped=F.col("new.n_dropped"),
    )


def find_boilerplate_lines(
    pages: DataFrame, site_col: str, text_col: str, max_share: float, min_pages: int
) -> DataFrame:
    """Return the ``site`` and ``line`` hashes that ``drop_boilerplate`` removes, with ``n_pages`` and ``share``."""
    hashes = map_bytes(utf8(text_col), lambda: _distinct_line_hashes, "array<long>")
    occurrences = pages.select(
        _site_key(site_col).alias("site"), F.explode(hashes).alias("line")
    )
    counts = occurrences.groupBy("site", "line").agg(F.count("*").alias("n_pages"))
    repeated = materialize(
        counts.filter(F.col("n_pages") >= min_pages), "repeated-lines"
    )
    is_total = F.col("line") == _PAGE_SENTINEL_HASH
    totals = repeated.filter(is_total).select("site", F.col("n_pages").alias("total"))
    shares = lookup_join(repeated.filter(~is_total), totals, ["site"]).withColumn(
        "share", F.col("n_pages") / F.col("total")
    )
    return shares.filter(F.col("share") > max_share).drop("total")


def _site_key(site_col: str) -> Column:
    return F.xxhash64(F.col(site_col).isNull(), site_col)


def _line_hash(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line) >> 1


def _distinct_line_hashes(texts: list[bytes]) -> list[np.ndarray]:
    distinct_lines = (
        set(map(bytes.strip, text.split(b"\n"))) - {b""} for text in texts
    )
    return [
        np.array([_PAGE_SENTINEL_HASH, *map(_line_hash, lines)])
        for lines in distinct_lines
    ]


def _clean_page_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, boilerplate_hashes in batches:
        for batch_slice in slice_by_bytes(texts):
            pages = zip(texts[batch_slice].to_pylist(), boilerplate_hashes[batch_slice])
            yield pa.array(
                [_remove_lines(text, hashes.values) for text, hashes in pages],
                _CLEANED_PAGE_TYPE,
            )


def _remove_lines(
    text: bytes, boilerplate_hashes: pa.Array | None
) -> tuple[bytes, int, int]:
    hashes = (
        set()
        if boilerplate_hashes is None
        else set(boilerplate_hashes.to_numpy().tolist())
    )
    lines = text.split(b"\n")
    retained_lines = [line for line in lines if _line_hash(line.strip()) not in hashes]
    return (
        b"\n".join(retained_lines),
        sum(1 for line in lines if line.strip()),
        len(lines) - len(retained_lines),
    )
