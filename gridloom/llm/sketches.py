"""Document fingerprints as invertible Bloom lookup tables (IBLTs) of paragraphs (Eppstein et al., 2011).

Each paragraph's digest is added to three cells. Subtracting the sketches of two versions cancels their
common paragraphs, regardless of how many there are. The differing digests are then decoded by peeling pure
cells (those with a single digest). If decoding fails, the sketches were too small and are rebuilt at twice the size.

A paragraph is a non-blank line stripped of leading and trailing ASCII whitespace. Order is ignored, but
duplicates count: each occurrence gets its own digest. Two fields of a digest hash only the paragraph's prefix
and suffix, so the decoded digests also distinguish revised paragraphs from replaced ones.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridloom.llm.texts import (
    map_bytes,
    pack_columns,
    slice_by_bytes,
    unpack_columns,
    utf8,
)

_NUM_HASHES = 3

# Digest layout: prefix hash in bits 0-23, suffix hash in 24-47, full paragraph hash in 48-95.
_EDGE_BYTES, _EDGE_BITS = 16, 24
_PREFIX_MASK = (1 << _EDGE_BITS) - 1
_SUFFIX_MASK = _PREFIX_MASK << _EDGE_BITS

# A cell sums entries modulo 2 ** 160. Entry layout: a count of 1 in bits 0-15, digest in 16-111, checksum in 112-159.
_CELL_BYTES = 20
_CELL_MASK = (1 << 8 * _CELL_BYTES) - 1
_COUNT_BITS, _DIGEST_BITS = 16, 96
_COUNT_MASK = (1 << _COUNT_BITS) - 1
_DIGEST_MASK = (1 << _DIGEST_BITS) - 1
_CONTENT_MASK = _DIGEST_MASK ^ _PREFIX_MASK ^ _SUFFIX_MASK
_SIGN_OF_COUNT = {1: 1, _COUNT_MASK: -1}

_COMPARISON_TYPE = pa.struct(
    {
        "old_fingerprint": pa.string(),
        "new_fingerprint": pa.string(),
        "removed": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
        "n_revised": pa.int64(),
        "likeness": pa.float64(),
        "cells_needed": pa.int64(),
    }
)


class SketchDiff(NamedTuple):
    """Paragraph digests found only in the old version (``removed``) or only in the new one (``added``)."""

    removed: list[int]
    added: list[int]

    def count_revised(self) -> int:
        """Count each side's paragraphs that share a prefix or suffix with the other side, and return the minimum."""
        return min(
            _count_similar(self.removed, self.added),
            _count_similar(self.added, self.removed),
        )


def fingerprint_documents(
    docs: DataFrame, text: str = "text", cells: int = 24
) -> DataFrame:
    """Add a ``fingerprint`` column containing a fixed-size, base64-encoded sketch of each full text.

    ``cells`` must be a multiple of three; two fingerprints can usually be decoded if they differ by up to about
    ``cells / 2`` paragraphs. Identical texts and duplicate rows get identical fingerprints, and null text is
    treated as empty. No shuffle is needed. An existing ``fingerprint`` column is replaced; all others pass through.
    """
    _validate_cell_count(cells)

    def fingerprint_batch(texts: list[bytes]) -> list[str]:
        return [
            to_fingerprint(build_sketch(paragraph_digests(raw), cells)) for raw in texts
        ]

    return docs.withColumn(
        "fingerprint", map_bytes(utf8(text), lambda: fingerprint_batch, "string")
    )


def compare_versions(
    df: DataFrame, old_col: str, cells: int = 24, **new_cols: str
) -> DataFrame:
    """Compare the text in ``old_col`` with each column in ``new_cols`` by subtracting their sketches.

    Each keyword names an output struct column with these fields:

    - ``old_fingerprint``, ``new_fingerprint``: as computed by ``fingerprint_documents``.
    - ``removed``, ``added``: sorted hex digests of the differing paragraphs.
    - ``n_revised``: the number of removed/added pairs that share their first or last 16 bytes.
    - ``likeness``: Jaccard similarity of the paragraphs, where a revised pair counts as 1 in the union
      and 0.5 in the intersection.
    - ``cells_needed``: the sketch size at which decoding succeeded.

    Null text is treated as empty. Two texts without paragraphs have a ``likeness`` of 1. Rows are compared
    independently, without a shuffle. Existing columns with the output names are replaced; all others
    pass through.
    """
    _validate_cell_count(cells)

    def compare_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for old_texts, *new_versions in batches:
            for chunk in slice_by_bytes(old_texts):
                digests = list(map(paragraph_digests, old_texts[chunk].to_pylist()))
                comparisons = (
                    [
                        _compare_texts(old, paragraph_digests(raw), cells)
                        for old, raw in zip(digests, texts[chunk].to_pylist())
                    ]
                    for texts in new_versions
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(rows, _COMPARISON_TYPE) for rows in comparisons],
                    list(new_cols),
                )

    compare_udf = F.arrow_udf(
        compare_batches,
        from_arrow_type(pa.struct(dict.fromkeys(new_cols, _COMPARISON_TYPE))),
    )
    packed_df = pack_columns(
        df, compared=compare_udf(utf8(old_col), *map(utf8, new_cols.values()))
    )
    return unpack_columns(
        packed_df, **{name: F.col("compared")[name] for name in new_cols}
    )


def paragraph_digests(text: bytes) -> list[int]:
    """Return the 96-bit digest of each paragraph, in order."""
    digests, occurrences = [], Counter()
    for paragraph in filter(None, map(bytes.strip, text.split(b"\n"))):
        content_hash = xxhash.xxh3_128_intdigest(paragraph, seed=occurrences[paragraph])
        prefix_hash, suffix_hash = map(
            xxhash.xxh3_64_intdigest,
            (paragraph[:_EDGE_BYTES], paragraph[-_EDGE_BYTES:]),
        )
        digests.append(
            content_hash & _CONTENT_MASK
            | suffix_hash & _SUFFIX_MASK
            | prefix_hash & _PREFIX_MASK
        )
        occurrences[paragraph] += 1
    return digests


def build_sketch(digests: list[int], cells: int) -> list[int]:
    """Insert ``digests`` into a new IBLT and return its cells."""
    table = [0] * cells
    for digest in digests:
        entry, cell_indices = _encode_entry(digest, cells)
        for index in cell_indices:
            table[index] = table[index] + entry & _CELL_MASK
    return table


def decode_difference(
    old_sketch: list[int], new_sketch: list[int]
) -> SketchDiff | None:
    """Subtract two equal-sized sketches and decode the difference. Return None if they are too small to decode."""
    table = [
        left - right & _CELL_MASK
        for left, right in zip(old_sketch, new_sketch, strict=True)
    ]
    difference = SketchDiff([], [])
    pending = list(range(len(table)))
    while pending:
        cell = table[pending.pop()]
        sign = _SIGN_OF_COUNT.get(cell & _COUNT_MASK)
        if sign is None:
            continue
        digest = sign * cell >> _COUNT_BITS & _DIGEST_MASK
        entry, cell_indices = _encode_entry(digest, len(table))
        if entry == sign * cell & _CELL_MASK:
            (difference.removed if sign > 0 else difference.added).append(digest)
            pending += cell_indices
            for index in cell_indices:
                table[index] = table[index] - cell & _CELL_MASK
    return None if any(table) else difference


def to_fingerprint(sketch: list[int]) -> str:
    """Serialize a sketch to a base64 string."""
    return base64.b64encode(
        b"".join([cell.to_bytes(_CELL_BYTES, "little") for cell in sketch])
    ).decode()


def from_fingerprint(fingerprint: str) -> list[int]:
    """Deserialize a fingerprint into a sketch that ``decode_difference`` can use without the original text."""
    raw = base64.b64decode(fingerprint)
    return [
        int.from_bytes(raw[offset : offset + _CELL_BYTES], "little")
        for offset in range(0, len(raw), _CELL_BYTES)
    ]


def _encode_entry(digest: int, cells: int) -> tuple[int, tuple[int, int, int]]:
    """Return a digest's entry and one cell index in each of the three subtables. The table size seeds the hash."""
    bits = xxhash.xxh3_128_intdigest(
        digest.to_bytes(_DIGEST_BITS // 8, "little"), seed=cells
    )
    stride = cells // _NUM_HASHES
    entry = (bits << _DIGEST_BITS | digest) << _COUNT_BITS & _CELL_MASK | 1
    return entry, (
        (bits >> 48) % stride,
        stride + (bits >> 74) % stride,
        2 * stride + (bits >> 100) % stride,
    )


def _compare_texts(old_digests: list[int], new_digests: list[int], cells: int) -> tuple:
    old_sketch = build_sketch(old_digests, cells)
    new_sketch = build_sketch(new_digests, cells)
    difference = decode_difference(old_sketch, new_sketch)
    while difference is None:
        cells *= 2
        difference = decode_difference(
            build_sketch(old_digests, cells), build_sketch(new_digests, cells)
        )
    n_revised = difference.count_revised()
    union_size = len(old_digests) + len(difference.added) - n_revised
    similarity = (
        (len(old_digests) - len(difference.removed) + n_revised / 2) / union_size
        if union_size
        else 1.0
    )
    removed, added = (
        [f"{digest:024x}" for digest in sorted(digests)] for digests in difference
    )
    return (
        to_fingerprint(old_sketch),
        to_fingerprint(new_sketch),
        removed,
        added,
        n_revised,
        similarity,
        cells,
    )


def _count_similar(digests: list[int], others: list[int]) -> int:
    prefixes = {other & _PREFIX_MASK for other in others}
    suffixes = {other & _SUFFIX_MASK for other in others}
    return sum(
        digest & _PREFIX_MASK in prefixes or digest & _SUFFIX_MASK in suffixes
        for digest in digests
    )


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % _NUM_HASHES:
        raise ValueError(f"cells must be a positive multiple of {_NUM_HASHES}")
