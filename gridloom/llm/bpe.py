"""Byte-level byte-pair encoding (BPE), implemented as a binary tree reduction.

Encodings form a monoid: the encoding of ``a + b`` is derived from those of ``a`` and ``b`` by re-encoding
around their boundary. A text is therefore split recursively at its midpoint, short spans are encoded
directly, and adjacent results are joined bottom-up.

A join re-encodes a window of tokens around the boundary, doubling the window until each end either
reaches the edge of a split-pattern match, which no merge crosses, or keeps the same outermost token.
This guarantees that tokens outside the window are stable: a token sequence is the encoding of its bytes
if and only if every adjacent pair is the encoding of its own bytes (van Antwerpen and Neubeck, "So many
tokens, so little time", 2024), and each pair lies in the left input, the window or the right input.

Ids are packed as little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import base64
import heapq
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.texts import (
    BatchFunction,
    decode_utf8,
    map_bytes,
    pack_columns,
    unpack_columns,
    utf8,
)

# The pre-tokenizer pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BYTES = 4

_NO_MERGE = 1 << 32

# Direct merging is quadratic, so longer pieces are split recursively.
_MAX_SCAN_BYTES = 48

# Limits the piece cache to about 70 MB per task.
_PIECE_CACHE_SIZE = 500_000


def encode(
    docs: DataFrame,
    ranks_file: str,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokenize each text in full, adding ``ids`` (packed token ids) and ``n_tokens`` (token count).

    ``ranks_file`` has a base64 token and its rank on each line. It is read on the driver and broadcast,
    so executors need no copy. There are no special tokens; their strings are encoded as ordinary text.
    The letter and digit classes in ``pattern`` follow the Unicode version of the ``regex`` package.

    Rows are encoded independently, without a shuffle and in near-linear time regardless of text or
    word length. Null and empty texts have no tokens, and duplicate rows get identical ids. Existing
    columns with the output names are overwritten, and all others pass through.
    """
    ids = _apply_codec(
        docs,
        utf8(text_col),
        ranks_file,
        pattern,
        lambda codec, raw: codec.encode(decode_utf8(raw)),
        "binary",
    )
    return docs.withColumn("ids", ids).withColumn("n_tokens", token_count(F.col("ids")))


def decode(df: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """Decode packed ids into a binary ``decoded`` column. Null decodes to empty bytes; an unknown id is an error."""
    ids = F.coalesce(ids_col, F.lit(b""))
    return df.withColumn(
        "decoded",
        _apply_codec(df, ids, ranks_file, SPLIT_PATTERN, TreeCodec.decode, "binary"),
    )


def round_trip(
    docs: DataFrame,
    ranks_file: str,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode and decode in a single pass, so that the encoding can be validated as it is produced."""

    def encode_and_decode(codec: TreeCodec, raw: bytes) -> tuple[bytes, bytes]:
        ids = codec.encode(decode_utf8(raw))
        return ids, codec.decode(ids)

    result = _apply_codec(
        docs,
        utf8(text_col),
        ranks_file,
        pattern,
        encode_and_decode,
        "struct<ids: binary, decoded: binary>",
    )
    ids = F.col("both.ids")
    return unpack_columns(
        pack_columns(docs, both=result),
        ids=ids,
        n_tokens=token_count(ids),
        decoded=F.col("both.decoded"),
    )


def token_count(ids: Column) -> Column:
    """Return the number of packed token ids."""
    return (F.length(ids) / ID_BYTES).cast("long")


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping. A token's rank is also its id."""
    lines = map(bytes.split, Path(ranks_file).read_bytes().strip().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class TreeCodec:
    """BPE encoder and decoder for individual texts. Recursion stops at ``leaf_size`` characters or tokens."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_size: int = 1024,
    ) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._leaf_size = leaf_size
        self._known = _Cache(lambda piece: self._encode_piece(piece.encode()))

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed token ids."""
        pieces = self._split(text)
        offsets = list(accumulate(map(len, pieces), initial=0))
        return (
            b"".join(self._reduce(pieces, offsets, 0, offsets[-1])) if pieces else b""
        )

    def decode(self, ids: bytes) -> bytes:
        """Decode packed token ids to bytes by recursively decoding and concatenating each half."""
        count = len(ids) // ID_BYTES
        if count <= self._leaf_size:
            return b"".join(
                map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
            )
        middle = count // 2 * ID_BYTES
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: bytes, right: bytes) -> bytes:
        """Combine the encodings of two adjacent parts of a piece (the monoid operation)."""
        radius = 2 * ID_BYTES
        while True:
            prefix, suffix = left[:-radius], right[radius:]
            window = left[-radius:] + right[:radius]
            reencoded = self._merge(self.decode(window))
            left_stable = not prefix or reencoded[:ID_BYTES] == window[:ID_BYTES]
            right_stable = not suffix or reencoded[-ID_BYTES:] == window[-ID_BYTES:]
            if left_stable and right_stable:
                return prefix + reencoded + suffix
            radius *= 2

    def _reduce(
        self, pieces: list[str], offsets: list[int], start: int, end: int
    ) -> list[bytes]:
        """Encode the characters from ``start`` to ``end``, returning one entry per piece overlapping that range."""
        if end - start <= self._leaf_size:
            first = bisect_right(offsets, start) - 1
            stop = bisect_left(offsets, end)
            leaf_pieces = pieces[first:stop]
            if len(leaf_pieces) > 1:
                leaf_pieces[-1] = leaf_pieces[-1][: end - offsets[stop - 1]]
            leaf_pieces[0] = leaf_pieces[0][
                start - offsets[first] : end - offsets[first]
            ]
            return list(map(self._known.__getitem__, leaf_pieces))
        middle = (start + end) // 2
        left = self._reduce(pieces, offsets, start, middle)
        right = self._reduce(pieces, offsets, middle, end)
        if offsets[bisect_left(offsets, middle)] != middle:
            right[0] = self.join(left.pop(), right[0])
        left += right
        return left

    def _encode_piece(self, piece: bytes) -> bytes:
        if len(piece) <= _MAX_SCAN_BYTES:
            return self._merge(piece)
        middle = len(piece) // 2
        return self.join(
            self._encode_piece(piece[:middle]), self._encode_piece(piece[middle:])
        )

    def _merge(self, data: bytes) -> bytes:
        """Merge the lowest-ranked adjacent pair, taking the leftmost on ties, until no merges remain."""
        merge = _merge_by_scan if len(data) <= 4 * _MAX_SCAN_BYTES else _merge_by_heap
        parts = merge(data, self._ranks.get)
        return struct.pack(f"<{len(parts)}I", *map(self._ranks.__getitem__, parts))


class _Cache(dict):
    """A bounded cache of function results that is cleared when full."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        self._function = function

    def __missing__(self, piece: str) -> bytes:
        ids = self._function(piece)
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_SCAN_BYTES:
            self[piece] = ids
        return ids


def _merge_by_scan(data: bytes, rank_of: Callable[[bytes, int], int]) -> list[bytes]:
    """Apply BPE merges by repeated linear scans, which is fastest for word-length inputs."""
    parts = list(struct.unpack(f"{len(data)}c", data))
    ranks = [rank_of(left + right, _NO_MERGE) for left, right in pairwise(parts)]
    while ranks and (min_rank := min(ranks)) != _NO_MERGE:
        index = ranks.index(min_rank)
        merged = parts[index] = parts[index] + parts.pop(index + 1)
        del ranks[index]
        if index:
            ranks[index - 1] = rank_of(parts[index - 1] + merged, _NO_MERGE)
        if index < len(ranks):
            ranks[index] = rank_of(merged + parts[index + 1], _NO_MERGE)
    return parts


def _merge_by_heap(data: bytes, rank_of: Callable[[bytes, int], int]) -> list[bytes]:
    """Apply BPE merges in O(n log n), for the wide windows needed when tokens shift across a repeated character."""
    size = len(data)
    # Tokens are indexed by start offset. An end offset of 0 marks a token merged into its left neighbour.
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int, middle: int) -> None:
        if (
            start >= 0
            and middle < size
            and (rank := rank_of(data[start : token_ends[middle]], _NO_MERGE))
            != _NO_MERGE
        ):
            heapq.heappush(heap, (rank, start, middle, token_ends[middle]))

    for start in range(size):
        push_candidate(start, start + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_ends[start] == middle and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start], start)
            push_candidate(start, end)
    return [data[start:end] for start, end in enumerate(token_ends) if end]


def _apply_codec(
    df: DataFrame,
    values: Column,
    ranks_file: str,
    pattern: str,
    codec_fn: Callable[[TreeCodec, bytes], Any],
    return_type: str,
) -> Column:
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def make_batch_fn() -> BatchFunction:
        codec = TreeCodec(ranks.value, pattern)
        return lambda batch: [codec_fn(codec, value) for value in batch]

    return map_bytes(values, make_batch_fn, return_type)
