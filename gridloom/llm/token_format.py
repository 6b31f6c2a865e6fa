"""Binary layout of a ``.rans`` token file. All numbers are little-endian.

=========== ==============================================================================
header      magic bytes ``GLRANS01``; document, table entry and block counts; CRC-32 of
            the next three sections
documents   per document: id, null flag for the id, token count
table       per distinct token: id, frequency
checkpoints per block: word offset, word count, token count, token CRC-32, lane states
words       the blocks' interleaved streams
=========== ==============================================================================
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np

from gridloom.llm.rans import (
    BLOCK_TOKENS,
    CHECKPOINT_DTYPE,
    TABLE_DTYPE,
    WORD_DTYPE,
    CorruptTokensError,
    decode,
    encode,
    build_frequency_table,
)

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])

_MAGIC = b"GLRANS01"
_HEADER_FORMAT = "<8s4I"


def serialize_token_file(documents: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize ``documents`` and their concatenated token ids, using a frequency table built from all the ids."""
    table = build_frequency_table(ids)
    checkpoints, words = encode(ids, table)
    sections = documents, table, checkpoints
    index = b"".join(section.tobytes() for section in sections)
    return (
        struct.pack(_HEADER_FORMAT, _MAGIC, *map(len, sections), zlib.crc32(index))
        + index
        + words.tobytes()
    )


class TokenFile:
    """Random-access reader for an open token file. Any corruption raises ``CorruptTokensError``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        header = stream.read(struct.calcsize(_HEADER_FORMAT))
        if len(header) < struct.calcsize(_HEADER_FORMAT) or not header.startswith(
            _MAGIC
        ):
            raise CorruptTokensError("this is no token file")
        _, *counts, checksum = struct.unpack(_HEADER_FORMAT, header)
        dtypes = DOCUMENT_DTYPE, TABLE_DTYPE, CHECKPOINT_DTYPE
        sections = [
            stream.read(count * dtype.itemsize) for count, dtype in zip(counts, dtypes)
        ]
        if zlib.crc32(b"".join(sections)) != checksum:
            raise CorruptTokensError("the index does not match its checksum")
        self.documents, self._table, self._checkpoints = map(
            np.frombuffer, sections, dtypes
        )
        self._words_at = stream.tell()
        self.n_tokens = int(self._checkpoints["n_tokens"].sum())

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading and decoding only the blocks in that range."""
        first_block, offset = divmod(start, BLOCK_TOKENS)
        checkpoints = self._checkpoints[first_block : -(-stop // BLOCK_TOKENS)]
        if not len(checkpoints):
            return np.empty(0, WORD_DTYPE)
        n_bytes = int(checkpoints["n_words"].sum()) * WORD_DTYPE.itemsize
        self._stream.seek(
            self._words_at + int(checkpoints["first_word"][0]) * WORD_DTYPE.itemsize
        )
        words = self._stream.read(n_bytes)
        if len(words) < n_bytes:
            raise CorruptTokensError("the file is cut short")
        return decode(checkpoints, np.frombuffer(words, WORD_DTYPE), self._table)[
            offset : offset + stop - start
        ]
