"""Static range asymmetric numeral system (rANS) codec for token ids (Duda 2013; interleaving from Giesen 2014).

Ids are split into blocks that share one frequency table and are otherwise independent. Within a block, id i
belongs to lane i mod 32. The lanes have 64-bit states and interleave their 32-bit words in one stream.
A block's *checkpoint* stores the lane states, the word offset and count, and a checksum of its ids, so blocks
can be decoded individually or in parallel. This implementation is vectorized over all lanes and blocks with numpy.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 32
BLOCK_TOKENS = 1024 * LANES

TABLE_DTYPE = np.dtype([("token", "<u4"), ("frequency", "<u4")])
CHECKPOINT_DTYPE = np.dtype(
    [
        ("first_word", "<u8"),
        ("n_words", "<u4"),
        ("n_tokens", "<u4"),
        ("crc32", "<u4"),
        ("states", "<u8", LANES),
    ]
)
WORD_DTYPE = np.dtype("<u4")

# Frequencies sum to 2 ** 20. States stay between 2 ** 31 and 2 ** 63.
_PRECISION = 20
_TOTAL_FREQUENCY = 1 << _PRECISION
_STATE_LOWER_BOUND = 1 << 31


class CorruptTokensError(ValueError):
    """Raised when stored tokens fail an integrity check."""


def build_frequency_table(ids: np.ndarray) -> np.ndarray:
    """Return the distinct tokens with frequencies normalized to be at least 1 and sum to ``_TOTAL_FREQUENCY``."""
    counts = np.bincount(ids)
    tokens = np.flatnonzero(counts)
    if len(tokens) > _TOTAL_FREQUENCY:
        raise ValueError(f"a table holds at most {_TOTAL_FREQUENCY} different tokens")
    table = np.empty(len(tokens), TABLE_DTYPE)
    scaled_cdf = (
        np.cumsum(counts[tokens]) * (_TOTAL_FREQUENCY - len(tokens)) // max(len(ids), 1)
    )
    table["token"], table["frequency"] = tokens, 1 + np.diff(scaled_cdf, prepend=0)
    return table


def encode(ids: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array of ids as ``(checkpoints, words)``. Every id must be in ``table``."""
    ids = ids.astype(WORD_DTYPE, copy=False)
    blocks = [
        ids[offset : offset + BLOCK_TOKENS]
        for offset in range(0, len(ids), BLOCK_TOKENS)
    ]
    n_steps = -(-len(blocks[0]) // LANES)

    # Pad the last block with a symbol of probability 1, which leaves the state unchanged.
    pad_symbol = int(table["token"].max()) + 1
    frequencies = np.full(pad_symbol + 1, _TOTAL_FREQUENCY, np.uint64)
    starts = np.zeros(pad_symbol + 1, np.uint64)
    frequencies[table["token"]], starts[table["token"]] = table["frequency"], _starts(
        table
    )
    symbols = np.pad(
        ids, (0, len(blocks) * n_steps * LANES - len(ids)), constant_values=pad_symbol
    )
    symbols = symbols.reshape(len(blocks), n_steps, LANES)

    states = np.full((len(blocks), LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(symbols.shape, WORD_DTYPE)
    emitted = np.empty(symbols.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = symbols[:, step].astype(np.intp)
        frequency = frequencies.take(symbol)
        words[:, step] = states
        emitted[:, step] = needs_renorm = (
            states >> np.uint64(63 - _PRECISION) >= frequency
        )
        quotient, remainder = np.divmod(
            states >> needs_renorm * np.uint64(32), frequency
        )
        states = (quotient << np.uint64(_PRECISION)) + remainder + starts.take(symbol)

    checkpoints = np.empty(len(blocks), CHECKPOINT_DTYPE)
    checkpoints["n_words"] = word_counts = np.count_nonzero(emitted, axis=(1, 2))
    checkpoints["first_word"] = np.cumsum(word_counts) - word_counts
    checkpoints["n_tokens"] = [len(block) for block in blocks]
    checkpoints["crc32"] = [zlib.crc32(block) for block in blocks]
    checkpoints["states"] = states
    return checkpoints, words[emitted]


def decode(checkpoints: np.ndarray, words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks into ids and verify their checksums. ``words`` must start at the first block given."""
    frequencies = table["frequency"].astype(np.uint64)
    starts = _starts(table)
    slot_to_symbol = np.repeat(
        np.arange(len(table), dtype=np.min_scalar_type(len(table))), table["frequency"]
    )
    states = checkpoints["states"].astype(np.uint64)
    last_read = (checkpoints["first_word"] - checkpoints["first_word"][0]).astype(
        np.int64
    )[:, None] - 1
    # A partial block reads past the end of its own words; the extra symbols are truncated below.
    stream = np.append(words, 0).astype(np.uint64)

    n_steps = -(-int(checkpoints["n_tokens"].max()) // LANES)
    symbols = np.empty((len(checkpoints), n_steps, LANES), slot_to_symbol.dtype)
    for step in range(n_steps):
        slot = states & np.uint64(_TOTAL_FREQUENCY - 1)
        symbols[:, step] = symbol = slot_to_symbol.take(slot.view(np.int64)).astype(
            np.intp
        )
        states = (
            frequencies.take(symbol) * (states >> np.uint64(_PRECISION))
            + slot
            - starts.take(symbol)
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        positions = last_read + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm,
            states << np.uint64(32) | stream.take(positions, mode="clip"),
            states,
        )
        last_read = positions[:, -1:]

    tokens = np.ascontiguousarray(table["token"])
    blocks = [
        tokens.take(indices.ravel()[:count])
        for indices, count in zip(symbols, checkpoints["n_tokens"])
    ]
    if [zlib.crc32(block) for block in blocks] != checkpoints["crc32"].tolist():
        raise CorruptTokensError("a block does not match its checksum")
    return np.concatenate(blocks)


def _starts(table: np.ndarray) -> np.ndarray:
    return np.cumsum(table["frequency"], dtype=np.uint64) - table["frequency"]
