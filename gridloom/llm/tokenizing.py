"""Tokenize Arrow string arrays with the ``tokenizers`` library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_IDS_TYPE = pa.list_(pa.uint32())

# Limits the word cache to about 60 MB per task.
_WORD_CACHE_SIZE = 2_000_000

_WORDS_PER_CALL = 256


class TextEncoder:
    """Encodes each text with a single tokenizer call, without adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. ``texts`` must not contain nulls."""
        return pa.array(
            [
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ],
            _IDS_TYPE,
        )


class WordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` several times faster by tokenizing each distinct word once.

    Only valid for tokenizers that split on whitespace and drop it, so that words are encoded independently.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS_TYPE)
        probe = pa.array([" Words, it's  said,\tstand\r\n\nalone. "])
        if self.encode(probe) != super().encode(probe):
            raise ValueError("this tokenizer does not encode words independently")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word. Cache misses are encoded, and cached until the cache is full."""
        cache_to_input = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[cache_to_input.drop_null().to_numpy()] = np.flatnonzero(
            cache_to_input.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        words = pa.concat_arrays([self._words, distinct_words.take(cache_misses)])
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(words[len(self._words) :])]
        )
        self._words, self._ids = words[:_WORD_CACHE_SIZE], ids[:_WORD_CACHE_SIZE]
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = [np.empty(0, np.uint32)]
        token_counts = [np.zeros(1, np.int64)]
        for offset in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[offset : offset + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            np.cumsum(np.concatenate(token_counts)), np.concatenate(ids)
        )
