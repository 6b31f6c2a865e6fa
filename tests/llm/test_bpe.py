from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm import bpe, queries
from gridloom.llm.tables import vocabulary_path
from tests.llm.corpus import assert_passes_through, read_document_texts
from tests.support.compare import assert_same_rows, collect_sorted_rows

RANKS_FILE = vocabulary_path(queries.BYTE_RANKS)
RANKS = bpe.read_ranks(RANKS_FILE)
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
CODECS = {size: bpe.TreeCodec(RANKS, leaf_size=size) for size in (1, 5, 1024)}

FRAGMENTS = st.sampled_from(
    [*"ael'sn01 \n\t.=é漢😀\x00\x1c\x85\xa0 ́", "the", "'ll", "tion", "<|endoftext|>"]
)


def expected_ids(text):
    return np.array(REFERENCE_ENCODING.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize("leaf_size", CODECS)
@settings(max_examples=400, deadline=None)
@given(text=st.lists(FRAGMENTS, max_size=60).map("".join))
def test_codec_matches_tiktoken_and_round_trips_for_any_leaf_size(leaf_size, text):
    ids = CODECS[leaf_size].encode(text)
    assert ids == expected_ids(text) and CODECS[leaf_size].decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aehint", max_size=12), min_size=3, max_size=3))
def test_join_is_associative_and_matches_encoded_concatenation(parts):
    codec = CODECS[1024]
    first, second, third = map(codec.encode, parts)
    assert codec.join(codec.join(first, second), third) == codec.join(
        first, codec.join(second, third)
    )
    assert codec.join(codec.join(first, second), third) == expected_ids("".join(parts))


@pytest.mark.parametrize(
    "alphabet", ["a", "=", "0", " ", "ab", "漢字", "abcdefghijklmnopqrstuvwxyz"]
)
def test_very_long_pretokens_match_tiktoken(alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=9_999))
    assert CODECS[1024].encode(text) == expected_ids(text)


def test_stored_documents_match_tiktoken(spark, corpus_dir):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*document)
        for document in read_document_texts(corpus_dir).items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.byte_pair_round_trip(spark, corpus_dir)), expected
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs):
    two_step_df = bpe.decode(bpe.encode(odd_docs, RANKS_FILE), RANKS_FILE)
    round_trip_df = bpe.round_trip(odd_docs, RANKS_FILE)
    assert_passes_through(round_trip_df, odd_docs, "ids", "n_tokens", "decoded")
    rows = collect_sorted_rows(two_step_df, "text", "ids", "n_tokens", "decoded")
    assert rows == collect_sorted_rows(
        round_trip_df, "text", "ids", "n_tokens", "decoded"
    )
    assert all(
        decoded.decode() == (text or "") and len(ids) == 4 * n_tokens
        for text, ids, n_tokens, decoded in rows
    )
    assert bpe.round_trip(no_docs, RANKS_FILE).collect() == []
