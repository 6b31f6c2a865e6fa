from __future__ import annotations

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridloom.llm import queries
from gridloom.llm.rans import BLOCK_TOKENS, CorruptTokensError
from gridloom.llm.tables import vocabulary_path
from gridloom.llm.token_files import read_manifest, read_token_files, write_token_files
from gridloom.llm.token_format import DOCUMENT_DTYPE, TokenFile, serialize_token_file
from gridloom.llm.tokenizing import WordEncoder
from tests.llm.corpus import documents, edge_case_rows, read_document_texts
from tests.support.compare import assert_same_rows, collect_sorted_rows

TOKENIZER_FILE = vocabulary_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
WORD_ENCODER = WordEncoder(REFERENCE_TOKENIZER.to_str())


def expected_ids(text, tokenizer=REFERENCE_TOKENIZER):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def serialize_token_ids(ids):
    return serialize_token_file(np.array([(0, False, len(ids))], DOCUMENT_DTYPE), ids)


def skewed_ids(count):
    return np.minimum(np.random.default_rng(count).zipf(1.3, count), 200_000).astype(
        np.uint32
    )


@pytest.mark.parametrize(
    "count", [1, 31, 33, BLOCK_TOKENS, BLOCK_TOKENS + 1, 3 * BLOCK_TOKENS - 7]
)
@pytest.mark.parametrize(
    "make", [skewed_ids, np.arange, lambda count: np.full(count, 5)]
)
def test_token_ids_round_trip(count, make):
    ids = make(count)
    assert np.array_equal(
        TokenFile(io.BytesIO(serialize_token_ids(ids))).read(0, count), ids
    )


def test_compressed_size_is_close_to_entropy_bound():
    ids = np.minimum(skewed_ids(400_000), 500)
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        len(serialize_token_ids(ids))
        < 1.04 * -(counts * np.log2(counts / len(ids))).sum() / 8
    )


def test_corrupt_block_raises_and_other_blocks_remain_readable():
    ids = skewed_ids(3 * BLOCK_TOKENS)
    content = bytearray(serialize_token_ids(ids))
    content[-2_000] ^= 1
    file = TokenFile(io.BytesIO(content))
    assert np.array_equal(
        file.read(BLOCK_TOKENS + 5, BLOCK_TOKENS + 99),
        ids[BLOCK_TOKENS + 5 : BLOCK_TOKENS + 99],
    )
    with pytest.raises(CorruptTokensError):
        file.read(0, len(ids))


@pytest.mark.parametrize(
    "damage",
    [
        lambda raw: raw[:-4],
        lambda raw: raw[:10],
        lambda raw: raw[:30] + b"\xff" + raw[31:],
    ],
)
def test_truncated_file_or_corrupt_index_raises(damage):
    with pytest.raises(CorruptTokensError):
        TokenFile(io.BytesIO(damage(serialize_token_ids(skewed_ids(5_000))))).read(
            0, 5_000
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aΣİ'sß1.  \n\x0b\x1c\xa0́漢", "<|endoftext|>"])
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        WORD_ENCODER.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark, tmp_path):
    path = vocabulary_path("byte_bpe_50k.json")
    text = "two  words\n"
    with pytest.raises(ValueError, match="independently"):
        WordEncoder(Tokenizer.from_file(path).to_str())
    write_token_files(documents(spark, [(3, text)]), str(tmp_path), path, 1)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path)), "ids") == [
        (expected_ids(text, Tokenizer.from_file(path)),)
    ]


def test_stored_tokens_match_reference_tokenizer(spark, corpus_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_document_texts(corpus_dir).items()):
        ids = expected_ids(text)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_same_rows(
        collect_sorted_rows(queries.token_files_round_trip(spark, corpus_dir)), expected
    )


def test_edge_case_rows_are_stored_in_order_and_orphan_files_are_ignored(
    spark, odd_docs, tmp_path
):
    output_dir = tmp_path / "tokens [1] 50%"
    write_token_files(
        odd_docs,
        str(output_dir),
        TOKENIZER_FILE,
        1,
        by_word=True,
        text_bytes_per_file=100,
    )
    files = sorted(output_dir.glob("*.rans"))
    assert (
        collect_sorted_rows(read_manifest(spark, str(output_dir)), "name")
        == [(file.name,) for file in files]
        and len(files) > 4
    )
    (output_dir / "000000-00000-lost-attempt.rans").write_bytes(files[0].read_bytes())

    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, -(2**63), 1, 2, 3, 4, 5, 6, 7, 7, 7]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    assert_same_rows(
        [(row.doc_id, row.ids) for row in rows],
        [(row[0], expected_ids(row[1])) for row in edge_case_rows()],
    )
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(output_dir), TOKENIZER_FILE, 1)


def test_empty_input_writes_no_token_files(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), TOKENIZER_FILE, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == [] and not list(
        tmp_path.glob("*.rans")
    )
