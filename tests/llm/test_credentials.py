"""Tests for secret detection. All credentials and hosts are fake."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm import queries
from gridloom.llm.credentials import STRONG_KINDS, credential_parts, find_secrets
from tests.llm.corpus import (
    assert_passes_through,
    expected_span_report,
    read_document_texts,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

KEY_ID = "AKIAMADEUP0FOR0TEST"
RANDOM_WORD = "mAdE/uP7f0r+TeSt5qZx8Wk2Jv"


def reference_strong_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def find_weak_matches(text, reach=300):
    return [
        (kind, text[start:end])
        for kind, start, end, is_weak, *_ in credential_parts(text, reach)
        if is_weak
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "user=ana\npwd=t3st!\nhost: db1",
            [("identifier", "ana"), ("secret", "t3st!"), ("endpoint", "db1")],
        ),
        (
            "pg://ana:t3st@db1:5432/runs",
            [("identifier", "ana"), ("secret", "t3st"), ("endpoint", "db1:5432")],
        ),
        (f"{KEY_ID} goes with {RANDOM_WORD}", [("secret", RANDOM_WORD)]),
        (
            "token=made-up-for-test at https://api.invalid/v1",
            [("endpoint", "api.invalid")],
        ),
        ("pwd=t3st!", []),
        (RANDOM_WORD, []),
        ("user=ana host=db.invalid", []),
        ("user=ana password=${PASSWORD}", []),
        ("user=ana\n \npwd=t3st!", []),
        ("[one]\nuser=ana\n[two]\npwd=t3st!", []),
        ('[{"user": "ana"}, {"pwd": "t3st!"}]', []),
    ],
)
def test_weak_matches_require_complementary_match_in_same_scope(text, expected):
    assert find_weak_matches(text) == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["user=ana", "pwd=t3st", "host=db1", "word", "some more words", "\n\n"]
        ),
        max_size=14,
    )
)
def test_interval_join_matches_pairwise_comparison(words):
    text = " ".join(words)
    parts = [
        (m[1] == "pwd", *m.span(2), text.count("\n\n", 0, m.start()))
        for m in re.finditer(r"(\w+)=(\w+)", text)
    ]
    expected = [
        a[1:3]
        for a in parts
        if any(
            a[0] != b[0] and a[3] == b[3] and max(a[1] - b[2], b[1] - a[2]) <= 14
            for b in parts
        )
    ]
    assert [span[1:3] for span in credential_parts(text, 14)] == expected


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "Token",
                "apikey",
                "ſecret",
                "=",
                ": ",
                '"',
                " ",
                "AKIA",
                "0123abcd",
                "ABCDEFG",
                "://",
            ]
        )
    )
)
def test_strong_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in credential_parts(text, 300) if not span[3]
    ] == reference_strong_spans(text)


def test_interval_join_handles_large_scope_without_enumerating_pairs():
    assert len(find_weak_matches("user=ana pwd=t3st " * 20_000, reach=10**9)) == 40_000


def test_stored_documents_match_reference_spans_without_false_positives(
    spark, corpus_dir
):
    expected = [
        expected_span_report(doc_id, STRONG_KINDS, reference_strong_spans(text))
        for doc_id, text in read_document_texts(corpus_dir).items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.secret_spans(spark, corpus_dir)), expected
    )


def test_edge_case_rows_and_empty_input_have_no_spans(odd_docs, no_docs):
    scanned_df = find_secrets(odd_docs)
    assert_passes_through(scanned_df, odd_docs, "spans")
    assert (
        scanned_df.filter("size(spans) <> 0").isEmpty()
        and find_secrets(no_docs).collect() == []
    )
