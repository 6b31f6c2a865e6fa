"""Tests for PII detection and redaction. All addresses and numbers are fake."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm import queries
from gridloom.llm.personal_data import KINDS, find_personal_data, identifiers
from gridloom.llm.spans import redact
from gridloom.llm.transducers import DEOBFUSCATION, Cascade
from tests.llm.corpus import (
    assert_passes_through,
    documents,
    expected_span_report,
    read_document_texts,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

FRAGMENTS = st.sampled_from(
    [
        "a",
        "b_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "25",
        "256",
        "007",
        "4111 1111 1111 1111",
        "x.y",
        "+1 555 010 9999",
    ]
    + [
        " at ",
        " dot ",
        "[at]",
        "one ",
        "Two",
        "​",
        "е",
        "５",
        "ﬁ",
        "😀",
        "İ",
        "com",
        "O",
    ]
)


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(reversed(extract_digits(match)))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("written", "kind", "value"),
    [
        ("ana [at] example [dot] org", "email", "ana@example.org"),
        ("ana(AT)mail(.)example{dot}org", "email", "ana@mail.example.org"),
        ("ana dot lee at example dot com", "email", "ana.lee@example.com"),
        ("ana.72 at mail3.example.com", "email", "ana.72@mail3.example.com"),
        ("аnа＠ехаmple.cоm", "email", "ana@example.com"),
        ("an​a@exa­mple.org", "email", "ana@example.org"),
        ("ana@oﬃce.example", "email", "ana@office.example"),
        ("one nine two dot zero dot two dot 17", "ip", "192.0.2.17"),
        ("192[.]0[.]2[.]l7", "ip", "192.0.2.17"),
        ("４１１１ ١١١١ 𝟏𝟏𝟏𝟏 one one-one, One", "card", "4111 1111 1111 1111"),
        ("plus vier neun 30 fünf fünf fünf O1OO", "phone", "+49 30 555 0100"),
    ],
)
def test_obfuscated_identifier_maps_to_exact_source_offsets(written, kind, value):
    prefix = "😀 ﬁrst​, two (dot) İ: "
    assert identifiers(f"{prefix}{written}; bye") == [
        (kind, len(prefix), len(prefix + written), value, True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com now",
        "we met at noon. Dot was late",
        "un 411111111111115",
        "one, two, three",
        "привет, мир",
    ],
)
def test_ordinary_text_has_no_spans(text):
    assert identifiers(text) == []


@settings(max_examples=1_500, deadline=None)
@given(st.lists(FRAGMENTS, max_size=16).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    spans = identifiers(text)
    assert [span[:3] for span in spans if not span[4]] == reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, *_ in spans)


@settings(max_examples=500, deadline=None)
@given(st.lists(FRAGMENTS, max_size=16).map("".join))
def test_cascade_offsets_match_per_character_tracking(text):
    characters = [(character, i, i + 1) for i, character in enumerate(text)]
    for transducer in DEOBFUSCATION:
        for start, end, replacement in reversed(
            list(transducer("".join(entry[0] for entry in characters)))
        ):
            characters[start:end] = [
                (character, characters[start][1], characters[end - 1][2])
                for character in replacement
            ]
    cascade = Cascade(text, DEOBFUSCATION)
    assert [
        (character, *cascade.source_span(i, i + 1))
        for i, character in enumerate(cascade.text)
    ] == characters


@pytest.mark.parametrize(
    "unit", ["a", "7", "@a", "one ", " at a.", "0.", "+1", " @a.b"]
)
def test_detects_identifier_after_long_repetitive_prefix(unit):
    text = unit * 100_000 + "; ana@example.org"
    assert identifiers(text)[-1][:3] == ("email", len(text) - 15, len(text))


def test_stored_documents_match_reference_spans_without_false_positives(
    spark, corpus_dir
):
    expected = [
        expected_span_report(doc_id, KINDS, reference_spans(text))
        for doc_id, text in read_document_texts(corpus_dir).items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.personal_data_spans(spark, corpus_dir)), expected
    )


def test_redaction_masks_overlapping_spans_once(spark):
    docs = documents(
        spark, [(1, "é ana dot lee@example.org, 192.0.2.1"), (2, None), (3, "")]
    )
    assert collect_sorted_rows(redact(find_personal_data(docs)), "doc_id", "text") == [
        (1, "é [EMAIL], [IP]"),
        (2, None),
        (3, ""),
    ]


def test_edge_case_rows_and_empty_input_have_no_spans(odd_docs, no_docs):
    scanned_df = find_personal_data(odd_docs)
    assert_passes_through(scanned_df, odd_docs, "spans")
    assert (
        scanned_df.filter("size(spans) <> 0").isEmpty()
        and find_personal_data(no_docs).collect() == []
    )
