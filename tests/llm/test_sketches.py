from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm.sketches import (
    compare_versions,
    fingerprint_documents,
    from_fingerprint,
    paragraph_digests,
    decode_difference,
    build_sketch,
)
from tests.llm.corpus import (
    assert_passes_through,
    documents,
    exact_paragraph_similarity,
)
from tests.support.compare import collect_sorted_rows
from tests.support.samples import make_df

DIGESTS = st.sets(st.integers(0, 2**96 - 1), max_size=30)


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


@settings(max_examples=300, deadline=None)
@given(DIGESTS, DIGESTS, DIGESTS, st.sampled_from([3, 24, 192]))
def test_decode_returns_exact_difference_or_none(common, left, right, cells):
    old, new = common | left, common | right
    difference = decode_difference(
        build_sketch(list(old), cells), build_sketch(list(new), cells)
    )
    if difference is None:
        assert len(old ^ new) > 1
    else:
        assert (sorted(difference.removed), sorted(difference.added)) == (
            sorted(old - new),
            sorted(new - old),
        )


def test_small_edit_to_large_document_is_decoded_from_fingerprints(spark):
    docs = documents(
        spark,
        [
            (1, make_paragraphs(range(200_000))),
            (2, make_paragraphs(range(1, 200_001))),
            (3, "short"),
        ],
    )
    old, new, short = (
        row[1]
        for row in collect_sorted_rows(
            fingerprint_documents(docs), "doc_id", "fingerprint"
        )
    )
    assert len(old) == len(short)
    difference = decode_difference(from_fingerprint(old), from_fingerprint(new))
    assert difference == (
        paragraph_digests(b"Paragraph 0."),
        paragraph_digests(b"Paragraph 200000."),
    )


def test_compare_versions_retries_and_matches_brute_force(spark):
    pairs = [
        (make_paragraphs(range(900)), make_paragraphs(range(300, 1_500))),
        (make_paragraphs([1, 1, 1, 2]), make_paragraphs([2, 1, 3])),
        ("a\r\n\n  b", "b\na"),
        (None, " \n"),
        ("", "a"),
    ]
    rows = compare_versions(
        make_df(spark, "old string, new string", pairs), "old", change="new"
    ).collect()
    for row in rows:
        old_counts, new_counts = (
            Counter(filter(None, map(str.strip, (text or "").split("\n"))))
            for text in row[:2]
        )
        assert row.change.likeness == exact_paragraph_similarity(row.old, row.new)
        before, after = (
            {f"{digest:024x}" for digest in paragraph_digests((text or "").encode())}
            for text in row[:2]
        )
        assert (row.change.removed, row.change.added) == (
            sorted(before - after),
            sorted(after - before),
        )
        assert (row.change.old_fingerprint == row.change.new_fingerprint) == (
            old_counts == new_counts
        )
    assert max(row.change.cells_needed for row in rows) >= 900


def test_distinguishes_revised_from_replaced_paragraphs(spark):
    old = "The pumps ran all night, and the tank was full by morning."
    versions = [
        old,
        old.replace("morning", "noon"),
        old.replace("The pumps", "Both"),
        f"{old}!\nMore.",
        "Other news.",
    ]
    pairs_df = make_df(
        spark,
        "no bigint, old string, new string",
        [(i, old, new) for i, new in enumerate(versions)],
    )
    result_df = compare_versions(pairs_df, "old", change="new").select(
        "no", "change.n_revised", "change.likeness"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 0, 1.0),
        (1, 1, 0.5),
        (2, 1, 0.5),
        (3, 1, 0.25),
        (4, 0, 0.0),
    ]


def test_edge_case_documents_compare_equal_to_themselves(odd_docs, no_docs):
    result_df = compare_versions(
        fingerprint_documents(odd_docs), "text", compared="text"
    )
    assert_passes_through(result_df, odd_docs, "fingerprint", "compared")
    unchanged_df = result_df.filter(
        "compared.likeness = 1 AND compared.new_fingerprint = fingerprint"
    )
    assert unchanged_df.count() == odd_docs.count()
    assert compare_versions(no_docs, "text", change="text").collect() == []
    with pytest.raises(ValueError, match="multiple"):
        fingerprint_documents(no_docs, cells=10)
