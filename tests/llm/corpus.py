"""Synthetic documents and helpers for the corpus operator tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq

from tests.support.compare import collect_sorted_rows
from tests.support.samples import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key spans score predicted ids n_tokens decoded both site lines new n_lines doc tokens epoch block weight "
    "position salt count digest node label leader leads fingerprint compared origin host"
).split()


def prose(chance: random.Random, words: int, per_line: int = 12) -> str:
    """Generate text from random pseudo-words, with ``per_line`` words on each line."""
    syllables = "an ble ch de er fi go ha in ju ké lo mü no or pe".split()
    tokens = [
        "".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + per_line]).capitalize() + "."
        for i in range(0, words, per_line)
    )


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, "en", *(rest or ["web"]), text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA, records)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, duplicate rows and a duplicate id."""
    rng = random.Random(5)
    duplicate_row = (7, prose(rng, 40), "a")
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \n\t\r\n", None),
        (None, prose(rng, 30), "b"),
        (4, prose(rng, 40_000), "b"),
        (5, "x" * 100_000, "b"),
        (6, "naïve 😀 漢字\x00 <|endoftext|> İi", None),
        duplicate_row,
        duplicate_row,
        (7, prose(rng, 25), "a"),
        (-(2**63), "first", "a"),
    ]


def read_document_texts(data_dir: str) -> dict[int, str]:
    """Read the stored documents as a mapping from ``doc_id`` to text."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_passes_through(result_df, input_df, *output_columns: str) -> None:
    """Assert that each input and output column appears exactly once and only ``output_columns`` may differ."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *output_columns})
    passthrough_columns = [
        f"`{name}`" for name in input_df.columns if name not in output_columns
    ]
    assert collect_sorted_rows(result_df, *passthrough_columns) == collect_sorted_rows(
        input_df, *passthrough_columns
    )


def expected_span_report(
    doc_id: int, kinds: list[str], spans: list[tuple[str, int, int]]
) -> tuple:
    """Build the expected scanner query row for a document with exactly these unobfuscated spans."""
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def exact_paragraph_similarity(left, right):
    """Compute the exact similarity of two texts from their paragraphs rather than from sketches."""
    old, new = (
        Counter(filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))))
        for text in (left, right)
    )

    def count_partial_matches(paragraphs, candidates):
        return sum(
            any(a[:16] == b[:16] or a[-16:] == b[-16:] for b in candidates)
            for a in paragraphs.elements()
        )

    n_revised = min(
        count_partial_matches(old - new, new - old),
        count_partial_matches(new - old, old - new),
    )
    return (
        ((old & new).total() + n_revised / 2) / ((old | new).total() - n_revised)
        if old or new
        else 1.0
    )
