from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from gridloom.llm import pages, queries
from gridloom.llm.boilerplate import drop_boilerplate
from gridloom.llm.sql import PAGES_WITHOUT_BOILERPLATE
from gridloom.llm.tables import read_corpus_table
from tests.llm.corpus import assert_passes_through, documents, prose
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.samples import make_df

WHITESPACE = " \t\r\x0b\x0c"


def brute_force(rows, max_share, min_pages):
    pages_per_site = Counter(site for _, _, site in rows)
    pages_per_line = Counter(
        (site, line)
        for _, text, site in rows
        for line in {raw.strip(WHITESPACE) for raw in (text or "").split("\n")}
    )
    boilerplate = {
        key
        for key, count in pages_per_line.items()
        if key[1] and count >= min_pages and count / pages_per_site[key[0]] > max_share
    }
    result = []
    for page_id, text, site in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (site, line.strip(WHITESPACE)) not in boilerplate
        ]
        result.append(
            (
                page_id,
                text and "\n".join(content_lines),
                sum(bool(line.strip(WHITESPACE)) for line in lines),
                len(lines) - len(content_lines),
            )
        )
    return result


@pytest.mark.parametrize("session", ["spark", "strict_spark"])
def test_random_sites_match_brute_force(request, session):
    rng = random.Random(1)
    template_lines = ["", "  ", *(f"Menü {i}" for i in range(12))]
    rows = []
    for page_id in range(400):
        lines = [
            *rng.choices(template_lines, range(len(template_lines), 0, -1), k=4),
            prose(rng, 8),
        ]
        rng.shuffle(lines)
        text = rng.choice(["\n", "\r\n", " \n"]).join(lines) if page_id % 20 else None
        rows.append(
            (
                page_id,
                text,
                rng.choice(["hot"] * 9 + ["a", "b", "", None, f"tiny {page_id // 40}"]),
            )
        )
    cleaned_df = drop_boilerplate(
        documents(request.getfixturevalue(session), rows),
        "source",
        max_share=0.25,
        min_pages=3,
    )
    assert_same_rows(
        collect_sorted_rows(cleaned_df, "doc_id", "text", "n_lines", "n_dropped"),
        brute_force(rows, 0.25, 3),
    )


def test_drops_only_lines_above_max_share_per_site(spark):
    site_texts = {
        "a": ["menu\nhalf\nmenu", "half\nmenu", "menu", "own\nown\nown"],
        "b": ["menu", "other", None],
    }
    docs = documents(
        spark,
        [
            (i, text, site)
            for site, texts in site_texts.items()
            for i, text in enumerate(texts)
        ],
    )
    assert collect_sorted_rows(
        drop_boilerplate(docs, "source", max_share=0.5, min_pages=1),
        "source",
        "doc_id",
        "text",
    ) == [
        ("a", 0, "half"),
        ("a", 1, "half"),
        ("a", 2, ""),
        ("a", 3, "own\nown\nown"),
        ("b", 0, "menu"),
        ("b", 1, "other"),
        ("b", 2, None),
    ]


def test_stored_pages_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    pages_df = read_corpus_table(spark, data_dir, "pages")
    rows = collect_sorted_rows(
        pages_df.select(
            "page_id",
            pages.extract_visible_text(F.col("html")),
            pages.extract_host(F.col("url")),
        )
    )
    actual = collect_sorted_rows(
        queries.pages_without_boilerplate(spark, data_dir),
        "page_id",
        "text",
        "n_lines",
        "n_dropped",
    )
    assert_same_rows(actual, brute_force(rows, 0.05, 4))
    assert any(row[3] for row in actual)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_stored_pages_match_reference_sql(spark, data_root, scale):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_root}/{scale}/pages.parquet").create_view("pages")
    expected = conn.sql(PAGES_WITHOUT_BOILERPLATE)
    actual_df = queries.pages_without_boilerplate(spark, f"{data_root}/{scale}")
    assert actual_df.columns == expected.columns
    assert_same_rows(collect_sorted_rows(actual_df), expected.fetchall())


def test_extracts_host_and_visible_text(spark):
    # These pages are synthetic test data.
    html = '<script>t="</p>"</script><ul><li><a href="/">Home</a></ul> <!-- ad --><p>1 < 2 &amp;lt; <b>3<br>end<style>p'
    rows = [
        ("HTTPS://ana@WWW.Example.org:8080/a?b", html),
        ("//m.example.org#x", None),
        ("/only/a/path", ""),
        (None, "x"),
    ]
    actual_df = make_df(spark, "url string, html string", rows).select(
        pages.extract_host(F.col("url")), pages.extract_visible_text(F.col("html"))
    )
    assert collect_sorted_rows(actual_df) == [
        (None, ""),
        (None, "x"),
        ("example.org", "Home\n1 < 2 &lt; 3\nend"),
        ("m.example.org", None),
    ]


def test_preserves_text_of_edge_case_rows_from_small_sites(odd_docs, no_docs):
    assert_passes_through(
        drop_boilerplate(odd_docs, "source"), odd_docs, "n_lines", "n_dropped"
    )
    assert drop_boilerplate(no_docs, "source").collect() == []
