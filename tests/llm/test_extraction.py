"""Tests for main text extraction from HTML. All hosts and pages are synthetic."""

import random
import re
from html import unescape
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lapwise.llm import queries
from lapwise.llm.extraction import extract_main_text
from lapwise.llm.markup import text_blocks
from lapwise.llm.suffix_array import suffix_array
from tests.llm.support import random_text, table
from tests.support import records, settings, to_sorted_tuples

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


@hypothesis_settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 50))
def test_suffix_array_matches_naive_sort(tokens, depth):
    starts, lcp = suffix_array(np.array(tokens, np.uint64), depth)
    suffixes = [tokens[start : start + depth] for start in starts]
    assert sorted(starts) == list(range(len(tokens))) and suffixes == sorted(suffixes)
    assert list(lcp[1:]) == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&nbsp;\n d<br>e<P>1 < 2",
            ["a &amp; bc d e", "1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        ("<ul><li>a<li><a href=/b/>b</ul></div>c<script>never closed", ["a", "b", "c"]),
        ("<nav><p>no</nav><div class='top-ad'><b>no</div><div class=add>yes", ["yes"]),
        ("<p>a <button>no</button><span hidden>no</span>b<form>no</form>", ["a b"]),
        (
            "<body class=nav><article><header><h1>yes</h1>no</header><div id=comments>no",
            ["yes"],
        ),
        (
            "<nav>no</nav><form><p>the whole page<aside>no</aside></form>",
            ["the whole page"],
        ),
        ("<nav>nothing but a menu</nav><article></article><footer>no</footer>", []),
        (f"&#{'9' * 9000};&#xD800;", ["\ufffd\ufffd"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=range(10),
)
def test_text_blocks_handles_malformed_html(html, expected):
    assert [
        block.text for block in text_blocks(html) if not block.furniture
    ] == expected


@pytest.mark.parametrize("pages_per_array", ["10000", "1"])
def test_removes_repeated_boilerplate_without_markup_hints(spark, pages_per_array):
    rng, rows, expected = random.Random(1), [], []
    notice, quote, rare_advert, article_footer = (
        random_text(rng, 12) for _ in range(4)
    )
    menu = "".join(
        f"<div>{name}</div>" for name in "Start News Sport Weather Contact".split()
    )
    for n in range(12):
        paragraphs = [random_text(rng, 30), *[quote] * (n < 3), random_text(rng, 30)]
        body = "".join(f"<p>{text}</p>" for text in [*paragraphs, article_footer])
        advert = f"<div>{rare_advert}</div>" * (n in (4, 11))
        rows.append(
            (
                n,
                f"https://A.example/{n}",
                f"{menu}<div>{body}</div>{advert}<div>{notice}</div>",
            )
        )
        expected.append((n, " ".join(paragraphs)))
    rows.append((12, "http://a.example:80/copy", rows[5][2] + "<!-- other -->"))
    rows.append((13, "https://b.example/", f"<div>{quote}</div><div>{notice}</div>"))
    expected += [(12, expected[5][1]), (13, f"{quote} {notice}")]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": pages_per_array}
    ):
        assert (
            to_sorted_tuples(
                extract_main_text(table(spark, PAGES_SCHEMA, rows)), "page_id", "text"
            )
            == expected
        )


def test_extracts_article_text_from_corpus_pages(spark, data_dir):
    def extract_article(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = sorted(
        (page["page_id"], extract_article(page["html"]))
        for page in records(data_dir, "pages")
    )
    actual = to_sorted_tuples(
        queries.page_texts(spark, data_dir), "page_id", "text", "n_chars"
    )
    assert actual == [(n, text, len(text)) for n, text in expected]


def test_extraction_handles_edge_cases(spark):
    rng = random.Random(2)
    paragraphs = [random_text(rng, 20) for _ in range(10_000)]
    duplicate_text = random_text(rng, 30)
    rows = [
        (1, "http://a.example", None),
        (2, None, ""),
        (None, "not a url", "plain &lt;text"),
    ]
    rows += [(3, "http://a.example", duplicate_text)] * 2 + [
        (3, None, "<p>" + "<p>".join(paragraphs))
    ]
    pages = table(spark, PAGES_SCHEMA, rows).withColumns(
        {c: lit(7) for c in ("row", "host", "text")}
    )
    assert to_sorted_tuples(extract_main_text(pages), "page_id", "host", "text") == [
        *[(None, 7, "plain <text"), (1, 7, ""), (2, 7, "")],
        *sorted(
            [
                (3, 7, duplicate_text),
                (3, 7, duplicate_text),
                (3, 7, " ".join(paragraphs)),
            ]
        ),
    ]


def test_extraction_handles_empty_input(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).isEmpty()
