"""Tests for main text extraction on synthetic pages, and for the minimum cut against brute-force search."""

import html
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text, read_table_rows
from tests.support import create_df, collect_rows
from tillhouse.llm import extraction, queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from tillhouse.llm.min_cut import find_min_cut_source_side

ONE, TWO, OTHER = (generate_text(seed, 40) + "." for seed in range(3))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 2)}</a>" for n in range(6))
    + "</ul>"
)

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>",
    "class names": f"<div id=topMenu>{LINKS}</div><div class='cookie-bar'>{OTHER}</div><div class='post-body'>{BODY}"
    f"</div><div class=sidebar><p>{OTHER}</p></div>",
    "no names": f"<div>{LINKS}</div><div>{generate_text(5, 9)}</div><div>{BODY}</div><div>{LINKS}</div><div>© A shop</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved.</table>",
    "title apart": f"<div>{LINKS}</div><h1>Title</h1><div><p>{ONE}<p>Yes.<p>{TWO}</div>",
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{ONE}<br/>Yes.<br><br>{TWO}</div><div>Imprint</div>",
    "long comments": f"<article>{BODY}</article><div id=comments>{f'<article><p>{OTHER}</article>' * 30}</div>",
    "unnamed comments": f"<main><article>{BODY}</article><section>{f'<div><p>{OTHER}</p></div>' * 4}</section></main>",
    "nothing named": f"<div class=a1>{OTHER}</div><div class=b2>{BODY}</div><div>{f'<div><p>{OTHER}</div>' * 9}</div>",
    "announced comments": f"<div>{BODY}</div><div><h3>9 Comments</h3>{f'<p>{OTHER}' * 9}</div>",
    "boxes in main": f"<main><div>{generate_text(5, 9)}</div>{BODY}<div><h4>More</h4>{LINKS}</div><div>Ann<p>{OTHER}</div>",
    "teasers": f"<div id=content>{BODY}</div>{f'<article><h3><a href=x>Next</a></h3><p>{OTHER}</article>' * 4}",
    "two parts": f"<div><h1>Title</h1><div class=t><p>{ONE}<p>Yes.</div><div class=t><p>{TWO}</div></div>{OTHER}",
    "only divs": f"<div>{LINKS}</div><div><div>Title</div><div>{ONE}</div><div>Yes.</div><div>{TWO}</div></div>",
    "interruptions": f"<article><header><h1>Title</h1><p>By a writer</header><p>{ONE}</p><div class='ad'>{OTHER}</div>"
    f"<p>Yes.<span class=share>Share</span></p><form><label>Your name</label><input></form><p hidden>{OTHER}</p>"
    f"<p>{TWO}</p><div>Advertisement</div>{LINKS}<footer>{OTHER}</footer></article>",
    "wrappers": f"<body class=sidebar><form><div class='sidebar-wrap'><div>{BODY}</div><nav>{LINKS}</nav></div></form>",
    "state names": f"<div class='page has-sidebar'>{BODY.replace('h1', 'h2')}</div>",
    "sections": f"<article><h1>Title</h1><section><p>{ONE}</p></section><ul><li>Yes.</ul><div>{TWO}</div></article>",
}


@pytest.fixture(scope="module")
def fitted(spark, medium_extract):
    return fit_block_classifier(
        read_table(spark, medium_extract, "pages"), max_pages=100
    )


@given(st.data())
def test_min_cut_cost_matches_brute_force(data):
    terminals = data.draw(
        st.lists(
            st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=8
        )
    )
    node_ids = st.integers(0, len(terminals) - 1)
    edges = data.draw(
        st.lists(st.tuples(node_ids, node_ids, st.integers(0, 9)), max_size=16)
    )

    def cut_cost(source_side):
        edge_cost = sum(
            capacity for u, v, capacity in edges if source_side[u] != source_side[v]
        )
        return edge_cost + sum(
            capacities[on_source_side]
            for capacities, on_source_side in zip(terminals, source_side, strict=True)
        )

    assert cut_cost(find_min_cut_source_side(terminals, edges)) == min(
        map(cut_cost, product([False, True], repeat=len(terminals)))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(fitted, layout):
    page = f"<html><head><title>Site</title><script>'</p>'</script></head>{LAYOUTS[layout]}</html>"
    assert main_text(page) == main_text(page, fitted) == f"Title {ONE} Yes. {TWO}"


def test_smoothing_keeps_block_rejected_by_classifier(monkeypatch):
    page = f"<article><p>{ONE}</p><p><a href=x>the source</a></p><p>{TWO}</p></article>"
    assert main_text(page) == f"{ONE} the source {TWO}"
    monkeypatch.setattr(extraction, "_smoothness", lambda *_: [])
    assert main_text(page) == f"{ONE} {TWO}"


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;amp; &lt;p&gt; &#x1F642;&eacute;</p>",
            "a bc &amp; <p> 🙂é",
        ),
        ("<p>a<!-- <p>no --><style>p{}</style>b<P>c</i></div>d</p>e", "ab cd e"),
        ("<p>1 < 2 <![odd]> AT&T", "1 < 2 AT&T"),
        ("<p>cut <a href='off", "cut"),
        ("<p>a<script>never closed", "a"),
        ("<p hidden>no<p>yes", "yes"),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
    ],
    ids=range(7),
)
def test_handles_html_entities_whitespace_and_malformed_markup(inside, text):
    assert main_text(f"<article>{inside}") == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!&#[-; '=x",
                "<p>",
                "</p>",
                "<a href>",
                "<nav>",
                "<li>",
                "<h1>",
                "<![",
                "<td>",
            ]
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    deep_page = "<div>" * 20_000 + ONE
    wide_page = "<article>" + "<p>A line." * 20_000
    expected_texts = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        ONE: ONE,
        deep_page: ONE,
        wide_page: " ".join(["A line."] * 20_000),
    }
    rows = [
        (page_id, page, "other", "other")
        for page in expected_texts
        for page_id in (None, 1)
    ]
    pages_df = create_df(
        spark, "page_id long, html string, Text string, block string", rows
    )
    extracted_df = extract_main_text(pages_df, fit_block_classifier(pages_df))
    assert Counter(collect_rows(extracted_df, "page_id", "text")) == Counter(
        (row[0], expected_texts[row[1]]) for row in rows
    )


def test_empty_input_falls_back_to_prior_weights(spark):
    pages_df = create_df(spark, "page_id long, html string", [])
    assert fit_block_classifier(pages_df) == tuple(PRIOR_WEIGHTS.values())
    assert extract_main_text(pages_df).isEmpty()


def test_extracts_articles_from_sample_pages(spark, medium_extract):
    expected = []
    for page_id, url, page in read_table_rows(
        medium_extract, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_rows(queries.page_texts(spark, medium_extract))) == sorted(
        expected
    )
