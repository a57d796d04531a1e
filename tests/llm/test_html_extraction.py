"""Test min-cut optimality and article extraction from a variety of synthetic page layouts."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.html_extraction import BlockClassifier, train_block_classifier
from loanlens.llm.min_cut import solve_min_cut
from loanlens.llm.queries import page_main_texts
from loanlens.operators.frames import create_local_df
from tests.llm.support import generate_sentence, with_conflicting_columns
from tests.support import evaluate

_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)

# In each layout, {title}, {a}, {short} and {b} form the article; every {x} is boilerplate text.
_PAGE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav><ul>{links}</ul></nav></header><main><article>
        <header><h1>{title}</h1><p>By Someone</p></header><p>{a}<aside><p>{x}</aside><p>{short}
        <div class="ad-slot">{x}</div><p>{b}</p><footer>{x}</footer></article>
        <section id=comments><article><p>{x}</p><p>{x}</p></article></section></main>
        <form><label>{x}</label><button>Go</button></form><footer><p>{x}</p></footer>""",
    "classes": """<div class="page has-sidebar"><div id="cookieNotice">{x}</div>
        <div class="menu"><ul>{links}</ul></div><div class="post-body"><h1>{title}</h1>
        <div>{a}</div><div>{short}</div><div>{b}</div></div><div class="sidebar"><p>{x}</p></div>
        <div class="comment-list"><div class="content"><p>{x}<p>{x}<p>{x}<p>{x}</div></div>
        </div>""",
    "unmarked": """<div class="c1"><ul>{links}</ul></div><div class="c2">{x}</div><div class="c3">
        <div class="c4"><h1>{title}</h1><p>{a}</p><p>{short}</p><p>{b}</p></div>
        <div class="c5"><h3>More</h3><p>{x}</p><ul>{links}</ul></div></div><div class="c6">
        <div><b>Ann</b><p>{x}</p></div><div><b>Bo</b><p>{x}</p></div></div><div>© {x}</div>""",
    "discussed": """<div><h1>Site</h1>{links}</div><div><h2>{title}</h2><p>{a}<p>{short}<p>{b}</div>
        <div><p>{x}{x}{x}<p>{x}{x}{x}<p>{x}{x}{x}<p>{x}{x}{x}<p>{x}{x}{x}</div>""",
    "interrupted": """<form><div class="c2"><div class="c1-header"><h2>{title}</h2></div><p>{a}
        </div><div class="c3"><p>{x}</div><div class="c2"><p>{short}<p>{b}</div></form>""",
    "table": """<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{a}<br><br>{short}<br> <br>{b}
        <td>{x}<tr><td colspan=3>© Site</table>""",
    "wrapped": """<form id="page"><nav>{links}</nav><h1>{title}</h1><div><section><p>{a}</p>
        <ul><li>{short}</ul><blockquote>{b}</blockquote></section></div>
        <p hidden>{x}</p><div style="display: none">{x}</div></form>""",
}


class _FillerText(random.Random):
    def __format__(self, _: str) -> str:
        return generate_sentence(self, ["bla", "foo", "zed"], 20)


def _generate_page(layout: str, seed: int) -> tuple[str, str]:
    rng = _FillerText(seed)
    word_counts = {"title": 4, "a": 60, "short": 1, "b": 40}
    article = {
        name: generate_sentence(rng, ["ta", "ri", "mo"], count)
        for name, count in word_counts.items()
    }
    body = _PAGE_TEMPLATES[layout].format(links=_LINKS, x=rng, **article)
    inline_assets = '<style>p{}</style><script>write("</p><p>x")</script>'
    head = f"<head><title>{article['title']} | Site</title>{inline_assets}</head>"
    return f"<!DOCTYPE html><html>{head}<body>{body}</body></html>", "\n".join(
        article.values()
    )


def _pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, html string")
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(seed, _generate_page("semantic", seed)[0]) for seed in range(20)]
    return train_block_classifier(
        _pages(spark, [*rows, rows[0], (None, "<p>x"), (99, None)])
    )


_NODE_IDS = st.integers(0, 6)


@settings(max_examples=200)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(_NODE_IDS, _NODE_IDS, st.integers(0, 6)), max_size=14),
)
def test_min_cut_minimizes_cost_then_source_set_size(node_scores, edges):
    def cost(labels):
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        source_score = sum(
            score for score, in_source in zip(node_scores, labels) if in_source
        )
        return cut_weight - source_score, sum(labels)

    assert tuple(solve_min_cut(node_scores, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@pytest.mark.parametrize("layout", _PAGE_TEMPLATES)
def test_extracts_articles_from_held_out_pages(classifier, layout):
    assert classifier != BlockClassifier()
    for html, article in (_generate_page(layout, seed) for seed in range(100, 110)):
        assert classifier.extract(html) == article


def test_keeps_link_between_paragraphs_and_drops_isolated_link(classifier):
    text = "Some words of prose. " * 9
    link = '<p><a href="/x">source</a></p>'
    assert (
        classifier.extract(f"<div><p>{text}</p>{link}<p>{text}</p></div>").count(
            "source"
        )
        == 1
    )
    assert classifier.extract(f"<div>{link}</div>") == ""


def test_extracts_expected_text_from_edge_case_pages(spark, classifier):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu.</nav><!-- <p>no --><script>never closed": "",
        "<article><p>A&nbsp;&lt;b&gt;\n &#233;<i>t</i>&eacute;": "A <b> été",
        "<article><p>One<br>block</b></div><p> <p>Two": "One block\nTwo",
        "Just some text, without any markup.": "Just some text, without any markup.",
        '<article><![x]><p>Cut off.<a href="': "Cut off.",
        "<article>" + "<div>" * 20_000 + "Deep.": "Deep.",
        "<article>"
        + "<p>Again.</p><p class=ad>Buy" * 20_000: "\n".join(["Again."] * 20_000),
    }
    assert evaluate(spark, classifier.main_text("value"), cases, "string") == list(
        cases.values()
    )


_HTML_FRAGMENTS = (
    "< > / <p> </p> <div <a href <![ <!-- &# x <td> <h1> <svg> hidden <title>".split()
)


@settings(max_examples=300)
@given(st.lists(st.sampled_from(_HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    for separator in ("", " "):
        assert isinstance(BlockClassifier().extract(separator.join(fragments)), str)


def test_empty_training_set_returns_default_classifier(spark):
    assert train_block_classifier(_pages(spark, [])) == BlockClassifier()


def test_extracts_all_article_paragraphs_from_snapshot(spark, small_snapshot):
    pages = spark.read.parquet(f"{small_snapshot}/pages.parquet").drop("url")
    for row in (
        page_main_texts(spark, small_snapshot).join(pages, "page_id", "right").collect()
    ):
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        assert len(row.text.split("\n")) == article.count("<p>") + article.count("<h1>")
        assert row.n_chars == len(row.text) and "©" not in row.text
