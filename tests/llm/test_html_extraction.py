"""Test CRF message passing against brute-force enumeration, and extraction from synthetic pages."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwatch.llm import queries
from termwatch.llm.dom import parse_page
from termwatch.llm.html_extraction import ContentModel
from termwatch.llm.tree_crf import UNKNOWN_LABEL, Forest
from tests.colleges import table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    words,
)

PAGE_SCHEMA = "page_id long, html string"
MENU_TEMPLATE = "<ul>" + '<li><a href="/">{word}</a>' * 5 + "</ul>"

# Page layouts: {story} is the main content and {other} is boilerplate that must be removed.
LAYOUT_TEMPLATES = {
    "semantic": f"""<header><h1>{{word}}</h1>{MENU_TEMPLATE}</header><main><article>{{story}}
        <aside>{{other}}</aside><form>{{other}}<input></form><footer>{{other}}</footer>
        <section id="comments"><article><p>{{other}}</article></section></article></main>
        <aside><article><p>{{other}}</p></article></aside><div>{{other}}</div>""",
    "named": f"""<div class="cookie-notice">{{other}}</div><div id="topNav">{MENU_TEMPLATE}</div>
        <div class="page has-sidebar"><div class="post-body">{{story}}<div class="ad-slot">{{other}}
        </div></div><div class="sidebar"><p>{{other}}</div>
        <div class="comment-list">{"<p>{other}</p>" * 30}</div></div>
        <div id="footer">{{other}}</div>""",
    "anonymous": f"<div>{MENU_TEMPLATE}</div><div><div>{{story}}</div><div>{{other}}</div></div><p>{{word}}",
    "opaque names": f"""<div class="q1">{{other}}</div><div class="zx">{{story}}</div>
        <div class="k">{'<div class="r"><a href="/">{word}</a><p>{other}</p></div>' * 5}</div>""",
    "table": f"<table><tr><td>{MENU_TEMPLATE}<td>{{story}}<td>{{other}}<tr><td>{{word}}</table>",
    "in one form": f"<form><nav>{MENU_TEMPLATE}</nav><article>{{story}}{MENU_TEMPLATE}</article></form>",
    "spans": """<article><span class="ad">{other}</span>{story}
        <ins class="sponsored">{other}</ins></article>""",
}

ARTICLE_TEMPLATES = {
    "paragraphs": """<h1>{}</h1><p>{}<p>{}</p><blockquote><p>{}</blockquote>
        <h2>{}</h2><ul><li>{}</ul><p>{}</p>""",
    "divs": "<div>{}</div>" * 7,
    "sections": "<h1>{}</h1><section><p>{}<p>{}<p>{}</section><section><p>{}<p>{}<p>{}</section>",
}


def make_page(rng, layout_template, article_template):
    """Return a random page's HTML and its expected main text."""
    blocks = [words(rng, n) for n in (5, 60, 2, 45, 4, 6, 50)]
    parts = {
        "story": article_template.format(*blocks),
        "other": words(rng, 25),
        "word": words(rng, 1),
    }
    return layout_template.format(**parts), "\n".join(blocks)


def extract_text_blocks(html):
    return [node.text for node in parse_page(html) if node.text]


@pytest.fixture(scope="module", params=["sample pages", "no pages"])
def model(spark, sample_folder, request):
    pages = queries.read_table(spark, sample_folder, "pages")
    pages = pages.limit(0) if request.param == "no pages" else pages
    return ContentModel.fit_to_markup(add_conflicting_columns(pages))


@pytest.mark.parametrize(
    "labels",
    [
        [UNKNOWN_LABEL] * 7,
        [UNKNOWN_LABEL, 1, UNKNOWN_LABEL, UNKNOWN_LABEL, 0, UNKNOWN_LABEL, 1],
    ],
)
def test_marginals_match_brute_force_enumeration(labels):
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 3, -1, 5])
    features = rng.normal(size=(7, 4))
    weights = rng.normal(size=(4, 3))
    expected, normalizer = np.zeros((7, 3)), 0
    for node_labels in map(
        np.array, product(*([0, 1] if n == UNKNOWN_LABEL else [n] for n in labels))
    ):
        parent_labels = np.append(node_labels, 0)[parents]
        indicators = np.column_stack(
            [node_labels, node_labels > parent_labels, node_labels < parent_labels]
        )
        potential = np.exp((indicators * (features @ weights)).sum())
        expected = expected + potential * indicators
        normalizer = normalizer + potential
    forest = Forest.of([features[:5], features[5:]], [[-1, 0, 0, 1, 3], [-1, 0]])
    assert forest.marginals(weights, np.array(labels)) == pytest.approx(
        expected / normalizer, abs=1e-8
    )


def test_blocks_are_decoded_trimmed_and_free_of_markup():
    html = """<title>t</title><style>p{}</style><script>a = "<p>x</p>"</script><!-- <p>y -->
        <p> A&amp;B &#233;&#x4E2D;\n<b>bo</b>ld&nbsp; a < b<br>line<br> <br>next
        <p hidden>no<div style="display: none"><p>no</div><![if x]><div>one<p>two</p>three</i>"""
    assert extract_text_blocks(html) == [
        "A&B é中 bold a < b line",
        "next",
        "one",
        "two",
        "three",
    ]


def test_parses_truncated_html_and_oversized_character_references():
    assert extract_text_blocks("<p>kept" + '<a href="' * 50_000) == ["kept"]
    assert extract_text_blocks(f"&#{'0' * 5000}65; &#{'9' * 5000};") == [
        f"A {chr(0xFFFD)}"
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<p>,</p>,<li>,<td>,<tr>,</div>,<div>,<svg>,</svg>,<br>,<![,<!--,&#,<,x, ".split(
                    ","
                )
            ]
            + [
                "<li hidden>",
                "<a href>",
                "</a>",
                "<x-y>",
                "</x-y>",
                "<i class=ad>",
                "</i>",
                "&#0;",
            ]
        )
    )
)
def test_malformed_html_parses_to_valid_tree(fragments):
    assert all(
        node.parent < index for index, node in enumerate(parse_page("".join(fragments)))
    )


@pytest.mark.parametrize("story", ARTICLE_TEMPLATES)
def test_extracts_main_text_from_unseen_layouts(spark, model, story):
    rng = random.Random(10)
    examples = [
        make_page(rng, layout, ARTICLE_TEMPLATES[story])
        for layout in LAYOUT_TEMPLATES.values()
    ]
    pages = table(spark, PAGE_SCHEMA, *enumerate(html for html, _ in examples))
    actual = [
        text for _, text in collect_sorted_rows(model.extract(pages), "page_id", "text")
    ]
    assert dict(zip(LAYOUT_TEMPLATES, actual)) == dict(
        zip(LAYOUT_TEMPLATES, (text for _, text in examples))
    )


def test_handles_edge_case_pages(spark, model):
    nested_html = "<article>" + "<div>" * 3000 + "deep"
    long_html = "<article>" + "<p>again" * 30_000
    htmls = [
        None,
        "",
        "<nav>menu</nav><footer>legal</footer>",
        nested_html,
        long_html,
        "only some plain text",
    ]
    rows = [*enumerate(htmls), (3, nested_html), (None, nested_html)]
    actual = model.extract(
        add_conflicting_columns(table(spark, PAGE_SCHEMA, *rows))
    ).collect()
    expected = [
        "",
        "",
        "",
        "deep",
        "\n".join(["again"] * 30_000),
        htmls[5],
        "deep",
        "deep",
    ]
    assert [row.text for row in actual] == expected
    assert_conflicting_columns_preserved(actual)


def test_training_labels_override_prior(spark):
    rng = random.Random(11)

    def make_example_excluding_headings():
        first, second = words(rng, 30), words(rng, 30)
        html = f"<article><h1>{words(rng, 4)}</h1><p>{first}<h2>more</h2><p>{second}</article>"
        return html, f"{first}\n{second}"

    rows = [make_example_excluding_headings() for _ in range(120)]
    train_df = table(
        spark, "html string, main_text string", *rows[5:], (None, "x"), ("<p>x", None)
    )
    held_out_df = table(spark, "html string, main_text string", *rows[:5])
    assert (
        ContentModel.fit(train_df)
        .extract(held_out_df)
        .filter("text != main_text")
        .isEmpty()
    )
