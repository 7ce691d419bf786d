"""Tests for article extraction. The pages are synthetic, and some are deliberately malformed."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldhouse.llm import reports
from fieldhouse.llm.articles import extract_article_text, extract_articles
from tests.llm.samples import (
    generate_text,
    read_column,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

A, B, C, NOISE = (
    f"{generate_text(n, 25)}, {generate_text(-n, 25)}." for n in range(1, 5)
)
LINKS = "".join(
    f'<li><a href="/{n}">{generate_text(n, 9)}, more</a>' for n in range(12)
)
BODY = f"<p>{A}<p>{B}<p>{C}"
FOOTER_TEXT = "Made with care, and hosted by our friends"

LAYOUTS = {
    "tagged": f"<header>{NOISE}</header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside><article><p>{NOISE}</article></aside><footer>{NOISE}",
    "named": f'<div id="cookieNotice">{NOISE}</div><div class="post-body">{BODY}</div>'
    f'<div class="comments">{f"<p>{NOISE}" * 30}</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>All rights reserved</div>",
    "unnamed in a named page": f'<div id="main"><div>We use cookies, as all sites do.</div>'
    f"<div>{BODY}</div><h3>Comments</h3><div><div><p>{NOISE}</div></div><p>Imprint</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br><br>{B}<br> <br>{C}</table>",
    "siblings": f'<div><div><p>{A}<p>{B}</div><div class="ad">{NOISE}</div><div><p>{C}</div></div>',
    "sections": f"<article><div><section><p>{A}<p>{B}</section></div><ul><li>{C}</ul></article>",
    "furniture inside": f"<article><p>{A}</p><form><p>{NOISE}</form><p>{B}</p><ul>{LINKS}</ul>"
    f'<script>"</p>"</script><p hidden>{NOISE}</p><!-- <p>{NOISE} --><p>{C}</article>',
    "wrapped in a form": f'<form><nav>{LINKS}</nav><div id="content">{BODY}</div></form>',
    "misleading wrapper": f'<div class="has-sidebar"><main>{BODY}</main><nav>{NOISE}</nav></div>',
    "qualified names": f'<main><article class="post category-social has-comments">{BODY}</article>',
    "layout wrapper": f'<div class="content-sidebar-wrap">{BODY}</div><p>{FOOTER_TEXT}',
    "wrapper named sidebar": f'<div class="sidebar"><div>{BODY}</div></div><div>{FOOTER_TEXT}</div>',
    "form and a notice": f"<div>{FOOTER_TEXT}</div><form>{BODY}</form>",
    "teaser": f"<div>{BODY}</div><article><p>Read this one next</article>",
    "inline advert": f'<article><p>{A}<ins class="ad">{NOISE}</ins><p>{B}</p>'
    f'<ins class="ad"><p>{NOISE}</p></ins><p>{C}</article>',
    "topical part": f'<article><p>{A}<p>{B}<section id="related-work"><p>{C}</section></article>',
    "misnested": f"<b><div><p>{A}</b><p><i>{B}</span><br><p>{C}</div></div>",
    "cut off": f'<![if x]><![ 1 damaged]>{BODY}<a href="http://',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]) == f"{A}\n{B}\n{C}"


def test_preserves_block_order_and_adds_no_space_for_inline_markup():
    page = (
        "<title>Site</title><article><header><h1>Ti<b>tle</b></h1><p>by someone</header>"
        "<p> a\n\t&amp;&nbsp;<a href=x>b</a><br>&lt;p&gt; &#233;<h2>So</h2>loose<p>Ok.</article>"
    )
    assert extract_article_text(page) == "Title\na & b <p> é\nSo\nloose\nOk."


def test_keeps_content_headings_and_linked_table_cells():
    cells = '<table><tr><td><a href="/o">Oslo harbour</a><td>12</table>'
    page = f'<article><p>{A}<h2 id="social-impact">Impact</h2>{cells}<p class="share">Tell a friend'
    assert extract_article_text(page) == f"{A}\nImpact\nOslo harbour\n12"


def generate_random_tree(rng, depth=0):
    """Generate a tree: a ``div`` is a list of children, a paragraph is ``(text, link_text)``."""
    if depth > 1 and rng.random() < depth / 5:
        sizes = rng.choices(range(2, 25), k=rng.randint(1, 3))
        clauses = [generate_text(rng.random(), size) for size in sizes]
        return ", ".join(clauses), generate_text(
            rng.random(), rng.choice([0, 0, 0, 40])
        )
    return [generate_random_tree(rng, depth + 1) for _ in range(rng.randint(1, 3))]


def as_html(node):
    if isinstance(node, tuple):
        return '<p>{} <a href="/">{}</a></p>'.format(*node)
    return f"<div>{''.join(map(as_html, node))}</div>"


def scored_by_hand(root):
    """Return the text of the highest-scoring container and its qualifying siblings.

    This reference implementation scores each container from all of its descendant paragraphs.
    """

    def collect_paragraphs(node, depth=-1):
        if isinstance(node, list):
            return [
                paragraph
                for child in node
                for paragraph in collect_paragraphs(child, depth + 1)
            ]
        unlinked_chars, linked_chars = (len(part.replace(" ", "")) for part in node)
        return [
            (
                " ".join(node).strip(),
                linked_chars / (unlinked_chars + linked_chars),
                depth,
            )
        ]

    def link_density(node):
        paragraphs = collect_paragraphs(node)
        return sum(len(text) * ratio for text, ratio, _ in paragraphs) / sum(
            len(p[0]) for p in paragraphs
        )

    def score(node):
        total = 0
        for text, _, depth in collect_paragraphs(node):
            base_score = 1 + text.count(",") + min(len(text) // 100, 3)
            points = (
                len(text) / 50
                if len(text) < 25
                else base_score / 2 if len(text) < 80 else base_score
            )
            total += points / (1, 2, 6, 9, 12)[depth]
        return total * (1 - link_density(node))

    def iter_containers(parent):
        for node in parent:
            if isinstance(node, list):
                yield node, parent
                yield from iter_containers(node)

    def should_keep(node):
        if isinstance(node, tuple):
            return len(collect_paragraphs(node)[0][0]) >= 80
        return score(node) >= max(score(best) / 5, min(score(best) / 2, 10))

    best, siblings = max(iter_containers([root]), key=lambda pair: score(pair[0]))
    selected = [
        node
        for node in siblings
        if node is best or (link_density(node) < 0.5 and should_keep(node))
    ]
    return "\n".join(text for text, _, _ in collect_paragraphs(selected))


def test_random_layouts_match_reference_scorer(spark):
    trees = [generate_random_tree(random.Random(seed)) for seed in range(200)]
    rows = [(page_id, None, as_html(tree)) for page_id, tree in enumerate(trees)]
    actual = extract_articles(
        table(spark, rows, "page_id long, url string, html string")
    )
    assert_rows_equal(
        actual.select("page_id", "text"), enumerate(map(scored_by_hand, trees))
    )


def test_handles_deeply_nested_and_very_long_pages():
    assert extract_article_text("<div>" * 20_000 + A + "</span>" * 20_000) == A
    assert extract_article_text(f"<p>{A}" * 5000) == "\n".join([A] * 5000)
    assert extract_article_text("&#" + "9" * 5000 + ";") == "\N{REPLACEMENT CHARACTER}"


_TAGS = "p div li ul a b h1 header article main nav td tr br script body".split()
_HTML_FRAGMENTS = [
    *(f"<{end}{tag}>" for tag in _TAGS for end in ("", "/")),
    *"<&> \n",
    "<![",
    "<!--",
    A,
]


@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=30))
def test_arbitrary_html_yields_nonempty_normalized_lines(fragments):
    lines = extract_article_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_report_matches_article_element_text(spark, corpus):
    expected = []
    urls = read_column(corpus, "pages", "url")
    for page_id, page in read_column(corpus, "pages", "html").items():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, texts))
        expected.append((page_id, urls[page_id], text, len(text)))
    assert_rows_equal(reports.page_articles(spark, corpus), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "🙂"),
        (3, "u", "🙂"),
        (None, "u", "<nav>x"),
    ]
    pages = with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    texts = ["", "", "🙂", "🙂", ""]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert_rows_equal(extract_articles(pages), expected)
    assert extract_articles(pages.limit(0)).isEmpty()
