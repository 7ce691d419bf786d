"""Extract the main article from a web page by scoring its DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors.
Each container's score is discounted by its link density, and the top container is selected along
with any siblings that also look like prose. Tags and class names only weight the scores, so a
misleading one does not cause the article to be dropped. Pages are processed independently, so no
shuffle is needed.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from fieldhouse.llm.documents import text_or_empty
from fieldhouse.llm.hints import HEADING_TAGS, Hint, classify_element, names_advert
from fieldhouse.llm.markup import TextBlock, Element, parse_html

MIN_PARAGRAPH_CHARS = 25
LONG_PARAGRAPH_CHARS = 80
# A sibling must reach a fifth of the best score, and also either half of it or this value.
MIN_SIBLING_SCORE = 10
MAX_LINK_DENSITY = 0.5

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Multipliers by hint for an element's own score and for the score it propagates upward.
_HINT_WEIGHTS = {Hint.CONTENT: 1.5, Hint.NONE: 1, Hint.DOUBTFUL: 0.5, Hint.FURNITURE: 1}
_PROPAGATION_WEIGHTS = {
    Hint.CONTENT: 1,
    Hint.NONE: 1,
    Hint.DOUBTFUL: 0.5,
    Hint.FURNITURE: 0,
}
_MENU_TABLE_DENSITY = 0.95
_COMMAS = ",،、，"
_PARAGRAPH_TAGS = HEADING_TAGS | {
    "address",
    "blockquote",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"dl", "figure", "hgroup", "ol", "ul"}

ElementScores = dict[Element, float]


def extract_articles(pages_df: DataFrame) -> DataFrame:
    """Apply :func:`extract_article_text` to each page's ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Rows are processed independently, with
    no truncation or deduplication. Null, empty or boilerplate-only HTML produces empty text. Other
    columns are ignored, and empty input produces empty output.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(html.as_py()) for html in html_batch), pa.string()
        )

    text = extract_text_udf(make_valid_utf8(text_or_empty("html")))
    articles_df = pages_df.select("page_id", "url", text.alias("text"))
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Return the article's text blocks, one per line. Score ties go to the first container."""
    page = _Page.measured(*parse_html(html, names_advert))
    if not (scores := page.scores()):
        return ""
    article_elements = page.article_around(max(scores, key=scores.get), scores)
    return "\n".join(
        block.text
        for block in page.blocks
        if block.element in article_elements and not page.is_menu(block)
    )


@dataclass(frozen=True)
class _Page:
    """A parsed page with each element's hint and statistics on its subtree's text.

    The statistics exclude boilerplate (``Hint.FURNITURE``) descendants. ``density`` is the link
    density, and ``longest`` is the largest number of non-link characters in any one block.
    """

    elements: list[Element]
    blocks: list[TextBlock]
    hints: dict[Element, Hint]
    chars: ElementScores
    density: ElementScores
    longest: ElementScores

    @classmethod
    def measured(cls, elements: list[Element], blocks: list[TextBlock]) -> "_Page":
        hints = {element: classify_element(element) for element in elements}
        main = next((element for element in elements if element.tag == "main"), None)
        hints |= dict.fromkeys(
            _iter_self_and_ancestors(main and main.parent), Hint.NONE
        )
        chars = Counter()
        link_chars = Counter()
        longest = Counter()
        for block in blocks:
            length = len(block.text)
            chars[block.element] += length
            link_chars[block.element] += length * block.link_density
            longest[block.element] = max(
                longest[block.element], length * (1 - block.link_density)
            )
        for element in reversed(elements[1:]):
            if hints[element] is not Hint.FURNITURE:
                chars[element.parent] += chars[element]
                link_chars[element.parent] += link_chars[element]
                longest[element.parent] = max(longest[element.parent], longest[element])
        density = {
            element: link_chars[element] / count
            for element, count in chars.items()
            if count
        }
        return cls(elements, blocks, hints, chars, density, longest)

    def scores(self) -> ElementScores:
        """Score each candidate article container.

        Inside boilerplate, a single paragraph is treated as a notice and scores zero. Additional
        paragraphs are log-scaled, so they outscore an isolated line but a long comment thread does
        not outscore the post.
        """
        raw_scores = Counter()
        max_contributions = Counter()
        for block in self.blocks:
            block_score = _score_paragraph(block.text)
            block_element = block.element
            for weight, element in zip(
                _get_ancestor_weights(block_element),
                _iter_self_and_ancestors(block_element),
                strict=False,
            ):
                if weight and block_score:
                    raw_scores[element] += weight * block_score
                    max_contributions[element] = max(
                        max_contributions[element], weight * block_score
                    )
                block_score *= _PROPAGATION_WEIGHTS[self.hints[element]]
        boilerplate_elements, scores = set(), {}
        for element in self.elements:
            if (
                self.hints[element] is Hint.FURNITURE
                or element.parent in boilerplate_elements
            ):
                boilerplate_elements.add(element)
        for container, score in raw_scores.items():
            hint = self.hints[container]
            if container in boilerplate_elements:
                is_prose = self.longest[container] >= LONG_PARAGRAPH_CHARS
                score = is_prose * log2(1 + score - max_contributions[container]) / 2
            if score or hint is Hint.CONTENT:
                scores[container] = (
                    score * _HINT_WEIGHTS[hint] * (1 - self.density[container])
                )
        return scores

    def article_around(self, best: Element, scores: ElementScores) -> set[Element]:
        """Select the best container, its related siblings and their non-boilerplate descendants."""
        sibling_threshold = max(
            scores[best] / 5, min(scores[best] / 2, MIN_SIBLING_SCORE)
        )
        best_and_ancestors = set(_iter_self_and_ancestors(best))
        # A section, list or blockquote can outscore the article that contains it.
        article_root = next(
            (
                element
                for element in _iter_self_and_ancestors(best)
                if element.tag == "article"
            ),
            best,
        )
        while article_root.tag in _PROSE_TAGS:
            article_root = article_root.parent
        is_standalone = (
            article_root.tag in ("article", "main")
            or self.hints[article_root] is Hint.DOUBTFUL
        )

        def should_include_sibling(sibling: Element) -> bool:
            if self.density.get(sibling, 1) >= MAX_LINK_DENSITY:
                return False
            if sibling.tag in HEADING_TAGS:
                return article_root not in selected
            if sibling.tag in _PROSE_TAGS:
                return self.chars[sibling] >= LONG_PARAGRAPH_CHARS and not is_standalone
            if is_standalone and self.hints[sibling] is not Hint.CONTENT:
                return False
            matches_root = (sibling.tag, sibling.names) == (
                article_root.tag,
                article_root.names,
            )
            is_article_part = matches_root and (
                article_root.tag == "section" or article_root.names
            )
            return bool(is_article_part) or scores.get(sibling, 0) >= sibling_threshold

        selected = set()
        for element in self.elements:
            is_parent_selected = element.parent in selected
            if element is article_root or (
                is_parent_selected and element in best_and_ancestors
            ):
                selected.add(element)
            elif is_parent_selected or (
                element.parent is article_root.parent
                and should_include_sibling(element)
            ):
                if self._reads_as_article(element):
                    selected.add(element)
            elif self._is_headline(element) and element.parent.parent in selected:
                selected.add(element)
        return selected

    def is_menu(self, block: TextBlock) -> bool:
        """Return whether a block is link-heavy navigation. Paragraph text is always kept.

        A list item is judged by its list's link density, and a table cell is kept unless its table
        is almost entirely links.
        """
        element = block.element
        if block.link_density <= MAX_LINK_DENSITY:
            return False
        if element.tag == "li":
            return self.density.get(element.parent, 1) > MAX_LINK_DENSITY
        if element.tag in ("td", "th"):
            return self.density.get(element.parent.parent, 1) > _MENU_TABLE_DENSITY
        return element.tag not in _PARAGRAPH_TAGS

    def _reads_as_article(self, element: Element) -> bool:
        if self.hints[element] is not Hint.DOUBTFUL:
            return self.hints[element] is not Hint.FURNITURE
        min_chars = (
            MIN_PARAGRAPH_CHARS if element.tag == "section" else LONG_PARAGRAPH_CHARS
        )
        is_prose = (
            self.longest[element] >= min_chars
            and self.density[element] < MAX_LINK_DENSITY
        )
        return is_prose and element.tag != "form"

    def _is_headline(self, element: Element) -> bool:
        """Return whether the element is an ``h1`` in the header of a content element."""
        header = element.parent
        if element.tag != "h1" or "header" not in {header.tag}.union(*header.names):
            return False
        return self.hints[header.parent] is Hint.CONTENT


def _score_paragraph(text: str) -> float:
    if len(text) < MIN_PARAGRAPH_CHARS:
        return len(text) / MIN_PARAGRAPH_CHARS / 2
    score = 1 + sum(map(text.count, _COMMAS)) + min(len(text) // 100, 3)
    return score if len(text) >= LONG_PARAGRAPH_CHARS else score / 2


def _get_ancestor_weights(element: Element) -> tuple[float, ...]:
    """Return the score weights for an element and its ancestors.

    A paragraph gets weight zero because it is not a container. Any other element with text is one.
    """
    return (
        (0, *_ANCESTOR_WEIGHTS) if element.tag in _PARAGRAPH_TAGS else _ANCESTOR_WEIGHTS
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
