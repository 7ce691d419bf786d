"""Parse possibly malformed HTML into a tree of block elements and their text blocks."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that begin a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol"
    " p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, and elements whose content is not extracted as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_ROOT_TAGS = frozenset(("html", "head", "body"))
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncates long numeric character references: eight digits already exceed the Unicode range, and
# thousands would exceed the digit limit of ``int``.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Each name is a tuple of lowercase tokens.
NameTokens = frozenset[tuple[str, ...]]


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds its tokenised classes, id and role."""

    tag: str
    names: NameTokens
    parent: "Element | None"


@dataclass
class TextBlock:
    """A run of whitespace-normalised text directly inside an element, with its link density."""

    element: Element
    text: str
    link_density: float


def parse_html(
    html: str, is_inline_boilerplate: Callable[[NameTokens], bool]
) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's block elements (root first) and text blocks, both in document order.

    ``is_inline_boilerplate`` decides from its names whether an inline element is unrelated to the
    surrounding text. If so, its own text is dropped and nested block elements inherit its names.
    """
    parser = _BlockParser(is_inline_boilerplate)
    # Outside XML a marked section is a comment; the standard parser would fail on a malformed one.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    return parser.elements, parser.blocks


def _tokenise_attribute_names(attributes: dict[str, str]) -> NameTokens:
    raw_names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    return frozenset(
        tuple(map(str.lower, _NAME_TOKEN_PATTERN.findall(name))) for name in raw_names
    ) - {()}


@dataclass
class _OpenTag:
    tag: str
    element: Element
    unread: bool
    insert: NameTokens = frozenset()


class _BlockParser(HTMLParser):
    def __init__(self, is_inline_boilerplate: Callable[[NameTokens], bool]):
        super().__init__()
        self._is_insert = is_inline_boilerplate
        self.elements = [Element("body", frozenset(), None)]
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenTag("body", self.elements[0], False)]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._linked_pieces: list[str] = []
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "a":
            self.handle_endtag(tag)
        if tag in _VOID_TAGS or tag in _ROOT_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        parent = self._stack[-1]
        element = parent.element
        boilerplate_names = parent.insert
        names = _tokenise_attribute_names(attributes)
        if tag in _BLOCK_TAGS:
            element = Element(tag, names | boilerplate_names, element)
            boilerplate_names = frozenset()
            self.elements.append(element)
        elif names and self._is_insert(names):
            boilerplate_names = names
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        skip_text = parent.unread or tag in _SKIPPED_TAGS or bool(is_hidden)
        self._stack.append(_OpenTag(tag, element, skip_text, boilerplate_names))
        self._n_open[tag] += 1

    def handle_endtag(self, tag):
        # A misnested inline end tag does not close the blocks that were opened inside it.
        closes_blocks = tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS or tag == "a"
        while self._n_open[tag] and (
            closes_blocks or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            if self._pop() == tag:
                break

    def handle_data(self, data):
        if not self._stack[-1].unread and not self._stack[-1].insert:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._n_open["a"]:
                self._linked_pieces.append(data)

    def close(self):
        # If the page was truncated inside a tag or comment, the remainder is markup, not text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _line_break(self):
        """Treat one line break as whitespace, and two in a row as a paragraph boundary."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_implied(self, tag):
        self._end_block()
        while self._stack[-1].element.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop()

    def _pop(self):
        tag = self._stack[-1].tag
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._n_open[self._stack.pop().tag] -= 1
        return tag

    def _end_block(self):
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_chars = sum(map(len, "".join(self._linked_pieces).split()))
            link_density = link_chars / (len(text) - len(words) + 1)
            self.blocks.append(TextBlock(self._stack[-1].element, text, link_density))
        self._pieces, self._linked_pieces = [], []
