"""Heuristics that classify an element as content or boilerplate by its tag, classes, id and role.

These signals are often misleading, so the result is only a hint.
"""

from enum import Enum, auto

from fieldhouse.llm.markup import Element, NameTokens

HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

_BOILERPLATE_TAGS = frozenset(("aside", "dialog", "footer", "header", "menu", "nav"))
_CONTENT_WORDS = frozenset(("article", "content", "entry", "main", "post", "story"))
# Words that indicate boilerplate wherever they appear in a name.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement promo sponsored".split()
)
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs comment comments contentinfo cookie disqus gdpr nav navbar newsletter"
    " pager pagination popup replies".split()
)
# Words that could also describe a layout or topic. They only indicate boilerplate when the name
# contains nothing else but filler words.
_WEAK_BOILERPLATE_WORDS = frozenset(
    "advertising alert banner complementary consent cookies copyright dialog footer header masthead"
    " menu modal navigation notice related reply share sharing sidebar social sponsor subscribe"
    " widget".split()
)
_FILLER_WORDS = frozenset(
    "area article articles bar block bottom box buttons entry global icons item left links list"
    " page post posts primary right secondary site stories top".split()
)
# Names with these prefixes describe an element's state or topic rather than its role.
_QUALIFIER_PREFIXES = frozenset("category has no show tag topic with without".split())


class Hint(Enum):
    CONTENT = auto()
    NONE = auto()
    DOUBTFUL = auto()
    FURNITURE = auto()


def classify_element(element: Element) -> Hint:
    """Classify an element by its tag and names.

    Heading names are ignored because they are derived from the heading text. Forms are ambiguous
    because they sometimes wrap a whole page.
    """
    if element.tag in _BOILERPLATE_TAGS:
        return Hint.FURNITURE
    names = (
        []
        if element.tag in HEADING_TAGS or element.tag == "main"
        else _drop_qualified_names(element.names)
    )
    ambiguous_names = [words for words in names if words & _WEAK_BOILERPLATE_WORDS]
    if any(words & _STRONG_BOILERPLATE_WORDS for words in names):
        return Hint.FURNITURE
    if any(
        words <= _WEAK_BOILERPLATE_WORDS | _FILLER_WORDS for words in ambiguous_names
    ):
        return Hint.FURNITURE
    if element.tag in ("article", "main"):
        return Hint.CONTENT
    if ambiguous_names or element.tag == "form":
        return Hint.DOUBTFUL
    return Hint.CONTENT if any(words & _CONTENT_WORDS for words in names) else Hint.NONE


def names_advert(names: NameTokens) -> bool:
    return any(words & _ADVERT_WORDS for words in _drop_qualified_names(names))


def _drop_qualified_names(names: NameTokens) -> list[set[str]]:
    return [set(words) for words in names if words[0] not in _QUALIFIER_PREFIXES]
