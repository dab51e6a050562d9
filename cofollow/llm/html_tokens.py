"""Tokenise a web page into a sequence of tags and text runs.

Parsing takes linear time and tolerates malformed markup. An element whose markup identifies it as boilerplate, such
as a menu, an advert or a comment section, is collapsed into a single tag named after its boilerplate type.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements grouped by layout and parsing behaviour.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.I)
    for name in "script style textarea title".split()
}
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "option": ("option",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}
_ROOT_TAGS = frozenset(("", "html", "body"))
_CONTAINER_TAGS = _ROOT_TAGS | {"article", "div", "main", "td"}
_LINK_LIST_TAGS = frozenset("div ol section table ul".split())

# Maps each boilerplate type to the (tag names, class/id/role keywords) that identify it.
_BOILERPLATE_MARKERS = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    ),
    "masthead": ("header", "header masthead topbar"),
    "footer": ("footer", "footer foot contentinfo copyright colophon"),
    "sidebar": (
        "aside",
        "sidebar side aside complementary widget related recommended share sharing social",
    ),
    "notice": (
        "dialog noscript",
        "notice cookie cookies consent gdpr alert popup modal dialog newsletter subscribe",
    ),
    "advert": (
        "",
        "ad ads adv advert adverts advertisement advertising adsbygoogle banner sponsor sponsored promo",
    ),
    "form": ("form button select", "form search login signup"),
    "comments": ("", "comment comments reply replies respond discussion disqus"),
    "unseen": ("template iframe object svg canvas audio video", ""),
}
_BOILERPLATE_TAGS = {
    name: role
    for role, (names, _) in _BOILERPLATE_MARKERS.items()
    for name in names.split()
}
_BOILERPLATE_KEYWORDS = {
    keyword: role
    for role, (_, keywords) in _BOILERPLATE_MARKERS.items()
    for keyword in keywords.split()
}
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" describe an element's context, topic or settings rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:(?:has|with|no|tag|category)[-_].*|(?:comments|ads?)[-_](?:open|closed|enabled|disabled|free)$)"
)
# Boilerplate types that make up the page layout. Page wrappers are often named after them.
_LAYOUT_ROLES = frozenset(("menu", "masthead", "footer", "sidebar"))

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"\d[A-Za-z]")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{64,};?")
# Used to estimate word counts from character counts in writing systems without spaces between words.
_MAX_CHARS_PER_WORD = 12
# Multiplier applied to an element's word count for each signal that it contains the article.
_SCORE_BOOST = 3


class Token(NamedTuple):
    """A tag such as ``<p>``, or a ``word`` or ``link`` run of ``size`` words, with its text and start offset."""

    feature: str
    size: int
    text: str
    offset: int


class TokenisedPage(NamedTuple):
    """A page's tokens and the candidate offset ranges of its article, most reliable first.

    ``clues`` is keyed by heuristic: ``marked`` is an ``article`` element, ``dense`` is the region with the title or
    the most paragraph text, and ``whole`` is the entire page.
    """

    tokens: list[Token]
    clues: dict[str, range]


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    start: int
    end: int
    furniture: str | None = None
    marked: bool = False
    in_link: bool = False
    in_article: bool = False
    has_main: bool = False
    has_frame: bool = False
    has_blocks: bool = False
    hidden: bool = False
    own_words: int = 0
    words: int = 0
    title_words: int = 0
    link_words: int = 0
    visible_words: int = 0
    links: int = 0

    def inside(self) -> range:
        return range(self.start + 1, self.end)


def tokenise_page(html: str) -> TokenisedPage:
    """Tokenise a page, decoding character references and dropping HTML comments, scripts and styles."""
    elements, segments = _parse_html(html)
    _hide_boilerplate(elements)
    tokens = []
    for element, offset, text, size in segments:
        if element.hidden:
            if offset == element.start and not element.parent.hidden:
                tokens.append(
                    Token(
                        f"<{element.furniture}>",
                        1,
                        "" if element.name in INLINE_TAGS else " ",
                        offset,
                    )
                )
        elif text is not None:
            tokens.append(
                Token("link" if element.in_link else "word", size, text, offset)
            )
        else:
            name = (
                "text"
                if element.name == "div" and not element.has_blocks
                else element.name
            )
            tokens.append(
                Token(f"<{name}>", 1, "" if name in INLINE_TAGS else " ", offset)
            )
    candidates = {
        "marked": _find_article_range(elements),
        "dense": _find_densest_range(elements),
        "whole": range(len(html) + 1),
    }
    return TokenisedPage(
        tokens,
        {heuristic: offsets for heuristic, offsets in candidates.items() if offsets},
    )


def _scan(html: str) -> Iterator[tuple[int, str | None, bool, str]]:
    """Yield ``(offset, name, is_end_tag, attributes)`` for tags and ``(offset, None, False, text)`` for text."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield position, None, False, html[position : match.start()]
        position = match.end()
        slash, name, attributes = match.groups()
        if name and (name := name.lower()) not in _RAW_TEXT_END_PATTERNS:
            yield match.start(), name, bool(slash), attributes
        elif name and not slash and not attributes.endswith("/"):
            end_tag_match = _RAW_TEXT_END_PATTERNS[name].search(html, position)
            position = end_tag_match.end() if end_tag_match else len(html)
    if position < len(html):
        yield position, None, False, html[position:]


def _parse_html(
    html: str,
) -> tuple[list[_Element], list[tuple[_Element, int, str | None, int]]]:
    """Return the elements, parents first, and an ``(element, offset, text, size)`` segment per tag or text run."""
    root = _Element("", None, -1, len(html))
    elements = [root]
    segments = []
    stack = [root]
    block_stack = [root]
    open_counts = Counter()

    def close_element(name: str, offset: int) -> _Element:
        while True:
            element = stack.pop()
            element.end = offset
            open_counts[element.name] -= 1
            if element is block_stack[-1]:
                block_stack.pop()
            if element.name == name:
                return element

    for offset, name, is_end_tag, content in _scan(html):
        if name is None:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub("�", content))
                if "&" in content
                else content
            )
            size = max(len(text.split()), len(text.strip()) // _MAX_CHARS_PER_WORD)
            stack[-1].own_words += size
            segments.append((stack[-1], offset, text, size))
        elif is_end_tag and open_counts[name]:
            segments.append((close_element(name, offset), offset, None, 1))
        elif is_end_tag:
            segments.append((stack[-1], offset, "" if name in INLINE_TAGS else " ", 0))
        else:
            is_block = name not in INLINE_TAGS and name not in _VOID_TAGS
            if is_block and block_stack[-1].name == "p":
                close_element("p", offset)
            while block_stack[-1].name in _IMPLIED_END_TAGS.get(name, ()):
                close_element(block_stack[-1].name, offset)
            parent = stack[-1]
            element = _Element(
                name, parent, offset, len(html), *_get_declared_role(name, content)
            )
            element.in_link = parent.in_link or name == "a"
            element.in_article = parent.in_article or element.marked
            block_stack[-1].has_blocks |= is_block
            elements.append(element)
            segments.append((element, offset, None, 1))
            if name not in _VOID_TAGS and content[-2:].strip(" \"'") != "/":
                stack.append(element)
                open_counts[name] += 1
                if is_block:
                    block_stack.append(element)
    return elements, segments


@lru_cache(maxsize=256)
def _get_declared_role(name: str, attributes: str) -> tuple[str | None, bool]:
    """Return an element's declared boilerplate type, if any, and whether it is marked as article content."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if name in ("html", "body"):
        return None, False
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return "unseen", False
    labels = " ".join(
        attrs.get(key, "") for key in ("role", "id", "class", "itemprop")
    ).split()
    semantic_labels = (
        _MODIFIER_CLASS_PATTERN.sub("", label)
        for label in labels
        if not _GENERATED_NAME_PATTERN.search(label)
    )
    words = [
        word.lower()
        for label in semantic_labels
        for word in _NAME_WORD_PATTERN.findall(label)
    ]
    role = _BOILERPLATE_TAGS.get(name) or next(
        filter(None, map(_BOILERPLATE_KEYWORDS.get, words)), None
    )
    is_container = name in _CONTAINER_TAGS or name == "section"
    return role, name in (
        "article",
        "main",
    ) or is_container and not _CONTENT_KEYWORDS.isdisjoint(words)


def _hide_boilerplate(elements: list[_Element]) -> None:
    """Mark declared boilerplate and link lists as hidden, keeping article headers and page wrappers visible."""
    root, descendants = elements[0], elements[1:]
    for element in reversed(descendants):
        parent = element.parent
        element.words += element.own_words
        element.link_words += element.own_words * element.in_link
        element.links += element.name == "a"
        if element.name == "h1":
            element.title_words = element.words
        parent.links += element.links
        parent.words += element.words
        parent.link_words += element.link_words
        parent.title_words += element.title_words
        is_main = (
            element.name == "main"
            or element.name == "article"
            and element.title_words > 0
        )
        parent.has_main |= element.has_main or is_main
        parent.has_frame |= element.has_frame or element.furniture in _LAYOUT_ROLES
    for element in descendants:
        if _is_page_wrapper(element, root):
            element.hidden = False
        elif element.furniture == "masthead":
            element.hidden = not (
                element.has_main or element.in_article and element.title_words
            )
        elif element.furniture:
            element.hidden = not (
                element.has_main
                or element.title_words
                and 2 * element.words > root.words
            )
        elif (
            element.name in _LINK_LIST_TAGS
            and element.link_words > 0.8 * element.words
            and not element.title_words
        ):
            element.furniture, element.hidden = "links", True
        element.hidden |= element.parent.hidden
    for element in reversed(descendants):
        if not element.hidden:
            element.visible_words += element.own_words
            element.parent.visible_words += element.visible_words


def _is_page_wrapper(element: _Element, root: _Element) -> bool:
    """Check whether a form, or a div named like "sidebar-right", contains a layout element and nearly all words."""
    is_candidate = (element.name, element.furniture) == ("form", "form") or (
        element.name == "div" and element.furniture in _LAYOUT_ROLES
    )
    return is_candidate and element.has_frame and element.words > 0.8 * root.words


def _find_article_range(elements: list[_Element]) -> range | None:
    """Return the offset range of the ``article`` with a title, falling back to the longest.

    The first article gets a score boost because user comments appear later in the page.
    """
    articles = [
        element
        for element in elements
        if element.name == "article" and element.visible_words
    ]
    if not articles:
        return None
    best = max(
        articles,
        key=lambda article: (
            article.title_words > 0,
            article.visible_words * _SCORE_BOOST ** (article is articles[0]),
        ),
    )
    are_teasers = (
        len(articles) > 1
        and not best.title_words
        and best.visible_words * 8 < elements[0].visible_words
    )
    return None if are_teasers else best.inside()


def _find_densest_range(elements: list[_Element]) -> range | None:
    """Return the offset range of the container with the most words in its own paragraphs.

    Containers with a title or a name such as "content" get a score boost. If the best container is the page root,
    the range runs from its first paragraph to its last.
    """
    containers = _find_nearest_containers(elements)
    word_counts, titled_containers = Counter(), set()
    for element, container in containers.items():
        word_counts[container] += element.own_words * (not element.in_link)
        if element.name == "h1":
            titled_containers.add(container)

    def score_container(container: _Element) -> int:
        has_title = container in titled_containers
        return (
            word_counts[container] - container.title_words * has_title
        ) * _SCORE_BOOST ** (has_title + container.in_article)

    densest = max(word_counts, key=score_container)
    if densest.name in _ROOT_TAGS:
        paragraphs = [
            element
            for element, container in containers.items()
            if container is densest and element.name in ("h1", "p")
        ]
        is_prose = (
            2 * sum(element.visible_words for element in paragraphs)
            > word_counts[densest]
        )
        return range(paragraphs[0].start, paragraphs[-1].end) if is_prose else None
    if densest not in titled_containers:
        densest = _find_title_container(elements, word_counts[densest] // 2) or densest
    return densest.inside()


def _find_nearest_containers(elements: list[_Element]) -> dict[_Element, _Element]:
    """Map each visible element to its nearest container with child blocks or line breaks, which may be itself."""
    containers = {elements[0]: elements[0]}
    line_break_parents = {
        element.parent for element in elements if element.name == "br"
    }
    for element in elements[1:]:
        if not element.hidden:
            is_container = element.name in _CONTAINER_TAGS and (
                element.has_blocks or element in line_break_parents
            )
            containers[element] = (
                element if is_container else containers[element.parent]
            )
    return containers


def _find_title_container(elements: list[_Element], min_words: int) -> _Element | None:
    """Return the innermost element with a title and more than ``min_words`` other visible words.

    An element containing more than half of the page's links is treated as a page wrapper and excluded.
    """
    candidates = [
        element
        for element in elements
        if element.title_words
        and element.visible_words - element.title_words > min_words
    ]
    parents = {element.parent for element in candidates}
    innermost = [
        element
        for element in candidates
        if element not in parents and element.name not in _ROOT_TAGS
    ]
    non_wrappers = [
        element for element in innermost if 2 * element.links <= elements[0].links
    ]
    return max(non_wrappers, key=lambda element: element.visible_words, default=None)
