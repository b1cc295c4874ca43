"""Parse HTML into a flat list of text blocks with shallow features (Kohlschütter et al., 2010).

Any non-inline tag ends a block. Malformed markup is tolerated: an unmatched end tag is treated as
a space, and an unclosed element is closed along with its parent.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from operator import attrgetter

import numpy as np

FEATURES = (
    *("words", "link_density"),
    *("words_before", "link_density_before", "words_after", "link_density_after"),
    *("is_title", "is_heading", "is_prose"),
    *("in_header", "in_furniture", "in_content", "page_marks_content"),
    *("in_densest", "beside_densest"),
)
_ELEMENT_ROLES = ("header", "furniture", "content")

# An unmarked comment section must be this many times as long as the titled article to outscore it.
TITLE_WEIGHT = 6

# Unmarked prose must exceed this word count to outscore an empty <article> as the main content.
EMPTY_ARTICLE_WORDS = 100


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = _word_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr"
)
_VOID_TAGS = _word_set(
    "area base br col embed frame hr input link meta param source track"
)
_RAW_TEXT_TAGS = _word_set(
    "iframe noembed noframes noscript script style textarea title"
)
_HIDDEN_TAGS = _word_set(
    "audio button canvas datalist dialog label object select svg template video"
)
_PHRASING_TAGS = _INLINE_TAGS | _HIDDEN_TAGS | _word_set("input")
_SIBLING_CLOSED_TAGS = _word_set("dd dt li td th")
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _word_set("blockquote caption dd dt figcaption li p pre")
_PROSE_STRUCTURE_TAGS = _PROSE_TAGS | _word_set("dl figure ol ul")
_BOILERPLATE_TAGS = _word_set("aside footer menu nav")
_CONTENT_TAGS = _word_set("article main")

# Keywords in a class, id or role attribute that indicate an element's role.
_BOILERPLATE_WORDS = _word_set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond "
    "responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget"
)
_BOILERPLATE_STEMS = tuple(word for word in _BOILERPLATE_WORDS if len(word) >= 6)
_CONTENT_WORDS = _word_set("article commentary content entry main post story")

# Classes like 'has-sidebar' or 'tag-social' describe an element's layout or topic, not its role.
_QUALIFIER = re.compile(
    r"\b(?:(?:has|no|with|without)|(?<!-)(?:category|tag|topic))[-_][\w-]+"
)
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:reader )?(?:comments?|replies)[\W\d]*", re.IGNORECASE
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(/?)([a-z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Python rejects very long integer strings. Eight digits already exceed the largest code point.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A non-inline HTML element and its word count."""

    tag: str
    attributes: str
    purpose: str | None
    parent: "Element | None"
    is_unseen: bool = False
    holds_title: bool = False
    words: int = 0


@dataclass(frozen=True, slots=True)
class Block:
    """A text block with character references decoded and whitespace normalised."""

    text: str
    words: int
    link_density: float
    element: Element


class Page:
    """A parsed HTML page, with its text ``blocks`` in document order."""

    def __init__(self, markup: str):
        self.blocks: list[Block] = []
        self._elements = [Element("body", "", None, None)]
        self._current = self._elements[0]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked_letters = 0
        self._link_within: Element | None = None

        pos = 0
        while match := _MARKUP.search(markup, pos):
            self._add_text(markup[pos : match.start()])
            pos = match.end()
            if tag := (match[2] or "").lower():
                if match[1]:
                    self._end(tag)
                elif tag not in _RAW_TEXT_TAGS:
                    self._start(tag, match[3])
                elif not match[3].endswith("/"):
                    pos = _RAW_TEXT_ENDS[tag].search(markup, pos).end()
        self._add_text(markup[pos:])
        self._end_block()

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row of ``FEATURES`` per block."""
        if not self.blocks:
            return np.empty((0, len(FEATURES)))
        roles = self._purposes_around()
        main_content = self._densest(roles)
        main_subtree = self._within(main_content)
        parent_subtree = self._within({main_content[0].parent})
        elements = [block.element for block in self.blocks]
        block_stats = np.array(
            [
                (0, 0),
                *((block.words, block.link_density) for block in self.blocks),
                (0, 0),
            ]
        )
        main_blocks_seen = np.cumsum(
            [0, *(element in main_subtree for element in elements)]
        )
        return np.column_stack(
            [
                *(block_stats[1:-1], block_stats[:-2], block_stats[2:]),
                [
                    (el.tag == "h1", el.tag in _HEADING_TAGS, el.tag in _PROSE_TAGS)
                    for el in elements
                ],
                [
                    [role in roles[element] for role in _ELEMENT_ROLES]
                    for element in elements
                ],
                np.full(len(elements), {"content"} in map(roles.get, elements)),
                (main_blocks_seen[1:] > 0)
                & (main_blocks_seen[:-1] < main_blocks_seen[-1]),
                [element in parent_subtree for element in elements],
            ]
        )

    def _purposes_around(self) -> dict[Element, frozenset[str]]:
        """Map each element to its own role and those inherited from its ancestors.

        A form, or an element with a class like 'sidebar-left', is not treated as boilerplate if it
        contains the title and most of the page's words.
        """
        for element in reversed(self._elements[1:]):
            element.parent.words += element.words
            element.parent.holds_title |= element.holds_title
        root = self._elements[0]
        roles = {root: frozenset()}
        for element in self._elements[1:]:
            role = element.purpose
            wraps_page = element.holds_title and 2 * element.words > root.words
            if element.tag in _CONTENT_TAGS and element.holds_title:
                role = "content"
            elif (
                role == "furniture"
                and wraps_page
                and element.tag not in _BOILERPLATE_TAGS
            ):
                role = None
            roles[element] = roles[element.parent].union([role] if role else ())
        return roles

    def _densest(self, roles: dict[Element, frozenset[str]]) -> list[Element]:
        """Find the main content by highest prose score, preferring elements marked as content.

        If the best match is only a section, expand it to its enclosing article or, failing that,
        to all siblings with the same tag and attributes that are marked as content or share a
        title with it.
        """
        candidates = (
            element
            for element, element_roles in roles.items()
            if element_roles <= {"content"}
        )
        prose_scores = self._prose()

        def rank_key(element: Element) -> tuple[bool, float]:
            if element.tag == "article" and not element.words:
                return False, EMPTY_ARTICLE_WORDS
            return bool(prose_scores[element] and roles[element]), prose_scores[element]

        ancestor = best = max(candidates, key=rank_key)
        while ancestor is not None and ancestor.tag != "article":
            ancestor = ancestor.parent
        parent = best.parent
        if ancestor is not None or parent is None:
            return [ancestor or best]
        if best.purpose == "content":
            get_signature = attrgetter("parent", "tag", "attributes")
        elif parent.tag != "body" and parent.holds_title:
            get_signature = attrgetter("parent", "tag", "attributes", "holds_title")
        else:
            return [best]
        return [
            element
            for element in self._elements
            if get_signature(element) == get_signature(best)
        ]

    def _prose(self) -> Counter[Element]:
        """Count non-link words in each element's own paragraphs, upweighting text under a title."""
        titled_containers = {
            _find_container(block.element)
            for title, next_block in pairwise(self.blocks)
            if title.element.tag == "h1" and not title.link_density
            for block in (title, next_block)
            if _find_container(block.element).tag != "body"
        }
        parents = {element.parent for element in self._elements}
        prose_scores = Counter()
        for block in self.blocks:
            is_paragraph = (
                block.element not in parents
                and block.element.parent in titled_containers
            )
            container = (
                block.element.parent if is_paragraph else _find_container(block.element)
            )
            weight = TITLE_WEIGHT if container in titled_containers else 1
            prose_scores[container] += weight * block.words * (1 - block.link_density)
        return prose_scores

    def _within(self, roots: Iterable[Element | None]) -> set[Element | None]:
        subtree = set(roots)
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree

    def _add_text(self, text: str) -> None:
        if text and not self._current.is_unseen:
            if "&" in text:
                text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
            self._texts.append(text)
            if self._link_within is not None:
                self._linked_letters += sum(map(len, text.split()))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "a" and "href" in attributes.lower():
            self._link_within = self._current
        elif (
            tag not in _INLINE_TAGS or tag == "span" and self._stands_apart(attributes)
        ):
            role = _classify_element(tag, attributes)
            ends_paragraph = self._current.tag == "p" and tag not in _PHRASING_TAGS
            if ends_paragraph or (
                tag == self._current.tag and tag in _SIBLING_CLOSED_TAGS
            ):
                self._end(self._current.tag)
            is_hidden = self._current.is_unseen or role == "unseen"
            if not is_hidden:
                self._end_block()
            if tag not in _VOID_TAGS and not f" {attributes}".endswith(
                ('"/', "'/", " /")
            ):
                self._current = Element(
                    tag,
                    attributes,
                    role,
                    self._current,
                    is_hidden,
                    tag in ("h1", "main"),
                )
                self._elements.append(self._current)
                self._open[tag] += 1

    def _stands_apart(self, attributes: str) -> bool:
        """Return whether a span should be treated as a non-inline element.

        This applies if it is hidden, is boilerplate outside a paragraph, or is inside such a span.
        """
        role = _classify_element("span", attributes)
        is_boilerplate = role == "furniture" and self._current.tag not in _PROSE_TAGS
        return role == "unseen" or is_boilerplate or self._open["span"] > 0

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_within = None
        elif depth := self._open[tag]:
            while self._open[tag] == depth:
                self._close()
        elif tag not in _INLINE_TAGS:
            self._add_text(" ")

    def _close(self) -> None:
        if not self._current.is_unseen:
            self._end_block()
        if self._link_within is self._current:
            self._link_within = None
        self._open[self._current.tag] -= 1
        self._current = self._current.parent

    def _end_block(self) -> None:
        if words := "".join(self._texts).split():
            text = " ".join(words)
            link_density = self._linked_letters / (len(text) - len(words) + 1)
            if self._heads_its_section() and _COMMENTS_HEADING.fullmatch(text):
                self._current.parent.purpose = "furniture"
            self.blocks.append(Block(text, len(words), link_density, self._current))
            self._current.words += len(words)
        self._texts, self._linked_letters = [], 0

    def _heads_its_section(self) -> bool:
        """Return whether the current element is a subheading that opens a section with no role."""
        heading = self._current
        section = self._current.parent
        if heading.tag not in _HEADING_TAGS or heading.tag == "h1":
            return False
        is_unmarked = section.tag in ("div", "section") and section.purpose is None
        return is_unmarked and not section.words and self._elements[-2] is section


def _find_container(element: Element) -> Element:
    """Return the element or its nearest ancestor that is not paragraph or list markup."""
    for _ in range(4):
        element = element.parent if element.tag in _PROSE_STRUCTURE_TAGS else element
    return element


@lru_cache(4_096)
def _classify_element(tag: str, attribute_text: str) -> str | None:
    """Infer an element's role from its tag and attributes.

    Returns 'unseen' (hidden), 'furniture' (boilerplate), 'header', 'content' or None.
    """
    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    style = attributes.get("style", "").replace(" ", "").lower()
    # Ignore heading ids, which are generated from the heading text (e.g. 'related-work').
    hint_attributes = (
        "class",
        "role",
        "itemprop",
        *(() if tag in _HEADING_TAGS else ("id",)),
    )
    hint_text = _QUALIFIER.sub(
        " ", " ".join(attributes.get(name, "") for name in hint_attributes)
    )
    words = {word.lower() for word in _NAME_WORD.findall(hint_text)}
    if tag in ("html", "body"):
        return None
    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    if tag in _HIDDEN_TAGS or is_hidden:
        return "unseen"
    has_boilerplate_hint = words & _BOILERPLATE_WORDS or any(
        word.startswith(_BOILERPLATE_STEMS) for word in words - _CONTENT_WORDS
    )
    if tag in _BOILERPLATE_TAGS or tag == "form" or has_boilerplate_hint:
        return "furniture"
    if tag == "header" or "header" in words:
        return "header"
    return "content" if tag in _CONTENT_TAGS or words & _CONTENT_WORDS else None
