"""Tokenizes HTML into a sequence of tags and text runs for scoring, tolerating malformed markup.

A token's *kind* combines its name (a tag, plain words or linked words) with the *zone* derived from the markup:
``article`` inside the element marked up as the article, ``furniture`` inside boilerplate such as menus and
adverts, ``inset`` for boilerplate embedded in the main content, ``beside`` outside the article (or, if no article
is declared, outside the paragraphs with the most words), and ``page`` everywhere else.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML element categories.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_GROUPING_TAGS = frozenset("blockquote dl figure ol table tbody thead tr ul".split())
_WRAPPING_TAGS = frozenset("div form section".split())
_HEAD_TAGS = frozenset("base link meta".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form head menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas input label object select svg video".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that commonly identify boilerplate and headers.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_KEYWORD = "header"

# Modifier classes such as has-sidebar or tag-social do not identify an element's role.
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "category-", "tag-")

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in _NON_RENDERED_TAGS
}

# Python cannot parse integers with thousands of digits, so long character references are truncated.
# Eight significant digits already exceed the largest code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag or a text run of ``words`` words at ``offset`` in the HTML. ``text`` is None for block boundary tags."""

    zone: str
    name: str
    offset: int
    words: int
    text: str | None


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    start: int
    end: int
    role: str = ""
    style: str = ""
    words: int = 0
    blocks: int = 0
    has_loose_words: bool = False
    container: "_Element | None" = None
    holds_headline: bool = False
    in_furniture: bool = False
    in_header: bool = False
    in_heading: bool = False
    in_link: bool = False
    in_prose: bool = False

    @property
    def is_bare_link(self) -> bool:
        return self.in_link and not self.in_prose


class ParsedPage:
    """A parsed HTML page. ``article`` is the offset range of the declared article element's content, if any."""

    def __init__(self, html: str) -> None:
        self._root = self._open = _Element("", None, 0, len(html))
        self._elements, self._open_tags = [], Counter()
        self._pieces: list[tuple[_Element, str, int, int, str | None]] = []
        self._parse(html)
        self._inherit()
        self.article = self._find_article()

    def tokens(self, use_markup: bool = True) -> list[Token]:
        """Return the tokens in document order.

        If ``use_markup`` is false, assign zones as if the article and the boilerplate around it were unlabelled.
        """
        article = self.article if use_markup else None
        start, end = article or self._find_paragraphs()
        tokens = []
        for element, name, offset, word_count, text in self._pieces:
            in_content = start <= offset < end
            if (
                element.in_furniture
                or element.in_header
                and not (in_content and element.in_heading)
            ):
                zone = (
                    "inset" if in_content else "furniture" if use_markup else "beside"
                )
            else:
                zone = ("article" if article else "page") if in_content else "beside"
            if not name:
                name = "linked words" if element.is_bare_link else "words"
            tokens.append(Token(zone, name, offset, word_count, text))
        return tokens

    def _parse(self, html: str) -> None:
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : match.start()], pos)
            pos = match.end()
            closing_slash, tag, attributes = match.groups()
            if tag is None:
                continue
            if closing_slash:
                self._end_tag(tag.lower(), match.start())
            elif (tag := tag.lower()) not in _NON_RENDERED_END_PATTERNS:
                self._start_tag(tag, attributes, match.start(), pos)
            elif not _is_self_closing(attributes):
                pos = _NON_RENDERED_END_PATTERNS[tag].search(html, pos).end()
        self._add_text(html[pos:], pos)

    def _add_text(self, raw_text: str, offset: int) -> None:
        if raw_text:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            word_count = len(text.split())
            self._open.words += word_count
            self._pieces.append((self._open, "", offset, word_count, text))

    def _add_tag(self, element: _Element, offset: int) -> None:
        text = (
            "" if element.tag in INLINE_TAGS or element.tag in _CONTROL_TAGS else None
        )
        self._pieces.append(
            (
                element,
                f"<{element.tag}>",
                offset,
                0,
                " " if element.tag == "br" else text,
            )
        )

    def _start_tag(
        self, tag: str, attributes: str, offset: int, content_start: int
    ) -> None:
        if self._open.tag == "head" and tag not in _HEAD_TAGS:
            self._close("head", offset)
        if self._open_tags["p"] and not (
            tag in INLINE_TAGS or tag in _CONTROL_TAGS or self._open.role
        ):
            self._close("p", offset)
        while self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open.tag, offset)
        element = _Element(
            tag,
            self._open,
            content_start,
            self._root.end,
            *_parse_role_and_class(tag, attributes),
        )
        self._elements.append(element)
        self._add_tag(element, offset)
        if tag not in _VOID_TAGS and not _is_self_closing(attributes):
            self._open = element
            self._open_tags[tag] += 1

    def _end_tag(self, tag: str, offset: int) -> None:
        if self._open_tags[tag]:
            self._add_tag(self._close(tag, offset), offset)
        elif tag == "p":
            self._pieces.append((self._open, "<p>", offset, 0, None))

    def _close(self, tag: str, offset: int) -> _Element:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element, self._open = self._open, self._open.parent
            element.end = offset
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return element

    def _inherit(self) -> None:
        """Propagate roles down the tree and aggregate each element's non-boilerplate word count.

        An element's ``container`` is its nearest ancestor (or itself) that contains multiple text blocks.
        """
        subtree_words, self._root.container = Counter(), self._root
        for element in reversed(self._elements):
            subtree_words[element] += element.words
            subtree_words[element.parent] += subtree_words[element]
            element.parent.blocks += (
                subtree_words[element] > 0 and element.tag not in INLINE_TAGS
            )
            element.parent.has_loose_words |= (
                subtree_words[element] > 0 and element.tag in INLINE_TAGS
            )
            element.holds_headline |= element.tag in ("h1", "main")
            element.parent.holds_headline |= element.holds_headline
        for element in self._elements:
            parent = element.parent
            # Override false positives: the article's class may match a boilerplate keyword, and a form or a div
            # with a layout class may wrap the entire content.
            if element.holds_headline and element.tag == "article":
                element.role = "article"
            elif (
                element.holds_headline
                and element.tag in _WRAPPING_TAGS
                and 2 * subtree_words[element] > subtree_words[self._root]
            ):
                element.role = (
                    "" if element.role in ("furniture", "header") else element.role
                )
            element.in_furniture = parent.in_furniture or element.role == "furniture"
            element.in_header = parent.in_header or element.role == "header"
            element.in_heading = parent.in_heading or element.tag in HEADING_TAGS
            element.in_link = parent.in_link or element.tag == "a"
            element.in_prose = (
                parent.in_prose or element.in_heading or element.tag == "p"
            )
            has_multiple_blocks = (
                element.blocks + (element.has_loose_words or element.words > 0) > 1
            )
            element.container = (
                element
                if has_multiple_blocks and element.tag not in _GROUPING_TAGS
                else parent.container
            )
        for element in reversed(self._elements):
            element.parent.words += 0 if element.in_furniture else element.words

    def _find_article(self) -> tuple[int, int] | None:
        """Return the offset range of the main article, or None if there is none.

        Teasers and comments are also marked up as articles, so it must contain the headline or most of the words.
        """
        articles = [
            element
            for element in self._elements
            if element.role == "article" and not element.in_furniture
        ]
        best = max(
            articles,
            key=lambda element: (element.holds_headline, element.words),
            default=None,
        )
        return (
            (best.start, best.end)
            if best and (best.holds_headline or 2 * best.words > self._root.words)
            else None
        )

    def _find_paragraphs(self) -> tuple[int, int]:
        """Return the offset range from the headline to the last text run of the highest-scoring container group.

        Sibling containers are grouped by tag and class and scored by word count. Groups with many containers are
        penalised, because comments and teasers tend to be split across many small ones.
        """
        group_words = Counter()
        containers = defaultdict(set)
        starts = {}
        ends = {}
        headline_start = heading_start = None
        for element, name, offset, word_count, _ in self._pieces:
            if name and element.tag in HEADING_TAGS and not element.in_furniture:
                heading_start = element.start
                headline_start = (
                    heading_start
                    if element.tag == "h1" and not element.in_header
                    else headline_start
                )
            elif word_count:
                if not (
                    element.in_furniture or element.in_header or element.is_bare_link
                ):
                    group_key = (
                        element.container.parent,
                        element.container.tag,
                        element.container.style,
                    )
                    group_words[group_key] += word_count
                    containers[group_key].add(element.container)
                    starts.setdefault(
                        group_key, headline_start or heading_start or offset
                    )
                    ends[group_key] = offset + 1
                heading_start = (
                    heading_start
                    if element.in_heading
                    or element.in_header
                    and not element.in_furniture
                    else None
                )
        best_key = max(
            group_words,
            key=lambda key: group_words[key] / math.sqrt(len(containers[key])),
            default=None,
        )
        return (starts[best_key], ends[best_key]) if best_key else (0, self._root.end)


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag is self-closing. A trailing slash on an unquoted value is part of that value."""
    return attributes == "/" or attributes.endswith(("'/", '"/', " /", "\t/", "\n/"))


def _parse_role_and_class(tag: str, raw_attributes: str) -> tuple[str, str]:
    """Return an element's role (``furniture`` for boilerplate, ``header``, ``article`` or empty) and CSS class."""
    if tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS:
        return "furniture", ""
    if not raw_attributes or tag in ("html", "body", "main"):
        return tag if tag in ("article", "header") else "", ""
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    keywords = {
        w.lower()
        for name in names
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
        for w in _NAME_WORD_PATTERN.findall(name)
    }
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        is_hidden
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        or keywords & _BOILERPLATE_KEYWORDS
    ):
        return "furniture", ""
    if tag == "header" or _HEADER_KEYWORD in keywords:
        return "header", ""
    return (
        "article" if "article" in (tag, attributes.get("role")) else ""
    ), attributes.get("class", "")
