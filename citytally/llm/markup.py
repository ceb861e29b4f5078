"""Strip HTML markup, producing one line of text per block.

Pages are often served without line breaks, so lines are derived from the block structure. Scripts,
styles, controls and elements that the markup identifies as boilerplate are removed with the tags.
"""

import re
from collections import defaultdict
from html import unescape
from itertools import chain, groupby
from typing import NamedTuple

# Block-level tags by purpose: holding text, grouping text blocks, and page layout.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADINGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_GROUPING_TAGS = frozenset(
    "blockquote details dl figure hgroup hr ol table tbody tfoot thead tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav section"
    " td th".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _GROUPING_TAGS | _LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is identified by tag, ARIA role, and keywords in class names and ids.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select"
    " style svg template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment"
    " comments consent cookie cookies copyright disclaimer disqus foot footer gdpr login masthead"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended"
    " related replies reply respond share sharing side sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
# Stems that identify boilerplate even in names without separators, such as `commentlist`.
_BOILERPLATE_STEM = re.compile(
    r"adsby|adsense|advert|breadcrumb|comment(?!a[rt])|footer|newsletter|sidebar|(?:menu|nav)\b"
)
# Headings of user comment sections and related-link sections.
_BOILERPLATE_TITLE = re.compile(
    r"""(?:(?:\d+|no|readers?'?|user)\ )?(?:comments?|comentarios|commentaires|kommentare)
    | \d+\ (?:reply|replies|responses?)
    | (?:add|leave|post)\ a\ (?:comment|reply)
    | (?:more|popular|recent|related)\ (?:articles|posts|stories)""",
    re.IGNORECASE | re.VERBOSE,
)
# Modifiers like `has-sidebar` or `comments-open` describe an element's state, not its role.
_MODIFIER = re.compile(
    r"^\S*[-_](?:open|closed|enabled|disabled)$"
    r"|(?:^|[-_])(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_LINK_DENSITY = 0.7

# Unterminated markup extends to the end of the page, as in a browser, so no text is scanned twice.
# The standard library's parser takes quadratic time on such pages.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(?P<code>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=code)(?=[\s/>])[^>]*>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^=>]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_SELF_CLOSING = ("/", " /", '"/', "'/")
# Eight digits already exceed the Unicode range, and Python rejects integers thousands of digits long.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A block's text, with its layout zone id, tag and main/article flags."""

    text: str
    zone: int
    tag: str
    in_main: bool
    in_article: bool

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.tag in _HEADINGS


class _Element:
    """An HTML element, classified by its tag, attributes and ancestors."""

    def __init__(self, tag: str, attributes: dict, parent: "_Element | None"):
        self.tag, self.parent = tag, parent or self
        self.block = self if tag in _BLOCK_TAGS else parent.block
        role = attributes.get("role", "").lower()
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "itemprop")
        ).split()
        base_names = " ".join(_MODIFIER.sub("", name) for name in names)
        words = {word.lower() for word in _NAME_WORD.findall(base_names)}

        self.is_article = (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        self.is_main = self.is_article or "main" in (tag, role)
        self.in_link = "href" in attributes or bool(parent and parent.in_link)
        self.in_article = self.is_article or bool(parent and parent.in_article)
        self.in_main = self.is_main or bool(parent and parent.in_main)
        self.furniture = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or (tag == "header" and not self.in_main)
            or "hidden" in attributes
            or bool(_INVISIBLE.search(attributes.get("style", "")))
        )
        has_boilerplate_name = tag not in ("html", "body", "main") and (
            not _BOILERPLATE_NAMES.isdisjoint(words)
            or any(map(_BOILERPLATE_STEM.search, words))
            or ("header" in words and not self.in_main)
        )
        self.suspect = has_boilerplate_name or tag == "form"
        self.in_named = has_boilerplate_name or bool(parent and parent.in_named)
        self.holds_content = self.is_main or tag == "h1"
        self.characters = self.lines = self.zone = 0


class _Page:
    """A parsed page: elements in document order, and text runs with their line and element."""

    def __init__(self, html: str):
        self.elements = [_Element("html", {}, None)]
        self.runs: list[tuple[int, _Element, str]] = []
        self._open = [*self.elements]
        self._open_by_tag = defaultdict(list)
        self._line, self._after_break = 0, False
        html, position = _LONG_REFERENCE.sub(r"&#\1", html.lstrip("﻿")), 0
        for markup in _MARKUP.finditer(html):
            self._text(html[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["rest"])
        self._text(html[position:])

    def _end(self, element: _Element) -> None:
        closed = None
        while closed is not element:
            closed = self._open.pop()
            self._open_by_tag[closed.tag].pop()

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            # A single `<br>` is whitespace within a block; two in a row start a new paragraph.
            self._line += self._after_break
            self._text(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._line += 1
            while (block := self._open[-1].block).tag in (
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                self._end(block)
        if tag not in _VOID_TAGS and raw_attributes[-2:] not in _SELF_CLOSING:
            matches = _ATTRIBUTE.findall(raw_attributes)
            attributes = {name.lower(): value.strip("\"'") for name, value in matches}
            element = _Element(tag, attributes, self._open[-1])
            for element_list in (self.elements, self._open, self._open_by_tag[tag]):
                element_list.append(element)

    def _end_tag(self, tag: str) -> None:
        self._line += tag in _BLOCK_TAGS
        if self._open_by_tag[tag]:
            element = self._open_by_tag[tag][-1]
            # A misnested `</b>` must not close blocks opened after its start tag.
            is_structural = (
                tag in _BLOCK_TAGS or element.furniture or element.suspect or tag == "a"
            )
            if is_structural or element.block is self._open[-1].block:
                self._end(element)

    def _text(self, text: str) -> None:
        if text:
            self.runs.append((self._line, self._open[-1], unescape(text)))
            self._after_break = self._after_break and text.isspace()


def _mark_boilerplate_sections(page: _Page) -> None:
    """Mark headings such as `3 comments` and their following siblings as boilerplate.

    A section ends at the next sibling heading of the same or a higher level.
    """
    titles, open_sections = defaultdict(list), {}
    for _, element, text in page.runs:
        if element.block.tag in _HEADINGS:
            titles[element.block].append(text)
    for element in page.elements:
        if element.tag in _HEADINGS and element.tag <= open_sections.get(
            element.parent, "h6"
        ):
            open_sections.pop(element.parent, None)
            title = " ".join("".join(titles[element]).split()).rstrip(" (0123456789):")
            if element.tag != "h1" and _BOILERPLATE_TITLE.fullmatch(title):
                open_sections[element.parent] = element.tag
        element.furniture |= element.parent in open_sections


def _find_first_content(page: _Page) -> _Element:
    """Return the first main content element or `<h1>`.

    Fall back to the first heading outside elements with boilerplate names, then to the root.
    """
    visible = [element for element in page.elements if not element.furniture]
    content = (element for element in visible if element.holds_content)
    headings = (
        element
        for element in visible
        if element.tag in _HEADINGS and not element.in_named
    )
    return next(chain(content, headings), page.elements[0])


def _mark_boilerplate(page: _Page) -> None:
    """Mark suspect elements as boilerplate unless they wrap the content and most of the text."""
    root, *elements = page.elements
    for element in elements:
        element.furniture |= element.parent.furniture
    for _, element, text in page.runs:
        element.characters += len(text.strip())
    content_ancestor = _find_first_content(page)
    for element in reversed(elements):
        if not element.furniture:
            element.parent.characters += element.characters
    while content_ancestor is not root:
        content_ancestor.suspect &= 2 * content_ancestor.characters <= root.characters
        content_ancestor = content_ancestor.parent
    for element in elements:
        element.furniture |= element.suspect or element.parent.furniture


def _blocks(page: _Page) -> list[tuple[_Element, str]]:
    """Return each block with its text, excluding boilerplate and link list items."""
    blocks = []
    visible = (run for run in page.runs if not run[1].furniture)
    for _, grouped in groupby(visible, key=lambda run: run[0]):
        runs = list(grouped)
        block = runs[0][1].block
        text = " ".join("".join(run[2] for run in runs).split())
        link_chars = sum(
            len(part.strip()) for _, element, part in runs if element.in_link
        )
        is_prose = block.tag == "p" or block.tag in _HEADINGS
        if text and (
            link_chars <= _MAX_LINK_DENSITY * len(text) or (is_prose and block.in_main)
        ):
            blocks.append((block, text))
    return blocks


def _select_main_blocks(
    blocks: list[tuple[_Element, str]],
) -> list[tuple[_Element, str]]:
    """Select the blocks marked as main content.

    Use the other blocks if none are marked, or if the marked ones are only teasers next to a
    longer article that has the headline.
    """
    main_blocks = [(block, text) for block, text in blocks if block.in_main]
    other_blocks = [(block, text) for block, text in blocks if not block.in_main]
    if any(block.tag == "h1" for block, _ in main_blocks):
        return main_blocks
    h1_parents = {block.parent for block, _ in other_blocks if block.tag == "h1"}
    lengths = [
        len(text)
        for block, text in other_blocks
        if block.tag == "p" and block.parent in h1_parents
    ]
    # A single paragraph under an `<h1>` may just be the site's tagline.
    prefer_other = len(lengths) > 1 and sum(lengths) > sum(
        len(text) for _, text in main_blocks
    )
    return other_blocks if prefer_other or not main_blocks else main_blocks


def strip_markup(html: str) -> list[Line]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed.

    A zone is an article or, outside articles, a layout element containing multiple blocks. If the
    page marks its main content, everything outside it is treated as boilerplate.
    """
    page = _Page(html)
    _mark_boilerplate_sections(page)
    _mark_boilerplate(page)
    blocks = _select_main_blocks(_blocks(page))
    for block, _ in blocks:
        block.lines += 1
    for element in reversed(page.elements[1:]):
        element.parent.lines += element.lines
    for element_id, element in enumerate(page.elements):
        starts_zone = element.is_article or (
            element.tag in _LAYOUT_TAGS and element.lines > 1
        )
        element.zone = (
            element_id
            if starts_zone and not element.parent.in_article
            else element.parent.zone
        )
    zones = [block.zone for block, _ in blocks]
    # Assign a headline to the next block's zone, even if that block has its own wrapper.
    for index, (block, _) in enumerate(blocks[:-1]):
        if block.tag == "h1":
            zones[index] = zones[index + 1]
    return [
        Line(text, zone, block.tag, block.in_main, block.in_article)
        for (block, text), zone in zip(blocks, zones)
    ]
