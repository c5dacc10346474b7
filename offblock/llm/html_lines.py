"""Parse an HTML page into lines of text, each annotated with its DOM context."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements by content type: prose blocks, containers, void elements, and elements never rendered as text.
_PROSE_TAGS = {
    "blockquote",
    "caption",
    "dd",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "li",
    "ol",
    "p",
    "pre",
    "table",
    "tbody",
    "tfoot",
    "th",
    "thead",
    "tr",
    "ul",
}
_CONTAINER_TAGS = {
    "address",
    "article",
    "aside",
    "body",
    "center",
    "details",
    "dialog",
    "div",
    "fieldset",
    "footer",
    "form",
    "header",
    "main",
    "menu",
    "nav",
    "section",
    "summary",
    "td",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_HIDDEN_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
    "video",
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_KEYWORDS = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "advertising",
    "alert",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "footer",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pagination",
    "popup",
    "promo",
    "related",
    "replies",
    "share",
    "sidebar",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
    "toolbar",
    "widget",
}

# Tokenizes a class, id or role. Layout modifiers such as "has-sidebar" stay whole so they do not match a keyword.
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:has|no|with)[-_]\S+|[A-Z]?[a-z]+|[A-Z]+(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Used to truncate overlong decimal character references, since Python rejects integers with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{8})\d*")

# Maps a start tag to the open blocks it implicitly closes. Any block also closes an open paragraph.
_CELLS, _TERMS = ("td", "th"), ("dd", "dt")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}

PAGE_SCOPE, MAIN_SCOPE, ARTICLE_SCOPE = range(3)


class DomContext(NamedTuple):
    """The location of a piece of text in the DOM.

    ``block`` is the innermost block's tag, and ``path`` is a hash of the tags and classes of all enclosing blocks.
    ``box`` is the index of the innermost container, meaning any block other than plain prose. ``scope`` indicates
    whether the text is in an article, the main section or neither. ``is_furniture`` flags boilerplate, and
    ``is_unseen`` flags hidden or skipped content.
    """

    block: str = ""
    path: int = 0
    box: int = 0
    scope: int = PAGE_SCOPE
    is_furniture: bool = False
    is_unseen: bool = False


class Line(NamedTuple):
    text: str
    setting: DomContext
    is_links: bool


@dataclass
class Page:
    """A parsed page: its visible lines in order, its title, and each container's parent (``outer_boxes``)."""

    lines: list[Line] = field(default_factory=list)
    title: str = ""
    outer_boxes: list[int] = field(default_factory=lambda: [0])


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup. Character references are decoded and whitespace is collapsed."""
    parser, html = _PageParser(), _LONG_CHARREF_PATTERN.sub(
        r"&#\1", html.removeprefix("\ufeff")
    )
    # Browsers treat marked sections as comments, but some versions of HTMLParser fail on unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open: list[tuple[str, DomContext]] = [("", DomContext())]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_characters = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block or tag in ("br", "hr"):
            self.end_line()
        while is_block and (block := self._open[-1][1].block) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(block)
        if tag not in _VOID_TAGS:
            self._open.append((tag, self._inside(tag, dict(attrs), is_block)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open[-1][0]
            if closed_tag in _PROSE_TAGS or closed_tag in _CONTAINER_TAGS:
                self.end_line()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        tag, context = self._open[-1]
        if tag == "title":
            self.page.title += data
        elif not context.is_unseen:
            self._parts.append(data)
            self._link_characters += len(data.strip()) if self._open_tags["a"] else 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.page.lines.append(
                Line(text, self._open[-1][1], 2 * self._link_characters > len(text))
            )
        self._parts, self._link_characters = [], 0

    def _inside(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> DomContext:
        block, path, container, scope, is_boilerplate, is_hidden = self._open[-1][1]
        has_boilerplate_hint = tag in _BOILERPLATE_TAGS or (
            tag == "header" and scope == PAGE_SCOPE
        )
        if attributes and tag not in ("html", "body", "main"):
            attribute_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            has_boilerplate_hint |= any(
                token.lower() in _BOILERPLATE_KEYWORDS
                for token in _NAME_TOKEN_PATTERN.findall(attribute_text)
            )
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        if not is_block:
            return DomContext(
                block,
                path,
                container,
                scope,
                is_boilerplate,
                is_hidden or has_boilerplate_hint or tag in _HIDDEN_TAGS,
            )

        classes = attributes.get("class") or ""
        if tag in _CONTAINER_TAGS or classes:
            self.page.outer_boxes.append(container)
            container = len(self.page.outer_boxes) - 1
        if "main" in (tag, attributes.get("role")):
            scope = max(scope, MAIN_SCOPE)
            is_boilerplate = False
        if tag == "article":
            scope = ARTICLE_SCOPE
        path = zlib.crc32(f"/{tag}.{classes}".encode(), path)
        return DomContext(
            tag,
            path,
            container,
            scope,
            is_boilerplate or has_boilerplate_hint,
            is_hidden,
        )
