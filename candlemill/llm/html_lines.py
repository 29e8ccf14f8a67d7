"""Extract an HTML page's visible text as one line per block, using the standard library parser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag categories: void elements, elements never rendered as prose, text blocks, and containers
# of other blocks.
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _parse_name_set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video"
)
_TEXT_BLOCK_TAGS = _parse_name_set(
    "address blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre"
    " summary ul"
)
_CONTAINER_TAGS = _parse_name_set(
    "article aside body center details dialog div fieldset figure footer form header html main menu"
    " nav section table tbody td tfoot th thead tr"
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _CONTAINER_TAGS
_ID_CHECKED_TAGS = (_CONTAINER_TAGS | {"ol", "ul"}) - {"body", "html", "main"}
_LAYOUT_TAGS = _parse_name_set("body center div form html") | {""}
_FORM_CONTROL_TAGS = _parse_name_set("button input label select textarea")
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6 summary")
# Maps a start tag to the open sibling tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    tag: group for group in (("li",), ("dd", "dt"), ("td", "th")) for tag in group
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Common boilerplate markers: tags, ARIA roles, and class or id keywords.
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
_BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_KEYWORDS = _parse_name_set(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment"
    " commentlist comments consent cookie cookies copyright disclaimer disqus footer gdpr header"
    " login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget"
)
# Keywords that only describe position or presentation, as in site-footer or comment-list.
_LAYOUT_KEYWORDS = _parse_name_set(
    "area bar block bottom box buttons col container global inner item js left links list main"
    " outer page panel posts primary right secondary section site slot top unit wrap wrapper"
)
# The schema.org types for comments and other boilerplate.
_BOILERPLATE_ITEM_TYPES = _parse_name_set(
    "BreadcrumbList Comment SiteNavigationElement UserComments WPAdBlock WPFooter WPHeader"
    " WPSideBar"
)
# Full captions that introduce a comment thread, or a block of ads or related links.
COMMENTS_CAPTION_PATTERN = re.compile(
    r"(?:(?:reader |user )?comments(?: \(\d+\))?|leave a (?:comment|reply)"
    r"|\d+ (?:comments?|repl(?:y|ies)|responses?)(?: (?:on|to) (?P<subject>.+))?):?",
    re.IGNORECASE,
)
PROMO_CAPTION_PATTERN = re.compile(
    r"(?:advert(?:isement)?|sponsored(?: content| links?)?|related (?:articles|posts|stories)):?",
    re.IGNORECASE,
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python rejects integers with thousands of digits. Truncating a character reference to eight is
# safe because the value is still outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """A block's text, tag counts since the previous line, and its enclosing ``container``.

    ``is_loose`` marks text outside any paragraph, list item or cell. ``is_chrome`` marks
    boilerplate: a form control's label, or a line whose text is all marked as boilerplate.
    """

    text: str
    n_tags: int
    n_inline_tags: int
    n_links: int
    link_chars: int
    is_title: bool
    is_heading: bool
    is_loose: bool
    is_chrome: bool
    container: "Element"


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning lines ``first`` (inclusive) to ``last`` (exclusive).

    ``shape`` is a hash of the tags and classes on the path from the root. ``slug`` holds the
    element's id when only that id marks it as boilerplate (``is_chrome``).
    """

    tag: str
    shape: int
    first: int
    last: int = 0
    is_chrome: bool = False
    is_unshown: bool = False
    has_control: bool = False
    slug: str = ""
    outer: "Element | None" = field(default=None, repr=False)


class Page(NamedTuple):
    """A page's lines, and the block elements that are containers or marked as boilerplate."""

    lines: list[Line]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse ``html``, closing unclosed elements with their parent and ignoring stray end tags."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    return Page(parser.lines, parser.elements)


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._container = Element("", 0, 0)
        self.lines: list[Line] = []
        self.elements = [self._container]
        self._stack, self._blocks = [self._container], [self._container]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_unshown = self._n_inline_chrome = 0
        self._begin_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and not self._n_unshown
        if is_block:
            self._end_line()
        if tag in _BLOCK_TAGS and tag != "br":
            self._end_implied(tag)
        self._n_tags += 1
        self._n_inline_tags += tag not in _BLOCK_TAGS and not self._n_unshown
        if (
            tag in _FORM_CONTROL_TAGS
            and not self._n_unshown
            and ("type", "hidden") not in attrs
        ):
            self._container.has_control = self._has_control = True
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        path_hash = hash((self._container.shape, tag, attributes.get("class")))
        element = Element(tag, path_hash, len(self.lines), outer=self._container)
        element.is_chrome = (
            tag in _BOILERPLATE_TAGS
            or bool(attributes)
            and _is_marked_boilerplate(tag, attributes)
        )
        if (
            not element.is_chrome
            and tag in _ID_CHECKED_TAGS
            and _has_boilerplate_name(attributes.get("id"))
        ):
            element.is_chrome, element.slug = True, attributes["id"]
        is_inline_widget = (
            element.is_chrome
            and not is_block
            and _has_boilerplate_annotation(attributes)
        )
        element.is_unshown = (
            is_inline_widget or tag in _IGNORED_TAGS or _is_hidden(tag, attributes)
        )
        self._n_inline_chrome += element.is_chrome and not is_block
        self._stack.append(element)
        self._open[tag] += 1
        self._n_unshown += element.is_unshown
        self._n_links += tag == "a" and "href" in attributes
        if is_block:
            self._blocks.append(element)
            if tag in _CONTAINER_TAGS:
                self._container = element
            if tag in _CONTAINER_TAGS or element.is_chrome:
                self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open[tag]:
            self._close_through(tag)
        elif tag in ("p", "br") and not self._n_unshown:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._n_unshown:
            self._pieces.append(data)
            if not self._n_inline_chrome or self._open["pre"] or self._open["code"]:
                self._has_own_text = self._has_own_text or not data.isspace()
            if self._n_links and self._open["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close_through("")

    def _end_implied(self, tag: str) -> None:
        """Close any paragraph, list item or cell implicitly ended by a new block's start tag."""
        for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            current_block = self._blocks[-1]
            if (
                current_block.tag == end_tag
                and self._n_unshown == current_block.is_unshown
            ):
                self._close_through(end_tag)

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._stack.pop()
            if element is self._blocks[-1]:
                self._end_line()
                self._blocks.pop()
                element.last, self._container = len(self.lines), element.outer
                if element.slug and _is_heading_anchor(
                    element.slug, self.lines, element.first
                ):
                    element.is_chrome = False
            else:
                self._n_inline_chrome -= element.is_chrome
            self._open[element.tag] -= 1
            self._n_unshown -= element.is_unshown
            if element.tag == tag:
                return

    def _begin_line(self) -> None:
        self._n_tags = self._n_inline_tags = self._n_links = self._link_chars = 0
        self._has_own_text = self._has_control = False

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        block_tag = self._blocks[-1].tag
        self._pieces.clear()
        if text:
            counts = self._n_tags, self._n_inline_tags, self._n_links
            flags = (
                self._open["h1"] > 0,
                block_tag in _HEADING_TAGS,
                block_tag in _LAYOUT_TAGS,
            )
            is_boilerplate = (
                not self._has_own_text or self._has_control and self._open["form"] > 0
            )
            link_chars = min(self._link_chars, len(text))
            self.lines.append(
                Line(text, *counts, link_chars, *flags, is_boilerplate, self._container)
            )
            self._begin_line()
        self._has_control = False


def _is_marked_boilerplate(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in ("html", "body", "main", "h1", "code"):
        return False
    return _has_boilerplate_name(
        attributes.get("class")
    ) or _has_boilerplate_annotation(attributes)


def _has_boilerplate_name(names: str | None) -> bool:
    """Return whether a class or id has only boilerplate keywords, ignoring layout keywords.

    For example, ``cookie-bar`` matches but ``market-share`` does not.
    """
    keyword_sets = (
        set(_split_identifier(name)) - _LAYOUT_KEYWORDS
        for name in (names or "").split()
    )
    return any(
        keywords and keywords <= _BOILERPLATE_KEYWORDS for keywords in keyword_sets
    )


def _split_identifier(name: str) -> list[str]:
    return [part.lower() for part in _NAME_PART_PATTERN.findall(name)]


def _is_heading_anchor(slug: str, lines: list[Line], start: int) -> bool:
    """Return whether an id matches its element's opening heading, as in a section on cookies."""
    opening_lines = lines[start : start + 1]
    return any(
        line.is_heading and _split_identifier(line.text) == _split_identifier(slug)
        for line in opening_lines
    )


def _has_boilerplate_annotation(attributes: dict[str, str | None]) -> bool:
    """Return whether ARIA, microdata or ad slot attributes mark an element as boilerplate."""
    label = attributes.get("aria-label")
    return (
        attributes.get("role") in _BOILERPLATE_ROLES
        or attributes.get("aria-hidden") == "true"
        or attributes.get("itemprop") == "comment"
        or (attributes.get("itemtype") or "").rpartition("/")[2]
        in _BOILERPLATE_ITEM_TYPES
        or "data-ad-slot" in attributes
        or bool(
            label
            and (
                COMMENTS_CAPTION_PATTERN.fullmatch(label)
                or PROMO_CAPTION_PATTERN.fullmatch(label)
            )
        )
    )


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    return bool(hidden) and tag not in ("html", "body")
