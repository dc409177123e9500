"""Per-page HTML helpers run inside Spark tasks (via ``mapInArrow``).

Stored crawl pages are not XML (unclosed ``p`` and ``b``, ``</p>`` inside
scripts, comments holding markup), so Spark's ``xpath`` cannot read them.
This module builds a light element tree with the standard library's
``html.parser`` and closes unclosed tags: a new ``p`` ends an open ``p``, an
end tag closes everything opened inside it, and comments, ``script`` and
``style`` contribute no text. Entities are decoded by the parser.

Where a text stands on a site's pages is data (:class:`Place`), so another site
needs other places, not other code. Exploding, joining and ordering are done by
Spark.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from urllib.parse import urljoin

from presswatch.constants import BLOCK_TAGS

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that end an open ``p``. Only another ``p`` does: an unclosed
# paragraph runs to the next paragraph or to the end of its container, so a
# figure inside it (and its caption) stays part of its text. Block elements
# still end lines when text is rendered.
_CLOSES_P = frozenset(("p",))
_SKIP_TEXT = frozenset(("script", "style"))
_BLOCK = frozenset(BLOCK_TAGS)
# Containers that an implied end tag never reaches over.
_HOLDS_P = frozenset(BLOCK_TAGS) - {"p"} | {"td", "th", "button"}
_HOLDS_ITEMS = frozenset(("ul", "ol", "menu", "dl"))
_ASCII_WS = re.compile(r"[ \t\n\r\f]+")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "has_end")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.has_end = False

    @property
    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def iter(self):
        """Elements below this one in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _close_through(self, index: int) -> None:
        del self.stack[index:]

    def _open_index(self, tag: str, within: frozenset[str] = frozenset()) -> int:
        """Index of the nearest open ``tag``, not looking past the containers
        ``within``; -1 if there is none."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                return i
            if self.stack[i].tag in within:
                break
        return -1

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![ if IE]>`` that the parser rejects count as comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSES_P:
            i = self._open_index("p", _HOLDS_P)
            if i > 0:
                self._close_through(i)
        if tag == "li":
            i = self._open_index("li", _HOLDS_ITEMS)
            if i > 0:
                self._close_through(i)
        if tag in ("dd", "dt"):
            i = max(self._open_index("dd", _HOLDS_ITEMS), self._open_index("dt", _HOLDS_ITEMS))
            if i > 0:
                self._close_through(i)
        parent = self.stack[-1]
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        i = self._open_index(tag)
        if i > 0:
            self.stack[i].has_end = True
            self._close_through(i)

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def handle_comment(self, data):
        pass


def parse(html: str | None) -> Element | None:
    """Element tree of a page, or None for a missing page."""
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _ends_at(node: Element, child: Element) -> bool:
    """Whether the text of ``node`` ends where ``child`` starts: a paragraph without
    an end tag ends at the next one, even at one inside a container of its own."""
    return child.tag == "p" and node.tag == "p" and not node.has_end


def text_content(node: Element) -> str:
    """All text below the element, script and style excluded."""
    out: list[str] = []
    stack = list(reversed(node.children)) if node.tag not in _SKIP_TEXT else []
    while stack:
        cur = stack.pop()
        if isinstance(cur, str):
            out.append(cur)
        elif _ends_at(node, cur):
            break
        elif cur.tag not in _SKIP_TEXT:
            stack.extend(reversed(cur.children))
    return "".join(out)


def rendered_text(node: Element) -> str:
    """Text as a reader sees it: block elements and ``br`` end a line, runs of
    HTML white space collapse to one space, each line is trimmed, and no empty
    line leads or trails."""
    lines: list[str] = []
    cur: list[str] = []

    def flush(force: bool) -> None:
        line = _ASCII_WS.sub(" ", "".join(cur)).strip(" ")
        if line or force:
            lines.append(line)
        cur.clear()

    left: list = list(reversed(node.children))  # None: a block ends here
    while left:
        child = left.pop()
        if isinstance(child, str):
            cur.append(child)
        elif child is None:
            flush(False)
        elif child.tag == "br":
            flush(True)
        elif _ends_at(node, child):
            break
        elif child.tag not in _SKIP_TEXT:
            if child.tag in _BLOCK:
                flush(False)
                left.append(None)
            left.extend(reversed(child.children))
    flush(False)
    while lines and not lines[0]:
        lines.pop(0)
    while lines and not lines[-1]:
        lines.pop()
    return "\n".join(lines)


@dataclass(frozen=True)
class Place:
    """Where a text stands on a page: elements of one name (``tag``, case doesn't
    count), with one class among others (``token``) or a whole class attribute
    (``classes``), at any depth ``inside`` another place. ``take`` says whether the
    ``first``, the ``last`` or ``all`` matches count. Text is read as lines, or as it is
    written (``plain``), or an ``attribute`` is read instead."""

    tag: str | None = None
    token: str | None = None
    classes: str | None = None
    inside: Place | None = None
    take: str = "first"
    plain: bool = False
    attribute: str | None = None

    def __post_init__(self):
        if self.take not in ("first", "last", "all"):
            raise ValueError(f"take is first, last or all, not {self.take!r}")

    def fits(self, element: Element) -> bool:
        return ((self.tag is None or element.tag == self.tag.lower())
                and (self.token is None or self.token in element.classes)
                and (self.classes is None or element.attrs.get("class") == self.classes)
                and (self.attribute is None or self.attribute in element.attrs))

    def read(self, element: Element) -> str:
        if self.attribute is not None:
            return element.attrs[self.attribute].strip()
        return text_content(element).strip() if self.plain else rendered_text(element)


def found_at(elements: list[Element], place: Place) -> list[Element]:
    """The matches of a place among a page's elements, in document order."""
    found = [e for e in elements if place.fits(e)]
    if place.inside is not None:
        outer = {id(e) for e in found_at(elements, place.inside)}

        def within(element: Element | None) -> bool:
            while (element := element.parent) is not None:
                if id(element) in outer:
                    return True
            return False

        found = [e for e in found if within(e)] if outer else []
    return found if place.take == "all" else found[:1] if place.take == "first" else found[-1:]


def texts_at(root: Element | None, places: list[Place]) -> list[list[str]]:
    """The texts at each place, from one walk over the page; none for a missing page."""
    elements = [] if root is None else list(root.iter())
    return [[place.read(e) for e in found_at(elements, place)] for place in places]


#: Where the newspaper's pages have what the study reads.
ARTICLE_FIELDS = {
    "commentno": Place(token="article-postingcount"), "time": Place("time"),
    "article": Place(token="article-body", take="last"), "title": Place(token="article-title", take="last"),
}
BODY_PARAGRAPHS = Place("p", inside=Place(token="article-body"), take="all", plain=True)
PAGE_METADATA = {
    "title": Place("h1", "article-title", plain=True), "author": Place("div", "article-origins", plain=True), "pubdate": Place("div", "article-pubdate", plain=True),
}


def result_links(container: str = "teaser-inner") -> Place:
    """The links in a result page's blocks whose class is exactly ``container``."""
    return Place("a", inside=Place("div", classes=container, take="all"), take="all", attribute="href")


def absolute_url(base_url: str, href: str) -> str:
    """``href`` made absolute; as written when it is no valid URL."""
    try:
        return urljoin(base_url, href)
    except ValueError:
        return href
