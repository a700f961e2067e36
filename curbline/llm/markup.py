"""Strip HTML markup from a web page, producing one line per text block."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
    | (script|style|title|textarea|noscript)(?=[\s>])(.*?)(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe an element's topic or state rather than its purpose.
_QUALIFIER = re.compile(
    r"\b(?:(?:tag|category|has|with|no)[-_]\S*|comments[-_](?:open|closed))"
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader'?s?'? )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)"
    r"(?: \(\d+\))?:?|\d+ (?:responses?|thoughts?)(?: (?:to|on) .*)?|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numbers this long are not valid code points and can exceed Python's integer parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Tags grouped by layout role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_BLOCK_TAGS = (HEADINGS | _CONTAINER_TAGS).union(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer"
    " header hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav select svg template"
    " video".split()
)
_BOILERPLATE_STEMS = (
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog disclaimer foot footer gdpr legal masthead menu modal nav navigation newsletter notice"
    " pager pagination popup promo recommended related replies reply respond share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
).split()
# Keywords are often concatenated, as in "topnav" and "commentlist".
_BOILERPLATE_WORDS = frozenset(
    prefix + stem + suffix
    for prefix in ["", *"bottom left main right site sub top".split()]
    for stem in _BOILERPLATE_STEMS
    for suffix in [
        "",
        *"area bar block box form links list section slot unit wrap".split(),
    ]
)
# Keywords that indicate the main content.
_CONTENT_WORDS = frozenset("article content entry post story".split())


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with features derived from its ancestors and descendants."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    # ``furniture`` is definite boilerplate. ``suspect`` only matches by name and may wrap the page.
    furniture: bool = False
    suspect: bool = False
    in_header: bool = False
    in_link: bool = False
    names_story: bool = False
    in_story: bool = False
    # A headline is an <h1>, or another heading whose text appears in the page title.
    is_headline: bool = False
    holds_headline: bool = False
    holds_main: bool = False
    holds_suspect: bool = False
    lines: int = 0
    length: int = 0
    # Document-order index, index of the last descendant, and number of preceding text nodes.
    number: int = 0
    last: int = 0
    texts_before: int = 0
    # Nearest enclosing block, article, main region and multi-line container; each may be self.
    block: "Element | None" = None
    article: "Element | None" = None
    main: "Element | None" = None
    container: "Element | None" = None

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last


class Line(NamedTuple):
    """A block's text and its length excluding links, which is 0 if link density is too high."""

    text: str
    length: int
    block: Element


def parse_page_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed.

    As in a browser, end tags may be missing or unmatched, and unterminated markup runs to the end.
    """
    html = _OVERLONG_REFERENCE.sub("�", html)
    parser = _PageParser()
    position = 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        raw_text_tag, raw_text, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_text_tag and raw_text_tag.lower() == "title" and not parser.title:
            parser.title = " ".join(unescape(raw_text.partition(">")[2]).split())
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    """Accumulates a page's text lines while tracking the open elements."""

    def __init__(self) -> None:
        root = Element("")
        root.block = root.container = root
        self.title = ""
        self._elements = [root]
        self._innermost = root
        self._texts = 0
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._lines: list[Line] = []
        self._parts: list[tuple[str, bool]] = []

    def add_text(self, text: str) -> None:
        if text:
            self._texts += not text.isspace()
            if not self._innermost.furniture:
                self._parts.append((unescape(text), self._innermost.in_link))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        if tag in _BLOCK_TAGS and self._innermost.block.tag == "p":
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._innermost.tag,
            self._innermost.block.tag,
        ):
            self.close(tag)
        self._innermost = element = _create_element(tag, attributes, self._innermost)
        element.number = element.last = len(self._elements)
        element.texts_before = self._texts
        self._elements.append(element)
        self._open[tag].append(element)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            parent = self._open[tag][-1].parent
            if parent.block is not self._innermost.block:
                self._end_line()
            while self._innermost is not parent:
                self._innermost = self._open[self._innermost.tag].pop().parent

    def finish(self) -> list[Line]:
        self._end_line()
        root, *elements = self._elements
        headlines = (
            e for e in elements if e.is_headline and (e.in_story or not e.in_header)
        )
        if main_article := next(headlines, root).article:
            main_article.holds_main = True
        for element in reversed(elements):
            parent = element.parent
            parent.lines += element.lines
            parent.length += element.length
            parent.last = max(parent.last, element.last)
            parent.holds_headline |= element.holds_headline
            parent.holds_main |= element.holds_main
            parent.holds_suspect |= element.suspect or element.holds_suspect
        for element in elements:
            is_boilerplate = element.suspect and not _is_article_wrapper(element, root)
            element.furniture |= element.parent.furniture or is_boilerplate
            is_container = element.tag in _CONTAINER_TAGS and element.lines > 1
            element.container = element if is_container else element.parent.container
        return _remove_comment_sections(self._lines)

    def _end_line(self) -> None:
        parts, self._parts = self._parts, []
        if text := " ".join("".join([part for part, _ in parts]).split()):
            block = self._innermost.block
            line = Line(text, _length_without_links(text, parts, block), block)
            block.lines += 1
            block.length += line.length
            if (
                block.tag in HEADINGS
                and 3 * len(text) > len(self.title)
                and text in self.title
            ):
                block.is_headline = block.holds_headline = True
            self._lines.append(line)


def _is_article_wrapper(element: Element, root: Element) -> bool:
    """Return whether a suspected boilerplate element actually wraps the article."""
    may_wrap_article = element.holds_headline or (
        element.names_story and element.holds_suspect
    )
    return element.holds_main or (may_wrap_article and 2 * element.length > root.length)


def _remove_comment_sections(lines: list[Line]) -> list[Line]:
    """Drop sections that start with a heading such as "3 comments".

    A section ends with its container or at the next heading of the same or a higher level.
    """
    content_lines, comments_heading = [], None
    for line in lines:
        block = line.block
        is_heading = line.block.tag in HEADINGS
        if comments_heading and comments_heading.container.holds(block):
            if not is_heading or block.tag > comments_heading.tag:
                continue
        is_body_text = line.length and not (
            block.is_headline or block.furniture or block.in_header
        )
        starts_comments = (
            is_heading and is_body_text and _COMMENTS_HEADING.fullmatch(line.text)
        )
        comments_heading = block if starts_comments else None
        if not comments_heading:
            content_lines.append(line)
    return content_lines


def _length_without_links(
    text: str, parts: list[tuple[str, bool]], block: Element
) -> int:
    non_link_parts = [part for part, in_link in parts if not in_link]
    if len(non_link_parts) == len(parts):
        return len(text)
    length = sum(map(str.isalnum, "".join(non_link_parts)))
    return length if block.tag == "p" or 3 * length > len(text) else 0


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    """Create an element, deriving its flags from its tag, attributes and ancestors."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    words = _name_words(tag, attrs) if attrs else set()
    element = Element(tag, parent, attrs.get("class", ""))
    element.is_headline = element.holds_headline = tag == "h1"
    element.holds_main = tag == "main" or attrs.get("role") == "main"
    element.suspect = tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS)
    element.furniture = (
        parent.furniture
        or tag in _BOILERPLATE_TAGS
        or (element.suspect and tag not in _BLOCK_TAGS and parent.block.tag != "pre")
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", "")) is not None
    )
    element.in_header = parent.in_header or tag == "header" or "header" in words
    element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
    element.names_story = tag == "article" or not words.isdisjoint(_CONTENT_WORDS)
    starts_content = element.holds_main or (
        element.names_story and not parent.in_header
    )
    element.in_story = parent.in_story or starts_content
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.article = element if tag == "article" else parent.article
    element.main = element if element.holds_main else parent.main
    if element in (element.article, element.main):
        element.in_header = False
    return element


def _name_words(tag: str, attrs: dict[str, str]) -> set[str]:
    if tag in ("html", "body"):
        return set()
    # Ignore heading ids, which are usually generated from the heading text.
    keys = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
    names = _QUALIFIER.sub("", " ".join(attrs.get(key, "") for key in keys))
    return {word.lower() for word in _NAME_WORD.findall(names)}
