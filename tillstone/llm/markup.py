"""A lenient HTML parser that extracts a page's block elements and their text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# HTML tag categories. Any other tag is treated as inline, and only its text is extracted.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = "|".join(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sharing sidebar social sponsor sponsored subscribe""".split()
)

_TOKEN_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
          | ({_NON_CONTENT_TAGS})(?=[\s/>])(?:[^>]*+(?<=/)> | .*?(?:</\1\s*>|\Z))
          | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
          | [!?][^>]*+>? )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HINT_ATTRIBUTE_PATTERN = re.compile(r"class|hidden|id|role|style", re.IGNORECASE)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{20,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """A block element with its tag-and-class signature (``look``) and boilerplate ``hint``."""

    parent: int
    tag: str
    look: str
    hint: str


@dataclass(slots=True)
class Block:
    """A run of text directly inside an element, with its count of link-text characters."""

    element: int
    text: str
    linked: int


@dataclass
class Page:
    """Elements and text blocks in document order. Element 0 is the root."""

    elements: list[Element] = field(
        default_factory=lambda: [Element(-1, "body", "body", "")]
    )
    blocks: list[Block] = field(default_factory=list)
    language: str | None = None


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(source)
    }


@lru_cache(maxsize=4096)
def _get_signature_and_hint(tag: str, source: str) -> tuple[str, str]:
    attrs = _parse_attributes(source)
    signature = " ".join(
        [tag, *sorted(set(re.sub(r"\d+", "", attrs.get("class", "")).split()))]
    )
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return signature, "hidden"
    if tag in BOILERPLATE_TAGS:
        return signature, tag
    # Ignore heading ids: they are generated from the heading text and do not indicate a role.
    attr_names = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    words = re.findall(
        r"[A-Z]?[a-z]+|[A-Z]+", " ".join(attrs.get(name, "") for name in attr_names)
    )
    return signature, min(
        BOILERPLATE_WORDS.intersection(map(str.lower, words)), default=""
    )


class _PageBuilder:
    """Builds a page from tags and text, closing elements as a browser would."""

    def __init__(self):
        self.page = Page()
        self.open = [0]
        self.open_tags = Counter()
        self.pieces = []
        self.linked = 0
        self.in_link = False
        self.muted_tag, self.muted_depth = "", 0

    def text(self, chunk: str) -> None:
        if not self.muted_depth:
            chunk = unescape(
                _OVERLONG_CHARREF_PATTERN.sub("\ufffd", chunk)
                if "&#" in chunk
                else chunk
            )
            self.pieces.append(chunk)
            self.linked += len(chunk.strip()) * self.in_link

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.page.blocks.append(
                    Block(self.open[-1], text, min(self.linked, len(text)))
                )
            self.pieces, self.linked = [], 0
        self.muted_depth = 0

    def start(self, tag: str, source: str) -> None:
        self.end_block()
        while (
            current_tag := self.page.elements[self.open[-1]].tag
        ) == "p" or current_tag in _IMPLICIT_CLOSE_RULES.get(tag, ()):
            self.end(current_tag)
        self.page.elements.append(
            Element(self.open[-1], tag, *_get_signature_and_hint(tag, source))
        )
        self.open.append(len(self.page.elements) - 1)
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self.end_block()
        self.in_link = False
        closed_tag = None if self.open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self.page.elements[self.open.pop()].tag
            self.open_tags[closed_tag] -= 1

    def inline(self, tag: str, closing: bool, source: str) -> None:
        if self.muted_depth:
            self.muted_depth += (tag == self.muted_tag) * (-1 if closing else 1)
        elif tag == "br":
            self.text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in ("html", "body", "meta"):
            self.declare(tag, source)
        elif (
            tag not in _VOID_TAGS
            and _HINT_ATTRIBUTE_PATTERN.search(source)
            and _get_signature_and_hint(tag, source)[1]
        ):
            self.muted_tag, self.muted_depth = tag, int(not source.endswith("/"))
        elif tag == "a":
            self.in_link = "href" in source.lower()

    def declare(self, tag: str, source: str) -> None:
        if not self.page.language and "lang" in source.lower():
            attrs = _parse_attributes(source)
            if tag != "meta":
                self.page.language = attrs.get("lang") or attrs.get("xml:lang")
            elif attrs.get("http-equiv", "").lower() == "content-language":
                self.page.language = attrs.get("content")


def parse_html(html: str) -> Page:
    """Parse any string, including malformed HTML, into a page in linear time and memory."""
    builder = _PageBuilder()
    parts = _TOKEN_PATTERN.split(html.removeprefix("\ufeff"))
    builder.text(parts[0])
    for closing, tag, source, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            tag = tag.lower()
            if tag not in BLOCK_TAGS:
                builder.inline(tag, bool(closing), source)
            elif closing:
                builder.end(tag)
            else:
                builder.start(tag, source)
        if text:
            builder.text(text)
    builder.end_block()
    return builder.page


def find_boilerplate_hints(page: Page) -> list[str]:
    """Return each element's own or nearest inherited boilerplate hint, or an empty string.

    Hints are ignored on an article's own header and on elements that wrap the article, such as a
    page-wide form or an element of class ``has-sidebar``.
    """
    elements = page.elements
    char_counts = [0] * len(elements)
    landmarks = [{e.tag} & {"main", "article", "h1"} for e in elements]
    for block in page.blocks:
        char_counts[block.element] += len(block.text)
    for index in range(len(elements) - 1, 0, -1):
        char_counts[elements[index].parent] += char_counts[index]
        landmarks[elements[index].parent] |= landmarks[index]
    hints, in_article = [""], [False]
    for element, subtree_landmarks, num_chars in zip(
        elements[1:], landmarks[1:], char_counts[1:]
    ):
        is_weak_hint = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        wraps_content = (
            "main" in subtree_landmarks
            or {"article", "h1"} <= subtree_landmarks
            or is_weak_hint
            and "h1" in subtree_landmarks
            and 2 * num_chars > char_counts[0]
        )
        is_article_header = element.hint == "header" and in_article[element.parent]
        hints.append(
            ("" if wraps_content or is_article_header else element.hint)
            or hints[element.parent]
        )
        in_article.append(
            in_article[element.parent] or element.tag in ("article", "main")
        )
    return hints
