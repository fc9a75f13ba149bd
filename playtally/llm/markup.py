"""Linear-time parsing of possibly malformed HTML into nested containers and visible text blocks."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Standard HTML tags, grouped by parsing and rendering behavior.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = HEADINGS.union(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?:(?<=/)>|>?(.*?)(?:</\1\s*+>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{20,};?")


@dataclass(slots=True)
class Container:
    """A block-level element. Containers are indexed in document order, so a parent precedes its children."""

    tag: str
    parent: int
    attributes: dict[str, str]
    links: int = 0


class Block(NamedTuple):
    """A run of text between block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    container: int
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    container: int
    linked: bool
    muted: bool


@dataclass
class Page:
    """The visible content of a parsed page. Container 0 is the root."""

    containers: list[Container] = field(
        default_factory=lambda: [Container("body", 0, {})]
    )
    blocks: list[Block] = field(default_factory=list)
    links: list[str] = field(default_factory=list)
    title: str | None = None


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


@lru_cache(maxsize=1024)
def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(source))
    }


class _PageParser:
    """Tracks the stack of open elements and buffers the current text block."""

    def __init__(self, skip_inline: Callable[[dict[str, str]], bool]):
        self.page, self._mutes = Page(), skip_inline
        self._stack = [_OpenElement("", 0, False, False)]
        self._depths = defaultdict(lambda: [0])
        self._parts = []
        self._link_chars = 0
        self._after_break = False

    def text(self, text: str) -> None:
        top = self._stack[-1]
        if not top.muted:
            self._parts.append(_decode_entities(text))
            self._link_chars += top.linked * len(self._parts[-1].strip())
            self._after_break &= text.isspace()

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.page.blocks.append(
                    Block(
                        text,
                        self._stack[-1].container,
                        min(self._link_chars, len(text)),
                    )
                )
            self._parts, self._link_chars = [], 0

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(self._depths[tag][-1] for tag in tags)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth > 0:
            self._depths[self._stack.pop().tag].pop()

    def _break(self, tag: str) -> None:
        """Treat a single ``br`` as whitespace. End the block on an ``hr`` or a second consecutive ``br``."""
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def open(self, tag: str, source: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or tag in _SKIPPED_TAGS
            and source.endswith("/")
        ):
            return self._break(tag)
        attributes = _parse_attributes(source)
        if tag == "a":
            self.close(tag)
        elif tag in _CONTAINER_TAGS:
            self.end_block()
            self._close_from(self._depths["p"][-1])
            if tag in _IMPLIED_END_TAGS:
                sibling_depth, parent_depth = map(
                    self._innermost, _IMPLIED_END_TAGS[tag]
                )
                self._close_from(sibling_depth if sibling_depth > parent_depth else 0)
        _, container, in_link, is_hidden = self._stack[-1]
        is_hidden = (
            is_hidden
            or tag in _SKIPPED_TAGS
            or bool(attributes)
            and self._is_hidden(tag, attributes)
        )
        if tag in _CONTAINER_TAGS:
            self.page.containers.append(Container(tag, container, attributes))
            container = len(self.page.containers) - 1
        elif tag == "a" and "href" in attributes:
            self.page.links.append(_decode_entities(attributes["href"]))
            self.page.containers[container].links += 1
            in_link = True
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, container, in_link, is_hidden))

    def _is_hidden(self, tag: str, attributes: dict[str, str]) -> bool:
        hidden_by_style = (
            "style" in attributes
            and _HIDDEN_STYLE.search(attributes["style"]) is not None
        )
        return (
            "hidden" in attributes
            or hidden_by_style
            or tag not in _CONTAINER_TAGS
            and self._mutes(attributes)
        )

    def close(self, tag: str) -> None:
        depth = self._innermost(HEADINGS) if tag in HEADINGS else self._depths[tag][-1]
        if tag in _CONTAINER_TAGS:
            self.end_block()
        elif depth and self._stack[depth].container != self._stack[-1].container:
            # A misnested end tag leaves inner containers open, unless they would stay linked or hidden.
            if self._stack[depth][2:] == self._stack[depth - 1][2:]:
                return
            self.end_block()
        self._close_from(depth)


def parse_page(
    html: str, skip_inline: Callable[[dict[str, str]], bool] = lambda attributes: False
) -> Page:
    """Parse a page, omitting the text of inline elements whose attributes satisfy ``skip_inline``."""
    parser = _PageParser(skip_inline)
    tokens = iter(_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}")))
    parser.text(next(tokens))
    for raw_tag, raw_text, closing, tag, source, text in zip(
        *[tokens] * (_MARKUP.groups + 1)
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), source)
        elif raw_text and raw_tag.lower() == "title" and parser.page.title is None:
            parser.page.title = " ".join(_decode_entities(raw_text).split())
        if text:
            parser.text(text)
    parser.end_block()
    return parser.page
