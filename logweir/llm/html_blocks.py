"""Parse possibly malformed HTML into block elements and their visible text, in linear time."""

import re
from collections import defaultdict
from collections.abc import Callable
from html import unescape
from typing import NamedTuple

# Elements that do not interrupt a line of text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
# Elements without content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is raw text or is never rendered.
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Open elements that each start tag implicitly closes, in addition to <p> and <head>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "option": {"option"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_PHRASING_TAGS = _INLINE_TAGS | {"button", "math", "object", "select", "svg", "video"}

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """A block element. ``parent`` is an index into ``Page.elements``; the root is at index 0."""

    tag: str
    attributes: dict[str, str]
    parent: int
    hidden: bool


class Block(NamedTuple):
    """The text between two block boundaries, with its element index and link text length."""

    element: int
    text: str
    linked: int


class Page:
    """A parsed page with its ``title``, ``elements`` and visible ``blocks`` in document order.

    Character references are decoded and whitespace is collapsed. ``references`` holds the tag and
    raw attributes of each link, image and meta element. Unclosed and unmatched tags are tolerated.
    An inline element with a class is hidden if ``omit_inline`` returns True for its attributes.
    """

    def __init__(
        self, html: str, omit_inline: Callable[[dict[str, str]], bool] | None = None
    ):
        self._omit_inline = omit_inline
        self.title: str | None = None
        self.elements = [Element("", {}, 0, False)]
        self.blocks: list[Block] = []
        self.references: list[tuple[str, str]] = []
        self._open = [0]
        self._open_tags = defaultdict(int)
        self._pieces, self._linked = [], 0
        # Depth of the open-element stack at the start of the current link, or 0 outside links.
        self._link_depth = 0

        position = int(html.startswith("\N{BYTE ORDER MARK}"))
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _END_TAG_PATTERNS and not attributes.endswith("/"):
                content_start = position
                position = _END_TAG_PATTERNS[tag].search(html, position).start()
                if tag == "title" and self.title is None:
                    self.title = " ".join(
                        _decode_entities(html[content_start:position]).split()
                    )
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self.elements[self._open[-1]].hidden:
            self._pieces.append(text := _decode_entities(text))
            if self._link_depth:
                self._linked += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("a", "img", "link", "meta"):
            self.references.append((tag, attributes))
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._add_text(" ")
        elif tag in _INLINE_TAGS:
            # Track an inline element only if it is hidden or nested in one with the same tag that is.
            if self._open_tags[tag] or self._is_unseen_inline(attributes):
                self._push(tag, {}, hidden=True)
        elif not attributes.endswith("/") or tag in ("div", "p"):
            self._end_block()
            if tag not in _PHRASING_TAGS:
                to_close = _IMPLIED_END_TAGS.get(tag, ())
                while (top := self.elements[self._open[-1]].tag) in (
                    "p",
                    "head",
                ) or top in to_close:
                    self._pop()
            parsed = parse_attributes(attributes) if attributes else {}
            self._push(tag, parsed, hidden=bool(parsed) and _is_hidden(parsed))

    def _is_unseen_inline(self, source: str) -> bool:
        if (
            self._omit_inline
            and "class" in source
            and self._omit_inline(parse_attributes(source))
        ):
            return True
        return ("hidden" in source or "none" in source) and _is_hidden(
            parse_attributes(source)
        )

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _push(self, tag: str, attributes: dict[str, str], hidden: bool) -> None:
        parent = self._open[-1]
        self._open.append(len(self.elements))
        self._open_tags[tag] += 1
        hidden = hidden or self.elements[parent].hidden
        self.elements.append(Element(tag, attributes, parent, hidden))

    def _pop(self) -> str:
        tag = self.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1], text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a start tag's attributes, lowercasing names and keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(source))
    return {
        name.lower(): _decode_entities(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
    )


def _decode_entities(text: str) -> str:
    # Truncate numeric references to avoid Python's int digit limit; eight digits exceed Unicode.
    return (
        unescape(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )
