"""Parse a web page into a flat list of text blocks (based on Kohlschütter, Fankhauser and Nejdl 2010)."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that a start tag implicitly closes, innermost first. Any block-level start tag also closes a paragraph.
_IMPLIED_END_TAGS = {"li": ("li",), "tr": ("td", "th", "tr")}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th")) | dict.fromkeys(
    ("dd", "dt"), ("dd", "dt")
)

# Class, id or role values that mark an inline element as an advert, which is extracted as a separate block.
_ADVERT = re.compile(
    r"(?i)(?<![a-z])(?:ads?|ads[a-z]+|advert[a-z]*|promo|sponsored)(?![a-z])"
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, with its classes, id and role as ``names``."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    names: str = ""


class Block(NamedTuple):
    """The text between block-level tags, with whitespace collapsed."""

    text: str
    words: int
    link_density: float
    element: Element


@dataclass(slots=True)
class _PendingBlock:
    """A block that is still being parsed. ``element`` is set at its first visible character."""

    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    element: Element | None = None


class _OpenTag(NamedTuple):
    """An open tag, its nearest block-level ``element`` (possibly itself), and any enclosing inline advert's block."""

    tag: str
    element: Element
    unshown: bool = False
    advert: _PendingBlock | None = None


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.runs: list[_PendingBlock] = []
        self._open = [_OpenTag("", Element(""))]
        self._open_tags = Counter()
        self._run = _PendingBlock()
        self._after_break = False
        # Per-block character counts for the open link. Text outside its starting block counts only once it is closed.
        self._linked: list[tuple[_PendingBlock, int]] | None = None
        self._link_run: _PendingBlock | None = None

    def _child(self, tag: str, attributes: dict[str, str | None]) -> _OpenTag:
        parent = self._open[-1]
        names = ""
        hidden_by_attr = "hidden" in attributes
        if attributes and tag not in ("html", "body"):
            hidden_by_attr |= (
                "display:none"
                in (attributes.get("style") or "").replace(" ", "").lower()
            )
            names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        is_hidden = parent.unshown or hidden_by_attr or tag in _HIDDEN_TAGS
        if tag not in _INLINE_TAGS:
            return _OpenTag(tag, Element(tag, parent.element, names), is_hidden)
        if _ADVERT.search(names):
            return _OpenTag(
                tag, Element(tag, parent.element, names), is_hidden, _PendingBlock()
            )
        return parent._replace(tag=tag, unshown=is_hidden)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self.handle_data(" ")
            self._after_break = True
            return
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if is_block and not self._open[-1].unshown:
            self._run = _PendingBlock()
        if tag in _VOID_TAGS:
            return
        for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())) if is_block else ():
            if self._open[-1].element.tag == end_tag:
                self.handle_endtag(end_tag)
        self._open.append(self._child(tag, attributes := dict(attrs)))
        self._open_tags[tag] += 1
        if tag == "a":
            self._linked, self._link_run = (
                [] if "href" in attributes else None
            ), self._open[-1].advert or self._run

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._open[-1].unshown:
            self._run = _PendingBlock()
        if tag == "a":
            for block, char_count in self._linked or []:
                block.link_chars += char_count
            self._linked = None
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        innermost = self._open[-1]
        if innermost.unshown:
            return
        block = innermost.advert or self._run
        block.parts.append(data)
        if not data.strip():
            return
        self._after_break = False
        if not block.element:
            block.element = innermost.element
            self.runs.append(block)
        if self._linked is not None:
            char_count = sum(map(len, data.split()))
            if block is self._link_run:
                block.link_chars += char_count
            else:
                self._linked.append((block, char_count))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order, without scripts, styles, hidden elements or markup. Accepts any string.

    A single ``<br>`` is whitespace, and two in a row end a block. A truncated trailing tag or comment is dropped.
    An unclosed link ends with its block. An inline advert becomes a separate block from the surrounding text.
    """
    parser = _BlockParser()
    # The parser buffers text until the next tag, and fails on numeric character references with thousands of digits.
    parser.feed(re.sub(r"&#\d{100,}", "&#0", html.removeprefix("\ufeff")) + "</html>")
    blocks = []
    for pending in parser.runs:
        text = " ".join(words := "".join(pending.parts).split())
        blocks.append(
            Block(
                text,
                len(words),
                pending.link_chars / (len(text) - len(words) + 1),
                pending.element,
            )
        )
    return blocks
