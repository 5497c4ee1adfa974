"""Cutting web pages into the blocks of text at the leaves of their element tree."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements that are part of the text around them.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text for readers.
HIDDEN = frozenset("script style template noscript svg iframe object canvas head".split())
#: Elements that can stand in a head; any other begins the body, as both tags in between may be left out.
IN_HEAD = frozenset("html head title meta link base basefont bgsound script style noscript noframes template".split())
#: Elements of a head whose content does not end it.
HEAD_PARTS = ("title", "noscript", "noframes", "template")
#: A new element of this kind ends an open one of the same kind, up to the nearest of these containers.
ENDS_ITSELF = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
               "th": ("tr", "table"), "option": ("select",)}

_NAME = re.compile("[a-z]+")


@dataclass
class Block:
    """A run of text between block elements, and the elements that hold it."""

    text: str
    linked: int
    ancestors: frozenset[str]
    #: Value of ``data-label`` on an element around the block, in labelled pages.
    label: str | None


@dataclass
class _Element:
    tag: str
    names: frozenset[str]
    label: str | None = None
    hidden: bool = False
    linked: bool = False


@dataclass
class _Open:
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class _Cutter(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack = [_Element("", frozenset())]
        #: Where the open elements of each kind stand in the stack.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.open = _Open()

    def finish(self) -> None:
        text = " ".join("".join(self.open.parts).split())
        if text:
            at = next(e for e in reversed(self.stack) if e.tag not in INLINE)
            self.blocks.append(Block(text, self.open.linked, at.names, at.label))
        self.open = _Open()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in INLINE:
            if tag == "br":
                self.open.parts.append(" ")
            if tag in VOID:
                return
        else:
            self.finish()
            self._end("p", ("table", "button"))
            if tag in ENDS_ITSELF:
                self._end(tag, ENDS_ITSELF[tag])
            if tag in VOID:
                return
        parent, given = self.stack[-1], dict(attrs)
        names = {tag} if tag not in INLINE else set()
        for name in ("class", "id", "role"):
            names.update(f".{word}" for word in _NAME.findall((given.get(name) or "").lower()))
        self.places[tag].append(len(self.stack))
        self.stack.append(_Element(tag, parent.names | names, given.get("data-label") or parent.label,
                                   parent.hidden or tag in HIDDEN, parent.linked or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish()
        self._end(tag)

    def _end(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of this kind, with all that it holds."""
        places = self.places[tag]
        if places and not any(self.places[w] and self.places[w][-1] > places[-1] for w in within):
            closed = self.stack[places[-1]:]
            del self.stack[places[-1]:]
            for element in closed:
                self.places[element.tag].pop()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a marked section such as ``<![if IE]>``, whatever stands in it."""
        return self.rawdata.find(">", i) + 1 or -1

    def _end_head(self) -> None:
        if "head" in self.stack[-1].names:
            self._end("head", HEAD_PARTS)

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data.strip():
            self._end_head()
        if not self.stack[-1].hidden:
            self.open.parts.append(data)
            self.open.linked += len(data) * self.stack[-1].linked


def cut_page(html: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space folded."""
    cutter = _Cutter()
    cutter.feed(html or "")
    if cutter.rawdata.startswith("<!"):
        # A comment that never ends hides the rest of the page.
        cutter.rawdata = ""
    cutter.close()
    cutter.finish()
    return cutter.blocks
