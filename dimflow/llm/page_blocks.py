"""Split a web page into its text blocks, each with the path of elements around it."""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements inside a line of text; every other element begins a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head title script style template noscript textarea select option datalist svg math iframe object".split())
#: What an opening element closes if it is still open inside the same list, table or text.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
_HOLDERS = frozenset("ul ol dl table body article section main div aside nav header footer form blockquote".split())


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  # element names, and their classes and ids with a leading dot
    linked: int  # characters inside links


class _Splitter(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.hidden = self.links = self.linked = 0
        self.parts: list[str] = []

    def _finish(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, tuple(n for _, names in self.open for n in names), self.linked))
            self.parts, self.linked = [], 0

    def _drop_to(self, depth: int) -> None:
        for name, _ in self.open[depth:]:
            self.hidden -= name in HIDDEN
            self.links -= name == "a"
        del self.open[depth:]

    def _close_implied(self, tag: str) -> None:
        """End what ``tag`` can't be inside of, as browsers do where end tags are missing."""
        ends = CLOSES.get(tag, set()) | ({"p"} if tag not in INLINE else set())
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.open[depth][0]
            if name in ends:
                self._drop_to(depth)
            elif name in _HOLDERS:
                break

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self._drop_to(0)
        if tag not in INLINE:
            self._finish()
            self._close_implied(tag)
        elif tag in ("br", "img"):
            self.parts.append(" ")
        if tag in VOID:
            return
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        names = tuple("." + m for m in marks.lower().replace("-", " ").replace("_", " ").split())
        self.open.append((tag, (tag, *names)))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("div", "p", "span"):  # browsers ignore the slash of these
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._finish()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._drop_to(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The shown texts of a page in order, each with its white space made single.

    Markup errors never fail; NULL and empty pages have no blocks.
    """
    splitter = _Splitter()
    splitter.feed(html or "")
    splitter.close()
    splitter._finish()
    return splitter.blocks
