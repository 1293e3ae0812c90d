"""The block structure of an HTML page, as far as finding its text needs it.

Pages are read leniently: missing end tags end with the block around them,
and end tags without a beginning are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# Elements that stand within a line of text and do not break it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of a page's text.
HIDDEN = frozenset("script style noscript template title iframe object svg canvas audio video select textarea button datalist".split())
# Elements that end an open one of the given names, unless one of the others stands between them.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
}
# Attributes whose words tell what a block is for.
TELLING = ("class", "id", "role", "itemprop", "aria-label")

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Attributes of labelled pages: what is within MAIN is main text, but for what is within REST.
MAIN, REST = "data-main", "data-rest"


class PageTree(HTMLParser):
    """Nodes of a page in page order, each with its parent; node 0 stands for the whole page.

    ``pieces`` holds the page's text in order, as ``(node, text)``; a piece of
    node -1 is a break between blocks.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.words, self.main = [-1], ["page"], [()], [False]
        self.pieces: list[tuple[int, str]] = []
        self.linked = [0]
        # Open elements with the node that their text belongs to; hidden ones have none.
        self.stack: list[tuple[str, int | None]] = [("page", 0)]
        self.open = Counter()
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        inline = tag in INLINE
        if not inline:
            self.pieces.append((-1, " "))
            if self.open["p"]:
                self._end(("p",), ())
        if tag in VOID:
            return
        if tag in ENDS:
            self._end(*ENDS[tag])
        node = self.stack[-1][1]
        if tag in HIDDEN:
            node = None
        elif node is not None:
            values = dict(attrs)
            words = tuple(w.lower() for name in TELLING if values.get(name) for w in _WORD.findall(values[name]))
            if words or not inline:
                self.parents.append(node)
                self.main.append((self.main[node] or MAIN in values) and REST not in values)
                self.tags.append(tag)
                self.words.append(words)
                self.linked.append(0)
                node = len(self.parents) - 1
        self.stack.append((tag, node))
        self.open[tag] += 1

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.pieces.append((-1, " "))
        self._end((tag,), ())

    def _end(self, tags, barriers):
        """Close the innermost open element named in ``tags``, with all inside it."""
        if not any(self.open[t] for t in tags):
            return
        inline = tags[0] in INLINE
        for at in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[at][0]
            if tag in tags:
                self.open.subtract(t for t, _ in self.stack[at:])
                del self.stack[at:]
                return
            if tag in barriers or (inline and tag not in INLINE):
                return

    def handle_data(self, data):
        node = self.stack[-1][1]
        if node is not None:
            self.pieces.append((node, data))
            if self.open["a"]:
                self.linked[node] += len(data)
