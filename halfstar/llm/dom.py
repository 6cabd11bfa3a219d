"""A tolerant reader of HTML that keeps what main-text extraction needs: the tree of block
elements, the runs of text in it, and the words of their attributes."""

from __future__ import annotations

import re
from html import unescape

#: Elements whose content is no text of the page.
SKIPPED = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "button", "title", "object"}
#: Elements that begin a new block of text.
BLOCKS = set(
    "html head body main article section div header footer nav aside p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead "
    "tbody tfoot tr td th caption blockquote pre form fieldset figure figcaption address details summary hr center".split()
)
#: What an opening tag ends if it is open: an element of the same kind, up to the container.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, {"html"}),
}
TEXT = "#text"

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>)""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def attribute_words(attributes: str) -> frozenset[str]:
    """Words in an element's names: ``id="mainMenu"`` gives main and menu."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    return frozenset(w.lower() for w in _WORD.findall(names))


class Tree:
    """Block elements and runs of text in page order. ``last`` is the end of an element's
    part of the lists; a run's text has its white space collapsed."""

    def __init__(self, html: str):
        self.tag: list[str] = ["#page"]
        self.attributes: list[str] = [""]
        self.parent: list[int] = [-1]
        self.last: list[int] = [0]
        self.text: list[str] = [""]
        self.linked: list[int] = [0]
        self._open = [0]
        self._run: list[str] = []
        self._in_link, self._linked = False, 0
        self._read(html)

    def _add(self, tag: str, attributes: str, text: str, linked: int) -> int:
        self.tag.append(tag)
        self.attributes.append(attributes)
        self.parent.append(self._open[-1])
        self.text.append(text)
        self.linked.append(linked)
        self.last.append(len(self.tag))
        return len(self.tag) - 1

    def _flush(self) -> None:
        if self._run:
            text = " ".join(unescape("".join(self._run)).split())
            if text:
                self._add(TEXT, "", text, min(self._linked, len(text)))
            self._run = []
        self._linked = 0

    def _close(self, depth: int) -> None:
        for node in self._open[depth:]:
            self.last[node] = len(self.tag)
        del self._open[depth:]

    def _close_kind(self, kinds: set[str], until: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tag[self._open[depth]]
            if tag in kinds:
                return self._close(depth)
            if tag in until:
                return None

    def _say(self, text: str) -> None:
        if text:
            self._run.append(text)
            if self._in_link:
                self._linked += len(text)

    def _read(self, html: str) -> None:
        at, size = 0, len(html)
        while at < size:
            found = _TAG.search(html, at)
            if not found:
                self._say(html[at:])
                break
            self._say(html[at : found.start()])
            at = found.end()
            closing, name, attributes = found.groups()
            if name is None:
                continue
            name = name.lower()
            if name in SKIPPED:
                if not closing and not attributes.endswith("/"):
                    end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                    at = end.end() if end else size
            elif name == "a":
                self._in_link = not closing
            elif name == "br":
                self._run.append(" ")
            elif name in BLOCKS:
                self._flush()
                self._in_link = False
                if closing:
                    self._close_kind({name}, set())
                    continue
                self._close_kind({"p"}, {"table", "div", "section", "article", "li", "td"})
                if name in _ENDS:
                    self._close_kind(*_ENDS[name])
                if name != "hr":
                    self._open.append(self._add(name, attributes, "", 0))
        self._flush()
        self._close(0)
