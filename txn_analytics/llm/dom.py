"""Web pages as trees of block elements whose leaves are runs of text.

Markup is read the way browsers do: end tags may be missing, an unfinished tag
or comment reaches to the end, and the contents of scripts, styles, page titles and
other parts that are never shown as text are passed over. Inline elements such as
links and emphasis do not break a run of text; a line break counts as white space.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|data-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Contents that end only at their own end tag.
RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE) for tag in ("script", "style", "title", "textarea", "noscript", "iframe", "xmp")}
HIDDEN = {"template", "svg", "object", "canvas", "select", "datalist", "audio", "video"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed frame hr img input link meta param source track wbr".split())
ITEMS = {"li", "dt", "dd", "td", "th", "option"}
ROWS = {"tr", "thead", "tbody", "tfoot"}
SCOPES = {"ul", "ol", "dl", "table"}
TEXT = "#text"


@dataclass
class Page:
    """Nodes in page order, so that a parent comes before its children; node 0 is the root."""

    tags: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    names: list[str] = field(default_factory=list)  # class, id and role of an element
    labels: list[str] = field(default_factory=list)  # its data-label
    texts: list[str] = field(default_factory=list)  # of text nodes, white space collapsed
    link_chars: list[int] = field(default_factory=list)

    def add(self, tag: str, parent: int, names: str = "", label: str = "", text: str = "", link_chars: int = 0) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.names.append(names)
        self.labels.append(label)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.tags) - 1


@dataclass
class _Open:
    """An open element: its node, whether its text is shown, and the places of the item and row it is in."""

    tag: str
    node: int
    hidden: bool
    item: int
    row: int


def parse(markup: str | None) -> Page:
    """The tree of a page; a null or empty page is a root alone."""
    page, run, linked = Page(), [], [0]
    stack = [_Open("", page.add("", -1), False, 0, 0)]
    count: Counter[str] = Counter()
    in_link = False
    markup = markup or ""

    def say(text: str) -> None:
        if text and not stack[-1].hidden:
            run.append(text)
            if in_link:
                linked[0] += len(text)

    def end_run() -> None:
        text = " ".join("".join(run).split())
        if text:
            page.add(TEXT, stack[-1].node, text=text, link_chars=min(linked[0], len(text)))
        run.clear()
        linked[0] = 0

    def close_to(size: int) -> None:
        while len(stack) > size:
            count[stack.pop().tag] -= 1

    at = 0
    while at < len(markup):
        token = TOKEN.search(markup, at)
        say(html.unescape(markup[at : token.start() if token else len(markup)]))
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag, closing = token[2].lower(), token[1]
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            say(" ")
        if tag in RAW and not closing:
            end = RAW[tag].search(markup, at)
            at = end.start() if end else len(markup)
            continue
        if tag in INLINE or (tag in VOID and tag != "hr") or tag in RAW:
            continue
        end_run()
        in_link = in_link and not closing
        if closing:
            if count[tag]:
                size = len(stack) - 1
                while stack[size].tag != tag:
                    size -= 1
                close_to(size)
            continue
        if count["p"]:
            size = len(stack) - 1
            while stack[size].tag != "p":
                size -= 1
            close_to(size)
        if tag in ITEMS and stack[-1].item:
            close_to(stack[-1].item)
        elif tag in ROWS and stack[-1].row:
            close_to(stack[-1].row)
        if tag == "hr":
            continue
        found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(token[3])}
        names = " ".join(found.get(name, "") for name in ("class", "id", "role"))
        above, place = stack[-1], len(stack)
        scope = tag in SCOPES
        stack.append(
            _Open(
                tag,
                page.add(tag, above.node, names, found.get("data-label", "")),
                above.hidden or tag in HIDDEN,
                place if tag in ITEMS else 0 if scope or tag in ROWS else above.item,
                place if tag in ROWS else 0 if scope else above.row,
            )
        )
        count[tag] += 1
    end_run()
    return page
