"""The leaf blocks of an HTML page: runs of text between block-level tags.

Markup is read leniently, as browsers do: end tags may be missing, an open
quote runs to its end, and scripts, styles and other elements that are not text
are skipped.  The text of formulas is part of the line around them.  Time grows
in proportion to the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s"'>]++))""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is no text of the page.  Without an end tag they run to the end of the page.
RAW = frozenset("script style title iframe textarea".split())
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for tag in RAW}
# Elements that hide what lies before their own end tag, and nothing if they have none.  On the
# right is what may hold such tags as mere text.
_COMMENT, _SCRIPT = r"<!--.*?(?:-->|\Z)|", r"<script(?=[\s/>]).*?(?:</script(?=[\s/>])|\Z)|"
_HIDING = {
    "noscript": "",
    "svg": _COMMENT,
    "object": _COMMENT + _SCRIPT,
    "select": _COMMENT + _SCRIPT,
    "template": _COMMENT + _SCRIPT,
}
_HIDING_TAG = {
    tag: re.compile(
        rf"""{skipped}<(/?)({tag})(?=[\s/>])((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""", re.S | re.I
    )
    for tag, skipped in _HIDING.items()
}
# These cannot hold another of their kind.
_FLAT = frozenset(["noscript", "select"])
MATH = frozenset(
    "annotation annotation-xml maction maligngroup malignmark math menclose merror mfenced mfrac mglyph mi "
    "mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub "
    "msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
# An element on the left is closed by the start of one on the right.
_CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figcaption figure footer form "
        "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option", "optgroup"]),
}
_CLOSES: dict[str, list[str]] = {}
for _open, _starts in _CLOSED_BY.items():
    for _start in _starts:
        _CLOSES.setdefault(_start, []).append(_open)
# An element is not closed from within one of these inside it.
_SCOPES = {"li": frozenset(["ul", "ol"]), "p": frozenset(["button", "td", "th"])}
_TABLE = frozenset(["table"])
# Elements that say what part of a page they are.
_LANDMARKS = frozenset("article aside footer form header main nav section".split())


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    features: list[str]  # of the elements around it
    label: str | None  # the nearest ``data-label`` around it


@dataclass
class _Element:
    tag: str
    features: list[str]
    label: str | None = None  # its own or the nearest around it, like the next two
    block: str = "body"  # block-level tag
    part: str = "body"  # landmark


@dataclass
class _Reader:
    open: list[_Element] = field(default_factory=list)
    tags: Counter = field(default_factory=Counter)
    features: Counter = field(default_factory=Counter)
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self, text: str) -> None:
        self.parts.append(text)
        if self.tags["a"]:
            self.linked += len(text)

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            around = self.open[-1] if self.open else _Element("body", [])
            features = [*self.features, f"in:{around.block}", f"part:{around.part}"]
            self.blocks.append(Block(text, self.linked, features, around.label))
        self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        for other in _CLOSES.get(tag, ()):
            self.close(other, _SCOPES.get(other, _TABLE))
        if tag in VOID:
            return
        around = self.open[-1] if self.open else _Element("body", [])
        features, label = [f"tag:{tag}"], around.label
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name in ("class", "id", "role"):
                features += {f"name:{part.lower()}" for part in _NAME.findall(value)}
            elif name == "data-label":
                label = value
        block = around.block if tag in INLINE else tag
        part = tag if tag in _LANDMARKS else around.part
        self.open.append(_Element(tag, features, label, block, part))
        self.tags[tag] += 1
        self.features.update(features)

    def close(self, tag: str, scope: frozenset[str] = frozenset()) -> None:
        if not self.tags[tag]:
            return
        if scope:
            inner = next(e.tag for e in reversed(self.open) if e.tag == tag or e.tag in scope)
            if inner != tag:
                return
        while True:
            element = self.open.pop()
            self.tags[element.tag] -= 1
            for feature in element.features:
                self.features[feature] -= 1
                if not self.features[feature]:
                    del self.features[feature]
            if element.tag == tag:
                return


def _hidden(page: str, tag: str) -> dict[int, int]:
    """Where each ``tag`` element with an end tag of its own starts and ends."""
    opened: list[int] = []
    ends = {}
    for found in _HIDING_TAG[tag].finditer(page):
        if not found[2]:
            continue
        if found[1]:
            if opened:
                ends[opened.pop()] = found.end()
        elif tag != "svg" or not found[3].endswith("/"):
            if tag in _FLAT:
                opened.clear()
            opened.append(found.start())
    return ends


def read_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, each with its white space turned into single spaces."""
    reader, at = _Reader(), 0
    hidden: dict[str, dict[int, int]] = {}
    while found := _TAG.search(page, at):
        if found.start() > at:
            reader.text(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in RAW and not found[1]:
            end = _RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag in _HIDING:
            if tag not in hidden:
                hidden[tag] = _hidden(page, tag)
            if not found[1]:
                at = hidden[tag].get(found.start(), at)
        elif tag in MATH:
            continue
        elif tag in INLINE:
            if tag == "br":
                reader.text(" ")
            elif found[1]:
                reader.close(tag)
            else:
                reader.start(tag, found[3])
        else:
            reader.end_block()
            if found[1]:
                reader.close(tag)
            else:
                reader.start(tag, found[3])
    reader.text(page[at:])
    reader.end_block()
    return reader.blocks
