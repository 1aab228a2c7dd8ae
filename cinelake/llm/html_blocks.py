"""Leaf text blocks of an HTML page, with the tags and names they stand under."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

#: A comment, a declaration or the start of a tag.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)""", re.S)
#: An attribute's value up to its opening quote or, without one, to its end; else what ends the tag.
VALUE = re.compile(r"""=\s*+(?:(["'])|[^\s<>]*+)|[<>]""")
ANGLE = re.compile("[<>]")
#: Other quoted values are taken whole, as they may hold tags with names of their own.
NAMES = re.compile(
    r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))|=\s*+(?:"[^"]*+"|'[^']*+')""", re.I)

#: Their content is no text of the page.
SKIPPED = frozenset(("script", "style", "noscript", "template", "svg", "math", "iframe", "object", "textarea", "select", "head", "canvas"))
#: Of these a tag may end with ``/>`` and hold nothing.
SELF_CLOSING = frozenset(("svg", "math"))
#: Names that tell of a page's state ("no-sidebar", "has-comments") and not what an element is.
STATE = re.compile(r"(?:no|not|has|is|with|without)[-_]", re.I)
#: Tags inside a line of text.
INLINE = frozenset((
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))
VOID = frozenset((
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
#: An opening tag that ends an open one of the same kind.
REPEATED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass
class Block:
    """A run of text without a block tag inside; ``under`` holds its ancestors' tags and class, id and role names."""

    text: str
    under: frozenset[str]
    linked: int  # characters inside links
    part: str = ""  # of the page, after the innermost ancestor that names one


def tag_end(page: str, at: int, open_quotes: set[int]) -> int:
    """Where the ``>`` of a tag with attributes from ``at`` stands, or -1; quoted values may hold anything.

    ``open_quotes`` keeps the quotes that led to no end, so that each is followed once a page.
    """
    passed, start = [], at
    while (sign := VALUE.search(page, at)) and sign[0] != "<":
        if sign[0] == ">":
            return sign.start()
        at = sign.end()
        if sign[1]:
            if at in open_quotes:
                break
            passed.append(at)
            at = page.find(sign[1], at) + 1
            if not at:
                break
    open_quotes.update(passed)
    end = ANGLE.search(page, start) if passed or sign and sign[1] else None  # as if no quote were there
    return end.start() if end and end[0] == ">" else -1


def read_blocks(page: str, parts_named: dict[str, str] | None = None) -> list[Block]:
    """Blocks in page order, white space made single, character references decoded.

    ``parts_named`` says which part of a page a tag or name stands for; of
    several on one element the first in order of the table counts.
    """
    ranks = {name: i for i, name in enumerate(parts_named or ())}
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str], str]] = [("", frozenset(), "")]
    parts: list[str] = []
    open_quotes: set[int] = set()
    is_open: Counter[str] = Counter()  # tags on the stack
    linked = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, stack[-1][1], min(linked, len(text)), stack[-1][2]))
        parts.clear()
        linked = 0

    def leave(i: int) -> None:
        is_open.subtract(name for name, *_ in stack[i:])
        del stack[i:]

    def close_tags(names: tuple[str, ...], within: tuple[str, ...]) -> None:
        if not any(is_open[name] for name in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                leave(i)
                return
            if stack[i][0] in within:
                return

    def add(text: str) -> None:
        nonlocal linked
        text = html.unescape(text)
        parts.append(text)
        if any(name == "a" for name, *_ in stack[-4:]):
            linked += len(text.strip())

    def next_tag(at: int) -> tuple[re.Match | None, int]:
        while (tag := TOKEN.search(page, at)) and tag[2]:
            end = tag_end(page, tag.end(), open_quotes)
            if end >= 0:
                return tag, end + 1
            at = tag.end()
        return tag, tag.end() if tag else len(page)

    while True:
        tag, end = next_tag(at)
        if tag is None:
            add(page[at:])
            close_block()
            return blocks
        if tag.start() > at:
            add(page[at:tag.start()])
        at = end
        name = (tag[2] or "").lower()
        if not name:
            continue
        closing = bool(tag[1])
        if name not in INLINE:
            close_block()
        elif name == "br":
            parts.append(" ")
        if closing:
            close_tags((name,), ("article", "main", "body") if name in INLINE or name == "p" else ())
        elif name in SELF_CLOSING and page[end - 2] == "/":
            continue
        elif name in SKIPPED:
            if name == "head":  # ends where the body begins, if it isn't closed
                end = re.compile(r"</head\s*>|(?=<body\b)", re.I).search(page, at)
            else:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*+>", re.I).search(page, at)
            at = end.end() if end else at if name == "head" else len(page)
        elif name not in VOID:
            if name not in INLINE:
                while len(stack) > 1 and (stack[-1][0] in INLINE or stack[-1][0] == "p"):
                    leave(len(stack) - 1)
            if name in REPEATED:
                close_tags(REPEATED[name], ("ul", "ol", "dl", "table", "select"))
            attributes = page[tag.end():end - 1]
            words = {name}
            for m in NAMES.finditer(attributes):
                for given in (m[1] or m[2] or m[3] or "").split():
                    if not STATE.match(given):
                        words.update("." + w for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", given).lower()))
            named = min(words & ranks.keys(), key=ranks.get, default=None)
            stack.append((name, stack[-1][1] | words, parts_named[named] if named else stack[-1][2]))
            is_open[name] += 1
