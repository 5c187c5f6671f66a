"""Cut a web page into its text blocks, each with the elements that hold it."""

from __future__ import annotations

import re
from html import unescape

#: Elements whose content is never shown as text of the page, or belongs to a form control.
HIDDEN = "script|style|template|noscript|svg|iframe|title|textarea|select|button"
#: Elements that run within a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark
meta q s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base col embed hr param source track".split())
#: Elements that end when another of their kind begins.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


def _element(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words in its class, id and role."""
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)) if attributes else ""
    return (tag, *(f".{w}" for w in _WORD.findall(names.lower())))


def page_blocks(html: str) -> list[tuple[tuple[tuple[str, ...], ...], str]]:
    """The (path, text) of every block with text, in page order.

    Character references are decoded and white space within a block is one
    space.  The path lists the open elements that are not inline, outermost
    first.  Unclosed and misplaced tags are tolerated.
    """
    blocks, parts, path, done = [], [], [], 0

    def close_block() -> None:
        text = "".join(parts)
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            blocks.append((tuple(path), text))
        parts.clear()

    for tag in _TAG.finditer(html):
        parts.append(html[done:tag.start()])
        done = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close_block()
        if tag[2]:
            for place in range(len(path) - 1, -1, -1):
                if path[place][0] == name:
                    del path[place:]
                    break
        elif name not in VOID:
            if name in CLOSES_ITSELF and path and path[-1][0] == name:
                path.pop()
            path.append(_element(name, tag[4]))
    parts.append(html[done:])
    close_block()
    return blocks
