"""Web pages as sequences of text blocks, each with the path of elements that holds it."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

#: Elements that begin a new block.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol optgroup option p pre "
    "section select summary table tbody td textarea tfoot th thead tr ul".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("annotation annotation-xml head iframe noembed noframes noscript object script style svg template title".split())
#: Elements that don't end a head whose closing tag is left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noembed noframes noscript script style template title".split())
#: Hidden elements in which only the closing tag counts.
RAW = frozenset("iframe noembed noframes script style title".split())
#: Elements that a later one of the kind closes.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: A closed paragraph or list item does not reach beyond these.
SCOPES = frozenset("article aside blockquote body div dl footer form header main nav ol section table ul".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A block's text, with white space turned into single spaces, the different names on its path, and the share of its text in links."""

    text: str
    path: tuple[str, ...]
    linked: float


def names_of(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's tag, and the words of its class, id and role, marked with a dot."""
    if not attributes:
        return (tag,)
    found = [w for m in _NAMES.finditer(attributes) for w in _PARTS.findall(m[1] or m[2] or m[3] or "")]
    return (tag, *dict.fromkeys("." + w.lower() for w in found))


def blocks_of(page: str, known: frozenset[str] | None = None) -> list[Block]:
    """The text blocks of a page in order. Broken markup is read as far as it goes.

    Of the names on a path only ``known`` ones are kept, if given. Elements
    then share their paths, so unclosed ones cost no more than others.
    """
    out: list[Block] = []
    opened: list[tuple[str, tuple[str, ...]]] = []  # each with the names down to it
    count: Counter[str] = Counter()  # of the opened tags
    texts: list[str] = []
    links = hidden = anchors = 0
    at = 0

    def close() -> None:
        nonlocal links
        text = " ".join("".join(texts).split())
        if text:
            out.append(Block(text, opened[-1][1] if opened else (), min(1.0, links / len(text))))
        texts.clear()
        links = 0

    def leave(level: int) -> None:
        nonlocal hidden, anchors
        for t, _ in opened[level:]:
            hidden -= t in HIDDEN
            anchors -= t == "a"
            count[t] -= 1
        del opened[level:]

    while at < len(page):
        match = _TAG.search(page, at)
        stop = match.start() if match else len(page)
        if opened and opened[-1][0] == "head" and page[at:stop].strip():
            leave(len(opened) - 1)  # text can't stand in a head
        if stop > at and not hidden:
            text = html.unescape(page[at:stop])
            texts.append(text)
            links += len(text) if anchors else 0
        if not match:
            break
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue  # a comment or declaration
        if opened and opened[-1][0] == "head" and tag not in IN_HEAD and not (match[1] or match[4]):
            leave(len(opened) - 1)
        if tag in BLOCKS:
            close()
        elif tag == "br":
            texts.append(" ")
        if match[1] or match[4]:
            if count[tag]:
                leave(next(k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == tag))
        elif tag not in VOID:
            if tag == "body" and hidden:
                leave(next(k for k, (t, _) in enumerate(opened) if t in HIDDEN))  # the head was left open
            if tag in SIBLINGS and any(count[t] for t in SIBLINGS[tag].split()):
                for k in range(len(opened) - 1, -1, -1):
                    if opened[k][0] in SIBLINGS[tag].split():
                        leave(k)
                        break
                    if opened[k][0] in SCOPES:
                        break
            attributes = match[3] or match[6] or ""
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif not attributes.endswith("/") or tag in BLOCKS:
                above = opened[-1][1] if opened else ()
                new = [n for n in names_of(tag, attributes) if n not in above and (known is None or n in known)]
                opened.append((tag, (*above, *new) if new else above))
                count[tag] += 1
                hidden += tag in HIDDEN
                anchors += tag == "a"
    close()
    return out
