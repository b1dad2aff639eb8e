"""Main text of web pages: a recurrent network labels every block with the whole page in view.

A page is a sequence of text blocks. Each block becomes a vector: which of the
names that layouts use are on its path of elements, its hashed words, its length
and its share of link text. Names that no layout uses say nothing. A bidirectional LSTM reads the sequence, so that each block is judged
by what comes before and after it, and the blocks that it calls main text are
joined.

The network is trained on page layouts that are put together at random: an
article among menus, notices, adverts, forms, sidebars, reader comments and
footers, under the names that web pages give to such parts, with words from a
bounded sample of the pages at hand. So every block's label is known.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm.blocks import Block, blocks_of
from transitloom.llm.words import chunks

#: Sizes of the vectors for words, and of the network's state in each direction.
WORDS, STATE = 12, 16
#: Pages that lend their words to the layouts, and the layouts trained on.
SAMPLE, LAYOUTS = 200, 1600

#: How pages wrap their main text, and other parts by kind. A name with a dot stands in a class or id.
MAIN = [
    "article", "main", "main article", "div .content", "div .post .content", "div .entry .content", "section .article .body", "div .story",
    "div .main .text", "main div .article", "div .page article", "div .post div .entry", "article .post div .entry .content", "div .blog .post",
    "main .content", "div .text", "div .body", "table tr td", "table tr td .content", "div .description", "div .message .body", "div", "section", "",
]
OTHER = {
    "menu": ["nav ul li", "nav", "div .menu ul li", "ul .nav li", "header nav a", "div .navigation li", "div .breadcrumb", "nav ol li", "table tr td .menu", "div .navbar ul li", "div .toc ul li", "ul .menu li", "ul li"],
    "header": ["header", "div .header", "header div .logo", "div .site .header p", "div .masthead", "div .top .bar", "header .site .title", "div .banner h2"],
    "advert": ["div .ad", "div .ads", "div .advert", "aside .advertisement", "div .banner", "div .sponsored p", "div .promo", "aside", "div .advertisement p", "ins .adsbygoogle", "div .sponsor"],
    "notice": ["div .cookie .notice", "div .cookies p", "div .notice", "div .consent", "div .alert", "dialog p", "div .newsletter p", "div .popup", "div .cookie .banner p", "div .subscribe p", "div .modal p", "div .gdpr"],
    "form": ["form", "form label", "form p", "form div button", "form select option", "form fieldset legend", "div .search form", "button", "label"],
    "sidebar": ["aside", "aside p", "aside ul li", "div .sidebar p", "div .sidebar ul li", "div .related li", "div .widget", "div .share", "section .related h2", "div .recommended li", "div .social li", "table tr td .sidebar", "div .widget ul li", "aside h3"],
    "comments": ["div .comments p", "section .comments div .comment p", "ol .comment .list li", "div .comment", "div .comments h3", "ul .comments li p", "div .replies p", "section .discussion p", "div .respond h3", "article .comment p", "div .reviews p"],
    "footer": ["footer", "footer p", "div .footer", "footer ul li", "div .copyright", "footer div p", "table tr td .footer", "div .bottom p", "div .legal"],
}
_INSIDE = ["p", "p", "p", "p", "h2", "h3", "ul li", "ol li", "blockquote p", "div p", "section p", "table tr td", "pre", "figure figcaption", "dl dd", ""]
_OUTER = [(), (), ("div", ".page"), ("div", ".wrapper"), ("div", ".container"), ("div", ".site"), ("div",), ("div", ".main")]

#: All names that layouts use; each has its place in a block's vector.
KNOWN = sorted({n for path in (*MAIN, *_INSIDE, *(p for kind in OTHER.values() for p in kind)) for n in path.split()} | {n for o in _OUTER for n in o} | {"h1", "header"})
NAMES = len(KNOWN)
_PLACE = {name: k for k, name in enumerate(KNOWN)}
_KNOWN = frozenset(KNOWN)


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(NAMES)
    out[[_PLACE[name] for name in path if name in _PLACE]] = 1
    return out


_WORD_VECTORS = np.random.default_rng(3).choice([-1.0, 1.0], (4096, WORDS))


def vectors(blocks: list[Block]) -> np.ndarray:
    """One vector for each block."""
    out = np.zeros((len(blocks), NAMES + WORDS + 3))
    for row, block in enumerate(blocks):
        out[row, :NAMES] = _path_vector(block.path)
        size = len(block.text)
        out[row, -3:] = np.log1p(size) / 4, block.linked, block.text[-1:] in ".!?…\"”"
    for first, _, part in chunks(pa.array([b.text for b in blocks], pa.string())):
        codes = (part.hashes(lower=True) >> np.uint64(52)).astype(np.int64)
        sums = np.concatenate((np.zeros((1, WORDS)), np.cumsum(_WORD_VECTORS[codes], axis=0)))
        count = np.maximum(part.counts(), 1)[:, None]
        out[first : first + len(count), NAMES:-3] = (sums[part.first[1:]] - sums[part.first[:-1]]) / count
    return out


def layout(random: np.random.Generator, words: list[str]) -> tuple[list[Block], list[int]]:
    """A made-up page: its blocks, and 1 for those of the main text."""
    blocks: list[Block] = []
    labels: list[int] = []

    def add(path: str, label: int, length: int, linked: float = 0.0) -> None:
        text = " ".join([words[k] for k in random.integers(len(words), size=length)]) + ("." if random.random() < (0.8 if label else 0.4) else "")
        blocks.append(Block(text, ("html", "body", *outer, *path.split()), linked))
        labels.append(label)

    def other(kind: str, before: str = "") -> None:
        path = before + str(random.choice(OTHER[kind]))
        for _ in range(random.integers(1, 7 if path.endswith("li") else 3)):
            long = random.random() < 0.3 and kind in ("comments", "sidebar", "advert", "footer", "notice")
            add(path, 0, random.integers(10, 60) if long else random.integers(1, 12), float(kind == "menu" or random.random() < 0.3))

    outer = _OUTER[random.integers(len(_OUTER))]
    for kind in ("header", "menu", "notice", "advert", "form"):
        if random.random() < 0.5:
            other(kind)
    if random.random() < 0.2:
        other("sidebar")
    main = str(random.choice(MAIN, p=[0.2, *[0.8 / (len(MAIN) - 1)] * (len(MAIN) - 1)]))
    if random.random() < 0.8:
        add(f"{main} {'header ' if random.random() < 0.1 else ''}h1", 1, random.integers(1, 14))
    for _ in range(random.integers(0 if labels and labels[-1] else 1, 14)):
        add(f"{main} {random.choice(_INSIDE)}", 1, random.integers(1, 150) if random.random() < 0.8 else random.integers(1, 5), 0.3 * (random.random() < 0.1))
        if random.random() < 0.12:
            other(str(random.choice(["advert", "sidebar", "notice", "form", "menu"])), f"{main} ")
    if random.random() < 0.2:
        other("comments", f"{main} ")
    for kind in ("sidebar", "comments", "form", "advert", "notice", "footer"):
        if random.random() < (0.8 if kind == "footer" else 0.35):
            other(kind)
    return blocks, labels


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of unequal length as (steps, pages, ...), and the order that turns each page round."""
    size = np.array([len(p) for p in pages])
    out = np.zeros((size.max(), len(pages), pages[0].shape[1]))
    for k, page in enumerate(pages):
        out[: len(page), k] = page
    step = np.arange(size.max())[:, None]
    return out, np.where(step < size, size - 1 - step, step)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """The network: for each direction input, state and constant weights of the LSTM, and the output's weights."""

    weights: list[np.ndarray]

    @classmethod
    def new(cls, random: np.random.Generator) -> Labeller:
        """Random weights; the forget gates begin open."""
        size, weights = NAMES + WORDS + 3, []
        for _ in range(2):
            constant = np.zeros(4 * STATE)
            constant[STATE : 2 * STATE] = 1
            weights += [random.normal(0, size**-0.5, (size, 4 * STATE)), random.normal(0, STATE**-0.5, (STATE, 4 * STATE)), constant]
        return cls([*weights, random.normal(0, 0.2, 2 * STATE), np.zeros(1)])

    def _read(self, x: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        wx, wh, b = self.weights[3 * way : 3 * way + 3]
        given, h, c = x @ wx + b, np.zeros((x.shape[1], STATE)), np.zeros((x.shape[1], STATE))
        states, kept = np.empty((*x.shape[:2], STATE)), []
        for t in range(len(x)):
            z = given[t] + h @ wh
            gates, new = _sigmoid(z[:, : 3 * STATE]), np.tanh(z[:, 3 * STATE :])
            i, f, o = gates[:, :STATE], gates[:, STATE : 2 * STATE], gates[:, 2 * STATE :]
            before, c = (h, c), f * c + i * new
            wide = np.tanh(c)
            h = states[t] = o * wide
            kept.append((i, f, o, new, wide, *before))
        return states, kept

    def _learn(self, x: np.ndarray, way: int, kept: list, gradient: np.ndarray) -> list[np.ndarray]:
        wh = self.weights[3 * way + 1]
        dz, dh, dc, dwh = np.empty((*x.shape[:2], 4 * STATE)), 0.0, 0.0, np.zeros_like(wh)
        for t in reversed(range(len(x))):
            i, f, o, new, wide, h, c = kept[t]
            dh = dh + gradient[t]
            dc = dc + dh * o * (1 - wide**2)
            dz[t] = np.concatenate((dc * new * i * (1 - i), dc * c * f * (1 - f), dh * wide * o * (1 - o), dc * i * (1 - new**2)), axis=1)
            dwh += h.T @ dz[t]
            dh, dc = dz[t] @ wh.T, dc * f
        return [np.tensordot(x, dz, ((0, 1), (0, 1))), dwh, dz.sum((0, 1))]

    def labels(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page the chance of each block to be main text."""
        x, turned = _padded(pages)
        ahead, _ = self._read(x, 0)
        back, _ = self._read(np.take_along_axis(x, turned[:, :, None], 0), 1)
        both = np.concatenate((ahead, np.take_along_axis(back, turned[:, :, None], 0)), axis=2)
        chance = _sigmoid(both @ self.weights[6] + self.weights[7])
        return [chance[: len(p), k] for k, p in enumerate(pages)]

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        """The gradient of the mean log loss for all weights."""
        x, turned = _padded(pages)
        turn = turned[:, :, None]
        round_x = np.take_along_axis(x, turn, 0)
        (ahead, kept), (back, kept_back) = self._read(x, 0), self._read(round_x, 1)
        both = np.concatenate((ahead, np.take_along_axis(back, turn, 0)), axis=2)
        error = _sigmoid(both @ self.weights[6] + self.weights[7])
        for k, own in enumerate(labels):
            error[: len(own), k] -= own
            error[len(own) :, k] = 0
        error /= sum(map(len, labels))
        spread = error[:, :, None] * self.weights[6]
        first = self._learn(x, 0, kept, spread[:, :, :STATE])
        second = self._learn(round_x, 1, kept_back, np.take_along_axis(spread[:, :, STATE:], turn, 0))
        return [*first, *second, np.tensordot(error, both, ((0, 1), (0, 1))), np.array([error.sum()])]


def train(words: list[str], layouts: int = LAYOUTS, rounds: int = 4, seed: int = 11) -> Labeller:
    """A labeller trained on made-up layouts with these words, by Adam."""
    random = np.random.default_rng(seed)
    network = Labeller.new(random)
    pages = [layout(random, words or ["text"]) for _ in range(layouts)]
    data = [(vectors(b), np.array(y, float)) for b, y in pages]
    data.sort(key=lambda page: len(page[1]))
    batches = [data[k : k + 32] for k in range(0, len(data), 32)]
    mean, square, step = [np.zeros_like(w) for w in network.weights], [np.zeros_like(w) for w in network.weights], 0
    for turn in range(rounds):
        for k in random.permutation(len(batches)):
            step += 1
            rate = 0.02 * 0.4**turn
            for w, g, m, s in zip(network.weights, network.gradients(*map(list, zip(*batches[k]))), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return network


def main_texts(pages: list[str | None], network: Labeller) -> list[str]:
    """The main text of each page."""
    blocks = [blocks_of(p or "", _KNOWN) for p in pages]
    out = [""] * len(pages)
    order = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k]))
    for at in range(0, len(order), 64):
        group = order[at : at + 64]
        every = vectors([b for k in group for b in blocks[k]])
        cuts = np.cumsum([len(blocks[k]) for k in group])[:-1]
        for k, chance in zip(group, network.labels(np.split(every, cuts))):
            out[k] = " ".join(b.text for b, c in zip(blocks[k], chance) if c >= 0.5)
    return out


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Replace the column of HTML by ``text``, the page's main text; the other columns stay, but for one named text.

    Null and empty pages, and pages without main text, give the empty text.
    """
    sample = pages.select(id_col, html_col).where(F.length(html_col) > 0).orderBy(F.xxhash64(id_col)).limit(SAMPLE)
    words = sorted({w for row in sample.collect() for b in blocks_of(row[1]) for w in b.text.split()[:500]})
    shared = pages.sparkSession.sparkContext.broadcast(train(words))
    others = [c for c in pages.columns if c.lower() not in ("text", html_col.lower())]
    rows = pages.select(*[F.col(f"`{c}`") for c in others], html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = main_texts(part.column(len(others)).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(others)], pa.array(texts, pa.string())], names=[*others, "text"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[: len(others)]]
    return rows.mapInArrow(run, ", ".join([*fields, "text string"]))
