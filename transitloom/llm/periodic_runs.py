"""Periodic runs: stretches of a text that repeat a few words over and over.

A run of period q is a stretch of words in which words q apart are equal, q is
the smallest such distance, and neither neighbour extends it. Every run holds a
Lyndon word of length q, its root, under the order of the words or under the
reversed one: a word that is smaller than all its proper endings. So the
longest Lyndon word that begins at each place, under both orders, gives all
runs once each root is extended to both sides as far as the text agrees with
itself.

The Lyndon words come from the first phase of Baier's suffix sorter, which
groups the suffixes by their longest Lyndon prefix; the second phase, which
would sort them, isn't needed.

Before that, a text is cut down to the parts that can hold a run: of a run of
at least k periods, each three neighbouring words stand at least k - 1 times in
the text. No run is lost or shortened, and most texts have no such part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from transitloom.llm.words import Words, chunks, mix, ngrams

Run = tuple[int, int, int]  #: first word, number of words, period


def lyndon_lengths(letters: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each place of a sequence of numbers.

    Suffixes are grouped by their first letter. From the highest group down,
    each suffix points to the nearest one before it that is in a lower group.
    Suffixes that were pointed to take the group's prefix at the end of their
    own, as often as they were pointed to, and so form new groups just above
    their old ones. When its turn comes, a group's prefix is final.
    """
    values = sorted(set(letters))
    number = {letter: k for k, letter in enumerate(values)}
    group = [-1, *(number[letter] for letter in letters)]  # places count from 1
    members: list[list[int]] = [[] for _ in values]
    for place in range(1, len(group)):
        members[group[place]].append(place)
    prefix = [1] * len(values)
    below, above = [k - 1 for k in range(len(values))], [k + 1 for k in range(len(values))]
    open_at = list(range(len(group)))  # leads to the nearest place at or before this one whose group is still to come
    found = [0] * len(group)
    now = len(values) - 1
    while now >= 0:
        own = [place for place in members[now] if group[place] == now]
        length = prefix[now]
        for place in own:
            found[place] = length
            open_at[place] = place - 1
        pointed: dict[int, int] = {}
        for place in own:
            while open_at[place] != place:
                open_at[place] = open_at[open_at[place]]
                place = open_at[place]
            if place:
                pointed[place] = pointed.get(place, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for place, times in pointed.items():
            moves.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moves, reverse=True):
            new, upper = len(members), above[old]
            members.append(moves[times, old])
            for place in moves[times, old]:
                group[place] = new
            prefix.append(prefix[old] + times * length)
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
        now = below[now]
    return found[1:]


def find_runs(letters: np.ndarray, least: int, exponent: int) -> list[Run]:
    """The runs of at least ``least`` letters and ``exponent`` periods in a sequence of numbers, by start, then period."""
    n, found = len(letters), set()
    places = np.arange(n)
    for ordered in (letters, -letters):
        periods = np.array(lyndon_lengths(ordered.tolist()), np.int64)
        fits = periods * exponent <= n
        roots, periods = places[fits], periods[fits]
        # a root that neither side continues is no run
        right = (roots + periods < n) & (letters[np.minimum(roots + periods, n - 1)] == letters[roots])
        left = (roots > 0) & (letters[roots - 1] == letters[roots + periods - 1])
        roots, periods = roots[right | left], periods[right | left]
        for period in np.unique(periods).tolist():
            at = roots[periods == period]
            differ = np.flatnonzero(letters[:-period] != letters[period:])
            k = np.searchsorted(differ, at)
            ends = np.append(differ, n - period)[k] + period
            starts = np.append(-1, differ)[k] + 1
            long = ends - starts >= max(least, exponent * period)
            found.update(zip(starts[long].tolist(), (ends - starts)[long].tolist(), [period] * int(long.sum())))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeating(part: Words, least: int, exponent: int) -> Iterator[tuple[int, int]]:
    """The stretches of words (first, last + 1) that can hold runs; each run lies in one of them whole."""
    threes = ngrams(part.hashes(), 3)
    owner = np.repeat(np.arange(len(part.first) - 1, dtype=np.uint64), part.counts())
    if not len(threes):
        return
    inside = owner[:-2] == owner[2:]
    _, kind, times = np.unique(mix(threes + owner[:-2] * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    often = inside & (times[kind] >= max(1, min(exponent - 1, max(least, exponent) - 2)))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], often, [False])).astype(np.int8)))
    # documents end stretches by themselves, as no three words cross from one to the next
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if last - first + 2 >= least:
            yield first, last + 2


def text_runs(texts: pa.Array | pa.ChunkedArray, least: int, exponent: int) -> Iterator[list[Run]]:
    """The runs of each text, by start, then period."""
    for _, _, part in chunks(texts):
        runs: list[list[Run]] = [[] for _ in range(len(part.first) - 1)]
        raw = part.data.tobytes()
        for first, last in _repeating(part, least, exponent):
            number: dict[bytes, int] = {}
            spans = zip(part.start[first:last].tolist(), part.end[first:last].tolist())
            letters = np.array([number.setdefault(raw[a:b], len(number)) for a, b in spans])
            doc = int(np.searchsorted(part.first, first, "right")) - 1
            offset = first - int(part.first[doc])
            runs[doc] += [(start + offset, length, period) for start, length, period in find_runs(letters, least, exponent)]
        yield from runs


def collapsed(text: str | None, runs: list[Run]) -> tuple[int, str]:
    """The number of words of a text, and the text with only the first period of each run, with single spaces."""
    words = (text or "").encode().split()
    if not runs:
        return len(words), b" ".join(words).decode()
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return len(words), b" ".join(w for w, g in zip(words, gone.cumsum().tolist()) if not g).decode()


def collapse_runs(
    docs: DataFrame, least: int = 6, exponent: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find every text's runs of at least ``least`` words and ``exponent`` periods, and cut them to one period.

    Returns a row for each input row: the id column, ``n_words``, ``runs`` (a
    list of start, length and period in words, by start, then period) and
    ``collapsed``, the words that are left, joined by one space. A word goes if
    any run contains it after that run's first period. Words are compared as
    they are. Null texts count as empty, and null or repeated ids are kept.
    """
    if least < 3 or exponent < 2:
        raise ValueError("runs have 3 words and 2 periods at least")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                runs = list(text_runs(part.column(1), least, exponent))
                left = [collapsed(text, r) for text, r in zip(part.column(1).to_pylist(), runs)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([n for n, _ in left], pa.int64()),
                        pa.array([[dict(zip(("start", "length", "period"), r)) for r in each] for each in runs], kind),
                        pa.array([text for _, text in left], pa.string()),
                    ],
                    names=[id_col, "n_words", "runs", "collapsed"],
                )

    docs = docs.select(id_col, text_col)
    return docs.mapInArrow(
        run,
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )
