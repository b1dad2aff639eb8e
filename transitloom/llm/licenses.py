"""License scan: every block of text that holds a known license notice, by an exact set-similarity join.

A notice is the set of its pairs of neighbouring words. A text is cut into
blocks of twice the longest notice's length, each beginning where the one
before it is half over, so any place as long as a notice lies whole in one
block. A block is found if it holds at least a given share of a notice's pairs.

Pairs are ordered by how often all documents have them, the rarest first. If a
block holds enough of a notice's n pairs, say a of them, one of the notice's
first n - a + 1 pairs must be in it. So only those are looked up. The number of
the block's pairs, and the pairs that are left on both sides after the first
common one, then rule out most of the rest before sets are compared.

Names of licenses are notices that a block must hold in full; the places where
their words stand one after the other are then located.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm.words import Words, buffers, chunks, ngrams, words_of

#: Labels and names of licenses.
NAMES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: Labels and the wording of common notices. Those that differ in one word from another are short, and so needed in full.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Commons Attribution-NonCommercial 4.0 International License"),
    ("public-domain", "free and unencumbered software released into the public domain"),
)

#: Words are runs of digits, letters a-z and characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _BETWEEN[_first : _last + 1] = False


def _hashes(text: str) -> np.ndarray:
    """The hashes of a text's words."""
    return words_of(*buffers(pa.array([text])), _BETWEEN).hashes(lower=True)


def _pairs(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a chunk's words, and of the two that begin at each word, 0 where the second is in another document."""
    hashes = part.hashes(lower=True)
    pairs = np.append(ngrams(hashes, 2), np.uint64(0))[: len(hashes)]
    ends = part.first[1:][part.counts() > 0] - 1
    pairs[ends] = 0
    return hashes, pairs


class Notices:
    """Notices and names as ordered sets of word pairs, with an index of those that must be looked up."""

    def __init__(self, notices: Sequence[tuple[str, str]], names: Sequence[tuple[str, str]], share: float):
        self.labels = [label for label, _ in (*notices, *names)]
        self.words = [_hashes(text) for _, text in (*notices, *names)]
        if any(len(words) < 2 for words in self.words):
            raise ValueError("a notice or name has two words at least")
        self.step = max(map(len, self.words), default=1)  #: words from one block's start to the next
        self.sets = [np.unique(ngrams(words, 2)) for words in self.words]
        self.needed = [ceil(share * len(s) - 1e-9) if k < len(notices) else len(s) for k, s in enumerate(self.sets)]
        self.names_from = len(notices)
        self.known = np.unique(np.concatenate([*self.sets, np.empty(0, np.uint64)]))  #: all their pairs

    def order(self, counts: dict[int, int]) -> None:
        """Order the pairs by their number in all documents, given for places in ``known``."""
        often = np.array([counts.get(k, 0) for k in range(len(self.known))], np.int64)
        self.rank = np.empty(len(often), np.int64)
        self.rank[np.lexsort((self.known, often))] = np.arange(len(often))
        self.sets = [np.sort(self.rank[np.searchsorted(self.known, s)]) for s in self.sets]
        entries = sorted(
            (rank, k, place)
            for k, ranks in enumerate(self.sets)
            for place, rank in enumerate(ranks[: len(ranks) - self.needed[k] + 1].tolist())
        )
        self.entries = np.array(entries, np.int64).reshape(-1, 3)
        self.first_entry = np.searchsorted(self.entries[:, 0], np.arange(len(often) + 1))

    def found(self, part: Words) -> tuple[np.ndarray, Iterator[tuple[int, int, int, float]]]:
        """A chunk's word hashes, and what is found in it: document, notice, block, share of the notice's pairs."""
        hashes, pairs = _pairs(part)
        return hashes, self._join(part, pairs)

    def _join(self, part: Words, pairs: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        if not len(pairs) or not len(self.known):
            return
        at = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == pairs)
        rank = self.rank[at[hits]]
        doc = np.searchsorted(part.first, hits, "right") - 1
        block, rest = np.divmod(hits - part.first[doc], self.step)
        before = np.concatenate(([0], np.cumsum(-(-part.counts() // self.step))))  # blocks of earlier documents
        also = (block > 0) & (rest < self.step - 1)  # the block before holds the pair as well
        block += before[doc]
        # each block's pairs without repeats, the rarest first
        both = np.concatenate((block * len(self.known) + rank, ((block - 1) * len(self.known) + rank)[also]))
        key, rank = np.divmod(np.unique(both), len(self.known))
        blocks, start, size = np.unique(key, return_index=True, return_counts=True)
        own = np.repeat(np.arange(len(blocks)), size)
        times = self.first_entry[rank + 1] - self.first_entry[rank]
        pair = np.repeat(np.arange(len(rank)), times)
        entry = self.entries[self.first_entry[rank[pair]] + np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)]
        # the first common pair of each block and notice
        _, firsts = np.unique(own[pair] * len(self.sets) + entry[:, 1], return_index=True)
        for k in firsts.tolist():
            b, notice, place = int(own[pair[k]]), int(entry[k, 1]), int(entry[k, 2])
            left = min(size[b] - (pair[k] - start[b]), len(self.sets[notice]) - place)
            if left < self.needed[notice]:  # also if the block has too few pairs
                continue
            common = np.isin(self.sets[notice], rank[start[b] : start[b] + size[b]], assume_unique=True).sum()
            if common >= self.needed[notice]:
                doc = int(np.searchsorted(before, blocks[b], "right")) - 1
                yield doc, notice, int(blocks[b] - before[doc]), float(common / len(self.sets[notice]))

    def places(self, hashes: np.ndarray, notice: int) -> np.ndarray:
        """Where the words of a name stand one after the other."""
        words = self.words[notice]
        fits = np.ones(max(0, len(hashes) - len(words) + 1), bool)
        for k, word in enumerate(words):
            fits &= hashes[k : k + len(fits)] == word
        return np.flatnonzero(fits)


def _counts(docs: DataFrame, notices: Notices) -> dict[int, int]:
    """How often all documents have each pair of the notices; as many numbers as the notices have pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(notices.known), np.int64)
        for batch in batches:
            for _, _, part in chunks(batch.column(0), between=_BETWEEN):
                pairs = _pairs(part)[1]
                at = np.minimum(np.searchsorted(notices.known, pairs), len(notices.known) - 1)
                total += np.bincount(at[notices.known[at] == pairs], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "times"])

    if not len(notices.known):
        return {}
    rows = docs.mapInArrow(run, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")).collect()
    return {r.pair: r.times for r in rows}


def find_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    names: Sequence[tuple[str, str]] = NAMES,
    share: float = 0.85,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find license notices and names in whole texts.

    Returns a row for each input row: the id column, ``n_words``, ``names`` (a
    list of label and first word for each place of a name) and ``notices`` (a
    list of label, first word and number of words of the block, and the share of
    the notice's word pairs that it holds, ``share`` at least). Words count from
    0. A-Z are lower-cased; words are runs of digits, letters and characters
    beyond ASCII. Null and empty texts have no words. Null and repeated ids are
    kept. Notices and names are few and go to every task.
    """
    known = Notices(notices, names, share)
    known.order(_counts(docs.select(text_col), known))
    name_kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
    notice_kind = pa.list_(
        pa.struct([("label", pa.string()), ("start", pa.int64()), ("n_words", pa.int64()), ("share", pa.float64())])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part in chunks(batch.column(1), between=_BETWEEN):
                n = part.counts()
                hashes, found = known.found(part)
                named: list[set] = [set() for _ in n]
                noticed: list[list] = [[] for _ in n]
                for doc, notice, block, held in found:
                    start = block * known.step
                    words = int(min(2 * known.step, n[doc] - start))
                    if notice < known.names_from:
                        noticed[doc].append({"label": known.labels[notice], "start": start, "n_words": words, "share": held})
                        continue
                    begin = int(part.first[doc]) + start
                    places = known.places(hashes[begin : begin + words], notice) + start
                    named[doc].update((place, known.labels[notice]) for place in places.tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(n, pa.int64()),
                        pa.array([[{"label": label, "start": place} for place, label in sorted(each)] for each in named], name_kind),
                        pa.array(noticed, notice_kind),
                    ],
                    names=[id_col, "n_words", "names", "notices"],
                )

    docs = docs.select(id_col, text_col)
    return docs.mapInArrow(
        run,
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, names array<struct<label: string, start: long>>, "
        "notices array<struct<label: string, start: long, n_words: long, share: double>>",
    )
