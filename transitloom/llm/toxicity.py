"""Toxicity: a lexicon trie met with Levenshtein automata, and scores of the words around each hit.

The lexicon holds stems mined from labelled texts: beginnings of words that
toxic texts have far more often than others. Its trie and the automata that
accept up to one edit of each stem are intersected into one automaton, which is
made deterministic state by state as words need it. So inflected, masked and
misspelled terms are found in one pass over a word's letters. Words are also
read from after each sign inside them. Stems as they are written count anywhere
in a word, so they are found in compounds and in text without spaces. Ordinary
words that hold a stem or are one edit from it, as "closer" is from "loser",
are told by clean texts that have them.

A hit counts by its context window. In quotation marks, or after a word of
saying, it counts as quoted; near other hits it counts as abuse. A logistic
model weighs these counts. Lexicon and model are fitted on different parts of
a bounded sample of labelled rows, ``TRAIN_ROWS``; every text is scored whole.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm.quality import labelled_sample

#: Labelled rows that lexicon and model are fitted on, at most.
TRAIN_ROWS = 16_000
#: Stems of the lexicon, at most, and their lengths in letters.
STEMS, SHORTEST, LONGEST = 2000, 3, 12
#: Words that a worker's cache holds in each of its two halves.
CACHE_WORDS = 150_000
#: Stems of fewer letters must match exactly.
EDITED = 5
#: Words on each side of a hit that make its context.
CONTEXT = 6

QUOTES = frozenset("\"'«»“”„‘’‹›")
SAYING = frozenset(
    "said says say wrote writes called calls quote quoted quotes word term sagte schrieb nannte zitat wort "
    "dit écrit appelé citation mot dijo escribió llamó cita palabra".split()
)


def bare(word: str) -> str:
    """A word in lower case without signs around it."""
    word = word.lower()
    a, b = 0, len(word)
    while a < b and not word[a].isalnum():
        a += 1
    while b > a and not word[b - 1].isalnum():
        b -= 1
    return word[a:b]


class Matcher:
    """The automaton that reads words and tells the best stem within one edit of their beginning.

    Ordinary words are no misspellings.
    """

    def __init__(self, stems: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.ordinary = ordinary
        self.children: list[dict[str, int]] = [{}]
        self.weight: list[float] = [0.0]
        self.length: list[int] = [0]
        self.edits: list[bool] = [False]  # whether a stem that may be misspelled lies below
        for stem, weight in stems.items():
            node = 0
            for letter in stem:
                self.edits[node] |= len(stem) >= EDITED
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.weight)
                    self.children.append({})
                    self.weight.append(0.0)
                    self.length.append(self.length[node] + 1)
                    self.edits.append(False)
                node = self.children[node][letter]
            self.weight[node] = weight
        self.reach = max(self.length) + 1  # letters that a stem with one more can take
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.hits: list[tuple[float, float]] = []
        self.start = self._state({(0, 0)})

    def _state(self, nodes: set[tuple[int, int]]) -> int:
        """The state for these pairs of trie node and edits so far, with letters of the stem left out."""
        for node, edits in list(nodes):
            if not edits and self.edits[node]:
                nodes |= {(child, 1) for child in self.children[node].values()}
        key = frozenset((n, e) for n, e in nodes if not e or (n, 0) not in nodes)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            exact = max((self.weight[n] for n, e in key if not e), default=0.0)
            near = max((self.weight[n] for n, e in key if e and self.length[n] >= EDITED), default=0.0)
            self.hits.append((exact, near))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        nodes: set[tuple[int, int]] = set()
        for node, edits in self.sets[state]:
            if letter in self.children[node]:
                nodes.add((self.children[node][letter], edits))
            if not edits and self.edits[node]:
                nodes.add((node, 1))
                nodes |= {(child, 1) for child in self.children[node].values()}
        found = self.steps[state][letter] = self._state(nodes)
        return found

    def match(self, word: str) -> tuple[float, float]:
        """The weight of the heaviest stem that begins the word, or a part of it after a sign, as written, and of the heaviest other one.

        Others are within one edit of such a beginning, or written inside the word.
        """
        word, exact, near = bare(word), 0.0, 0.0
        begins = [0]
        if not word.isalnum():
            begins += [k for k, sign in enumerate(word, 1) if not sign.isalnum() and unicodedata.category(sign)[0] != "M"]
        for begin in begins:
            state = self.start
            for letter in word[begin : begin + self.reach]:
                following = self.steps[state].get(letter)
                state = self._step(state, letter) if following is None else following
                if not self.sets[state]:
                    break
                hit = self.hits[state]
                exact, near = max(exact, hit[0]), max(near, hit[1])
        return exact, 0.0 if exact or word in self.ordinary else max(near, self.within(word))

    def within(self, word: str) -> float:
        """The weight of the heaviest stem of some length that is written anywhere in the word."""
        found = 0.0
        for begin in range(1, len(word) - EDITED + 1):
            node = 0
            for letter in word[begin : begin + self.reach]:
                node = self.children[node].get(letter, -1)
                if node < 0:
                    break
                if self.length[node] >= EDITED:
                    found = max(found, self.weight[node])
        return found


def evidence(words: list[str], hits: list[tuple[float, float]]) -> list[float]:
    """What a text's hits say: all and edited ones, those quoted, the densest context, and the share of all words.

    Edited hits are among all, so they weigh as much as exact ones unless labels tell otherwise.
    """
    at = [k for k, (exact, near) in enumerate(hits) if exact or near]
    exact = near = quoted = dense = 0.0
    for k in at:
        around = words[max(0, k - CONTEXT) : k + CONTEXT + 1]
        before = words[max(0, k - 2) : k + 1]
        weight = hits[k][0] or hits[k][1]
        inside = any(w[:1] in QUOTES for w in before) and any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in words[k : k + 3])
        if inside or any(bare(w) in SAYING for w in before[:-1]):
            quoted += weight
        elif hits[k][0]:
            exact += weight
        else:
            near += weight
        dense = max(dense, sum(e or n for e, n in hits[max(0, k - CONTEXT) : k + CONTEXT + 1]) / len(around))
    return [np.log1p(exact + near), np.log1p(near), np.log1p(quoted), dense, 100 * (exact + near) / (len(words) + 20), np.log1p(len(words)) / 5]


@dataclass
class Model:
    """Stems with their weights, the logistic weights of the evidence, the last for the constant, and ordinary words near stems."""

    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(7))
    ordinary: frozenset[str] = frozenset()

    def probability(self, found: np.ndarray) -> np.ndarray:
        """The chance of label 1 for rows of evidence."""
        return 1 / (1 + np.exp(-np.clip(found @ self.weights[:-1] + self.weights[-1], -30, 30)))


class WordCache(dict):
    """A dict that computes missing words and forgets those not used for long."""

    def __init__(self, compute: Callable[[str], object], size: int = CACHE_WORDS):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, word: str):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        self[word] = value
        return value


def _evidence_of(texts: list[str | None], cache: WordCache) -> np.ndarray:
    split = [(text or "").split() for text in texts]
    return np.array([evidence(words, [cache[w] for w in words]) for words in split]).reshape(-1, 6)


def mine_stems(sample: DataFrame) -> dict[str, float]:
    """Beginnings of words that mark label 1, with their log ratios, from (text, label)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words = {bare(w)[:LONGEST] for w in (text or "").split()}
                counts[label == 1].update({w[:n] for w in words for n in range(SHORTEST, len(w) + 1)})
                counts[label == 1][""] += 1
                if len(counts[0]) > 500_000:
                    yield from rows(counts)
        yield from rows(counts)

    def rows(counts: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        for label, own in enumerate(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(own), pa.string()), pa.array([0 if label else n for n in own.values()], pa.int64()), pa.array([n if label else 0 for n in own.values()], pa.int64())],
                names=["stem", "clean", "toxic"],
            )
            own.clear()

    sums = sample.select("text", "label").mapInArrow(run, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sums = sums.where("stem = '' or toxic >= 3 and toxic > clean").orderBy(F.col("stem") != "", F.desc(F.col("toxic") / (F.col("clean") + 1)), "stem")
    found = {r["stem"]: (r["clean"], r["toxic"]) for r in sums.limit(20 * STEMS).collect()}
    clean, toxic = found.pop("", (0, 0))
    score = {s: float(np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1))) for s, (c, t) in found.items()}
    kept: dict[str, float] = {}
    for stem in sorted(score, key=len):
        # a longer stem is worth having only if it tells more than its own beginning
        shorter = max((kept[stem[:n]] for n in range(SHORTEST, len(stem)) if stem[:n] in kept), default=0.0)
        if score[stem] > max(2.5, shorter + 1):
            kept[stem] = score[stem]
    # the rest of a term, where nearly all that begin so go on alike: misspellings need it
    onward: dict[str, str] = {}
    for stem, (_, times) in found.items():
        if times > found.get(onward.get(stem[:-1], ""), (0, 0))[1]:
            onward[stem[:-1]] = stem
    for stem in list(kept):
        whole = stem
        while whole in onward and found[onward[whole]][1] >= 0.9 * found[whole][1]:
            whole = onward[whole]
        kept[whole] = max(kept.pop(stem), kept.get(whole, 0.0))
    return dict(sorted(kept.items(), key=lambda x: (-x[1], x[0]))[:STEMS])


def ordinary_words(sample: DataFrame, stems: dict[str, float]) -> frozenset[str]:
    """Words within one edit of a stem that more clean texts than toxic ones have, from (text, label)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(Matcher(stems).match)
        for batch in batches:
            counts: Counter = Counter()
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                near = {bare(w) for w in set((text or "").split()) if cache[w][1]}
                counts.update(dict.fromkeys(near, -1 if label == 1 else 1))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "clean"])

    sums = sample.select("text", "label").mapInArrow(run, "word string, clean long").groupBy("word").agg(F.sum("clean").alias("clean"))
    return frozenset(r["word"] for r in sums.where("clean > 0").collect())


def logistic_weights(found: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic model with a small quadratic penalty, by Newton's method; the constant is the last."""
    x, at = np.column_stack((found, np.ones(len(found)))), np.zeros(found.shape[1] + 1)
    ridge = np.diag([penalty] * found.shape[1] + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ at)
        at += step
        if abs(step).max() < 1e-6:
            break
    return at


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAIN_ROWS, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit lexicon and model to at most ``rows`` labelled documents. Without labels all texts get the score 0.5."""
    sample = labelled_sample(docs, labels, label, rows, id_col, text_col).withColumn("part", F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(3)))
    stems = mine_stems(sample.where("part > 0"))
    ordinary = ordinary_words(sample.where("part > 0"), stems)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(Matcher(stems, ordinary).match)
        for batch in batches:
            found = _evidence_of(batch.column(0).to_pylist(), cache)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float64())), batch.column(1)], names=["found", "label"])

    rest = sample.where("part = 0").select("text", "label").mapInArrow(run, "found array<double>, label int").toArrow()
    model = Model(stems, ordinary=ordinary)
    if len(rest):
        model.weights = logistic_weights(np.array(rest["found"].to_pylist()), rest["label"].to_numpy().astype(float))
    return model


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance of toxicity for every text: (id column, score), a row for each input row. Null counts as empty."""
    rows = docs.select(id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(Matcher(shared.value.stems, shared.value.ordinary).match)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                scores = shared.value.probability(_evidence_of(part.column(1).to_pylist(), cache))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")
