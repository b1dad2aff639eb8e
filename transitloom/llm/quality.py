"""Text quality: a linear classifier on n-gram indicators scaled by Naive Bayes log-count ratios.

Features say which n-grams a text has. There are n-grams of words and n-grams
of word shapes; a shape is a word's first and last characters by class, and
whether the word repeats the one before. Each indicator is scaled by the log
ratio of its smoothed frequency in good and in bad texts, every text's vector
has length 1, and a linear model with hinge loss is fitted by dual coordinate
descent. A logistic curve, fitted by cross-validation, turns margins into
probabilities.

The model is fitted on a bounded sample of labelled rows, ``TRAIN_ROWS``, which
Spark turns into features before they reach the driver. Every text is scored
as a whole where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm.words import Words, chunks, mix, ngrams

#: Labelled rows that a model is fitted on, at most.
TRAIN_ROWS = 6000
#: Features are hashed to so many columns, as a power of two.
COLUMNS = 18

#: Classes of bytes: lower-case letters and all of non-ASCII, capitals, digits; other signs stand for themselves.
_CLASS = np.arange(256, dtype=np.uint64)
_CLASS[97:123] = _CLASS[128:] = 1
_CLASS[65:91], _CLASS[48:58] = 2, 3


def _shapes(part: Words, hashes: np.ndarray) -> np.ndarray:
    size = part.end - part.start
    shape = np.minimum(size, 4).astype(np.uint64)
    for at in (part.start, np.minimum(part.start + 1, part.end - 1), np.maximum(part.end - 3, part.start), np.maximum(part.end - 2, part.start), part.end - 1):
        shape = shape * np.uint64(256) + _CLASS[part.data[at]]
    again = np.zeros(len(size), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    return mix(shape * np.uint64(2) + again)


def features(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature columns of each document, document after document, and where each document's begin."""
    hashes, docs = part.hashes(lower=True), len(part.first) - 1
    doc = np.repeat(np.arange(docs, dtype=np.uint64), part.counts())
    found = []
    shapes = _shapes(part, hashes) if len(hashes) else hashes
    for kind, (values, n) in enumerate(((hashes, 1), (shapes, 1), (shapes, 2), (shapes, 3))):
        runs = ngrams(values, n)
        inside = doc[: len(runs)] == doc[n - 1 :]
        column = mix(runs[inside] + np.uint64(kind)) >> np.uint64(64 - COLUMNS)
        found.append(doc[: len(runs)][inside] << np.uint64(COLUMNS) | column)
    keys = np.unique(np.concatenate(found))
    bounds = np.searchsorted(keys, np.arange(docs + 1, dtype=np.uint64) << np.uint64(COLUMNS))
    return (keys & np.uint64((1 << COLUMNS) - 1)).astype(np.int32), bounds


@dataclass
class Model:
    """A fitted classifier: a weight and a squared scale for each column, a bias, and the logistic curve of margins."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, columns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The signed distance of each document; without features, the bias."""
        sums = [np.concatenate(([0.0], np.cumsum(x[columns], dtype=np.float64))) for x in (self.weights, self.squares)]
        dot, square = (s[bounds[1:]] - s[bounds[:-1]] for s in sums)
        return dot / np.sqrt(np.maximum(square, 1e-12)) + self.bias

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """The chance of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def dual_descent(rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, size: int, cost: float = 1.0, rounds: int = 15) -> tuple[np.ndarray, float]:
    """The linear model with hinge loss for sparse rows and labels of -1 and 1: weights and bias."""
    weights, bias = np.zeros(size), 0.0
    alpha, random = np.zeros(len(rows)), np.random.default_rng(1)
    norms = np.array([v @ v + 1 for v in values])
    for _ in range(rounds):
        moved = 0.0
        for k in random.permutation(len(rows)):
            gradient = labels[k] * (weights[rows[k]] @ values[k] + bias) - 1
            new = min(max(alpha[k] - gradient / norms[k], 0.0), cost)
            if step := (new - alpha[k]) * labels[k]:
                alpha[k] = new
                weights[rows[k]] += step * values[k]
                bias += step
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve that best turns margins into the chance of label 1, by Newton's method."""
    x = np.column_stack((margins, np.ones(len(margins))))
    # targets short of 0 and 1 keep the curve finite where the classes don't overlap
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * at)
        at += step
        if abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def _fit_part(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    size = 1 << COLUMNS
    good, bad = (np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == own] or [np.empty(0, np.int64)]), minlength=size) + 1.0 for own in (1, 0))
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    values = [ratio[r] for r in rows]
    values = [v / max(np.sqrt(v @ v), 1e-6) for v in values]
    weights, bias = dual_descent(rows, values, np.where(labels > 0, 1.0, -1.0), size)
    return Model((weights * ratio).astype(np.float32), (ratio * ratio).astype(np.float32), bias)


def fit_rows(rows: list[np.ndarray], labels: np.ndarray, folds: int = 4) -> Model:
    """Fit a model to feature columns and labels of 0 and 1.

    The logistic curve is fitted to the margins that each row gets from a model of the other folds.
    """
    if not len(rows) or labels.min() == labels.max():
        size, chance = 1 << COLUMNS, (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(size, np.float32), np.ones(size, np.float32), 0.0, 1.0, float(np.log(chance / (1 - chance))))
    model, fold, margins = _fit_part(rows, labels), np.arange(len(rows)) % folds, np.zeros(len(rows))
    for k in range(folds):
        inside = np.flatnonzero(fold == k)
        if len(inside):
            apart = _fit_part([r for r, f in zip(rows, fold) if f != k], labels[fold != k])
            own = [rows[i] for i in inside]
            margins[inside] = apart.margins(np.concatenate(own), np.cumsum([0, *map(len, own)]))
    model.slope, model.shift = logistic_curve(margins, labels)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of at most so many labelled rows, picked by a hash of their id. labels has one row for each id."""
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(rows)  # so few that they can be broadcast
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id").select("_id", "text", "label")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAIN_ROWS, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit a model to the labelled documents, at most ``rows`` of them. Without labels of both kinds all texts get one score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, part in chunks(batch.column(1)):
                columns, bounds = features(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:stop], pa.array([columns[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()), batch.column(2)[row:stop]],
                    names=["id", "columns", "label"],
                )

    sample = labelled_sample(docs, labels, label, rows, id_col, text_col)
    kind = sample.schema["_id"].dataType.simpleString()
    found = sample.mapInArrow(run, f"id {kind}, columns binary, label int").toArrow().sort_by("id")
    return fit_rows([np.frombuffer(c, np.int32) for c in found["columns"].to_pylist()], found["label"].to_numpy())


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance of label 1 for every text: (id column, score), a row for each input row. Null counts as empty."""
    rows = docs.select(id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for row, stop, part in chunks(batch.column(1)):
                scores = fitted.probabilities(fitted.margins(*features(part)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:stop], pa.array(scores)], names=[id_col, "score"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")


def accepted(docs: DataFrame, model: Model, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least so much, with all their columns."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for row, stop, part in chunks(batch.column(at)):
                good = fitted.probabilities(fitted.margins(*features(part))) >= least
                yield batch.slice(row, stop - row).filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)
