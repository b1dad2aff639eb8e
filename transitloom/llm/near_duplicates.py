"""Near-duplicate documents: banded MinHash finds pairs, a Bayesian test prunes them, full sets confirm them.

A document is the set of its runs of ``words`` consecutive words, with A-Z
lower-cased. Two are linked if their sets' Jaccard similarity is at least
``percent`` hundredths; the components of these links are the groups.

1. Every set gets a signature of 125 minima. Equal sets form a class, and from
   here on a class counts once, however many copies it has.
2. Classes that agree in one of 25 bands of 5 minima share a bucket. Each is
   compared with its bucket's smallest id, the pivot, so a bucket of n classes
   gives n - 1 pairs. A pair of similarity 0.8 has no common bucket once in
   20,000 times.
3. A pair's minima are compared 25 at a time. It is dropped as soon as the
   probability that its similarity reaches the bound, given the matches so far
   and a uniform prior, is below ``MISS``. The rest are confirmed on full sets.
4. Where classes with one pivot are still in different components, those apart
   from the most common one are compared with all the others, in blocks of bounded
   size, so no link that joins components is lost. Blocks hold signatures;
   texts follow only for documents whose signatures allow such a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm import bitfilter
from transitloom.llm.components import components
from transitloom.llm.frames import numbered, written
from transitloom.llm.words import chunks, ngrams

BANDS, ROWS = 25, 5
#: Chance of dropping a pair whose similarity reaches the bound.
MISS = 1e-6
#: Classes on the two sides of a block.
BUILD, PROBE = 256, 128
_FACTORS = np.random.default_rng(7).integers(1, 2**63, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; with fewer words, the whole sequence is the only shingle."""
    for _, _, part in chunks(texts):
        hashes = part.hashes(lower=True)
        runs = ngrams(hashes, words)
        for first, last in zip(part.first, part.first[1:]):
            if last - first >= words:
                yield np.unique(runs[first : last - words + 1])
            elif last > first:
                yield ngrams(hashes[first:last], int(last - first))
            else:
                yield np.empty(0, np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minima of non-empty sets under each hash function: one row of unsigned 32-bit numbers for each set."""
    out = np.empty((len(sets), len(_FACTORS)), np.uint32)
    if sets:
        values = np.concatenate(sets)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        for k, factor in enumerate(_FACTORS):
            out[:, k] = np.minimum.reduceat((values ^ (factor >> np.uint64(3))) * factor, starts) >> np.uint64(32)
    return out


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, key, minima); key is equal for equal sets; empty sets have neither key nor minima."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = list(shingle_sets(part.column(1), words))
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                minima = iter(signatures([s for s in sets if len(s)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(list(map(len, sets)), pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array([next(minima).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    names=["id", "n_shingles", "key", "minima"],
                )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, key binary, minima binary")


@lru_cache(maxsize=None)
def least_matches(compared: int, percent: int, miss: float = MISS) -> int:
    """Matches among so many minima below which a pair is dropped.

    With a uniform prior, P(similarity >= t | m of n match) is the chance of at
    most m successes in n + 1 trials of probability t.
    """
    t, total = percent / 100, 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def surviving(same: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of matches (pairs x minima) pass the test after every batch of 25."""
    ok = np.ones(len(same), bool)
    matches = np.zeros(len(same), np.int64)
    for at in range(0, same.shape[1], 25):
        matches[ok] += same[ok, at : at + 25].sum(1)
        ok &= matches >= least_matches(min(at + 25, same.shape[1]), percent)
    return ok


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < percent * len(large) or not len(small):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), len(_FACTORS))


def _prune(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that pass the signature test."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ok = surviving(_matrix(batch.column(2)) == _matrix(batch.column(3)), percent)
                yield batch.select(["a", "b"]).filter(pa.array(ok))

    minima = classes.select("id", "minima")
    both = pairs.join(minima.toDF("a", "minima_a"), "a").join(minima.toDF("b", "minima_b"), "b")
    kind = pairs.schema["a"].dataType.simpleString()
    return both.select("a", "b", "minima_a", "minima_b").mapInArrow(run, f"a {kind}, b {kind}")


def _confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked, by their full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sides = []
                for column in (part.column(2), part.column(3)):
                    coded = pc.dictionary_encode(column)  # a pivot's text comes again and again
                    sets = list(shingle_sets(coded.dictionary, words))
                    sides.append([sets[k] for k in coded.indices.to_pylist()])
                ok = [linked(a, b, percent) for a, b in zip(*sides)]
                yield part.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    texts = bitfilter.rows_with(docs.where("text is not null"), "id", pairs.select(F.explode(F.array("a", "b")).alias("id")), bitfilter.bits_for(2 * pairs.count()))
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    kind = pairs.schema["a"].dataType.simpleString()
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}").distinct()


def _across(pairs: DataFrame, found: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between components whose classes share a pivot: (a, b).

    pairs are all (class, pivot) pairs of the buckets, found the components so far.
    """
    kind = docs.schema["id"].dataType.simpleString()
    own = F.coalesce("component", "id").alias("component")
    members = pairs.select(F.col("a").alias("id"), F.col("b").alias("pivot"))
    members = members.join(found.withColumnRenamed("node", "id"), "id", "left").select("id", "pivot", own)
    members = written(members, "pivot-groups")
    # two classes of different components are not both in the most common one, so one of them is apart
    counts = members.groupBy("pivot", "component").agg(F.count("*").alias("n"))
    homes = counts.groupBy("pivot").agg(F.max_by("component", F.struct("n", "component")).alias("home"), F.sum("n").alias("n"), F.max("n").alias("n_home"))
    open_groups = written(
        homes.where("n > n_home").select(
            "pivot", "home", F.ceil(F.col("n") / BUILD).alias("builds"), F.ceil((F.col("n") - F.col("n_home")) / PROBE).alias("probes")
        ),
        "open-groups",
    )
    members = members.join(open_groups, "pivot").withColumn("apart", F.col("component") != F.col("home"))
    spread = lambda n: F.pmod(F.xxhash64("id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    build = members.select("id", "pivot", "component", F.lit(False).alias("probe"), spread(F.col("builds")).alias("x"), every(F.col("probes")).alias("y"))
    probe = members.where("apart").select("id", "pivot", "component", F.lit(True).alias("probe"), every(F.col("builds")).alias("x"), spread(F.col("probes")).alias("y"))
    minima_of = classes.select("id", "minima")

    def possible(cell: pa.Table) -> pa.Table:
        """The rows of a block that may be linked with one of another component, by their signatures."""
        minima, probing = _matrix(cell["minima"].combine_chunks()), cell["probe"].to_numpy()
        component = pc.dictionary_encode(cell["component"].combine_chunks()).indices.to_numpy()
        others, wanted = np.flatnonzero(~probing), np.zeros(len(cell), bool)
        for k in np.flatnonzero(probing) if len(others) else ():
            foreign = others[component[others] != component[k]]
            near = foreign[surviving(minima[foreign] == minima[k], percent)]
            wanted[near] = True
            wanted[k] |= len(near) > 0
        return cell.filter(pa.array(wanted))

    def run(cell: pa.Table) -> pa.Table:
        ids, component = cell["id"].to_pylist(), cell["component"].to_pylist()
        minima = _matrix(cell["minima"].combine_chunks())
        sets = list(shingle_sets(cell["text"], words))
        probing = np.array(cell["probe"].to_pylist(), bool)
        others = np.flatnonzero(~probing)
        root = {c: c for c in component}

        def top(c):
            while root[c] != c:
                c = root[c] = root[root[c]]
            return c

        a, b = [], []
        for k in np.flatnonzero(probing) if len(others) else ():
            same = minima[others] == minima[k]
            near = surviving(same, percent)
            for j in others[near][np.argsort(-same[near].sum(1), kind="stable")]:
                x, y = top(component[k]), top(component[j])
                if x != y and linked(sets[k], sets[j], percent):
                    root[x] = y
                    a.append(ids[k])
                    b.append(ids[j])
        return pa.table({"a": pa.array(a, cell["id"].type), "b": pa.array(b, cell["id"].type)})

    block = ["pivot", "x", "y"]
    cells = build.unionByName(probe).join(minima_of, "id").select(*block, "id", "component", "probe", "minima")
    # texts are long, and most blocks hold documents that share a template only
    cells = written(cells.groupBy(*block).applyInArrow(possible, cells.schema), "possible-links")
    wanted = written(cells.select("id").distinct(), "possible-ids")  # a document can stand in many blocks
    texts = bitfilter.rows_with(docs.where("text is not null"), "id", wanted, bitfilter.bits_for(wanted.count()))
    return cells.join(texts, "id").groupBy(*block).applyInArrow(run, f"a {kind}, b {kind}")


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that are linked by chains of near copies.

    Returns a row for each input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id that it can reach, itself included) and
    ``kept`` (whether it is that document). Null texts and texts without words
    have no shingles and are linked with nothing; neither are rows with a null
    id, which are all kept. An id that repeats with other texts is linked if
    any of them is.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = written(_sketches(docs, words), "sketches")
    classes = written(
        sketches.where("key is not null and id is not null").groupBy("key").agg(F.min("id").alias("id"), F.first("minima").alias("minima")),
        "classes",
    )
    size = 4 * ROWS
    bands = [F.xxhash64(F.substring("minima", 1 + size * k, size), F.lit(k)) for k in range(BANDS)]
    buckets = classes.select("id", F.explode(F.array(*bands)).alias("bucket"))
    pivots = buckets.groupBy("bucket").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = written(
        buckets.join(pivots, "bucket").where("id <> b").select(F.col("id").alias("a"), "b").distinct(), "candidates"
    )
    links = written(_confirm(written(_prune(pairs, classes, percent), "survivors"), docs, words, percent), "confirmed")
    found = written(components(links), "components")
    more = written(_across(pairs, found, classes, docs, words, percent), "more-links")
    if not more.isEmpty():
        ties = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        found = written(components(ties.unionByName(more)), "components")
    labels = classes.join(found.withColumnRenamed("node", "id"), "id", "left").select("key", F.coalesce("component", "id").alias("component"))
    return sketches.select("id", "n_shingles", "key").join(labels, "key", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.col("id").eqNullSafe(F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))).alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all its columns.

    Texts without words and rows with a null id stay. Rows that repeat an id
    stay or go together.
    """
    groups = near_duplicate_groups(docs, words, percent, id_col, text_col)
    gone = written(groups.where("not kept").select(F.col(id_col).alias("gone")).distinct(), "near-copies")
    rows, (own,) = numbered(docs, id_col)
    return rows.join(gone, F.col(own) == F.col("gone"), "left_anti").toDF(*docs.columns)
