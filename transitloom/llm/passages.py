"""Repeated passages: each word that stands in a passage of an earlier document is removed.

A window is ``WINDOW`` consecutive words of one document. A word goes if a
window that covers it also begins in a document with a smaller id. Windows are
judged on the documents as they come, not on what is left of them.

1. Each window has an anchor: of its runs of ``ANCHOR`` words, the one with the
   smallest hash. Equal windows have equal anchors, and neighbouring windows
   mostly share theirs, so there are about five times fewer anchors than
   windows. Anchors that stand in one document only end here.
2. Documents with a recurring anchor send the words around it, as a segment, to
   the shard of that anchor.
3. A shard confirms which windows recur, compiles them into an Aho-Corasick
   automaton with the smallest id of each, and streams all its segments through
   it. What it finds in a document with a larger id is removed.

An anchor that very many documents share is split by document over several
shards. Those find all but the first occurrence in each split. The windows left
are then compared one by one, each on its own and no longer by anchor, which
settles which occurrence is the earliest of all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm import bitfilter
from transitloom.llm.frames import numbered, written
from transitloom.llm.words import Words, chunks, ngrams

WINDOW, ANCHOR = 13, 5
#: Documents of an anchor that one shard takes.
SPLIT = 5000
#: Segments for which one automaton is compiled, or those of one anchor if they are more. Compiling slows down
#: with the number of different words, so small automata cost less in all.
SHARD = 1000


def segments(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: document, first word, number of windows, hash of the anchor."""
    hashes = part.hashes()
    if len(hashes) < WINDOW:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    doc = np.repeat(np.arange(len(part.first) - 1), part.counts())
    runs = ngrams(hashes, ANCHOR)
    at = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1).argmin(1)
    at += np.arange(len(at))
    windows = np.flatnonzero(doc[: len(at)] == doc[WINDOW - 1 :])
    if not len(windows):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    new = np.ones(len(windows), bool)
    new[1:] = (at[windows[1:]] != at[windows[:-1]]) | (doc[windows[1:]] != doc[windows[:-1]])
    first = np.flatnonzero(new)
    start = windows[first]
    return doc[start], start, np.diff(np.append(first, len(windows))), runs[at[start]]


def _anchors(docs: DataFrame) -> DataFrame:
    """The distinct anchors of each document: (id, anchor)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, part in chunks(batch.column(1)):
                doc, _, _, anchor = segments(part)
                order = np.lexsort((anchor, doc))
                doc, anchor = doc[order], anchor[order]
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc[new] + row)), pa.array(anchor[new].view(np.int64))], names=["id", "anchor"]
                )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, anchor long")


def _cut(docs: DataFrame) -> DataFrame:
    """Segments around the recurring anchors of each document.

    docs has (id, text, anchors array<long>, splits array<int>). Returns (anchor,
    splits, id, starts, windows, words): starts are the segment's places in the
    document, and windows has a bit for each of its windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, splits = batch.column(2), batch.column(3)
            for row, _, text in chunks(batch.column(1)):
                doc, start, n, anchor = segments(text)
                wanted = np.zeros(len(doc), np.int64)
                for d, (a, b) in enumerate(zip(*(np.searchsorted(doc, np.arange(len(text.first) - 1), s) for s in ("left", "right")))):
                    known = anchors[row + d].values.to_numpy(zero_copy_only=False).view(np.uint64)
                    order = np.argsort(known)
                    at = order[np.minimum(np.searchsorted(known, anchor[a:b], sorter=order), len(known) - 1)]
                    times = splits[row + d].values.to_numpy(zero_copy_only=False)
                    wanted[a:b] = np.where(known[at] == anchor[a:b], times[at], 0)
                keep = np.flatnonzero(wanted)
                doc, start, n, anchor, wanted = (x[keep] for x in (doc, start, n, anchor, wanted))
                data = text.data.tobytes()
                # a segment that a document repeats, as lines often do, goes once with all its places
                places: dict[tuple[int, bytes], list[int]] = {}
                one = []
                for k, (d, at, a, b) in enumerate(
                    zip(doc.tolist(), (start - text.first[doc]).tolist(), text.start[start].tolist(), text.end[start + n + WINDOW - 2].tolist())
                ):
                    known = places.setdefault((d, data[a:b]), [])
                    if not known:
                        one.append(k)
                    known.append(at)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[one].view(np.int64)),
                        pa.array(wanted[one].astype(np.int32)),
                        batch.column(0).take(pa.array(doc[one] + row)),
                        pa.array(list(places.values()), pa.list_(pa.int32())),
                        pa.array(((1 << n[one]) - 1).astype(np.int32)),
                        pa.array([words for _, words in places], pa.binary()),
                    ],
                    names=["anchor", "splits", "id", "starts", "windows", "words"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"anchor long, splits int, id {kind}, starts array<int>, windows int, words binary")


def _lines(texts: Iterable[bytes]) -> tuple[list[str] | list[tuple[int, ...]], int]:
    """Texts as sequences with one letter for each distinct word, and the automaton's kind of key for them."""
    codes: dict[bytes, str] = {}
    try:  # letters are characters beyond those that stand for surrogates
        return ["".join([codes.get(w) or codes.setdefault(w, chr(len(codes) + 0x10000)) for w in text.split()]) for text in texts], ahocorasick.KEY_STRING
    except ValueError:  # more words than characters: numbers take more memory, but don't run out
        numbers: dict[bytes, int] = {}
        return [tuple([numbers.setdefault(w, len(numbers)) for w in text.split()]) for text in texts], ahocorasick.KEY_SEQUENCE


def locate(ids: list, windows: list[int], words: list[bytes]) -> list[int]:
    """For each segment the bits of its windows that also begin in a document with a smaller id."""
    # equal segments are read once: the smallest id of each, and whether it has others
    owners: dict[bytes, list] = {}
    for owner, text in zip(ids, words):
        known = owners.setdefault(text, [owner, False])
        if owner != known[0]:
            known[:] = min(owner, known[0]), True
    first: dict[str | tuple[int, ...], object] = {}
    recurring: set[str | tuple[int, ...]] = set()
    lines, kind = _lines(owners)
    for line, (owner, shared) in zip(lines, owners.values()):
        for k in range(len(line) - WINDOW + 1):
            phrase = line[k : k + WINDOW]
            known = first.setdefault(phrase, owner)
            if known != owner:
                recurring.add(phrase)
                if owner < known:
                    first[phrase] = owner
            elif shared:
                recurring.add(phrase)
    if not recurring:
        return [0] * len(ids)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, kind)
    for phrase in recurring:
        automaton.add_word(phrase, first[phrase])
    automaton.make_automaton()
    # by segment, the windows that each earliest id takes from later ones
    taken: dict[bytes, dict] = {}
    for text, line in zip(owners, lines):
        own = taken[text] = {}
        for end, earliest in automaton.iter(line):
            own[earliest] = own.get(earliest, 0) | 1 << (end - WINDOW + 1)
    return [sum([w for earliest, w in taken[text].items() if earliest < owner]) & bits for owner, bits, text in zip(ids, windows, words)]


def _locate(rows: DataFrame) -> DataFrame:
    """Add ``found`` to segments: their windows that an earlier document of the same anchor and part has too."""
    columns = rows.columns
    own, split, owner, bits, text = (columns.index(c) for c in ("anchor", "part", "id", "windows", "words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def begins(table: pa.Table) -> np.ndarray:
            """The rows at which another anchor or part begins."""
            new = np.ones(len(table), bool)
            anchor, part = table.column(own).to_numpy(), table.column(split).to_numpy()
            new[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])
            return np.flatnonzero(new)

        def done(table: pa.Table) -> Iterator[pa.RecordBatch]:
            first = np.append(begins(table), len(table))
            cuts = np.unique(first[np.searchsorted(first, np.append(np.arange(0, len(table), SHARD), len(table)))])
            columns = [table.column(k).to_pylist() for k in (owner, bits, text)]
            found = [f for a, b in zip(cuts, cuts[1:]) for f in locate(*(c[a:b] for c in columns))]
            yield from table.append_column("found", pa.array(found, pa.int32())).combine_chunks().to_batches()

        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            if sum(map(len, held)) >= SHARD:
                table = pa.Table.from_batches(held).combine_chunks()
                cut = int(begins(table)[-1])
                if cut:  # the last part may go on in the next batch
                    yield from done(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield from done(pa.Table.from_batches(held))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(run, f"{fields}, found int")


def _first_in_splits(rows: DataFrame) -> DataFrame:
    """Of segments (id, starts, windows, words), the windows that an earlier document has too: (id, starts, found).

    Every window is a row with a key of its own, so an anchor that stands in very many contexts stays spread out.
    """
    words = F.split(F.col("words").cast("string"), r"[\t-\r ]+")
    rows = rows.select("id", "starts", "windows", words.alias("words"))
    phrase = lambda k: F.array_join(F.slice("words", k + 1, WINDOW), " ")
    phrases = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), phrase)
    rows = rows.select("id", "starts", "windows", F.posexplode(phrases).alias("k", "phrase")).where(F.getbit("windows", F.col("k")) == 1)
    rows = rows.select("id", "starts", F.expr("shiftleft(1, k)").alias("found"), "phrase", F.xxhash64("phrase").alias("hash"))
    # most windows stand in one document; short hashes tell them before any words are sent
    recurring = rows.groupBy("hash").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select("hash")
    rows = bitfilter.rows_with(rows, "hash", recurring)
    earliest = rows.groupBy("phrase").agg(F.min("id").alias("earliest"))
    return rows.join(earliest, "phrase").where("earliest < id").select("id", "starts", "found")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """For docs (id, text), the windows to remove: (id, starts, found); bit k of found is the window k words after each start."""
    docs = docs.where("id is not null and text is not null")
    anchors = _anchors(docs)
    recurring = anchors.groupBy("anchor").count().where("count > 1")
    recurring = recurring.select("anchor", F.ceil(F.col("count") / SPLIT).cast("int").alias("splits"))
    lists = written(
        anchors.join(recurring, "anchor").groupBy("id").agg(F.collect_list(F.struct("anchor", "splits")).alias("a")), "anchors"
    ).select("id", F.col("a.anchor").alias("anchors"), F.col("a.splits").alias("splits"))
    texts = bitfilter.rows_with(docs, "id", lists.select("id"), bitfilter.bits_for(lists.count())).join(lists, "id").select("id", "text", "anchors", "splits")
    cut = _cut(texts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("splits")))
    once = _locate(cut)
    # of a split anchor, the windows not yet found go on
    left = F.col("windows").bitwiseAND(F.bitwise_not("found"))
    again = (F.col("splits") > 1) & (left != 0)
    once = written(once.select("id", "starts", left.alias("windows"), F.when(again, F.col("words")).alias("words"), "found").where(again | (F.col("found") != 0)), "found-windows")
    twice = _first_in_splits(once.where("words is not null"))
    return once.select("id", "starts", "found").where("found <> 0").unionByName(twice)


def kept_words(text: str | None, cuts: list[dict] | None) -> tuple[list[bytes], int]:
    """The words of a text that no cut covers, and the number of all."""
    words = (text or "").encode().split()
    if not cuts:
        return words, len(words)
    gone = np.zeros(len(words) + 1, np.int64)
    for cut in cuts:
        for bit in range(cut["found"].bit_length()):
            if cut["found"] >> bit & 1:
                for start in cut["starts"]:
                    gone[start + bit] += 1
                    gone[start + bit + WINDOW] -= 1
    return [w for w, g in zip(words, gone.cumsum().tolist()) if not g], len(words)


def _apply(docs: DataFrame, with_cuts: bool) -> DataFrame:
    """(id, kept_text, n_words, n_removed): what is left of the texts of docs (id, text[, cuts])."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                cuts = part.column(2).to_pylist() if with_cuts else [None] * len(part)
                kept = [kept_words(text, cut) for text, cut in zip(part.column(1).to_pylist(), cuts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([b" ".join(words) for words, _ in kept], pa.binary()).cast(pa.string()),
                        pa.array([n for _, n in kept], pa.int64()),
                        pa.array([n - len(words) for words, n in kept], pa.int64()),
                    ],
                    names=["id", "kept_text", "n_words", "n_removed"],
                )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, kept_text string, n_words long, n_removed long")


def _split(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """docs without repeated windows, and the others with their windows in a last column ``_cuts``."""
    windows = repeated_windows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    cuts = written(windows.groupBy("id").agg(F.collect_list(F.struct("starts", "found")).alias("_cuts")), "cuts").withColumnRenamed("id", "_id")
    bits = bitfilter.bits_for(cuts.count())
    probed = bitfilter.probe(docs, id_col, bitfilter.build(cuts.select("_id"), bits=bits), "_cut", bits)
    touched = probed.where("_cut").drop("_cut").join(cuts, F.col(id_col) == F.col("_id"), "left").drop("_id")
    return probed.where("not _cut").drop("_cut"), touched


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every text once repeated passages are removed.

    Returns a row for each input row: the id column, ``kept_text`` (the kept
    words, joined by one space), ``n_words`` and ``n_removed``. Null and empty
    texts have no words. Rows with a null id keep all words and remove none
    elsewhere; rows that repeat an id don't remove each other's words, and
    should have one text.
    """
    rest, touched = _split(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text")
    return _apply(rest, False).unionByName(_apply(touched, True)).withColumnRenamed("id", id_col)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove repeated passages from the texts and leave all other columns as they are.

    A text that loses words has its kept words joined by one space; others
    don't change. A document that loses all its words goes.
    """
    rows, own = numbered(docs, id_col, text_col)
    rest, touched = _split(rows, *own)
    at = rows.columns.index(own[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, cuts in zip(batch.column(at).to_pylist(), batch.column(len(batch.columns) - 1).to_pylist()):
                kept, n = kept_words(text, cuts)
                texts.append(text if len(kept) == n else b" ".join(kept).decode() if kept else None)
            old = batch.column(at).is_valid().to_numpy(zero_copy_only=False)
            new = pa.array(texts, pa.string())
            columns = [new if k == at else c for k, c in enumerate(batch.columns[:-1])]
            keep = pa.array(~old | new.is_valid().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1]).filter(keep)

    return rest.unionByName(touched.mapInArrow(run, rows.schema)).toDF(*docs.columns)
