"""Lyndon words and periodic runs against their definitions, on made-up sequences."""

import random

import numpy as np

from transitloom.llm import periodic_runs
from transitloom.llm.frames import send_package


def plain_lyndon(s):
    smallest = lambda w: all(w < w[k:] for k in range(1, len(w)))
    return [max(j - i for j in range(i + 1, len(s) + 1) if smallest(s[i:j])) for i in range(len(s))]


def plain_runs(s, least, exponent):
    found = []
    for p in range(1, len(s) // exponent + 1):
        i = 0
        while i + p < len(s):
            j = i
            while j + p < len(s) and s[j] == s[j + p]:
                j += 1
            w = s[i : j + p]
            if len(w) >= max(least, exponent * p) and not any(w[q:] == w[:-q] for q in range(1, p)):
                found.append((i, len(w), p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequences(count):
    pick = random.Random(5)
    for _ in range(count):
        s = []
        for _ in range(pick.randint(0, 7)):
            s += [pick.randrange(3) for _ in range(pick.randint(1, 5))] * pick.randint(1, 7)
        yield s


def test_longest_lyndon_words():
    for s in sequences(400):
        s = s[:25]
        assert periodic_runs.lyndon_lengths(s) == plain_lyndon(s)


def test_runs_match_their_definition():
    for s in sequences(400):
        for least, exponent in ((3, 2), (6, 4), (4, 3)):
            assert periodic_runs.find_runs(np.array(s, np.int64), least, exponent) == plain_runs(s, least, exponent)


def test_texts_keep_one_period(spark):
    send_package(spark)
    rows = [(None, None), (1, ""), (2, "go " * 6), (3, "go " * 5), (4, "a\tb\na b  a b a b Ü"), (4, "x " + "un deux trois " * 4000 + "y y")]
    rows += [(10 + k, " ".join(f"w{c}" for c in s)) for k, s in enumerate(sequences(200))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, RUNS string").repartition(3)
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect())
    want = []
    for doc_id, text in rows:
        w = (text or "").split()
        runs = plain_runs(w, 6, 4) if len(w) < 5000 else [(1, 12000, 3)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((str(doc_id), len(w), runs, " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert got == sorted(want)
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0
