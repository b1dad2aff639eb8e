"""License scan on made-up texts, against comparing every block with every notice."""

import random
import re

import pytest

from transitloom.llm import licenses
from transitloom.llm.frames import send_package

NOTICES = [("long", " ".join(f"n{k % 17}x{k % 5}" for k in range(30))), ("short", "made up notice, text 1.0"), ("other", "made up NOTICE text 2")]
NAMES = [("short", "up notice"), ("é", "Café Général")]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def pairs(w):
    return set(zip(w, w[1:]))


def plain(text, share):
    """Names by place, and notices by block."""
    w, step = words(text), max(len(words(t)) for _, t in NOTICES + NAMES)
    names = sorted((k, label) for label, t in NAMES for k in range(len(w)) if w[k : k + len(words(t))] == words(t))
    found = []
    for start in range(0, len(w), step):
        block = pairs(w[start : start + 2 * step])
        for label, t in NOTICES:
            held = len(block & pairs(words(t))) / len(pairs(words(t)))
            if held >= share:
                found.append((label, start, min(2 * step, len(w) - start), held))
    return len(w), names, sorted(found)


def texts():
    pick, out = random.Random(3), [None, "", "one", "Café général GÉNÉRAL", "up-notice up notice", "a\x00b_c\tmade  UP notice"]
    for _ in range(150):
        parts = []
        for _ in range(pick.randint(1, 8)):
            source = words(pick.choice(NOTICES + NAMES)[1])
            cut = source[pick.choice([0, 0, 1]) : len(source) - pick.choice([0, 0, 1, 3])]
            parts += [w if pick.random() > 0.03 else "changed" for w in cut] + [f"w{pick.randrange(9)}" for _ in range(pick.randrange(40))]
        out.append(pick.choice(" \n,").join(parts))
    return out


@pytest.mark.parametrize("share", [0.5, 0.8, 1.0])
def test_every_block_and_place_is_found(spark, share):
    send_package(spark)
    rows = [(k if k else None, t, "x") for k, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Names string").repartition(3)
    got = {
        r.doc_id: (r.n_words, [(n.start, n.label) for n in r.names], sorted(tuple(n) for n in r.notices))
        for r in licenses.find_licenses(docs, NOTICES, NAMES, share).collect()
    }
    want = {doc_id: plain(text, share) for doc_id, text, _ in rows}
    assert got == want and sum(len(f) for _, _, f in want.values()) > 50


def test_common_notices_get_their_own_label_only(spark):
    send_package(spark)
    docs = spark.createDataFrame(list(enumerate(text for _, text in licenses.NOTICES)), "doc_id long, text string")
    for row in licenses.find_licenses(docs).collect():
        assert {n.label for n in row.notices} == {licenses.NOTICES[row.doc_id][0]}
    assert licenses.find_licenses(docs.where("false")).count() == 0
    assert licenses.find_licenses(docs, notices=(), names=()).where("size(notices) + size(names) > 0").count() == 0
