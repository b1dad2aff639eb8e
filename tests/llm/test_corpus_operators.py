"""Corpus operators on small made-up rows: against plain versions, round trips and odd input."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from transitloom.llm import bpe, exact_duplicates, extraction, near_duplicates, neighbours, packing, passages, quality, sharding, toxicity
from transitloom.llm.blocks import blocks_of
from transitloom.llm.frames import send_package
from transitloom.llm.words import ngrams, words_of

SCHEMA = "doc_id long, text string, Kept string, group_size string"
WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "na re si to vu xa ye zi".split()]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_up_texts() -> list[tuple]:
    """Documents with copies, near copies, a shared passage, null and empty texts and a null id."""
    pick = random.Random(4)
    line = lambda n: [pick.choice(WORDS) for _ in range(n)]
    base, passage = line(120), line(30)
    near = [[w if pick.random() > 0.01 else "changed" for w in base] for _ in range(12)]
    texts = [base, base, *near, *([*line(20), *passage, *line(pick.randint(0, 60))] for _ in range(15)), *(line(n) for n in (1, 2, 12, 13, 5000))]
    rows = [(k, " ".join(t), "x", None) for k, t in enumerate(texts)]
    return [*rows, (900, None, None, None), (901, "", None, None), (902, "Ab Cd", None, None), (903, "aB\tcd", None, None), (904, "aB cD", None, None), (None, "null id here", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    send_package(spark)
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("common", [1, 1000])
def test_exact_duplicates_match_plain_grouping(docs, nothing, monkeypatch, common):
    """With 1, no text is very common; with 1000, each text of this small table is."""
    monkeypatch.setattr(exact_duplicates, "COMMON", common)
    groups: dict[str, list] = {}
    for doc_id, text, *_ in made_up_texts():
        groups.setdefault(lower(text), []).append(doc_id)
    for row in exact_duplicates.duplicate_groups(docs).collect():
        own = next(g for g in groups.values() if row.doc_id in g)
        assert (row.keep_id, row.group_size) == (max(own, key=lambda x: -1 if x is None else x), len(own))
    kept = exact_duplicates.remove_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_duplicates.duplicate_groups(nothing).count() == exact_duplicates.remove_duplicates(nothing).count() == 0


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_match_all_pairs(docs, nothing, n):
    sets = {}
    for doc_id, text, *_ in made_up_texts():
        w = words(lower(text))
        sets[doc_id] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    component = {d: d for d in sets}
    for _ in sets:  # the smallest id spreads along links
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.near_duplicate_groups(docs, n).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), component[d]) for d in sets}
    assert near_duplicates.near_duplicate_groups(nothing, n).count() == 0


def test_links_across_components_of_one_pivot_are_found(spark, docs):
    """Every pair of a pivot's group that still lies in two components is compared."""
    rows = docs.selectExpr("doc_id as id", "text").where("id between 1 and 13")
    classes = near_duplicates._sketches(rows, 2).select("id", "minima")
    pairs = spark.createDataFrame([(k, 1) for k in range(2, 14)], "a long, b long")
    none = spark.createDataFrame([], "node long, component long")
    links = {(r.a, r.b) for r in near_duplicates._across(pairs, none, classes, rows, 2, 80).collect()}
    assert links and all(1 not in link for link in links)


def test_pages_of_one_template_are_no_near_copies(spark):
    """Two thousand made-up pages share over half of their words; only the planted near copies are linked."""
    send_package(spark)
    pick = random.Random(8)
    template = pick.choices(WORDS, k=120)
    pages = [template + pick.choices(WORDS, k=60) for _ in range(2000)]
    for k in range(0, 2000, 100):  # the last word differs
        pages[k + 50] = [*pages[k][:-1], "other"]
    rows = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(pages)], "doc_id long, text string").repartition(4)
    found = near_duplicates.near_duplicate_groups(rows).where("not kept").collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(k + 50, k) for k in range(0, 2000, 100)}


@pytest.mark.parametrize("split", [2, 5000])
def test_repeated_passages_match_plain_search(docs, nothing, monkeypatch, split):
    monkeypatch.setattr(passages, "SPLIT", split)
    texts = {d: words(t) for d, t, *_ in made_up_texts()}
    first: dict[tuple, int] = {}
    for d in sorted(d for d in texts if d is not None):
        for k in range(len(texts[d]) - 12):
            first.setdefault(tuple(texts[d][k : k + 13]), d)
    for row in passages.without_repeats(docs).collect():
        own, gone = texts[row.doc_id], set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < row.doc_id:
                gone |= set(range(k, k + 13))
        assert row.kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
    assert passages.remove_repeats(docs).columns == docs.columns
    assert passages.without_repeats(nothing).count() == 0


def test_common_run_in_very_many_contexts(spark):
    """More different words stand around one run than there are characters; only the one copied text loses words."""
    send_package(spark)
    pick = random.Random(6)
    runs = [" ".join(pick.choices(WORDS, k=5)) for _ in range(20_000)]
    run = min(runs, key=lambda r: int(ngrams(words_of(np.frombuffer(r.encode(), np.uint8), np.array([0, len(r)])).hashes(), 5)[0]))
    side = lambda name: f"array_join(transform(sequence(1, 8), k -> concat('{name}', id % 69999, '_', k)), ' ')"
    texts = spark.range(70_000).selectExpr("id as doc_id", f"concat_ws(' ', {side('a')}, '{run}', {side('b')}) as text")
    found = passages.without_repeats(texts).where("n_removed > 0").collect()
    assert [(r.doc_id, r.n_words, r.n_removed) for r in found] == [(69_999, 21, 21)]


def test_segments_with_more_words_than_characters():
    many = b" ".join(b"%d" % k for k in range(1_050_000))
    shared = b" ".join(b"%d" % k for k in range(1_049_000, 1_049_013))
    assert passages.locate([1, 2], [1, 1], [many, shared]) == [0, 1]


def test_shards_are_as_small_as_can_be(docs, nothing):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.shard_documents(nothing, 4).count() == 0


def test_smallest_capacity_matches_trying_all():
    pick = random.Random(1)
    for _ in range(100):
        sizes, shards = [pick.randint(1, 9) for _ in range(pick.randint(1, 12))], pick.randint(1, 4)
        fits = next(c for c in range(max(sizes), sum(sizes) + 1) if len(sharding.greedy_cuts(list(np.cumsum(sizes).tolist()), c)) <= shards)
        assert sharding.smallest_capacity(sizes, shards) == fits


def test_encoding_equals_the_tokenizers_library():
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(TOKENIZER)
    own = bpe.Encoder(TOKENIZER)
    for text in ["", "It's 2024, isn't IT?", "<|endoftext|>x y<|endoftext|>", "ΟΣ café é 漢字 \U0001f600", "ab" * 300, "a\x1cb \x85c", "\U0001fae9 q'S x\U0001fae9", "a " * 3 + "b" * 101]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_pieces_cover_each_document(docs, nothing):
    pieces = packing.pack_documents(docs, TOKENIZER, 256).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for doc_id in {p.doc_id for p in pieces}:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) == own[0].doc_tokens and all(p.length & (p.length - 1) == 0 for p in own)
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0


def test_classifiers_learn_made_up_labels(spark, docs, nothing):
    pick = random.Random(2)
    rows = []
    for k in range(400):
        bad = k % 2
        text = [pick.choice(WORDS) for _ in range(40)]
        rows.append((k, " ".join([*text, "idiot", *text[:3]] if bad else text), " ".join(w + "$$" * bad for w in text), bad))
    labelled = spark.createDataFrame(rows, "doc_id long, insult string, noise string, bad int")
    model = quality.fit(labelled.selectExpr("doc_id", "noise as text"), labelled, "bad", 300)
    scores = {r.doc_id: r.score for r in quality.score(labelled, model, text_col="noise").collect()}
    assert np.mean([(scores[k] >= 0.5) == bad for k, _, _, bad in rows]) > 0.97
    model = toxicity.fit(labelled.selectExpr("doc_id", "insult as text"), labelled, "bad", 300)
    scores = {r.doc_id: r.score for r in toxicity.score(labelled, model, text_col="insult").collect()}
    assert np.mean([(scores[k] >= 0.5) == bad for k, _, _, bad in rows]) > 0.97
    disguised = labelled.where("bad = 1").selectExpr("doc_id", "replace(insult, 'idiot', '1diot') as text")
    assert toxicity.score(disguised, model).where("score >= 0.5").count() > 0.97 * 200
    assert toxicity.score(docs, model).count() == docs.count() and quality.score(nothing, quality.fit(nothing, labelled, "bad")).count() == 0


def test_matcher_finds_misspelled_stems():
    match = toxicity.Matcher({"worthless": 4.0, "scum": 3.0}).match
    assert match("Worthless!!") == (4.0, 0.0) and match("worthlessness") == (4.0, 0.0)
    assert match("wortless") == match("worthhless") == match("w*rthless") == (0.0, 4.0)
    assert match("scum") == (3.0, 0.0) and match("scam") == match("worth") == (0.0, 0.0)


def test_matcher_finds_changed_first_letters_and_parts_after_signs():
    """The spellings are made up for the test."""
    match = toxicity.Matcher({"idiot": 4.0, "abruti": 4.0, "imbécile": 4.0, "loser": 4.0}, frozenset({"closer"})).match
    assert match("1diot") == match("ldiot") == match("xidiot") == match("you-1diot") == (0.0, 4.0)
    assert match("d'abruti") == match("l’imbécile") == match("you-idiot") == (4.0, 0.0)
    assert match("closer") == (0.0, 0.0) and match("l0ser") == (0.0, 4.0)


def test_matcher_finds_stems_inside_words():
    """The words are made up for the test."""
    match = toxicity.Matcher({"idiot": 4.0, "scum": 3.0}, frozenset({"idiotikon", "schwyzeridiotikon"})).match
    assert match("Vollidiot") == match("这是idiot文本" * 3) == (0.0, 4.0)
    assert match("locuscumulus") == match("schwyzeridiotikon") == (0.0, 0.0)


def test_only_classes_apart_from_the_most_common_component_are_compared_again(spark, monkeypatch):
    """The pivot is in no component, so most of its group would be compared with all of it."""
    send_package(spark)
    tables = {}
    monkeypatch.setattr(near_duplicates, "written", lambda df, name: tables.setdefault(name, df.localCheckpoint()))
    kinds = "id long, "
    pairs = spark.createDataFrame([(k, 0) for k in range(1, 41)], "a long, b long")
    found = spark.createDataFrame([(k, 1) for k in range(1, 40)], "node long, component long")
    text = " ".join(WORDS[:60])
    minima = near_duplicates.signatures(list(near_duplicates.shingle_sets(pa.array([text]), 5)))[0].tobytes()
    classes = spark.createDataFrame([(k, minima) for k in range(41)], kinds + "minima binary")
    docs = spark.createDataFrame([(k, text) for k in range(41)], kinds + "text string")
    monkeypatch.setattr(near_duplicates, "PROBE", 1)
    links = near_duplicates._across(pairs, found, classes, docs, 5, 80).collect()
    assert [r.a for r in links] == [40] and 1 <= links[0].b < 40
    assert tables["possible-links"].where("probe").count() == 1


def test_neighbours_among_vectors_of_several_lengths(spark):
    pick = np.random.default_rng(6)
    rows = [(k, pick.normal(size=(3, 5, 8)[k % 3]).tolist()) for k in range(90)] + [(200, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 10 = 0"), 4).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    want = {}
    for q, x in rows[::10]:
        others = [(-np.dot(x, y), k) for k, y in rows if k != q and len(y) == len(x)]
        if others:
            want[q] = [k for _, k in sorted(others)[:4]]
    assert found == want and len(want) == 9


def test_neighbours_are_found(spark, nothing):
    random_rows = np.random.default_rng(3).normal(size=(600, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(random_rows)] + [(k, random_rows[0].tolist()) for k in range(600, 640)]
    odd = [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()
    x, hits = np.array([v for _, v in rows]), 0
    for query in range(0, 640, 20):
        products = (x * x[query]).sum(1)
        best = [k for k in np.lexsort((np.arange(640), -products)) if k != query][:10]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 10 * 32
    assert neighbours.nearest(vectors.where("false"), vectors, 10).count() == 0


def test_neighbours_are_found_beside_many_copies(spark, monkeypatch):
    """Most vectors are copies, whose neighbours are at no distance; the others' neighbours are found too."""
    monkeypatch.setattr(neighbours, "BLOCK", 8)
    pick = np.random.default_rng(8)
    x = np.concatenate((np.repeat(pick.normal(size=(30, 8)), 40, axis=0), pick.normal(size=(600, 8))))
    x /= np.sqrt((x**2).sum(1))[:, None]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found, hits = neighbours.nearest(vectors, vectors.where("vec_id >= 1200 and vec_id % 10 = 0"), 10).collect(), 0
    for query in range(1200, 1800, 10):
        products = (x * x[query]).sum(1)
        products[query] = -np.inf
        hits += sum(r.score >= np.sort(products)[-10] - 1e-9 for r in found if r.query_id == query)
    assert hits >= 0.9 * 10 * 60


def test_queries_without_near_neighbours_visit_few_cells(spark, monkeypatch):
    """Smaller cells would not leave out more vectors here; where neighbours are near, they do."""
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    pick = np.random.default_rng(10)
    far, centres = pick.normal(size=(4000, 32)), pick.normal(size=(200, 32))
    near = np.repeat(centres, 20, axis=0) + 0.001 * far
    sizes = []
    for x in (far, near):
        x = x / np.sqrt((x**2).sum(1))[:, None]
        grid = neighbours.fit_grid(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "id long, v array<double>"), 10)
        reach = grid.reaches(np.arange(50), x[:50])
        assert np.mean([len(grid.probes(at[0], r)) for at, r in zip(grid.places(x[:50], True), reach)]) < 30
        sizes.append(grid.factors.shape[1])
    assert sizes[0] < sizes[1]


def test_every_query_gets_all_its_neighbours(spark):
    """Also in tables of few vectors, and where one long vector moves all others into one cell."""
    x = np.random.default_rng(9).normal(size=(300, 8))
    x[0] *= 1000
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    for rows, expected in ((vectors, 20), (vectors.where("vec_id between 1 and 12"), 11)):
        counts = {r.query_id: r["count"] for r in neighbours.nearest(rows, rows, 20).groupBy("query_id").count().collect()}
        assert counts == {r.vec_id: expected for r in rows.collect()}


def test_main_text_leaves_the_rest_of_a_page_out():
    """The page is made up for the test."""
    network = extraction.train(WORDS)
    page = (
        "<html><head><title>x</title></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
        "<article><h1>A title</h1><p>First &amp; <i>fore</i>most.<p>Second\n part.</article><div id=comments><p>I agree with all of it.</p></div>"
        "<script>var a='</p>';</script><footer>Copyright</footer></body></html>"
    )
    assert extraction.main_texts([page, None, ""], network) == ["A title First & foremost. Second part.", "", ""]


def test_head_ends_without_its_closing_tag():
    """The pages are made up for the test."""
    texts = lambda page: [b.text for b in blocks_of(page)]
    assert texts("<html><head><title>x</title><p>Text") == ["Text"]
    assert texts("<head><meta charset=utf-8><style>p {}</style>\n Plain <b>text</b>") == ["Plain text"]
    assert texts("<head><noscript><p>Hidden</p></noscript><title>x</title></head><body><p>Text") == ["Text"]


def test_formulas_are_shown_without_their_source():
    """The page is made up for the test."""
    page = "<p>So <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='application/x-tex'>x = 2</annotation></semantics></math> holds."
    assert [b.text for b in blocks_of(page)] == ["So x=2 holds."]
