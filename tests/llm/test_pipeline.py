"""The corpus pipeline's stages on made-up documents with nulls, copies, shared passages and clashing column names."""

import random

import corpus_pipeline
from transitloom.llm import bitfilter
from transitloom.llm.frames import send_package

GOOD = [a + b for a in "ba ce di fo gu ha je ki".split() for b in "na re si to vu xa".split()]
BAD = [w[::-1] + "q" for w in GOOD]


def made_up_rows():
    pick = random.Random(12)
    line = lambda words, n: [pick.choice(words) for _ in range(n)]
    passage, near = line(GOOD, 60), line(GOOD, 200)
    texts = [line(GOOD, pick.randint(30, 90)) for _ in range(150)] + [line(BAD, pick.randint(30, 90)) for _ in range(100)]
    labels = [1] * 150 + [0] * 100
    texts += [near] * 3 + [["changed" if at == 40 * k else w for at, w in enumerate(near)] for k in range(1, 5)]
    texts += [line(GOOD, 20) + passage + line(GOOD, 20) for _ in range(5)]
    texts = [" ".join(t) for t in texts] + [None, "", "", "word"]
    rows = [(k, t, "xx", "s", len(t or ""), f"i{k}", True, None) for k, t in enumerate(texts)]
    return [*rows, (None, " ".join(line(GOOD, 50)), None, None, None, None, None, None)], list(enumerate(labels))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _cut boolean, _gone string"


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    send_package(spark)
    rows, labels = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [{r.doc_id for r in docs.collect()}]
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0, name
        made = stage(spark, docs, str(tmp_path))
        made.write.parquet(f"{tmp_path}/{k}")
        if k < 4:
            assert made.columns == docs.columns
            docs = spark.read.schema(docs.schema).parquet(f"{tmp_path}/{k}")
            kept.append({r.doc_id for r in docs.where("_id is null or _id = concat('i', doc_id)").collect()})
    quality, exact, near, passages = kept[1:]
    assert set(range(150)) - quality == set() and not quality & set(range(150, 250))
    assert exact & set(range(250, 257)) == {252, 253, 254, 255, 256} and near & set(range(250, 257)) == {252}
    assert len(passages & set(range(257, 262))) == 5 and {r.n_chars < 400 for r in docs.where("doc_id between 258 and 261").collect()} == {True}
    pieces = spark.read.parquet(f"{tmp_path}/4")
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == passages


def test_few_rows_pass_the_filter_by_chance(spark):
    """A filter of the size that its values need, and one that is much too small."""
    values = spark.range(20_000).selectExpr("cast(id as string) as v")
    for bits, most in ((bitfilter.bits_for(20_000), 0.05), (1 << 15, 1.0)):
        passed = bitfilter.probe(values, "v", bitfilter.build(values, repeated=True, bits=bits), "hit", bits)
        assert passed.where("hit").count() <= most * 20_000
        doubled = bitfilter.build(values.union(values.where("v < '2'")), repeated=True, bits=bits)
        assert bitfilter.probe(values, "v", doubled, "hit", bits).where("v < '2' and not hit").count() == 0
    assert bitfilter.bits_for(0) == 1 << 15 and bitfilter.bits_for(10**12) == bitfilter.MOST_BITS
