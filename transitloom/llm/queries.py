"""Jobs that run the corpus operators over the tables of a folder.

Each takes ``(spark, sf_dir)`` and reads whole tables, ``<sf_dir>/<table>.parquet``.
Where an operator returns texts or token ids, the job returns their digests.
Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.llm import (
    bpe,
    exact_duplicates,
    extraction,
    licenses,
    near_duplicates,
    neighbours,
    packing,
    passages,
    periodic_runs,
    quality,
    sharding,
    toxicity,
)
from transitloom.llm.frames import send_package


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    send_package(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The lower-casing tokenizer with word ends."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as unpadded training sequences, a row for each piece."""
    pieces = packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = bpe.encode_documents(table(spark, sf_dir, "documents"), tokenizer_file())
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = sharding.shard_documents(table(spark, sf_dir, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the one that stays of those with its text."""
    return exact_duplicates.duplicate_groups(table(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document its group of near copies, by runs of two words and a similarity of 0.8."""
    return near_duplicates.near_duplicate_groups(table(spark, sf_dir, "documents"), words=2, percent=80)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stays once passages of earlier documents are removed, and a digest of what stays."""
    kept = passages.without_repeats(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _held_out(folds: int, held: int) -> Column:
    """Whether a document's label is kept from the models: the CRC-32 of its id as text leaves ``held``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held, F.lit(False))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's chance of being good text; the labels of a quarter of the documents are held out."""
    docs, held = table(spark, sf_dir, "documents"), _held_out(4, 2)
    model = quality.fit(docs, table(spark, sf_dir, "labels").where(~held), "quality")
    scores = quality.score(docs, model)
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's chance of being toxic; the labels of a fifth of the documents are held out."""
    docs, held = table(spark, sf_dir, "documents"), _held_out(5, 0)
    model = toxicity.fit(docs, table(spark, sf_dir, "labels").where(~held), "toxic")
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth."""
    vectors = table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def main_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extraction.extract(table(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that every document names or whose notices it holds."""
    found = licenses.find_licenses(table(spark, sf_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        joined(F.col("names.label")).alias("base_labels"),
        joined(F.concat("names.label", "notices.label")).alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed")
    return rows.select(
        "doc_id",
        "n_runs",
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
