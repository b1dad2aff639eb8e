"""The corpus pipeline: from raw documents to training sequences.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor costs no more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.llm import exact_duplicates, near_duplicates, packing, passages, quality
from transitloom.llm.frames import send_package, written
from transitloom.llm.queries import table, tokenizer_file


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier bad text than good, by a classifier fitted to the labelled ones."""
    send_package(spark)
    return quality.accepted(docs, quality.fit(docs, table(spark, sf_dir, "labels"), "quality"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.remove_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    send_package(spark)
    return near_duplicates.remove_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has."""
    send_package(spark)
    return passages.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into unpadded training sequences of token ids."""
    send_package(spark)
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
