"""Exact de-duplication: a Bloom filter finds texts that may repeat, and only those rows are shuffled.

The first pass hashes every text to two positions of a bit field and keeps the
positions that more than one row hits. They are the filter: a text can have an
equal only if both its positions are in it. The second pass probes the filter
where the rows lie; most rows miss it and pass straight through. The rows that
hit are grouped by the SHA-256 of their text, so a false hit of the filter
costs a little work and never changes the result. Very common texts are looked
up where their rows lie: there can only be few of them, however many rows.

Texts are equal when they are the same after lower-casing A-Z; null counts as
the empty text, and empty texts are equal. Of equal texts the row with the
largest id stays (a null id is the smallest). Everything here is built-in
column expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm import bitfilter
from transitloom.llm.frames import written

#: Texts with more than one in so many rows are very common; there are fewer of them than this.
COMMON = 1000


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def may_repeat(docs: DataFrame, digest: str, total: int | None = None) -> DataFrame:
    """Add ``may_repeat``: false means that no other row has this digest. ``total`` is the number of rows, if known."""
    bits = bitfilter.bits_for(docs.count() if total is None else total)
    return bitfilter.probe(docs, digest, bitfilter.build(docs.select(digest), repeated=True, bits=bits), "may_repeat", bits)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row whether it stays.

    Returns a row for each input row: the id column, ``keep_id`` (the id that
    stays of its group), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text). Repeated rows with one id and text share a decision. No
    rows give no rows; other columns of the input don't matter.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    rows = written(rows, "text-digests")  # so that the texts are read and hashed once
    total = rows.count()
    rows = may_repeat(rows, "text_sha256", total)
    alone = rows.where(~F.col("may_repeat")).select("_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    doubtful = rows.where("may_repeat").drop("may_repeat")
    groups = written(doubtful.groupBy("text_sha256").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size")), "text-groups")
    common = F.broadcast(groups.where(F.col("group_size") * COMMON > total))
    columns = ["_id", "keep_id", "group_size", "text_sha256"]
    many = doubtful.join(common, "text_sha256").select(columns)
    few = doubtful.join(common, "text_sha256", "left_anti").join(groups.where(F.col("group_size") * COMMON <= total), "text_sha256").select(columns)
    return alone.unionByName(many).unionByName(few).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def remove_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of equal texts, with all its columns as they are.

    The row with the largest id stays; of repeated rows with that id any one.
    """
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.sha2(normalised(F.col(text_col)), 256).alias("digest"))
    rows = may_repeat(rows, "digest")
    one = rows.where("may_repeat").groupBy("digest").agg(F.max_by("row", F.struct(f"row.{id_col}")).alias("row"))
    return rows.where(~F.col("may_repeat")).select("row").unionByName(one.select("row")).select("row.*")
