"""Sharding: cut an ordered corpus into shards so that the largest is as small as can be.

Rows with equal texts form a group that is never split. The groups lie in the
order of a hash of their text, and each shard takes a run of them. The smallest
capacity for which the greedy fill needs no more than the wanted number of
shards is found by binary search; the cuts of that fill are the shards.

The driver never sees all groups. It searches over the sizes of hash ranges,
which gives bounds for the best capacity and shows in which few ranges a cut
can fall. Only those are split into finer ranges, until each range that
matters is one group and the bounds meet.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitloom.llm.frames import written

#: Hash ranges at first, and the parts of each range that is split further, as powers of two.
FIRST_BITS, MORE_BITS = 14, 8
#: Rows of a shard are numbered in so many independent parts.
SLOT_PARTS = 4096


def greedy_cuts(ends: list[int], capacity: int) -> list[int]:
    """Fill shards from the left with items that end at these running totals; returns the items taken up to each cut."""
    cuts, taken, total = [], 0, 0
    while taken < len(ends):
        taken = bisect_right(ends, total + capacity, taken)
        if cuts and taken == cuts[-1] or not taken:
            raise ValueError("an item is larger than the capacity")
        cuts.append(taken)
        total = ends[taken - 1]
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity for which contiguous items fit into so many shards."""
    ends = list(accumulate(sizes))
    low, high = max([1, *sizes, -(-sum(sizes) // shards)]), max(1, sum(sizes))
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(greedy_cuts(ends, middle)) <= shards else (middle + 1, high)
    return low


def _doubtful(ranges: list[tuple[int, int, int, int]], shards: int, low: int, high: int) -> list[int]:
    """The ranges of several groups in which a cut of the best fill may fall.

    With a capacity between low and high, cut j lies between the cut of a fill
    that stops short of a range that it can't take whole and the cut of one
    that takes parts of ranges.
    """
    ends = list(accumulate(r[2] for r in ranges))
    found: set[int] = set()
    least = most = 0
    for _ in range(shards):
        if least >= ends[-1]:
            break
        k = bisect_right(ends, least + low)
        least = ends[k - 1] if k and ends[k - 1] > least else least
        most = min(most + high, ends[-1])
        found.update(range(bisect_right(ends, least), min(bisect_left(ends, most) + 1, len(ends))))
    return [k for k in sorted(found) if ranges[k][3] > 1]


def shard_bounds(groups: DataFrame, shards: int) -> list[int]:
    """The first hash of every shard but the first, for ``groups`` of (key long, size long), one row a group.

    The largest shard is as small as runs of whole groups allow.
    """

    def sizes(rows: DataFrame, bits: int) -> list[tuple[int, int, int, int]]:
        """(first key of the range, bits, total size, groups) in key order."""
        first = F.shiftleft(F.shiftright("key", 64 - bits), 64 - bits) if bits < 64 else F.col("key")
        summed = rows.groupBy(first.alias("first")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        return sorted((r["first"], bits, r["size"], r["n"]) for r in summed.collect())  # as many rows as ranges

    ranges = sizes(groups, FIRST_BITS)
    while ranges:
        high = smallest_capacity([r[2] for r in ranges], shards)
        low = max([-(-sum(r[2] for r in ranges) // shards), *(r[2] for r in ranges if r[3] == 1)])
        split = [ranges[k] for k in _doubtful(ranges, shards, low, high)] if low < high else []
        if not split:
            ends = list(accumulate(r[2] for r in ranges))
            return [ranges[k][0] for k in greedy_cuts(ends, high)[:-1]]
        finer = []
        for bits in sorted({r[1] for r in split}):
            shift = 64 - bits
            wanted = [r[0] for r in split if r[1] == bits]
            rows = groups.where(F.shiftleft(F.shiftright("key", shift), shift).isin(wanted))
            finer += sizes(rows, min(64, bits + MORE_BITS))
        ranges = sorted([r for r in ranges if r not in set(split)] + finer)
    return []


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of the shards, balanced by bytes.

    A row weighs its text's UTF-8 bytes plus 1 (null text: 1). Returns a row
    for each input row: the id column, ``size``, ``text_crc32``, ``shard`` from
    0, and ``slot``, the row's place in its shard, from 0 without gaps. Rows
    with equal texts share a shard, so one text that holds much of the corpus
    makes one large shard. With fewer groups than shards some stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(
        docs.select(
            F.col(id_col).alias("_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "shard-sizes",
    )
    groups = written(rows.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    shard = sum([(F.col("key") >= first).cast("int") for first in shard_bounds(groups, shards)], F.lit(0))
    # a part of a shard has whole ids, not whole texts, as one text may have very many rows
    placed = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("_id", "key"), F.lit(SLOT_PARTS)).cast("int"))
    return numbered(placed).select(F.col("_id").alias(id_col), "size", "text_crc32", "shard", "slot")


def numbered(placed: DataFrame) -> DataFrame:
    """Add ``slot``: the row's place in its shard, part after part."""
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))  # at most shards x SLOT_PARTS rows
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "part").orderBy("_id", "key")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "part"])
        .withColumn("slot", (F.col("offset") + F.col("place")).cast("long"))
    )
