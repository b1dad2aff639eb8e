"""A Bloom filter of values as a small table of bitmaps, built and probed with built-in functions.

The filter is broadcast. ``bits_for`` gives it 16 bits or more for each value,
so that few other values hit it, up to a bound. A probe that misses is certain;
one that hits may be wrong, the more often the more values there are for each
bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter where the number of values isn't known: bitmaps of 4 KB for each 32,768 bits, 16 MB at the most.
BITS = 1 << 27
#: Bits of the largest filter, 512 MB. With over 500 million values, more than one in twenty others hit it.
MOST_BITS = 1 << 32

_BIT = "getbit(cast(conv(hex(substring({bits}, cast({at} div 8 + 1 as int), 1)), 16, 10) as int), cast({at} % 8 as int)) = 1"


def _positions(value: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(value, F.lit(k)), F.lit(bits)) for k in (1, 2)]


def bits_for(values: int) -> int:
    """The bits of a filter for so many values: under 2% of other values hit it, until it reaches ``MOST_BITS``."""
    return min(MOST_BITS, max(1 << 15, 1 << (16 * values - 1).bit_length() if values else 0))


def build(values: DataFrame, repeated: bool = False, bits: int = BITS) -> DataFrame:
    """The filter of a one-column DataFrame: (bucket, bits).

    With ``repeated`` only positions that more than one row hits are set, so a
    value that misses stands in one row at most.
    """
    hits = values.select(F.explode(F.array(*_positions(values[0], bits))).alias("position")).groupBy("position").count()
    if repeated:
        hits = hits.where("count > 1")
    return hits.groupBy(F.expr("bitmap_bucket_number(position)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(position))").alias("bits")
    )


def probe(df: DataFrame, value: str, found: DataFrame, name: str, bits: int = BITS) -> DataFrame:
    """Add a boolean column ``name``: whether the column ``value`` hits the filter."""
    kept, tests = df.columns, []
    for k, position in enumerate(_positions(F.col(value), bits)):
        part = F.broadcast(found.select(F.col("bucket").alias(f"_bucket{k}"), F.col("bits").alias(f"_bits{k}")))
        df = df.withColumn(f"_at{k}", position)
        df = df.join(part, F.expr(f"bitmap_bucket_number(_at{k})") == F.col(f"_bucket{k}"), "left")
        tests.append(F.coalesce(F.expr(_BIT.format(bits=f"_bits{k}", at=f"bitmap_bit_position(_at{k})")), F.lit(False)))
    return df.select(*[F.col(f"`{c}`") for c in kept], (tests[0] & tests[1]).alias(name))


def rows_with(df: DataFrame, column: str, values: DataFrame, bits: int = BITS) -> DataFrame:
    """The rows whose column is among values (one column), and a few others.

    Put before a join on that column, it lets only such rows be shuffled.
    """
    return probe(df, column, build(values, bits=bits), "_wanted", bits).where("_wanted").drop("_wanted")
