"""Timetable documents: JSON entries of ``trip_id`` and an ordered ``stops`` list.

Documents are written as JSON Lines, one folder per group (``group=<g>/``),
so a group is written by as many tasks as hold its rows and no group has to
fit in one task. Readers take a declared schema, so nothing is inferred and
a document of the viewer's array form (one JSON array per file) reads the
same way with ``multiline=True``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

CALL_TYPE = T.StructType([T.StructField("stop", T.StringType()), T.StructField("time", T.StringType())])

# One timetable entry as the documents hold it.
TIMETABLE_ENTRY_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.StringType()), T.StructField("stops", T.ArrayType(CALL_TYPE))]
)

# The table of loaded entries: each with its network and, for a bus, its line.
TIMETABLE_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("stops", T.ArrayType(CALL_TYPE)),
    ]
)


def read_timetable_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The table of timetable entries with its declared schema: other columns are left out, an absent one is null."""
    return spark.read.schema(TIMETABLE_ENTRIES_SCHEMA).parquet(f"{folder.rstrip('/')}/timetable_entries.parquet")


def read_timetable_documents(
    spark: SparkSession,
    paths: str | Sequence[str],
    multiline: bool = False,
    group_column: str | None = None,
) -> DataFrame:
    """Read timetable documents with the declared entry schema.

    ``multiline`` reads files that each hold one JSON array of entries.
    When the documents were written per group, pass ``group_column`` to get
    the group back as a text column (never inferred as a number).
    """
    schema = TIMETABLE_ENTRY_SCHEMA
    if group_column:
        schema = T.StructType(list(schema.fields) + [T.StructField(group_column, T.StringType())])
    reader = spark.read.schema(schema).option("multiLine", multiline).option("mode", "PERMISSIVE")
    return reader.json(list(paths) if not isinstance(paths, str) else paths)


def write_timetable_documents(df: DataFrame, path: str, group_column: str) -> None:
    """Write one document per group under ``path``, replacing what was there.

    Entries with a null trip id are not written; a null ``stops`` list is
    written as an empty list. Calls keep their order.
    """
    entries = df.where(F.col("trip_id").isNotNull()).select(
        F.col(group_column),
        F.col("trip_id"),
        F.coalesce(F.col("stops"), F.array().cast(T.ArrayType(CALL_TYPE))).alias("stops"),
    )
    entries.write.mode("overwrite").partitionBy(group_column).option("ignoreNullFields", False).json(path)


def count_entries(entries: DataFrame, *groups: str) -> DataFrame:
    """Entries and calls of each group: the groups, ``n_entries, n_calls``."""
    return entries.groupBy(*groups).agg(F.count("*").alias("n_entries"), F.sum(F.size("stops")).cast("bigint").alias("n_calls"))


def json_documents(df: DataFrame, group_column: str, entries_per_part: int = 10000) -> DataFrame:
    """Compact JSON array text of each group's entries, in parts of at most
    ``entries_per_part`` entries.

    Returns ``group, part, n_parts, n_entries, document``; concatenating a
    group's parts in ``part`` order gives all of its entries. Entries are
    numbered within hashed sub-buckets of their group (each about one part
    in size) and offset by the sizes of the earlier sub-buckets, so no task
    ever holds a whole group, however large.
    """
    entries = df.select(F.col(group_column).alias("group"), "trip_id", "stops")
    sizes = entries.groupBy("group").agg(F.count("*").alias("n"))
    n_parts = (F.floor((F.col("n") - 1) / entries_per_part) + 1).cast("int")
    with_sub = entries.join(sizes.withColumn("n_parts", n_parts), "group").withColumn(
        "sub", F.pmod(F.xxhash64("trip_id", F.to_json("stops")), F.col("n_parts")).cast("int")
    )
    sub_sizes = with_sub.groupBy("group", "sub").agg(F.count("*").alias("size"))
    running = Window.partitionBy("group").orderBy("sub").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sub_sizes.select("group", "sub", (F.sum("size").over(running) - F.col("size")).alias("offset"))
    order = Window.partitionBy("group", "sub").orderBy(F.col("trip_id").asc_nulls_first(), F.to_json("stops"))
    numbered = with_sub.withColumn("rank", F.row_number().over(order)).join(offsets, ["group", "sub"])
    parted = numbered.withColumn("part", F.floor((F.col("offset") + F.col("rank") - 1) / entries_per_part).cast("int"))
    entry = F.struct(F.col("trip_id"), F.col("stops"))
    return parted.groupBy("group", "part", "n_parts").agg(
        F.count("*").alias("n_entries"),
        F.to_json(F.sort_array(F.collect_list(entry)), {"ignoreNullFields": "false"}).alias("document"),
    )


def explode_entries(entries: DataFrame) -> DataFrame:
    """One row per call of each loaded entry: ``network, trip_id, type,
    call_idx, stop, time``.

    Entries with a null or empty list give no row; repeated entries give
    repeated rows and a null trip id is kept. Nesting the rows again by
    entry and ``call_idx`` gives back the lists.
    """
    calls = entries.select("network", "trip_id", "type", F.posexplode("stops").alias("call_idx", "call"))
    return calls.select(
        "network", "trip_id", "type", F.col("call_idx").cast("int"),
        F.col("call.stop").alias("stop"), F.col("call.time").alias("time"),
    )
