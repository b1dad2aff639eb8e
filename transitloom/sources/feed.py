"""The static schedule feed: one DataFrame per file, every column as text.

A feed folder holds either header CSV text files (``stop_times.txt``) as
published, or Parquet tables of the same name (``stop_times.parquet``).
Columns are bound by header name, never by position, and nothing is cast:
ids stay text and parsing happens in the operators, where bad values become
null instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# The columns each feed table is expected to carry, in the schedule's own naming.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "stop_times": (
        "trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time",
        "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled",
    ),
    "trips": (
        "trip_id", "route_id", "service_id", "trip_headsign", "trip_short_name",
        "direction_id", "block_id", "shape_id", "wheelchair_accessible",
    ),
    "stops": (
        "stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon",
        "location_type", "parent_station", "platform_code",
    ),
    "routes": ("route_id", "agency_id", "route_short_name", "route_long_name", "route_type"),
    "calendar_dates": ("service_id", "date", "exception_type"),
    "stop_aliases": ("network", "stop", "stop_id"),
}


# Columns without which a table is of no use; the others may be missing from a file.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "stop_times": ("trip_id", "stop_sequence", "stop_id", "departure_time"),
    "trips": ("trip_id", "route_id", "service_id"),
    "stops": ("stop_id", "stop_name", "stop_lat", "stop_lon"),
    "routes": ("route_id",),
    "calendar_dates": ("service_id", "date"),
    "stop_aliases": ("network", "stop", "stop_id"),
}


def read_table(spark: SparkSession, folder: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read one table of a feed folder, Parquet first, else header CSV text.

    When ``columns`` is given, those columns are selected by name. A missing
    optional column is added as null text; a missing required one is an error.
    """
    base = folder.rstrip("/")
    try:
        df = spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .csv(f"{base}/{name}.txt")
        )
    if columns is None:
        return df
    present = set(df.columns)
    missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c in columns and c not in present]
    if missing:
        raise ValueError(f"{name} has no column {', '.join(missing)}")
    return df.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns])


class Feed:
    """The tables of one feed folder, each read on first use.

    Opening a table lists its files and reads its schema, so a job touches
    only the tables it needs. ``stops``, ``routes`` and ``stop_aliases`` are
    optional and give None when the folder lacks them.
    """

    OPTIONAL = ("stop_aliases", "stops", "routes")

    def __init__(self, spark: SparkSession, folder: str, **tables: DataFrame):
        self._spark = spark
        self._folder = folder
        self._tables: dict[str, DataFrame | None] = dict(tables)

    def table(self, name: str) -> DataFrame | None:
        if name not in self._tables:
            try:
                self._tables[name] = read_table(self._spark, self._folder, name, FEED_COLUMNS[name])
            except AnalysisException as error:
                if name not in self.OPTIONAL or error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._tables[name] = None
        return self._tables[name]

    @property
    def stop_times(self) -> DataFrame:
        return self.table("stop_times")

    @property
    def trips(self) -> DataFrame:
        return self.table("trips")

    @property
    def calendar_dates(self) -> DataFrame:
        return self.table("calendar_dates")

    @property
    def stop_aliases(self) -> DataFrame | None:
        return self.table("stop_aliases")

    @property
    def stops(self) -> DataFrame | None:
        return self.table("stops")

    @property
    def routes(self) -> DataFrame | None:
        return self.table("routes")


def read_feed(spark: SparkSession, folder: str) -> Feed:
    """The feed tables of ``folder``, bound by header name, all columns as text."""
    return Feed(spark, folder)
