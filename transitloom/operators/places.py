"""Which stops belong together: by distance, by name and by station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions import decimal_number
from transitloom.operators.quality import normalized_name
from transitloom.session import work_dir

# Mean radius of the earth in metres.
EARTH_M = 6371000.0


def walking_transfers(stops: DataFrame, limit_m: float = 500.0) -> DataFrame:
    """All pairs of stops at most ``limit_m`` metres apart: ``from_stop_id, to_stop_id, dist_m``.

    Stations (``location_type`` 1) and stops without plain decimal coordinates
    are left out. Each pair comes once, the smaller id first; distances are
    great circles on a sphere.

    Stops become points in space, in a grid of cubes as wide as the limit. No
    straight line is longer than the way along the ground, so both stops of a
    pair are in one cube or in neighbouring ones, near the poles and across
    the date line too. Each stop meets its own cube and half of the 26 around
    it; the other half finds it from their side.
    """
    lat, lon = F.radians(F.col("lat")), F.radians(F.col("lon"))
    placed = (
        stops.where(F.col("stop_id").isNotNull() & ~F.col("location_type").eqNullSafe("1"))
        .select("stop_id", decimal_number("stop_lat").alias("lat"), decimal_number("stop_lon").alias("lon"))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("stop_id", lat.alias("lat"), lon.alias("lon"))
    )
    side = limit_m + 0.001  # wider than any rounding error
    cell = lambda x: F.floor(x * EARTH_M / side)
    x, y, z = F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat")
    own = placed.select(F.struct("stop_id", "lat", "lon").alias("a"), cell(x).alias("x"), cell(y).alias("y"), cell(z).alias("z"))
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1) if (i, j, k) >= (0, 0, 0)]
    around = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("ijk", step)]) for step in steps]))
    others = own.select(F.col("a").alias("b"), "x", "y", "z", around.alias("s")).select(
        "b",
        *[(F.col(c) + F.col(f"s.{n}")).alias(c) for c, n in zip("xyz", "ijk")],
        ((F.col("s.i") == 0) & (F.col("s.j") == 0) & (F.col("s.k") == 0)).alias("same"),
    )
    pairs = own.join(others, ["x", "y", "z"]).where(~F.col("same") | (F.col("a.stop_id") < F.col("b.stop_id")))
    half = lambda d: F.pow(F.sin((F.col(f"a.{d}") - F.col(f"b.{d}")) / 2), 2)
    bend = half("lat") + F.cos("a.lat") * F.cos("b.lat") * half("lon")
    measured = pairs.select(
        F.least("a.stop_id", "b.stop_id").alias("from_stop_id"),
        F.greatest("a.stop_id", "b.stop_id").alias("to_stop_id"),
        (2 * EARTH_M * F.asin(F.sqrt(F.least(F.greatest(bend, F.lit(0.0)), F.lit(1.0))))).alias("dist_m"),
    )
    return measured.where((F.col("dist_m") <= limit_m) & (F.col("from_stop_id") != F.col("to_stop_id")))


def stop_alias_proposals(stops: DataFrame, stop_aliases: DataFrame, network: str) -> DataFrame:
    """Names for stop ids that a network's aliases lack: ``stop_id, stop, n_ids``.

    An id gets the name under which most ids of the same stop are listed, ties
    to the smallest name; ``n_ids`` is their number. Ids are of the same stop
    if their stop names differ at most in case and white space. Ids without
    such a sibling get no row.
    """
    listed = stop_aliases.where(F.col("network") == F.lit(network)).select("stop_id", "stop").distinct()
    named = stops.select("stop_id", normalized_name("stop_name").alias("name"))
    votes = named.join(listed, "stop_id").groupBy("name", "stop").agg(F.countDistinct("stop_id").alias("n"))
    best = votes.groupBy("name").agg(F.min(F.struct((-F.col("n")).alias("n"), "stop")).alias("best"))
    unlisted = named.where(F.col("stop_id").isNotNull()).join(listed, "stop_id", "left_anti")
    return unlisted.join(best, "name").select("stop_id", "best.stop", (-F.col("best.n")).alias("n_ids"))


def stop_places(stops: DataFrame) -> DataFrame:
    """The place of every stop: ``stop_id, place_id, stop, n_ids``.

    Stops are one place if they have the same name but for case and white
    space, if one is the other's parent station, or if they share a parent,
    directly or through other stops. ``place_id`` is the place's smallest stop
    id, ``stop`` the name that most of its stops have, ties to the smallest,
    and ``n_ids`` their number. Null and empty parents and empty names link
    nothing.

    Stops that share a name or station are tied to it, not to each other, so a
    group of n stops makes n links. Each round, a stop takes the smallest id
    that any of its names and stations has seen, and then that one's own. The
    rounds end when nothing changes; each is checkpointed.
    """
    work_dir(stops.sparkSession)
    name, parent = normalized_name("stop_name"), F.col("parent_station")
    ties = F.array(
        F.concat(F.lit("id "), "stop_id"),
        F.when(parent != "", F.concat(F.lit("id "), parent)),
        F.when(name != "", F.concat(F.lit("name "), name)),
    )
    members = stops.where(F.col("stop_id").isNotNull()).select("stop_id", F.explode(F.array_distinct(F.array_compact(ties))).alias("tie")).checkpoint()
    place = members.select("stop_id", F.col("stop_id").alias("place_id")).distinct().checkpoint()
    while True:
        seen = members.join(place, "stop_id").groupBy("tie").agg(F.min("place_id").alias("place_id"))
        least = members.join(seen, "tie").groupBy("stop_id").agg(F.min("place_id").alias("place_id"))
        further = least.select(F.col("stop_id").alias("place_id"), F.col("place_id").alias("next"))
        found = least.join(further, "place_id").select("stop_id", F.col("next").alias("place_id")).checkpoint()
        if found.join(place, ["stop_id", "place_id"], "left_anti").isEmpty():
            break
        place = found
    placed = stops.select("stop_id", "stop_name").join(place, "stop_id")
    names = placed.groupBy("place_id", "stop_name").agg(F.count("*").alias("n"))
    chosen = names.groupBy("place_id").agg(F.sum("n").alias("n_ids"), F.min(F.struct((-F.col("n")).alias("n"), "stop_name")).alias("best"))
    return place.join(chosen, "place_id").select("stop_id", "place_id", F.col("best.stop_name").alias("stop"), "n_ids")
