"""Exact nearest neighbours on a sphere, by grid cells searched in widening rings.

Points on the unit sphere fall into cubes. A search looks into a point's own
cube and those around it; if enough neighbours lie within one cube's width,
nothing outside can be nearer, and the point is done. The others go on with
cubes four times as wide. Cubes know neither poles nor a date line, and the
first ones are so small that even crowded places meet few candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.joins import null_safe_join
from hedonic.session import materialize

EARTH_KM = 6371.0
# Widths of cubes are 2 / 4**level: all of the sphere at level 0, under a metre at the last.
LEVELS = 13
# Points in a cube of the first search, at most.
CROWD = 64


def distance_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between coordinates in degrees; exactly 0 between equal ones."""
    half = lambda a, b: F.sin(F.radians(a - b) / 2.0)
    up, across = half(lat, lat2), half(lon, lon2)
    chord = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * across * across
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2.0 * EARTH_KM)


def _cube(level: int, shifts: tuple[int, int, int] = (0, 0, 0)) -> Column:
    width = 2.0 / 4**level
    return F.struct(*[(F.floor(F.col(c) / width) + s).alias(c) for c, s in zip(("_x", "_y", "_z"), shifts)])


def nearest(rows: DataFrame, k: int, key: str, value: str, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """The rows with ``nearest``: up to k structs (km, key, value) of the nearest others, the smaller key first on a tie.

    ``key`` must be unique, and coordinates must not be missing. Rows at one
    place share one search, in which only the k + 1 smallest keys of a place
    matter, so any number of them may stand there.
    """
    place = Window.partitionBy(lat, lon).orderBy(key)
    here = rows.select(F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), F.struct(F.col(key).alias("key"), F.col(value).alias("value")).alias("_one"), F.row_number().over(place).alias("_r"))
    points = here.where(F.col("_r") <= k + 1).groupBy("_lat", "_lon").agg(F.collect_list("_one").alias("_all"))
    phi, lam = F.radians("_lat"), F.radians("_lon")
    points = materialize(points.withColumns({"_x": F.cos(phi) * F.cos(lam), "_y": F.cos(phi) * F.sin(lam), "_z": F.sin(phi)}))

    cubes = points.select(F.explode(F.array(*[F.struct(F.lit(level).alias("level"), _cube(level).alias("cube")) for level in range(LEVELS)])).alias("c"))
    crowds = cubes.groupBy("c").agg(F.count(F.lit(1)).alias("n")).groupBy("c.level").agg(F.max("n").alias("n")).collect()
    start = min((r["level"] for r in crowds if r["n"] <= CROWD), default=LEVELS - 1)

    around = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    best = Window.partitionBy("_lat", "_lon").orderBy("km", "key")
    left, done = points.select("_lat", "_lon", "_x", "_y", "_z"), []
    for level in range(start, -1, -1):
        asked = left.withColumn("_cube", F.explode(F.array(*[_cube(level, s) for s in around])))
        others = points.select(_cube(level).alias("_cube"), F.col("_lat").alias("_lat2"), F.col("_lon").alias("_lon2"), "_all")
        km = distance_km(F.col("_lat"), F.col("_lon"), F.col("_lat2"), F.col("_lon2")).alias("km")
        met = asked.join(others, "_cube").select("_lat", "_lon", "_x", "_y", "_z", km, F.explode("_all").alias("o")).select("*", "o.key", "o.value").drop("o")
        few = met.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k + 1)
        found = few.groupBy("_lat", "_lon", "_x", "_y", "_z").agg(F.array_sort(F.collect_list(F.struct("km", "key", "value"))).alias("_near"))
        found = materialize(found)
        # As far as a cube is wide, nothing is missed; a straight line is shorter than the way around.
        sure = (F.size("_near") > k) & (F.element_at("_near", -1)["km"] <= 2.0 / 4**level * EARTH_KM * (1 - 1e-9)) if level else F.lit(True)
        done.append(found.where(sure).select("_lat", "_lon", "_near"))
        left = found.where(~sure).select("_lat", "_lon", "_x", "_y", "_z")
        if left.isEmpty():
            break
    every = done[0]
    for part in done[1:]:
        every = every.union(part)
    joined = null_safe_join(rows, every.select(F.col("_lat").alias(lat), F.col("_lon").alias(lon), "_near"), [lat, lon])
    others = F.slice(F.filter("_near", lambda o: o["key"] != F.col(key)), 1, k)
    return joined.withColumn("nearest", others).drop("_near")
