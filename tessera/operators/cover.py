"""Choose few places so that every place lies near a chosen one, and no two chosen ones lie near each other.

Places are put in a fixed random order. In each round, a place is chosen if no earlier
place near it is left; then all places near the chosen ones are done. This takes few
rounds, and doesn't depend on how the rows are stored.

Only the first place of each small cube stands for election, so a crowded city
offers no more candidates than it has cubes, and its places are never compared
with each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.nearest import EARTH_KM, cube, half_chord, nearest_on_sphere
from tessera.session import checkpoint_root

FINEST = 18


def _near(radius_km: float) -> Column:
    half = half_chord(F.col("latitude"), F.col("longitude"), F.col("other.latitude"), F.col("other.longitude"))
    return 2 * EARTH_KM * F.asin(half) <= radius_km


def choose_sites(places: DataFrame, radius_km: float) -> DataFrame:
    """``latitude`` and ``longitude`` of the chosen places: each place is at most ``radius_km`` from one, and they are further apart."""
    checkpoint_root(places.sparkSession)
    chord = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2)
    wide = max(0, min(FINEST, math.floor(math.log2(2 / chord))))  # edges no shorter than the radius: near places are in touching cubes
    small = min(FINEST, wide + 2)  # places of one small cube are near each other, or nearly so
    at = lambda level, shift=None: cube(level, F.col("latitude"), F.col("longitude"), shift)
    steps = F.array(*[F.array(*[F.lit(s) for s in (x, y, z)]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    place = F.struct(F.xxhash64("latitude", "longitude").alias("turn"), "latitude", "longitude")
    around = lambda rows: rows.withColumn("_step", F.explode(steps)).select(at(wide, F.col("_step")).alias("_cube"), place.alias("other"))

    left = places.select("latitude", "longitude").dropna().distinct().withColumn("_cube", at(wide)).checkpoint(eager=True)
    chosen = left.select("latitude", "longitude").limit(0)
    while not left.isEmpty():
        stand = left.groupBy(at(small).alias("_small")).agg(F.min(place).alias("first")).select("first.*").withColumn("_cube", at(wide))
        beaten = (F.col("_cube") == F.col("other_cube")) & (F.col("other") < place) & _near(radius_km)
        won = stand.join(around(stand).withColumnRenamed("_cube", "other_cube"), beaten, "left_anti").select("latitude", "longitude").checkpoint(eager=True)
        chosen = chosen.unionByName(won)
        done = (F.col("_cube") == F.col("other_cube")) & _near(radius_km)
        left = left.join(around(won).withColumnRenamed("_cube", "other_cube"), done, "left_anti").checkpoint(eager=True)
    return chosen


def nearest_site(places: DataFrame, sites: DataFrame) -> DataFrame:
    """Each distinct place with its nearest site and the ``distance_km``; ties go to the smaller latitude, then longitude."""
    distinct = places.select("latitude", "longitude").dropna().distinct()
    found = nearest_on_sphere(distinct, sites, [], [F.col("source.latitude"), F.col("source.longitude")])
    return found.select("latitude", "longitude", F.col("source.latitude").alias("site_latitude"), F.col("source.longitude").alias("site_longitude"), "distance_km")
