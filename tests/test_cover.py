"""Chosen sites against a comparison of all places, in crowds, across the date line and at the poles."""

from __future__ import annotations

import math
import random

import pytest

from tessera.operators import cover
from tessera.plans import locations
from tessera.sources.tables import read_table


def km(a, b):
    (a1, a2), (b1, b2) = [tuple(math.radians(float(x)) for x in p) for p in (a, b)]
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((a1 - b1) / 2) ** 2 + math.cos(a1) * math.cos(b1) * math.sin((a2 - b2) / 2) ** 2)))


def check(found, places, radius):
    assert sorted((r.latitude, r.longitude) for r in found) == sorted(set(places))
    sites = {(r.site_latitude, r.site_longitude) for r in found}
    assert sites <= set(places) and all(km(a, b) > radius for a in sites for b in sites if a != b)
    for r in found:
        best = min((round(km((r.latitude, r.longitude), s), 7), s) for s in sites)
        assert (r.site_latitude, r.site_longitude) == best[1] and r.distance_km == pytest.approx(best[0], abs=1e-6) and r.distance_km <= radius
        assert (r.latitude, r.longitude) not in sites or r.distance_km == 0


@pytest.mark.parametrize("radius", [10, 700])
def test_covers_all_and_keeps_apart(spark, radius):
    rng = random.Random(4)
    ways = [lambda: (rng.uniform(45, 45.3), rng.uniform(-75.3, -75)), lambda: (rng.uniform(-0.1, 0.1), rng.choice([-1, 1]) * rng.uniform(179.9, 180)),
            lambda: (rng.choice([-1, 1]) * rng.uniform(89.8, 90), rng.uniform(-180, 180)), lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))]
    places = [rng.choice(ways)() for _ in range(300)]
    frame = lambda rows: spark.createDataFrame(rows, "latitude double, longitude double")
    sites = cover.choose_sites(frame(places), radius)
    check(cover.nearest_site(frame(places), sites).collect(), places, radius)
    again = cover.choose_sites(frame(places[::-1] + places[:9] + [(None, 1.0)]).repartition(7), radius)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sites.collect()))


def test_given_locations(spark, tables):
    found = locations.run_poll_sites(spark, tables).collect()
    check(found, [tuple(r) for r in read_table(spark, tables, "postal_locations").select("latitude", "longitude").distinct().collect()], 10)


def test_no_places(spark):
    none = spark.createDataFrame([], "latitude double, longitude double")
    assert cover.choose_sites(none, 10).count() == 0
