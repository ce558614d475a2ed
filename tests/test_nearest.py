"""Nearest places against all distances, on made-up points that include poles, date line and ties."""

import math
import random

from geoweave.operators.nearest import EARTH_RADIUS_KM, SAME_DISTANCE_KM, nearest_places

SCHEMA = "id long, latitude double, longitude double"


def _usable(lat, lon):
    return lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180


def _distance(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(h), math.sqrt(max(0.0, 1 - h)))


def _expected(points, places):
    found = {}
    for i, *point in points:
        if _usable(*point):
            far = [(_distance(point, place), number) for number, *place in places if _usable(*place)]
            if far:
                found[i] = min(number for distance, number in far if distance <= min(far)[0] + SAME_DISTANCE_KM)
    return found


def _found(spark, points, places):
    places = spark.createDataFrame(places, SCHEMA).withColumnRenamed("id", "place")
    rows = nearest_places(spark.createDataFrame(points, SCHEMA), "id", places, "place").collect()
    assert len(rows) == len({r["id"] for r in rows})
    return {r["id"]: r["place"] for r in rows}


def _spots(rng, n):
    """A dense town, sparse places anywhere, both poles, both sides of the date line, and unusable rows."""
    town = [(48 + rng.gauss(0, 0.05), 11 + rng.gauss(0, 0.05)) for _ in range(n)]
    anywhere = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n)]
    edges = [(90.0, 0.0), (90.0, 77.0), (-90.0, 10.0), (89.9, 180.0), (0.0, 180.0), (0.0, -180.0), (0.1, 179.99), (0.1, -179.99)]
    odd = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (1.0, float("inf")), (91.0, 0.0), (0.0, -181.0), (4800.0, 11.0)]
    return town + anywhere + edges + odd


def test_nearest_equals_all_distances(spark):
    rng = random.Random(1)
    places = [(i, *spot) for i, spot in enumerate(_spots(rng, 300))]
    rng.shuffle(places)
    places += [(5000 + i, lat, lon) for i, lat, lon in places[:50]]  # several places at one spot
    points = [(i, *spot) for i, spot in enumerate(_spots(rng, 150))]
    points += [(1000 + i, lat, lon) for i, lat, lon in places[:50]]
    assert _found(spark, points, places) == _expected(points, places)


def test_few_places(spark):
    points = [(i, *spot) for i, spot in enumerate(_spots(random.Random(2), 5))]
    for places in ([], [(7, 10.0, 20.0)], [(7, 10.0, 20.0), (3, -10.0, -160.0)], [(1, None, None)]):
        assert _found(spark, points, places) == _expected(points, places)


def test_shuffled_joins_give_the_same(spark):
    rng = random.Random(3)
    places = [(i, *spot) for i, spot in enumerate(_spots(rng, 60))]
    points = [(i, *spot) for i, spot in enumerate(_spots(rng, 60))]
    spark.conf.set("geoweave.broadcast.maxRows", "0")
    try:
        assert _found(spark, points, places) == _expected(points, places)
    finally:
        spark.conf.unset("geoweave.broadcast.maxRows")
