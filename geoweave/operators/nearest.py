"""Find the nearest place of every point on the globe, exactly and without comparing all pairs.

Points and places become points of the unit sphere in space, where neither the
poles nor the date line are special. Space is cut into cubes, each into 64 smaller
ones, until few places share a cube. Every point starts with the whole space and
goes down cube by cube: a cube stays only if its closest corner, side or inside is
not farther away than some place that is already known. What is left at the end are
the places of a few small cubes.

The table of cubes grows with the places, not with the points, and is broadcast
after a size check; the points are then shuffled once for all steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.operators.sizing import fits, keep

EARTH_RADIUS_KM = 6371.0
#: Places no farther apart than this count as equally far (one millimetre).
SAME_DISTANCE_KM = 1e-6
#: The same on the unit sphere, with room for rounding.
_SLACK = 1e-9
#: Cubes are cut until none holds more places than this, or until they are about 12 metres wide.
PLACES_PER_CUBE = 32
_DEEPEST = 10
#: Down to this level the globe touches a few thousand cubes at most, however many places there are.
_FEW = 3
_AXES = ("x", "y", "z")


def usable(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are numbers within their ranges, in degrees."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def _on_sphere(df: DataFrame, id_col: str, latitude: str, longitude: str) -> DataFrame:
    """``id, x, y, z`` of the rows with usable coordinates."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return df.where(usable(F.col(latitude), F.col(longitude))).select(
        F.col(id_col).alias("id"),
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )


def _cube(level: int | Column) -> Column:
    """Number of the cube that holds (x, y, z): 21 bits for each axis."""
    across = F.pow(F.lit(4), level).cast("long") if isinstance(level, Column) else F.lit(4**level)
    steps = [F.least(F.floor((F.col(axis) + 1) / 2 * across), across - 1) for axis in _AXES]
    return (steps[0] * (1 << 21) + steps[1]) * (1 << 21) + steps[2]


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((part * part for part in parts[1:]), parts[0] * parts[0]))


def _least_distance(level: int) -> Column:
    """Distance from (x, y, z) to the closest point of the cube in column ``cube``."""
    half = 1 / 4**level
    parts = []
    for i, axis in enumerate(_AXES):
        step = F.shiftright("cube", 21 * (2 - i)).bitwiseAND(F.lit((1 << 21) - 1))
        centre = (step * 2 + 1) * half - 1
        parts.append(F.greatest(F.abs(F.col(axis) - centre) - half, F.lit(0.0)))
    return _length(parts)


def _depth(places: DataFrame) -> int:
    """How often space must be cut until no cube holds too many places."""
    levels = places.select("*", F.explode(F.sequence(F.lit(1), F.lit(_DEEPEST - 1))).alias("level"))
    counts = levels.groupBy("level", _cube(F.col("level")).alias("cube")).count()
    fullest = counts.groupBy("level").agg(F.max("count").alias("n"))
    return fullest.where(F.col("n") <= PLACES_PER_CUBE).agg(F.min("level")).first()[0] or _DEEPEST


def nearest_places(
    points: DataFrame, point_id: str, places: DataFrame, place_id: str, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """``point_id, place_id, distance_km``: the nearest place of every point by great-circle distance.

    Places within a millimetre of the least distance count as equally far; the least
    ``place_id`` of them wins. Points and places without usable coordinates are left
    out, and without any place the result is empty. Point ids must be unique.
    """
    # Of several places at one spot, only the one with the least id can win.
    places = keep(_on_sphere(places, place_id, latitude, longitude).groupBy(*_AXES).agg(F.min("id").alias("id")))
    depth, small = _depth(places), fits(places)
    near = _on_sphere(points, point_id, latitude, longitude).withColumn("cube", _cube(0))
    of_point = Window.partitionBy("id")
    for level in range(1, depth + 1):
        # Any place of a cube shows how far its nearest one is at most.
        cubes = places.groupBy(_cube(level - 1).alias("within"), _cube(level).alias("inner")).agg(
            F.min(F.struct(*_AXES)).alias("one")
        )
        near = near.join(F.broadcast(cubes) if small or level <= _FEW else cubes, F.col("cube") == F.col("within"))
        near = near.select("id", *_AXES, F.col("inner").alias("cube"), _length([F.col(a) - F.col(f"one.{a}") for a in _AXES]).alias("most"))
        near = near.withColumn("most", F.min("most").over(of_point)).where(_least_distance(level) <= F.col("most") + _SLACK)
    ends = places.select(_cube(depth).alias("cube"), F.col("id").alias("place"), F.struct(*_AXES).alias("one"))
    apart = _length([F.col(a) - F.col(f"one.{a}") for a in _AXES])
    across = _length([F.col(a) + F.col(f"one.{a}") for a in _AXES])
    found = near.join(F.broadcast(ends) if small else ends, "cube").select(
        "id", "place", (2 * EARTH_RADIUS_KM * F.atan2(apart, across)).alias("distance_km")
    )
    found = found.withColumn("least", F.min("distance_km").over(of_point)).where(F.col("distance_km") <= F.col("least") + SAME_DISTANCE_KM)
    best = found.groupBy("id").agg(F.min(F.struct("place", "distance_km")).alias("best"))
    return best.select(F.col("id").alias(point_id), F.col("best.place").alias(place_id), "best.distance_km")
