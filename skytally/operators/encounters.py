"""Pairs of aircraft that came close to each other in a snapshot.

Positions are points on a sphere in space, and space is cut into cubes. Each vector lies in one cube and is
copied to those that its surroundings reach, at most eight; only vectors that meet in a cube are compared.
In space neither the 180th meridian nor the poles are special. A crowded cube is a skewed join key, which adaptive
execution splits over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import EARTH_RADIUS_KM, great_circle_km, on_globe
from skytally.operators.snapshots import explode_vectors

MAX_DISTANCE_KM = 10.0

_AXES = ("x", "y", "z")


def airborne_vectors(decoded: DataFrame) -> DataFrame:
    """Vectors of airborne aircraft with an address and a position, once for each response however often it landed.

    Needs the decode with ``details=True``.
    """
    v = "vector."
    flying = explode_vectors(decoded).where(~F.col(v + "on_ground") & F.col(v + "icao24").isNotNull())
    flying = flying.where(on_globe(v + "latitude", v + "longitude"))
    names = ["icao24", "latitude", "longitude", "altitude"]
    columns = [F.col(v + n) for n in names]
    flying = flying.select("response_id", "vector_index", F.col("snapshot_time").alias("timestamp"), *columns)
    return flying.dropDuplicates(["response_id", "vector_index"])


def _cubes(km: float, size: float) -> Column:
    """The cubes that a point's surroundings reach."""
    near = [F.sequence(F.floor((F.col(a) - km) / size), F.floor((F.col(a) + km) / size)) for a in _AXES]
    pairs = F.flatten(F.transform(near[0], lambda x: F.transform(near[1], lambda y: F.struct(x.alias("x"), y.alias("y")))))
    return F.flatten(F.transform(pairs, lambda p: F.transform(near[2], lambda z: F.array(p["x"], p["y"], z))))


def close_encounters(vectors: DataFrame, max_km: float = MAX_DISTANCE_KM) -> DataFrame:
    """One row per response and pair of different aircraft at most ``max_km`` apart.

    ``first_index`` is the smaller of the two positions in the response. ``altitude_gap`` is the
    difference of the barometric altitudes in metres, null unless both are known.
    """
    size = 4 * max_km
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    placed = vectors.withColumns(
        {
            "x": EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
            "y": EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
            "z": EARTH_RADIUS_KM * F.sin(latitude),
        }
    )
    # The straight way is never longer than the one over the globe; the margin covers rounding.
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(max_km / 2 / EARTH_RADIUS_KM, math.pi / 2)) + 1e-3
    one = placed.withColumn("cube", F.array(*[F.floor(F.col(a) / size) for a in _AXES])).alias("a")
    other = placed.withColumn("cube", F.explode(_cubes(chord, size))).alias("b")
    apart = sum(((F.col(f"a.{a}") - F.col(f"b.{a}")) ** 2 for a in _AXES), F.lit(0.0))
    meet = (
        (F.col("a.response_id") == F.col("b.response_id"))
        & (F.col("a.cube") == F.col("b.cube"))
        & (F.col("a.vector_index") < F.col("b.vector_index"))
        & (F.col("a.icao24") != F.col("b.icao24"))
        # Always true within a response. It keeps the columns of both sides equal, so the decoded vectors are used twice.
        & F.col("a.timestamp").eqNullSafe(F.col("b.timestamp"))
        & (apart <= chord**2)
    )
    distance = great_circle_km(*[F.col(c) for c in ("a.latitude", "a.longitude", "b.latitude", "b.longitude")])
    return (
        one.join(other, meet)
        .select(
            "a.response_id",
            F.col("a.vector_index").alias("first_index"),
            F.col("b.vector_index").alias("second_index"),
            "a.timestamp",
            F.col("a.icao24").alias("first_icao24"),
            F.col("b.icao24").alias("second_icao24"),
            distance.alias("distance_km"),
            F.abs(F.col("a.altitude") - F.col("b.altitude")).alias("altitude_gap"),
        )
        .where(F.col("distance_km") <= max_km)
    )
