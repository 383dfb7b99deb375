"""Flights of each aircraft, cut out of its observations by gaps and ground contact.

An aircraft's rows with one timestamp form an instant. Instants are joined to runs within a UTC day
first, and runs to flights over all days. So an address that a third of all rows carry, such as
one that faulty transponders share, is spread over as many tasks as there are days, and what is left of it for the
second step is a few runs a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import is_finite
from skytally.functions.geo import great_circle_km, on_globe

# Longest time in seconds between two airborne instants of one flight.
MAX_GAP = 1800

_DAY = 86400


def instants(obs: DataFrame) -> DataFrame:
    """One row per aircraft and timestamp: ``icao24, timestamp, on_ground, speed, latitude, longitude``.

    It is on the ground if any of its rows is. ``speed`` is the greatest finite velocity. The
    position is that of the row with the smallest id among those on the globe. Rows
    without address, timestamp or ground flag are left out.
    """
    known = obs.where("icao24 IS NOT NULL AND timestamp IS NOT NULL AND on_ground IS NOT NULL")
    return (
        known.groupBy("icao24", "timestamp")
        .agg(
            F.max("on_ground").alias("on_ground"),
            F.max(F.when(is_finite("velocity"), F.col("velocity"))).alias("speed"),
            F.min(F.when(on_globe(), F.struct("id", "latitude", "longitude"))).alias("at"),
        )
        .select("icao24", "timestamp", "on_ground", "speed", "at.latitude", "at.longitude")
    )


def _joined(rows: DataFrame, keys: list[str], starts: Column) -> DataFrame:
    """``rows`` joined to longer stretches, each beginning where ``starts`` holds, within each of ``keys``.

    Rows have ``on_ground``, their first and last time, number of instants, greatest speed, distance flown
    and first and last position; so do the stretches, whose distance includes the ways between their rows. A condition on
    the row before may use ``before``, which is null for the first row.
    """
    order = Window.partitionBy(*keys).orderBy("start_time")
    seen = order.rowsBetween(Window.unboundedPreceding, -1)
    before = F.lag(F.struct("on_ground", "end_time")).over(order)
    numbered = rows.withColumn("before", before).withColumn("stretch", F.sum(F.when(starts, 1).otherwise(0)).over(order))
    end = F.when(F.col("last_lat").isNotNull(), F.struct("stretch", "last_lat", "last_lon"))
    left = numbered.withColumn("left", F.last(end, ignorenulls=True).over(seen))
    way = great_circle_km(F.col("left.last_lat"), F.col("left.last_lon"), F.col("first_lat"), F.col("first_lon"))
    way = F.when(F.col("left.stretch") == F.col("stretch"), way)
    first = F.when(F.col("first_lat").isNotNull(), F.col("start_time"))
    return left.groupBy(*keys, "stretch").agg(
        F.max("on_ground").alias("on_ground"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("snapshots").alias("snapshots"),
        F.max("max_speed").alias("max_speed"),
        F.sum(F.col("distance_km") + F.coalesce(way, F.lit(0.0))).alias("distance_km"),
        *[F.min_by(c, first).alias(c) for c in ("first_lat", "first_lon")],
        *[F.max_by(c, first).alias(c) for c in ("last_lat", "last_lon")],
    )


def flight_legs(obs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """One row per flight: ``icao24, start_time, end_time, snapshots, max_speed, distance_km``.

    A flight is a longest run of an aircraft's airborne instants without a ground instant
    between them or a step of more than ``max_gap`` seconds. ``distance_km`` sums up the ways between
    successive known positions, and is 0 with fewer than two. Repeated observations change nothing.
    """
    single = instants(obs).select(
        "icao24",
        F.expr(f"timestamp div {_DAY}").alias("day"),
        "on_ground",
        F.col("timestamp").alias("start_time"),
        F.col("timestamp").alias("end_time"),
        F.lit(1).cast("long").alias("snapshots"),
        F.col("speed").alias("max_speed"),
        F.lit(0.0).alias("distance_km"),
        *[F.col(c).alias(f"{end}_{c[:3]}") for end in ("first", "last") for c in ("latitude", "longitude")],
    )
    # Times too far apart to subtract are a gap as well.
    gap = F.coalesce(F.try_subtract("start_time", F.col("before.end_time")) > max_gap, F.lit(True))
    change = F.col("before").isNull() | (F.col("before.on_ground") != F.col("on_ground")) | (~F.col("on_ground") & gap)
    runs = _joined(single, ["icao24", "day"], change)
    flights = _joined(runs.drop("stretch", "day"), ["icao24"], change).where(~F.col("on_ground"))
    return flights.select("icao24", "start_time", "end_time", "snapshots", "max_speed", "distance_km")
