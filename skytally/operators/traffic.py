"""Traffic summed up for maps and reports: tiles at every zoom, and different aircraft by country and period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import epoch_hour_start, hour_label

DEEPEST_ZOOM = 10


def _tile(place: Column, tiles: int) -> Column:
    """The tile that holds a place between 0 and 1; what lies outside goes to the tile at the edge."""
    return F.greatest(F.lit(0), F.least(F.lit(tiles - 1), F.floor(tiles * place))).cast("int")


def map_tiles(observations: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Positions, different aircraft and the last timestamp of each web map tile, at zooms 0 to ``deepest``.

    Rows without a position on the globe take no part. A tile holds four tiles of
    the next zoom, so rows are first summed up by aircraft in the smallest
    tiles, and only these sums are repeated for the other zooms.
    """
    tiles = 1 << deepest
    latitude = F.radians("latitude")
    # At the south pole the logarithm has no value: the lowest row of tiles.
    north = F.coalesce((1 - F.ln(F.tan(latitude) + 1 / F.cos(latitude)) / F.pi()) / 2, F.lit(1.0))
    smallest = (
        observations.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .groupBy(_tile((F.col("longitude") + 180) / 360, tiles).alias("x"), _tile(north, tiles).alias("y"), "icao24")
        .agg(F.count("*").alias("positions"), F.max("timestamp").alias("last_seen"))
    )
    above = F.lit(1 << deepest) / F.pow(F.lit(2), "zoom")
    return (
        smallest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
        .groupBy("zoom", F.floor(F.col("x") / above).cast("int").alias("x"), F.floor(F.col("y") / above).cast("int").alias("y"))
        .agg(
            F.sum("positions").alias("positions"),
            F.countDistinct("icao24").alias("aircraft"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def traffic_cube(observations: DataFrame) -> DataFrame:
    """Different aircraft by country and UTC hour, with totals by day, over all time and over all countries.

    ``airborne`` counts those seen off the ground, ``peak`` the most that share one
    timestamp. A null country is a country of its own; the totals over all
    countries have ``all_countries`` set. Rows without an address or a time
    take no part, and repeated rows change nothing.
    """
    scope = ["all_countries", "origin_country"]
    scopes = F.array(
        F.struct(F.lit(False).alias("all_countries"), "origin_country"),
        F.struct(F.lit(True).alias("all_countries"), F.lit(None).cast("string").alias("origin_country")),
    )
    airborne = F.max(F.coalesce(~F.col("on_ground"), F.lit(False)).cast("int")).alias("airborne")
    seen = (
        observations.where("icao24 IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy("origin_country", "timestamp", "icao24")
        .agg(airborne)
        .select("timestamp", "icao24", "airborne", F.explode(scopes).alias("scope"))
        .select("scope.*", "timestamp", "icao24", "airborne")
    )
    hour = epoch_hour_start("timestamp").alias("hour")
    label = hour_label("hour")
    periods = F.explode(F.array(label, F.regexp_replace(label, " .*", ""), F.lit("all"))).alias("period")
    together = seen.groupBy(*scope, "timestamp").agg(F.countDistinct("icao24").alias("peak"))
    peaks = together.groupBy(*scope, hour).agg(F.max("peak").alias("peak")).select(*scope, periods, "peak")
    hourly = seen.groupBy(*scope, hour, "icao24").agg(F.max("airborne").alias("airborne"))
    aircraft = hourly.select(*scope, periods, "icao24", "airborne").groupBy(*scope, "period", "icao24").agg(F.max("airborne").alias("airborne"))
    counts = aircraft.groupBy(*scope, "period").agg(F.count("*").alias("aircraft"), F.sum("airborne").alias("airborne"))
    # Both sides are small sums; put under each other they need no join on null countries.
    return (
        counts.unionByName(peaks, allowMissingColumns=True)
        .groupBy(*scope, "period")
        .agg(F.max("aircraft").alias("aircraft"), F.max("airborne").alias("airborne"), F.max("peak").alias("peak"))
    )
