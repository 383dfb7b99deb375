"""Map tiles and the traffic cube on small made-up observations."""

from skytally.operators.traffic import map_tiles, traffic_cube

SCHEMA = "icao24 string, origin_country string, latitude double, longitude double, on_ground boolean, timestamp long"


def test_poles_and_the_180th_meridian_are_in_edge_tiles(spark):
    places = [(-90.0, -180.0), (90.0, 180.0), (0.0, 0.0), (float("nan"), 0.0), (None, 0.0), (90.5, 0.0), (0.0, 181.0)]
    rows = spark.createDataFrame([("a", None, lat, lon, None, None) for lat, lon in places], SCHEMA)
    tiles = {(r.zoom, r.x, r.y): (r.positions, r.aircraft, r.last_seen) for r in map_tiles(rows, deepest=2).collect()}
    assert tiles == {
        (0, 0, 0): (3, 1, None),
        (1, 0, 1): (1, 1, None), (1, 1, 0): (1, 1, None), (1, 1, 1): (1, 1, None),
        (2, 0, 3): (1, 1, None), (2, 3, 0): (1, 1, None), (2, 2, 2): (1, 1, None),
    }


def test_an_aircraft_under_two_countries_counts_once_in_the_total(spark):
    seen = [("a", "X", True, 0), ("a", None, False, 0), ("a", None, False, 0), ("b", "X", None, 3600), (None, "X", False, 0), ("c", "X", False, None)]
    rows = spark.createDataFrame([(i, c, None, None, g, t) for i, c, g, t in seen], SCHEMA)
    cube = {(r.all_countries, r.origin_country, r.period): (r.aircraft, r.airborne, r.peak) for r in traffic_cube(rows).collect()}
    assert cube[True, None, "all"] == cube[True, None, "1970-01-01"] == (2, 1, 1)
    assert cube[False, None, "all"] == (1, 1, 1)
    assert cube[False, "X", "1970-01-01"] == (2, 0, 1)
    assert cube[False, "X", "1970-01-01 01:00:00"] == (1, 0, 1)
    assert len(cube) == 11


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert map_tiles(none).count() == traffic_cube(none).count() == 0
