"""Flights, encounters and last known states against plain loops. All rows are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from skytally.operators import encounters, flights, reports, snapshots
from skytally.plans import jobs
from skytally.schemas import OBSERVATION_SCHEMA, SNAPSHOT_BODY_SCHEMA
from skytally.sources.tables import stream_table
from skytally.sources.versions import read_newest, write_version
from skytally.streaming import live

DAY = 86400


def km(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def observation(id_, icao, t, ground=False, lat=None, lon=None, speed=None):
    return (id_, icao, "X", "Aland", lon, lat, speed, ground, t)


def legs_by_loop(rows):
    found = []
    for icao in {r[1] for r in rows if r[1] is not None}:
        instants = {}
        for r in rows:
            if r[1] == icao and r[8] is not None and r[7] is not None:
                instants.setdefault(r[8], []).append(r)
        last, flight = None, None
        for t in sorted(instants):
            here = instants[t]
            if any(r[7] for r in here):
                flight = None
                continue
            if flight is None or t - last > 1800:
                flight = {"times": [], "speeds": [], "points": []}
                found.append((icao, flight))
            last = t
            flight["times"].append(t)
            flight["speeds"] += [r[6] for r in here if r[6] is not None and math.isfinite(r[6])]
            placed = sorted((r[0], r[5], r[4]) for r in here if r[5] is not None and r[4] is not None and abs(r[5]) <= 90 and abs(r[4]) <= 180)
            flight["points"] += [placed[0][1:]] if placed else []
    return sorted(
        (icao, f["times"][0], f["times"][-1], len(f["times"]), max(f["speeds"], default=None), sum(map(km, f["points"], f["points"][1:])))
        for icao, f in found
    )


def test_flights_against_a_loop(spark):
    pick = random.Random(3)
    rows = []
    for icao in ("a", "A", "", None):
        t = DAY * 3 - 9000
        for i in range(150):
            t += pick.choice([0, 600, 600, 1800, 1801, 5000])
            place = pick.choice([(None, None), (95.0, 1.0), (float("nan"), 1.0), (pick.uniform(-89, 89), pick.uniform(-180, 180))])
            row = observation(f"{icao}{pick.random()}", icao, t, pick.choice([False] * 9 + [True, None]), *place, pick.choice([None, math.inf, math.nan, i / 7]))
            rows += [row] * pick.choice([1, 1, 2])
    rows.append(observation("n", "a", None))
    got = sorted(tuple(r) for r in flights.flight_legs(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).collect())
    want = legs_by_loop(rows)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert [g[5] for g in got] == pytest.approx([w[5] for w in want], abs=1e-6)


def test_a_flight_over_midnight_and_exact_gaps(spark):
    times = [DAY - 1800, DAY, DAY + 1800, DAY + 3601, 3 * DAY]
    rows = [observation(str(i), "a", t, lat=0.0, lon=float(i)) for i, t in enumerate(times)]
    got = sorted(tuple(r)[1:] for r in flights.flight_legs(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).collect())
    assert [g[:3] for g in got] == [(DAY - 1800, DAY + 1800, 3), (DAY + 3601, DAY + 3601, 1), (3 * DAY, 3 * DAY, 1)]
    assert got[0][4] == pytest.approx(2 * km((0, 0), (0, 1))) and got[1][4] == 0


def test_encounters_against_all_pairs(spark):
    pick = random.Random(8)
    places = [(89.99, 10.0), (89.99, -170.0), (-90.0, 5.0), (-90.0, 77.0), (0.0, 180.0), (0.0, -179.95), (50.0, 8.0), (50.0, 8.0)]
    places += [(pick.uniform(50, 50.5), pick.uniform(8, 8.5)) for _ in range(60)]
    vectors = [[f"a{i % 50}", "x", "C", 0, 0, lon, lat, pick.choice([None, 100 * i, "7"]), i == 9, 1] for i, (lat, lon) in enumerate(places)]
    import json

    body = json.dumps({"time": 5, "states": [None, *vectors]})
    landed = spark.createDataFrame([(1, body, 200, 9), (1, body, 200, 9), (2, body, 200, 9)], SNAPSHOT_BODY_SCHEMA)
    flying = encounters.airborne_vectors(snapshots.decode_snapshots(landed, details=True))
    got = sorted(tuple(r) for r in encounters.close_encounters(flying).collect())
    want = []
    for i, a in enumerate(vectors):
        for j, b in enumerate(vectors[i + 1 :], i + 1):
            way = km((a[6], a[5]), (b[6], b[5]))
            if a[0] != b[0] and not a[8] and not b[8] and way <= 10:
                gap = abs(a[7] - b[7]) if isinstance(a[7], int) and isinstance(b[7], int) else None
                want += [(response, i + 1, j + 1, 5, a[0], b[0], way, gap) for response in (1, 2)]
    want.sort()
    assert len(want) > 20 and [g[:6] + g[7:] for g in got] == [w[:6] + w[7:] for w in want]
    assert [g[6] for g in got] == pytest.approx([w[6] for w in want], abs=1e-6)


def test_last_states_do_not_depend_on_arrival(spark, tmp_path):
    rows = [observation(f"{i:02}", f"a{i % 4}", 100 + i // 8, speed=math.nan if i % 3 else None) for i in range(32)]
    rows += [observation("z", "old", None), observation("y", None, 5)]
    want = {}
    for r in rows:
        if r[1] is not None and r[8] is not None:
            want[r[1]] = max(want.get(r[1], ("", "", -1)), r, key=lambda r: (r[-1], r[0]))
    for order in (rows, rows[::-1]):
        root = str(tmp_path / order[0][0])
        for part in (order[:20], order[20:], []):
            if part:
                spark.createDataFrame(part, OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/flight_observations.parquet")
            state = live.latest_state(stream_table(spark, root, "flight_observations"))
            live.publish_complete(state, f"{root}/view", f"{root}/ckpt", live.latest_rows, interval=None).awaitTermination()
        got = read_newest(spark, f"{root}/view", OBSERVATION_SCHEMA).collect()
        assert sorted(repr(tuple(r)) for r in got) == sorted(repr(r) for r in want.values())


def test_repeats_are_replaced_in_place(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = [observation("b", "x", 1, speed=math.nan, lat=0.0), observation("a", "x", 1, speed=math.nan, lat=-0.0), observation("c", "x ", 1)]
    write_version(spark.createDataFrame(rows, OBSERVATION_SCHEMA), path)
    for _ in range(2):
        assert sorted(r.id for r in jobs.deduplicate_observations(spark, path).collect()) == ["a", "c"]
    # A version without the mark of a complete write, as a stopped writer leaves it, is passed over.
    (tmp_path / "table" / "version=9").mkdir()
    assert read_newest(spark, path).count() == 2
    assert reports.without_repeats(spark.createDataFrame([], OBSERVATION_SCHEMA)).count() == 0
