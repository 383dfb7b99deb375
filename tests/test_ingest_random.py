"""Ingest rules against a plain-Python statement of them, on random bodies.

Every body here is generated at random for the test: random key order,
spacing and escaping, null, empty, short and long state vectors, wrong item
types, absent or null time and states, and broken JSON.
"""

from __future__ import annotations

import json
import random

import pytest

from skytally.operators import snapshots as S
from skytally.schemas import SNAPSHOT_BODY_SCHEMA

CAP = 5


def _value(rng: random.Random, kind: str):
    roll = rng.random()
    if roll < 0.1:
        return None
    if kind == "text":
        if roll < 0.15:
            return ""
        return rng.choice(["Aland", " Veloria ", "VELORIA", "Côte d'Amarine", 'Free "State"', "   ", "Zürich"])
    if kind == "number":
        if roll < 0.2:
            return "n/a"
        return rng.choice([rng.randint(-180, 180), round(rng.uniform(-180, 180), 4), 0])
    if kind == "flag":
        if roll < 0.15:
            return 1
        return rng.random() < 0.5
    return rng.randint(0, 9)


KINDS = ["text", "text", "text", "other", "other", "number", "number", "other", "flag", "number"]


def _vector(rng: random.Random):
    roll = rng.random()
    if roll < 0.05:
        return None
    if roll < 0.1:
        return []
    if roll < 0.13:
        return [_value(rng, k) for k in KINDS[: rng.randint(1, 9)]]
    items = [_value(rng, k) for k in KINDS]
    return items + [_value(rng, "other") for _ in range(rng.randint(0, 7))]


def _body(rng: random.Random) -> str:
    roll = rng.random()
    if roll < 0.05:
        return rng.choice(["", "not json", "[1,2]", '{"time": 5, "states": [["a"'])
    doc = {}
    if rng.random() < 0.85:
        doc["time"] = None if rng.random() < 0.1 else rng.randint(1_700_000_000, 1_800_000_000)
    if rng.random() < 0.9:
        doc["states"] = None if rng.random() < 0.05 else [_vector(rng) for _ in range(rng.randint(0, 8))]
    keys = list(doc)
    rng.shuffle(keys)
    doc = {k: doc[k] for k in keys}
    separators = rng.choice([(",", ":"), (", ", ": "), (" ,", " : ")])
    return json.dumps(doc, separators=separators, ensure_ascii=rng.random() < 0.5)


def _number(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    return None


def _text(x):
    if x is None or isinstance(x, str):
        return x
    return json.dumps(x)


def expected(rows):
    """The ingest rules, stated directly: (observations, rejects)."""
    observations, rejects = [], []
    for response_id, body, status, fetched_at in rows:
        if status != 200:
            rejects.append((response_id, "bad_status"))
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            rejects.append((response_id, "bad_json"))
            continue
        if "states" in doc and doc["states"] is None:
            rejects.append((response_id, "null_states"))
            continue
        capped = doc.get("states", [])[:CAP]
        if any(isinstance(v, list) and 1 <= len(v) <= 9 for v in capped):
            rejects.append((response_id, "short_vector"))
            continue
        ts = doc["time"] if "time" in doc else fetched_at
        for i, v in enumerate(capped):
            if not v:
                continue
            callsign = _text(v[1])
            observations.append(
                (
                    response_id,
                    i,
                    _text(v[0]),
                    "UNKNOWN" if callsign in (None, "") else callsign,
                    _text(v[2]),
                    _number(v[5]),
                    _number(v[6]),
                    _number(v[9]),
                    v[8] if isinstance(v[8], bool) else None,
                    ts,
                )
            )
    return sorted(observations, key=repr), sorted(rejects)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_bodies_follow_the_rules(spark, seed):
    rng = random.Random(seed)
    rows = []
    for response_id in range(300):
        status = 200 if rng.random() < 0.9 else rng.choice([429, 500, 503, 204])
        rows.append((response_id, _body(rng), status, 1_750_000_000 + response_id))
    landed = spark.createDataFrame(rows, SNAPSHOT_BODY_SCHEMA)
    decoded = S.decode_snapshots(landed, cap=CAP)
    got_obs = sorted(map(tuple, S.flatten(decoded).collect()), key=repr)
    got_rejects = sorted((r.response_id, r.reason) for r in S.rejects(decoded).collect())
    want_obs, want_rejects = expected(rows)
    assert got_rejects == want_rejects
    assert got_obs == want_obs
