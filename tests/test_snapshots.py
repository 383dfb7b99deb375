"""Ingest rules on small hand-made landed responses.

All bodies, names and identifiers below are made up for the tests.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from skytally.operators import snapshots as S
from skytally.operators import vector_text
from skytally.schemas import SNAPSHOT_BODY_SCHEMA

FETCHED = 1700020000

BODIES = [
    '{"time":1700000000,"states":[["a1","AAA1  ","Aland",0,0,10.5,50.25,0,false,200.0],'
    '["a2","","Aland",0,0,null,null,0,true,0],["b1",null,"Borduria",0,0,-70.0,40.0,0,false,null],[],null]}',
    '{"time":1700003600,"states":[["a1","   ","Aland",0,0,11.0,null,0,false,100.0,0,0,[1,2]]]}',
    '{"states":[["c1","CCC1","Carpania",0,0,0,0,0,false,50]]}',
    '{"time":null,"states":[["c2","CCC2","Carpania",0,0,1.0,2.0,0,false,70.0]]}',
    '{"time":1700007200,"states":null}',
    '{"time":1700007200}',
    '{"time":1700010800,"states":[["d1","DDD1","Dacia",0,0,1.0,2.0,0,false,10.0],["short"]]}',
    "not json",
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(i + 1, b, 200, FETCHED) for i, b in enumerate(BODIES)]
    rows.append((9, BODIES[0], 429, FETCHED))
    return spark.createDataFrame(rows, SNAPSHOT_BODY_SCHEMA)


def _obs(df):
    return sorted(
        (r.icao24, r.callsign, r.origin_country, r.longitude, r.latitude, r.velocity, r.on_ground, r.timestamp)
        for r in df.collect()
    )


def test_flatten_keeps_accepted_vectors(landed):
    got = _obs(S.flatten(S.decode_snapshots(landed)))
    assert got == sorted(
        [
            ("a1", "AAA1  ", "Aland", 10.5, 50.25, 200.0, False, 1700000000),
            ("a2", "UNKNOWN", "Aland", None, None, 0.0, True, 1700000000),
            ("b1", "UNKNOWN", "Borduria", -70.0, 40.0, None, False, 1700000000),
            ("a1", "   ", "Aland", 11.0, None, 100.0, False, 1700003600),
            ("c1", "CCC1", "Carpania", 0.0, 0.0, 50.0, False, FETCHED),
            ("c2", "CCC2", "Carpania", 1.0, 2.0, 70.0, False, None),
        ]
    )


def test_rejects_carry_first_reason_and_body_head(landed):
    rows = {r.response_id: r for r in S.rejects(S.decode_snapshots(landed)).collect()}
    assert {k: r.reason for k, r in rows.items()} == {
        5: "null_states",
        7: "short_vector",
        8: "bad_json",
        9: "bad_status",
    }
    assert rows[8].body_head == "not json"
    assert rows[9].status == 429


def test_cap_limits_inspection_and_output(landed):
    decoded = S.decode_snapshots(landed, cap=1)
    got = sorted(r.icao24 for r in S.flatten(decoded).collect())
    assert got == ["a1", "a1", "c1", "c2", "d1"]
    assert all(r.vector_index == 0 for r in S.flatten(decoded).collect())


def test_cap_must_be_positive(landed):
    with pytest.raises(ValueError):
        S.decode_snapshots(landed, cap=0)


def test_vector_index_is_position_in_states(landed):
    rows = S.flatten(S.decode_snapshots(landed)).where("response_id = 1").collect()
    assert sorted(r.vector_index for r in rows) == [0, 1, 2]


def test_parse_reports_time_and_counts(landed):
    rows = {r.response_id: r for r in S.parse_snapshots(landed).collect()}
    assert 9 not in rows
    assert rows[1].states_count == 5 and rows[1].has_time and rows[1].snapshot_time == 1700000000
    assert rows[3].has_time is False and rows[3].snapshot_time == FETCHED
    assert rows[4].has_time is True and rows[4].snapshot_time is None
    assert rows[5].states_null is True and rows[5].states_count is None
    assert rows[6].states_null is False and rows[6].states_count == 0
    assert rows[8].parsed is False and rows[8].body_head == "not json" and rows[8].has_time is None


def test_items_keep_json_text(landed):
    rows = S.snapshot_vectors(S.decode_snapshots(landed, keep_body=True)).where("response_id = 2").collect()
    assert len(rows) == 1
    items = rows[0]["items"]
    assert rows[0].n_items == 13
    assert items[0] == "a1" and items[1] == "   " and items[6] is None
    assert items[8] == "false" and items[9] == "100.0" and items[12] == "[1,2]"


def test_wrong_types_become_null(spark):
    body = '{"time":5,"states":[["x\\u00e9","CS",7,"a","b",1,2,3,"yes","n/a"]]}'
    landed = spark.createDataFrame([(1, body, 200, 9)], SNAPSHOT_BODY_SCHEMA)
    row = S.flatten(S.decode_snapshots(landed)).collect()[0]
    assert row.icao24 == "xé"
    assert row.origin_country is None
    assert row.longitude == 1.0 and row.latitude == 2.0
    assert row.on_ground is None and row.velocity is None


@pytest.mark.parametrize("odd", ['"junk"', '"[1,2]"', '""', "7", "1.5", "true", '{"k":1}', "null", "[]"])
def test_an_odd_entry_costs_only_itself(spark, odd):
    vector = '["a","b","C",0,0,1.25,2,0,false,1e-3,[1,{"x":null}]]'
    bodies = [f'{{"time":1,"states":[{vector},{odd},{vector}]}}', f'{{"time":1,"states":[{odd},["short"]]}}']
    landed = spark.createDataFrame([(i, b, 200, 9) for i, b in enumerate(bodies)], SNAPSHOT_BODY_SCHEMA)
    decoded = S.decode_snapshots(landed, keep_body=True)
    assert [(r.response_id, r.reason) for r in S.rejects(decoded).collect()] == [(1, "short_vector")]
    rows = S.flatten(decoded).collect()
    assert [(r.vector_index, r.icao24, r.longitude, r.velocity, r.on_ground) for r in rows] == [(i, "a", 1.25, 0.001, False) for i in (0, 2)]
    assert [r.vector_index for r in S.snapshot_vectors(decoded).collect()] == [0, 2]
    assert S.parse_snapshots(landed).where("response_id = 0").first().states_count == 3


def test_odd_entries_beyond_the_cap_do_not_matter(spark):
    body = '{"time":1,"states":[["a","b","C",0,0,1,2,0,false,3],"junk",["short"]]}'
    landed = spark.createDataFrame([(1, body, 200, 9)], SNAPSHOT_BODY_SCHEMA)
    assert [r.icao24 for r in S.flatten(S.decode_snapshots(landed, cap=1)).collect()] == ["a"]


def test_key_order_and_spacing_do_not_matter(spark):
    bodies = [
        '{"states": [["a","b","C",0,0,1,2,0,false,3]], "time": 10}',
        '  {\n "time" :10 ,"states":[ [ "a" , "b" , "C" ,0,0,1,2,0,false,3 ] ] }  ',
    ]
    landed = spark.createDataFrame([(i, b, 200, 99) for i, b in enumerate(bodies)], SNAPSHOT_BODY_SCHEMA)
    rows = S.flatten(S.decode_snapshots(landed)).collect()
    assert len(rows) == 2
    assert {(r.icao24, r.timestamp, r.velocity) for r in rows} == {("a", 10, 3.0)}


def test_truncated_empty_and_array_bodies_are_bad_json(spark):
    bodies = ['{"time":1,"states":[["a"', "", "[1,2]", "<html>busy</html>"]
    landed = spark.createDataFrame([(i, b, 200, 99) for i, b in enumerate(bodies)], SNAPSHOT_BODY_SCHEMA)
    reasons = [r.reason for r in S.rejects(S.decode_snapshots(landed)).collect()]
    assert reasons == ["bad_json"] * 4


def test_repeated_landing_repeats_rows(spark):
    body = '{"time":1,"states":[["a","b","C",0,0,1,2,0,false,3],["d","e","F",0,0,1,2,0,true,4]]}'
    landed = spark.createDataFrame([(7, body, 200, 99), (7, body, 200, 99)], SNAPSHOT_BODY_SCHEMA)
    decoded = S.decode_snapshots(landed)
    assert S.flatten(decoded).count() == 4
    counts = S.batch_counts(decoded).collect()
    assert [(r.response_id, r.landed, r.inserted) for r in counts] == [(7, 2, 4)]


def test_batch_counts_include_empty_snapshots(landed):
    counts = {r.response_id: (r.landed, r.inserted) for r in S.batch_counts(S.decode_snapshots(landed)).collect()}
    assert counts == {1: (1, 3), 2: (1, 1), 3: (1, 1), 4: (1, 1), 6: (1, 0)}


def test_callsign_defaults_show_raw_value(landed):
    rows = {(r.response_id, r.vector_index): r for r in S.callsign_defaults(S.decode_snapshots(landed)).collect()}
    assert rows[(1, 1)].raw_callsign == "" and rows[(1, 1)].callsign == "UNKNOWN"
    assert rows[(1, 2)].raw_callsign is None and rows[(1, 2)].callsign == "UNKNOWN"
    assert rows[(2, 0)].raw_callsign == "   " and rows[(2, 0)].callsign == "   "


def test_reject_counts_group_by_fetch_day(landed):
    rows = S.reject_counts(S.decode_snapshots(landed)).collect()
    assert sorted((str(r.fetch_date), r.reason, r.responses) for r in rows) == [
        ("2023-11-15", "bad_json", 1),
        ("2023-11-15", "bad_status", 1),
        ("2023-11-15", "null_states", 1),
        ("2023-11-15", "short_vector", 1),
    ]


def test_body_is_parsed_once(landed):
    plan = S.flatten(S.decode_snapshots(landed))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert plan.count("jsonObjectKeys(") == 1


def test_absurd_time_does_not_fail_ingest(spark):
    from skytally.operators.reports import with_obs_date
    from skytally.plans.jobs import with_new_ids

    body = '{"time":9000000000000000000,"states":[["a","b","C",0,0,1,2,0,false,3]]}'
    landed = spark.createDataFrame([(1, body, 200, 9)], SNAPSHOT_BODY_SCHEMA)
    row = with_obs_date(with_new_ids(S.flatten(S.decode_snapshots(landed)))).collect()[0]
    assert row.timestamp == 9000000000000000000 and row.obs_date is None


def test_items_are_shown_as_written(spark):
    body = '{"time":1,"states":[["a\\u00e9b",0.0005,1e-05,1.50,-0.0,12,true,null,[1, 2.50, "x"],"n/a"],null,[]]}'
    landed = spark.createDataFrame([(1, body, 200, 9)], SNAPSHOT_BODY_SCHEMA)
    rows = S.snapshot_vectors(S.decode_snapshots(landed, keep_body=True)).collect()
    assert len(rows) == 1 and rows[0].vector_index == 0 and rows[0].n_items == 10
    assert list(rows[0]["items"]) == ["a\u00e9b", "0.0005", "1e-05", "1.50", "-0.0", "12", "true", None, '[1,2.50,"x"]', "n/a"]


def test_real_cap_on_a_body_with_more_vectors(spark):
    # A made-up body of 80,005 vectors; the short one sits past the cap.
    vector = '["abc123","CS01","Aland",0,0,1.5,2.5,0,false,100.0]'
    vectors = [vector] * S.DEFAULT_CAP + ['["short"]'] + [vector] * 4
    body = '{"time":1700000000,"states":[' + ",".join(vectors) + "]}"
    landed = spark.createDataFrame([(1, body, 200, 9)], SNAPSHOT_BODY_SCHEMA)
    decoded = S.decode_snapshots(landed)
    assert S.rejects(decoded).count() == 0
    flat = S.flatten(decoded)
    assert flat.count() == S.DEFAULT_CAP
    assert flat.agg({"vector_index": "max"}).collect()[0][0] == S.DEFAULT_CAP - 1
    counts = S.batch_counts(decoded).collect()[0]
    assert counts.inserted == S.DEFAULT_CAP
    parsed = S.parse_snapshots(landed).collect()[0]
    assert parsed.states_count == S.DEFAULT_CAP + 5


SOUND = '["a","b","C",0,0,1,2,0,false,3]'


@pytest.mark.parametrize(
    ("body", "outcome"),
    [
        ('{"time":1.9,"states":[%s,[],null,7,"[1]"]}' % SOUND, ("ok", 1, 1, 4, 0)),
        ('{"time":"12","states":[[1,2,3,0,0,"212.5","NaN",0,1,"n/a"]]}', ("ok", None, 1, 0, 7)),
        ('{"time":null,"states":[[null,null,null,0,0,null,null,0,null,null]]}', ("ok", None, 1, 0, 0)),
        ("{}", ("ok", 9, 0, 0, 0)),
        ('{"states":null}', ("null_states", None, 0, 0, 0)),
        ('{"states":"[]"}', ("no_list", None, 0, 0, 0)),
        ('{"states":{"a":[]}}', ("no_list", None, 0, 0, 0)),
        ('{"states":[["a"]]}', ("short_vector", None, 0, 0, 0)),
        ('{"states":[]} x', ("bad_json", None, 0, 0, 0)),
        ('{"states":[]}{"states":[]}', ("bad_json", None, 0, 0, 0)),
        ('{"states":[]},"x":1', ("bad_json", None, 0, 0, 0)),
        ('[{"states":[]}]', ("bad_json", None, 0, 0, 0)),
        ("{'states':[]}", ("bad_json", None, 0, 0, 0)),
        ("{states:[]}", ("bad_json", None, 0, 0, 0)),
        ('{"states":[],}', ("bad_json", None, 0, 0, 0)),
        ('{"x":"a\tb"}', ("bad_json", None, 0, 0, 0)),
        ('{"time":NaN}', ("bad_json", None, 0, 0, 0)),
    ],
)
def test_audit_of_altered_bodies(spark, body, outcome):
    landed = spark.createDataFrame([(1, body, 200, 9)], SNAPSHOT_BODY_SCHEMA)
    row = S.audit(S.decode_snapshots(landed, details=True)).first()
    assert (row.outcome, row.snapshot_time, row.observations, row.skipped, row.lost_values) == outcome
    decoded = S.decode_snapshots(landed, keep_body=True)
    assert S.flatten(decoded).count() == S.snapshot_vectors(decoded).count() == row.observations


def test_vectors_are_handed_back_in_bounded_parts():
    body = json.dumps({"states": [["abc", 0.5, None, [1, "x"]] * 5, None, []]})
    bodies = pa.array([body] * 40 + [None], pa.string())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vector_text, "DECODED_CHARS", 3 * len(body))
        parts = list(vector_text._decoded_parts(bodies, 80000))
    assert [len(p) for p in parts] == [3] * 13 + [2]
    rows = [row for part in parts for row in part.to_pylist()]
    assert rows == [[["abc", "0.5", None, '[1,"x"]'] * 5, None, []]] * 40 + [None]
