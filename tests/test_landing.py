"""Landed responses as JSON lines give the same observations as Parquet.

The bodies come from the test tables; nothing here is real traffic.
"""

from __future__ import annotations

import uuid

from skytally.operators import snapshots
from skytally.sources.landing import read_landed
from skytally.sources.tables import read_table
from skytally.streaming.ingest import start_ingest_stream


def test_json_lines_landing_equals_parquet(spark, data_root, tmp_path):
    tables = str(data_root / "odd")
    parquet = read_table(spark, tables, "snapshot_bodies")
    folder = str(tmp_path / "landing")
    parquet.write.json(folder)
    from_json_lines = read_landed(spark, folder, "json")
    assert sorted(map(tuple, from_json_lines.collect())) == sorted(map(tuple, parquet.collect()))
    flat = lambda df: sorted(map(tuple, snapshots.flatten(snapshots.decode_snapshots(df)).collect()), key=repr)
    assert flat(from_json_lines) == flat(parquet)


def test_stream_from_a_landing_folder(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    folder = str(tmp_path / "landing")
    read_table(spark, tables, "snapshot_bodies").write.json(folder)
    out = str(tmp_path / uuid.uuid4().hex)
    stream = start_ingest_stream(spark, folder, f"{out}/obs", f"{out}/rej", f"{out}/ckpt", interval=None, landing_format="json")
    stream.await_termination()
    expected = snapshots.flatten(snapshots.decode_snapshots(read_table(spark, tables, "snapshot_bodies"))).count()
    assert spark.read.parquet(f"{out}/obs").count() == expected
