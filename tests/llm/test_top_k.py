import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm.top_k import search


@pytest.mark.parametrize(("low", "high", "zeros"), [(-9, 10, 0.0), (0, 10, 0.8), (-9, 10, 0.8)])
def test_against_all_scores(spark, low, high, zeros):
    random = np.random.default_rng(3)
    vectors = random.integers(low, high, (300, 12)) * (random.random((300, 12)) >= zeros)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[0]], "vec_id long, vector array<long>")
    found = search(table, F.col("vec_id") % 50 == 0, shard_vectors=80, block_queries=4).collect()
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_odd_vectors(spark):
    rows = [(0, [1, 2]), (1, [3]), (2, None), (3, [None, 1]), (4, []), (None, [9, 9]), (5, [0, 0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = search(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 3), (0, 2, 5, 0)]
    assert search(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
