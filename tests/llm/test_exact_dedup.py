import hashlib

import pytest

from skytally.llm.exact_dedup import mark_copies

LONG = "Abc é " * 40
TEXTS = [(1, "One"), (2, "oNE"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, LONG), (8, LONG.lower()), (9, LONG + "x"), (None, "one"), (2, "one"), (10, "x" * 64), (11, "x" * 128), (12, "x" * 65)]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_against_grouping_by_text(spark, hash_bits):
    docs = spark.createDataFrame([(*r, 0) for r in TEXTS], "doc_id int, text string, kept int")
    rows = mark_copies(docs, block_chars=16, hash_bits=hash_bits).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        same = [i for i, t in TEXTS if lowered(t) == lowered(row.text)]
        assert row.keep_id == max(i for i in same if i is not None)
        assert row.group_size == len(same)
        assert row.text_sha256 == hashlib.sha256(lowered(row.text).encode()).hexdigest()
    stay = [lowered(r.text) for r in rows if r.kept]
    assert sorted(stay) == sorted({lowered(t) for _, t in TEXTS})
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], "doc_id int, text string")).count() == 0
