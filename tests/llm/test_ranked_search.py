"""Ranked search against scores of all documents. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from skytally.llm import ranked_search
from skytally.llm.ranked_search import rank_documents, terms
from tests.llm.helpers import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def all_scores(docs, items, k):
    counts = [(d, Counter(words(t))) for d, t in docs if words(t)]
    total, length = len(counts), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    expected = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m, score = 75 + 25 * c.total() * total // length, 0
            for t in words(text):
                w = math.floor(1000 * math.log((2 * total + 2) / (2 * having[t] + 1)))
                score += w * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            scores += [(-score, doc)] if score > 0 else []
        expected |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return expected


@pytest.mark.parametrize(("k", "block_bytes"), [(20, 1 << 20), (3, 300)])
def test_against_all_scores(spark, k, block_bytes):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    docs = [(i, prose(i % 250, i % 40, "ab"[i % 2] * 2)) for i in range(400)]
    items = [(i, prose(i, 10 + 5 * i, "ab"[i % 2] * 2)) for i in range(12)]
    asked = spark.createDataFrame(items, ITEMS)
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(3), asked, k, block_bytes=block_bytes).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(tuple(r) for r in found) == sorted(all_scores(docs, items, k))


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, ".,;"), (4, "Été ÉTÉ été a1"), (5, "a1 " * 200_000), (6, "A1"), (6, "A1"), (None, "a1")]
    items = [(1, "été a1"), (1, "été a1"), (2, None), (3, ""), (None, "a1"), (4, "nowhere"), (5, "a1 A1!")]
    table = spark.createDataFrame([(*d, "x", 0) for d in docs], DOCS + ", terms string, n int")
    found = rank_documents(table, spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(tuple(r) for r in found) == sorted(all_scores(docs[:-1], [items[0], items[-1]], 20))
    assert rank_documents(table.limit(0), spark.createDataFrame(items, ITEMS)).count() == 0
    assert rank_documents(table, spark.createDataFrame([], ITEMS)).count() == 0


def test_terms_of_long_texts(monkeypatch):
    monkeypatch.setattr(ranked_search, "_CHUNK", 7)
    for text in ("", " ", "a b", "aaaaaaaaaaaaaaaaaaaaa b", "É-bc d1; efghijk lmnopqrstuvwxyz  ", "x" * 30):
        assert [t for part in terms(text.encode()) for t in part] == [w.encode() for w in words(text)]
