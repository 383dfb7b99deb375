import re

import numpy as np
import pytest

from skytally.llm import ngram_join
from skytally.llm.common import staged
from skytally.llm.ngram_join import banding, components, link_near_copies
from tests.llm.helpers import prose


def grams(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_texts", [1000, 4])
def test_classes_and_links_against_all_pairs(spark, block_texts):
    texts = [None, "", "?!", "two words", "Two, words", None]
    for seed in range(6):
        base = prose(seed, 80).split()
        for change in range(9):
            changed = base[:]
            changed[change * 8] = "changed"
            texts.append(" ".join(changed[: 80 - 3 * (change % 3)]))
        texts += [texts[-1], texts[-2]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, links string").repartition(3)
    rows = {r.doc_id: r for r in link_near_copies(docs, block_texts=block_texts).collect()}
    sets = [grams(t) for t in texts]
    near = np.array([[bool(a and b) and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])
    for i, text in enumerate(texts):
        assert rows[i].links == len({texts[j] for j in np.flatnonzero(near[i])} - {text})
        reached, front = {i}, [i]
        while front:
            new = set(np.flatnonzero(near[front].any(axis=0)).tolist()) - reached
            reached, front = reached | new, sorted(new)
        assert {j for j in rows if rows[j].class_row == rows[i].class_row} == reached
    assert sum(r.row == r.class_row for r in rows.values()) == len({r.class_row for r in rows.values()})


def test_banding_reaches_the_recall():
    bands, rows = banding(0.8, 0.9999)
    assert bands * rows <= 128
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).selectExpr("id * 7 % 41 AS a", "(id + 1) * 7 % 41 AS b")
    assert {r.component for r in components(edges).collect()} == {0}
    assert components(edges.limit(0)).count() == 0


def test_a_large_group_has_few_edges_for_each_node(spark, monkeypatch):
    written = {}

    def kept(df, label):
        written.setdefault(label, staged(df, label))
        return staged(df, label)

    monkeypatch.setattr(ngram_join, "staged", kept)
    edges = spark.range(20, 500).selectExpr("id AS a", "explode(sequence(0, 19)) AS b")
    assert {r.component for r in components(edges).collect()} == {0}
    assert written["edges"].count() <= 2 * 500


def test_empty_table(spark):
    assert link_near_copies(spark.createDataFrame([], "doc_id int, text string")).count() == 0
