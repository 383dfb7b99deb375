"""The conversation trie against a plain loop over all prefixes. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from skytally.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def nodes_by_prefix(said: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(said.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(set)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].add(prefix)
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix in members:
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += prefix not in children
            saved[prefix[:depth]] += (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
    return {
        (
            convs[0],
            len(prefix),
            members[prefix[:-1]][0] if prefix else None,
            len(convs),
            len(children[prefix]),
            leaves[prefix],
            saved[prefix],
            hashlib.sha256(",".join(str(c) for c in convs if len(said[c]) == len(prefix)).encode()).hexdigest(),
        )
        for prefix, convs in members.items()
    }


@pytest.mark.parametrize("shard_turns", [40, 10_000])
@pytest.mark.parametrize("seed", [1, 2])
def test_against_all_prefixes(spark, seed, shard_turns):
    pick = random.Random(seed)
    said = {}
    for conv in range(120):
        start = said[pick.randrange(conv)] if conv and pick.random() < 0.7 else []
        more = [(pick.choice("au"), pick.choice(["", "x", "yé", "zz\n"])) for _ in range(pick.choice([0, 1, 3, 40]))]
        said[conv] = start[: pick.randint(0, len(start))] + more if pick.random() < 0.7 else start
    rows = [(c, i, role, text) for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = prefix_trie(turns, spark.createDataFrame([(c,) for c in said], "conv_id long"), shard_turns).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == nodes_by_prefix(said)


def test_copies_in_many_shards(spark):
    turns = spark.range(3000).selectExpr("id AS conv_id", "explode(array(0L, 1L)) AS turn", "'u' AS role", "'hello' AS text")
    found = {tuple(r) for r in prefix_trie(turns, shard_turns=300).collect()}
    assert found == nodes_by_prefix({c: [("u", "hello")] * 2 for c in range(3000)})


def test_odd_rows(spark):
    rows = [
        (1, None, None, None),
        (1, 2, "u", "b"),
        (2, -5, "", ""),
        (2, 0, "u", "b"),
        (2, 0, "u", "b"),
        (None, 1, "u", "x"),
        (3, 1, "u", "long " * 50_000),
    ]
    extra = "conv_id long, turn long, role string, text string, ids string, shard int, said int"
    turns = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], extra)
    said = {1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b"), ("u", "b")], 3: [("u", "long " * 50_000)]}
    assert {tuple(r) for r in prefix_trie(turns).collect()} == nodes_by_prefix(said)
    assert prefix_trie(turns.limit(0)).count() == 0
    nobody = spark.createDataFrame([(7,), (8,), (7,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(turns.limit(0), nobody).collect()} == nodes_by_prefix({7: [], 8: []})
