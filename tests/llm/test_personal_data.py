"""Personal data in texts. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from skytally.llm import personal_data
from skytally.llm.personal_data import Decoder, Tagger, find_personal_data, parse_examples, pattern_spans
from skytally.llm.personal_examples import EXAMPLES

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = ((kind, m) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text))
    return [(kind, *m.span()) for kind, m in found if holds(kind, m[0])]


def test_patterns_against_plain_ones():
    pick = random.Random(4)
    pieces = ["a@b.c", "@", ".", "x_y", "-", " ", "+1", "1.2.3.4", "255", "256", "4111 1111 1111 1111", "(0)", "é", "0", "55501", "c.d"]
    for _ in range(20_000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randint(0, 9)))
        assert pattern_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("piece", ["a", "1", "1.", "@", "a@", "+1(", "1 ", "a@b", "+", "1-1.1"])
def test_patterns_take_linear_time(piece):
    assert len(pattern_spans(piece * 1_000_000)) >= 0


@pytest.fixture(scope="module")
def tagger():
    return Tagger([e for i, e in enumerate(parse_examples(EXAMPLES)) if i % 4])


def spans_of(labels) -> set[tuple[int, int, int]]:
    bounds = np.flatnonzero(np.diff(np.array(labels), prepend=-1, append=-1))
    return {(int(labels[a]), int(a), int(b)) for a, b in itertools.pairwise(bounds) if labels[a]}


def test_held_out_examples(tagger):
    held_out = parse_examples(EXAMPLES)[::4]
    pairs = zip(held_out, Decoder(tagger).labels([words for words, _ in held_out]), strict=True)
    compared = [(spans_of(labels), spans_of(found)) for (_, labels), found in pairs]
    right = sum(len(true & found) for true, found in compared)
    assert right >= 0.7 * sum(len(found) for _, found in compared)
    assert right >= 0.5 * sum(len(true) for true, _ in compared)


def test_viterbi_against_all_labellings(tagger):
    decoder, random_ = Decoder(tagger), np.random.default_rng(2)
    scores = random_.normal(0, 3, (4, 5, 6)).astype(np.float32)
    there = np.arange(5) < np.array([[5], [3], [1], [4]])
    found = decoder.viterbi(scores.copy(), there)
    for row, size in enumerate(there.sum(axis=1)):
        steps = decoder.between

        def total(labels, row=row, steps=steps):
            path = (0, *labels, 0)
            return sum(scores[row, i, k] for i, k in enumerate(labels)) + sum(steps[a, b] for a, b in itertools.pairwise(path))

        assert tuple(found[row, :size]) == max(itertools.product(range(6), repeat=int(size)), key=total)


def test_odd_rows(spark):
    texts = [
        None,
        "",
        "mail é a.b@c.org, call (555) 010-7788 or +1 (555) 010-7789",
        "1 " * 200_000,
        "word " * 200_000 + "x@y.z",
        "Nothing here at all. At home.",
    ]
    rows = [(i, t, "old", "x") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string, kind string")).collect()}
    assert [r.kind for r in found.values()] == ["x"] * len(texts)
    said = {i: [(s.kind, texts[i][s.start : s.end]) for s in r.spans] for i, r in found.items()}
    assert said[0] == said[1] == said[5] == []
    assert said[2] == [("email", "a.b@c.org"), ("phone", "+1 (555) 010-7789"), ("local_phone", "(555) 010-7788")]
    assert said[4] == [("email", "x@y.z")]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_query_columns(spark, tmp_path):
    spark.createDataFrame([(1, "a@b.org 1.2.3.4"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = sorted(tuple(r) for r in personal_data.document_personal_data(spark, str(tmp_path)).collect())
    listed = "email:0:7,ip:8:15"
    assert one == (1, 1, 1, 0, 0, hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert two == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
