"""Near-duplicate documents: a similarity join on sets of word n-grams.

MinHash signatures are cut into bands; texts that share a band are candidates.
The number of bands and of rows in each follows from the recall wanted at the
threshold. Candidates that are connected form a group, and within a group every
pair is verified on the full n-gram sets. Large groups are cut into blocks, and
each pair of blocks is a task of its own, so a group of any size is spread over
the cluster and its pairs are counted where they are found, never listed.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.common import by_value, map_columns, read_table, staged

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 128
BLOCK_TEXTS = 1_000
_WORD = re.compile(r"\w+")


def banding(threshold: float = THRESHOLD, recall: float = RECALL, most: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows: the longest rows with which a pair at the threshold shares a band with the wanted probability."""
    for rows in range(most, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))) if threshold < 1 else 1
        if bands * rows <= most:
            return bands, rows
    return most, 1


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        import xxhash

        value = xxhash.xxh64_intdigest(word)
        if len(self) < 400_000:
            self[word] = value
        return value


def ngrams(text: str | None, hashes: dict, size: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; a shorter text is one n-gram, one without words has none."""
    words = _WORD.findall((text or "").lower())
    code = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(size, len(code))
    mixed = np.full(max(0, len(code) - length + 1) if length else 0, length, np.uint64)
    for i in range(length):
        mixed = _mix(mixed ^ code[i : i + len(mixed)])
    return np.unique(mixed)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of a set's MinHash signature."""
    random = np.random.default_rng(5)
    factors = random.integers(1, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    low = (grams >> np.uint64(32)).astype(np.uint32)
    signature = np.array([(low * f).min() for f in factors], np.uint64).reshape(bands, rows)
    mixed = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        mixed = _mix(mixed ^ signature[:, i])
    return mixed.view(np.int64)


def linked(sets: list[np.ndarray], side: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each two sets have the Jaccard similarity wanted; only between the sides if there are two."""
    sizes = np.array([len(s) for s in sets])
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    step = 4096
    cuts = np.searchsorted(column, np.arange(0, len(grams) + step, step))
    for k, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        present = np.zeros((len(sets), step), np.float32)
        present[row[begin:end], column[begin:end] - k * step] = 1
        shared += present @ present.T
    similar = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(similar, False)
    return similar & (side[:, None] != side[None, :]) if side.any() else similar


def _roots(similar: np.ndarray) -> np.ndarray:
    """The first member of each row's connected component."""
    root = np.full(len(similar), -1)
    for start in range(len(similar)):
        if root[start] < 0:
            reached = np.zeros(len(similar), bool)
            front = np.array([start])
            while len(front):
                reached[front] = True
                front = np.flatnonzero(similar[front].any(axis=0) & ~reached)
            root[reached] = start
    return root


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of an undirected graph of edges (a, b); a component is named after its smallest node.

    First each node keeps only the edge to its smallest neighbour below it, and its
    other neighbours below are tied to that one instead. Nodes that share many
    neighbours, as those of a large group do, then have hardly more than an edge each.
    Every round each node takes the smallest label around it, then the label of
    that label, so labels travel twice as far each round. Rounds are written down.
    """
    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down = down.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    ties = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for x in "ab" for a, b in ((x, "least"), ("least", x))]
    both = staged(down.select(F.inline(F.array(*ties))).where("a != b").distinct(), "edges")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(around, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("near")
        )
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        moved = staged(
            nearer.join(jump, "near", "left").select("node", "old", F.least("near", "far").alias("label")), "labels"
        )
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels.withColumnRenamed("label", "component")


def link_near_copies(
    docs: DataFrame,
    carried: list[str] | None = None,
    text: str = "text",
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Every row of ``docs`` with ``class_row``, ``links`` and ``row``.

    ``row`` numbers the rows; ``class_row`` is the smallest number in the row's
    class. Rows are in one class if their texts are equal or connected by pairs
    of texts whose 5-word n-grams have a Jaccard similarity of at least
    ``threshold``. ``links`` counts the other different texts that are similar to the
    row's own; copies of a text count once. Case and punctuation do not matter.
    Texts without a word are similar to none and, like null texts, each form a
    class of their own. ``carried`` names the columns to return (default: all);
    leaving out the text keeps it from being written. Columns with the names of
    new ones are replaced.
    """
    by_value(__name__)
    bands, rows = banding(threshold, recall)

    def make():
        hashes = _WordHashes()

        def compute(texts: pa.Array) -> list[pa.Array]:
            sets = (ngrams(t.as_py(), hashes) for t in texts)
            return [pa.array([band_hashes(s, bands, rows) if len(s) else None for s in sets], pa.list_(pa.int64()))]

        return compute

    names = [c for c in (docs.columns if carried is None else carried) if c not in ("class_row", "links", "row")]
    same = F.md5(F.col(text).cast("binary"))
    numbered = docs.select(*names, F.monotonically_increasing_id().alias("row"), same.alias("_same"), F.col(text).alias("_text"))
    rows_of = staged(map_columns(numbered, ["_text"], "_bands array<long>", make).drop("_text"), "signatures")

    # One node for each different text: its first row.
    firsts = rows_of.where("_bands IS NOT NULL").groupBy("_same").agg(F.min("row").alias("node"))
    nodes = rows_of.select("row", "_bands").join(firsts, F.col("row") == F.col("node"))
    buckets = staged(nodes.select("node", F.posexplode("_bands").alias("band", "hash")), "bands")
    leaders = buckets.groupBy("band", "hash").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    near = components(buckets.join(leaders, ["band", "hash"]).select(F.col("node").alias("a"), "b"))

    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / block_texts).cast("int").alias("blocks"))
    placed = near.join(sizes, "component").join(firsts, "node").select(
        "_same", "node", "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
    )
    # A text goes to every pair of blocks that has its own.
    candidates = docs.select(same.alias("_same"), F.col(text).alias("text")).join(placed, "_same").distinct()
    pairs = candidates.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "text"
    )

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        hashes = _WordHashes()
        side = (group["block"] != group["i"]).to_numpy()
        node = group["node"].to_numpy()
        # With two blocks, pairs within one of them belong to that block's own task.
        if group["i"].iat[0] != group["j"].iat[0] and not (side.any() and not side.all()):
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        similar = linked([ngrams(t, hashes) for t in group["text"]], side, threshold)
        links = similar.sum(axis=1)
        found = links > 0
        return pd.DataFrame({"a": node[found], "b": node[_roots(similar)][found], "links": links[found]})

    found = staged(pairs.groupBy("component", "i", "j").applyInPandas(verify, "a long, b long, links long"), "links")
    classes = components(found.select("a", "b")).withColumnRenamed("node", "of")
    links = found.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    by_text = firsts.join(classes, F.col("node") == F.col("of"), "left").join(links, F.col("node") == F.col("linked"), "left")
    by_text = by_text.select(
        "_same", F.coalesce("component", "node").alias("class_row"), F.coalesce("links", F.lit(0)).alias("links")
    )
    return rows_of.join(by_text, "_same", "left").select(
        *names, F.coalesce("class_row", "row").alias("class_row"), F.coalesce("links", F.lit(0)).alias("links"), "row"
    )


def near_copies(spark, folder: str) -> DataFrame:
    """For each row of ``documents``: its class of near copies, named after the smallest doc_id, and its number of links."""
    linked_rows = link_near_copies(read_table(spark, folder, "documents"), carried=["doc_id"])
    names = linked_rows.groupBy("class_row").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return linked_rows.join(names, "class_row").select("doc_id", "class_id", "class_size", "links")
