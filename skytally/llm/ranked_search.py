"""Rank documents for each of many short query texts, by terms weighted as in BM25 but in integers.

One pass over the corpus counts how often the query terms occur in each document. This
index is stored, and the corpus statistics are taken from it. It is then searched batch
by batch: bitmap operations give each document the mask of an item's terms
that it has, and documents with equal masks form a group. What a mask can score at most is
known without looking at its documents, so masks are taken by descending maximum, until
none that is left can reach the k-th best score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.common import by_value, read_table, staged

#: Bytes of query text that one pass over the corpus serves, in expectation.
BLOCK_BYTES = 8 << 20
_CHUNK = 1 << 20
#: What each byte of UTF-8 text becomes: A-Z in lower case, ASCII that is no letter or digit a space.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, a limited number at a time."""
    begin = 0
    while begin < len(text):
        end = begin + _CHUNK
        part = text[begin:end].translate(_TERM_BYTES)
        if end < len(text) and (cut := part.rfind(b" ")) >= 0:
            end, part = begin + cut + 1, part[:cut]
        elif end < len(text):  # one term is longer than a chunk
            part = text[begin:].translate(_TERM_BYTES)
            cut = part.find(b" ", _CHUNK)
            end, part = (len(text), part) if cut < 0 else (begin + cut + 1, part[:cut])
        yield part.split()
        begin = end


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Per document with a term: ``doc_id``, its number of terms ``n``, and numbers and counts of those in ``vocabulary``."""
    by_value(__name__)
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                n, known = 0, Counter()
                for part in terms(body.as_py()):
                    n += len(part)
                    known.update(map(vocabulary.get, part))
                known.pop(None, None)
                if n:
                    found.append((doc_id, n, list(known), list(known.values())))
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    usable = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    rows = usable.select(F.col(key).cast("long"), F.col(text).cast("binary"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


class Postings:
    """Documents of a batch by term, and what each occurrence adds to a score before its term's weight."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: int, docs: int, length: int):
        self.ids = batch.column("doc_id").to_numpy()
        m = 75 + 25 * batch.column("n").to_numpy() * docs // length
        lists = batch.column("terms")
        owner = np.repeat(np.arange(len(self.ids)), lists.value_lengths().to_numpy())
        term, count = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        self.owner, count = owner[order], count[order]
        self.part = 1_000_000_000 * count // (1000 * count + 12 * m[self.owner])
        self.bounds = np.searchsorted(term[order], np.arange(vocabulary + 1))

    def of(self, term: int) -> slice:
        return slice(self.bounds[term], self.bounds[term + 1])

    def masks(self, found: list[slice]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct masks of matched terms as rows of bits, and which of them each document has."""
        group = np.zeros(len(self.ids), np.int64)
        for begin in range(0, len(found), 32):
            bits = np.zeros(len(self.ids), np.int64)
            for i, listed in enumerate(found[begin : begin + 32]):
                bits[self.owner[listed]] |= 1 << i
            group = np.unique(group << 32 | bits, return_inverse=True)[1]
        one = np.zeros(group.max(initial=-1) + 1, np.int64)
        one[group] = np.arange(len(group))  # a document of each mask
        has = np.zeros((len(found), len(self.ids)), bool)
        for i, listed in enumerate(found):
            has[i, self.owner[listed]] = True
        return has[:, one].T, group

    def best(self, weights: dict[int, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents with a score of ``least`` or more; ties go to smaller ids."""
        weighted = [(self.of(term), weight) for term, weight in weights.items()]
        weighted = [(listed, weight) for listed, weight in weighted if weight > 0 and listed.stop > listed.start]
        most = np.array([weight * self.part[listed].max() for listed, weight in weighted], np.int64)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if most.sum() < least:
            return ids, scores
        masks, group = self.masks([listed for listed, _ in weighted])
        bound = masks @ most
        order = np.argsort(-bound, kind="stable")
        sizes = np.cumsum(np.bincount(group, minlength=len(bound))[order])
        begin = 0
        while begin < len(order) and bound[order[begin]] >= least:
            # As many masks as have k documents or, later, twice the documents seen so far.
            wanted = max(k, 2 * sizes[begin - 1]) if begin else k
            end = min(int(np.searchsorted(sizes, wanted)) + 1, int(np.searchsorted(-bound[order], -least, "right")))
            taken = np.zeros(len(order), bool)
            taken[order[begin:end]] = True
            score, now = np.zeros(len(self.ids), np.int64), taken[group]
            for listed, weight in weighted:
                there = now[self.owner[listed]]
                score[self.owner[listed][there]] += weight * self.part[listed][there]
            now = np.flatnonzero(now & (score >= least))
            ids, scores = np.append(ids, self.ids[now]), np.append(scores, score[now])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            least = max(least, int(scores[-1])) if len(scores) == k else least
            begin = end
        return ids, scores


def _search_block(docs: DataFrame, items: list[tuple[int, Counter]], k: int, key: str, text: str) -> DataFrame:
    """The k best documents of each item; its terms are given with their numbers of repeats."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, found in items for t in found}))}
    index = staged(term_counts(docs, vocabulary, key, text), "term-counts")
    count, length = index.agg(F.count("*"), F.sum("n")).first()
    having = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, df in zip(having["term"].to_pylist(), having["count"].to_pylist(), strict=True):
        weight[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
    asked = [
        (item, {vocabulary[t]: repeats * int(weight[vocabulary[t]]) for t, repeats in found.items()}) for item, found in items
    ]
    by_value(__name__)
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = {item: (nothing, nothing) for item, _ in asked}
        for batch in batches:
            postings = Postings(batch, len(vocabulary), count, length)
            for item, weights in asked:
                ids, scores = best[item]
                least = int(scores[-1]) if len(scores) == k else 1
                found = postings.best(weights, k, least)
                if len(found[0]):
                    ids, scores = np.append(ids, found[0]), np.append(scores, found[1])
                    first = np.lexsort((ids, -scores))[:k]
                    best[item] = ids[first], scores[first]
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], schema=schema)

    return index.where("size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The k best documents with a score above 0 for each item: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z
    are lower-cased. A term that an item repeats counts as often. Equal scores are ranked by
    ascending ``doc_id``. An item that has several rows is asked for the terms of all its different texts
    together. Rows without a key or text take no part on either side, documents without terms count
    nowhere, and rows with a repeated document key are documents of their own.

    Items are served in blocks of about ``block_bytes`` of text, which the driver and each task hold; every
    block takes one pass over the corpus.
    """
    asked = items.where(F.col(item_key).isNotNull() & F.col(item_text).isNotNull())
    asked = asked.select(F.col(item_key).cast("long").alias("item_id"), F.col(item_text).cast("binary").alias("text")).distinct()
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        wanted: dict[int, Counter] = {}
        for row in rows:
            for part in terms(bytes(row.text)):
                wanted.setdefault(row.item_id, Counter()).update(part)
        if wanted:
            found = found.unionByName(_search_block(docs, sorted(wanted.items()), k, key, text))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark, folder: str) -> DataFrame:
    """The 20 best of all ``documents`` for each ``benchmark`` item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
