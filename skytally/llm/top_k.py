"""Exact top-k search by inner product over integer vectors, with MaxScore.

A query is a set of weighted terms, one per dimension, and a dimension's
postings are the vectors with a non-zero component there. Components may be
negative, so each dimension has a positive and a negative posting list; for a
query only the list with the sign of its weight can raise a score. These lists
are split by their score bounds: the least ones, whose bounds together cannot
reach the k-th best score so far, are non-essential. Only vectors in an essential
list are candidates. The other lists are then probed in order of their bounds,
for candidates that can still compete.

Vectors are dealt into shards and queries into blocks, both of a fixed expected
size. Each pair of a shard and a block is one group, and the groups' best
scores are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.common import by_value, read_table

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
ROUND_VECTORS = 2_048


class Shard:
    """Components of a shard's vectors by dimension, with posting lists by sign and their extreme values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.by_term = np.ascontiguousarray(vectors.T)
        self.most = np.maximum(self.by_term.max(axis=1), 0)
        self.least = np.minimum(self.by_term.min(axis=1), 0)

    def top(self, query_id: int, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own; ties go to the smaller id."""
        bounds = np.where(weights > 0, weights * self.most, weights * self.least)
        order = np.argsort(-bounds, kind="stable")
        order = order[weights[order] != 0]
        # rest[i]: what the lists from the i-th on can add to a score at most
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for begin in range(0, len(self.ids), ROUND_VECTORS):
            part = slice(begin, begin + ROUND_VECTORS)
            floor = best[-1] if len(best) == k else None
            found = self.candidates(part, weights, order, rest, floor)
            found = found[self.ids[found] != query_id]
            scores = np.zeros(len(found), np.int64)
            for i, term in enumerate(order):
                if floor is not None:
                    competing = scores + rest[i] >= floor
                    if not competing.all():
                        found, scores = found[competing], scores[competing]
                if not len(found):
                    break
                scores += weights[term] * self.by_term[term][found]
            ids, scores = np.append(best_ids, self.ids[found]), np.append(best, scores)
            first = np.lexsort((ids, -scores))[:k]
            best_ids, best = ids[first], scores[first]
        return best_ids, best

    def candidates(self, part: slice, weights, order, rest, floor) -> np.ndarray:
        """Vectors of ``part`` in an essential list; all of them while there is no k-th score."""
        size = len(self.ids[part])
        if floor is None or floor <= 0:
            return np.arange(part.start, part.start + size)
        essential = order[: int(np.searchsorted(-rest, -floor, side="right"))]
        listed = np.zeros(size, bool)
        for term in essential:
            listed |= self.by_term[term][part] * np.sign(weights[term]) > 0
            if listed.all():
                break
        return part.start + np.flatnonzero(listed)


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "vector",
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The k best rows by inner product for each row that ``is_query``: query_id, rank, vec_id, score.

    ``vector`` is an array of integers; rows where it is null or empty, or holds
    nulls, and rows without a key take no part. A query's own key is no candidate. Rows that repeat
    another in key and vector count once. Vectors of different lengths are
    compared as if the shorter one ended in zeros. Ties go to the smaller key.
    """
    by_value(__name__)
    usable = f"`{key}` IS NOT NULL AND size(`{vector}`) > 0 AND forall(`{vector}`, x -> x IS NOT NULL)"
    rows = vectors.where(usable).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), is_query.alias("asks")
    )
    rows = rows.distinct()
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-count // shard_vectors) or 1, -(-asking // block_queries) or 1

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = rows.select("id", "vector", dealt(shards).alias("shard"), every(blocks).alias("block"))
    asked = rows.where("asks").select("id", "vector", every(shards).alias("shard"), dealt(blocks).alias("block"))

    def best(queries: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(there):
            width = max(queries["vector"].map(len).max(), there["vector"].map(len).max())
            dense = lambda v: np.stack([np.pad(x, (0, width - len(x))) for x in v]).astype(np.int64)
            shard = Shard(there["id"].to_numpy(), dense(there["vector"]))
            for query_id, weights in zip(queries["id"], dense(queries["vector"]), strict=True):
                ids, scores = shard.top(query_id, weights, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    of_shards = (
        asked.groupBy("shard", "block")
        .cogroup(stored.groupBy("shard", "block"))
        .applyInPandas(best, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = of_shards.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The five best inner products of every 50th embedding with all others, over components in 256ths."""
    table = read_table(spark, folder, "embeddings")
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    return search(table.where(finite).select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0)
