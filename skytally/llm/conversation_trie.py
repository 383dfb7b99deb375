"""Prefix trie of conversations: which openings they share, and how many characters that saves.

A node is a distinct sequence of first turns. Every turn becomes a 16-byte
digest of its role and text, and every conversation the list of its turns' digests.
Conversations are sorted by these lists and cut into shards by range. A shard turns
its lists into padded matrices of small turn ids and sorts them with
``numpy.lexsort``. Column changes between neighbouring rows, accumulated with OR from left to
right, mark where nodes start, and ``reduceat`` sums up the members of each node, one
depth after another. Each shard also sees the rows just before and after it, so a
node is started once however many shards it spans. All sums of such nodes add
up, and only these nodes are put together from several shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm.common import by_value, staged

#: Turns that a shard holds, in expectation.
SHARD_TURNS = 500_000
#: Columns of a padded matrix; longer conversations continue in further matrices.
BAND = 32
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NOBODY = hashlib.sha256().hexdigest()
_LONGS = ("conv_id", "depth", "parent_conv_id", *_SUMS)
_NODES = pa.schema([(name, pa.int64()) for name in _LONGS] + [("ends_sha256", pa.string())])
_PIECES = pa.schema(
    [("shard", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("ends", pa.string())]
    + [(name, pa.int64()) for name in _LONGS]
)


def _digest(role: Column, text: Column) -> Column:
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def turn_lists(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, its turns' digests ``ids`` and lengths ``chars``, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct("turn", _digest(role, text).alias("id"), F.char_length(text).cast("long").alias("chars"))
    short = turns.select(F.col("conv_id").cast("long"), said.alias("said"))
    if conversations is not None:
        short = short.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    # collect_list leaves out null, so a conversation without turns gets an empty list.
    lists = short.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return lists.select("conv_id", F.col("said.id").alias("ids"), F.col("said.chars").alias("chars"))


def _matrix(codes: np.ndarray, first: np.ndarray, length: np.ndarray, begin: int) -> np.ndarray:
    """Turn ids of some conversations from turn ``begin`` on, padded with 0 to at most ``BAND`` columns."""
    column = begin + np.arange(min(BAND, int(length.max(initial=begin)) - begin))
    there = column < length[:, None]
    return np.where(there, codes[np.where(there, first[:, None] + column, 0)], 0)


def sorted_rows(codes: np.ndarray, first: np.ndarray, length: np.ndarray, ties: tuple[np.ndarray, ...]) -> np.ndarray:
    """Order of conversations by their turn ids, shorter ones first, then by ``ties``, the last of which counts most.

    Conversation i has the ids ``codes[first[i] : first[i] + length[i]]``.
    """
    place = np.zeros(len(first), np.int64)  # where in the order those with the same turns so far begin
    begun = np.arange(len(first))
    for begin in range(0, int(length.max(initial=0)), BAND):
        begun = begun[length[begun] >= begin]
        longer = begun[length[begun] > begin]
        matrix = _matrix(codes, first[longer], length[longer], begin)
        order = np.lexsort((*matrix.T[::-1], place[longer]))
        rows, matrix = longer[order], matrix[order]
        old = place[rows]
        group = np.append(True, old[1:] != old[:-1])
        change = group | np.append(True, (matrix[1:] != matrix[:-1]).any(axis=1))
        at = np.arange(len(rows))
        since = np.maximum.accumulate(np.where(change, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        groups, of, going_on = np.unique(old, return_inverse=True, return_counts=True)
        before = np.sort(place[begun])
        ended = np.searchsorted(before, groups, "right") - np.searchsorted(before, groups) - going_on
        place[rows] = old + ended[of] + since
    return np.lexsort((*ties, place))


def shared_turns(codes: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many first turns each of the sorted conversations shares with the one before it."""
    shared = np.zeros(len(first), np.int64)
    pairs = np.arange(1, len(first))
    both = np.minimum(length[1:], length[:-1])
    for begin in range(0, int(both.max(initial=0)), BAND):
        pairs, both = pairs[both > begin], both[both > begin]
        changed = _matrix(codes, first[pairs], both, begin) != _matrix(codes, first[pairs - 1], both, begin)
        changed |= begin + np.arange(changed.shape[1]) >= both[:, None]
        same = (~np.logical_or.accumulate(changed, axis=1)).sum(axis=1)
        shared[pairs] += same
        pairs, both = pairs[same == BAND], both[same == BAND]
    return shared


def _path(ids: np.ndarray, depth: int) -> list[bytes]:
    """Names of the nodes from the root down to ``depth`` along a conversation."""
    digest = hashlib.sha256()
    names = [digest.digest()]
    for turn in ids[:depth]:
        digest.update(turn.tobytes())
        names.append(digest.digest())
    return names


def shard_nodes(rows: pa.Table, edge: pa.Table) -> pa.Table:
    """Nodes of one shard. Those that go on in other shards have a ``key``, and ``ends`` lists who ends there."""
    sides = [edge.column(c).combine_chunks().cast(pa.list_(pa.binary())) for c in ("before", "after")]
    before, after = (side[0].is_valid for side in sides)
    lists = [rows.column("ids").combine_chunks().cast(pa.list_(pa.binary()))]
    lists = pa.concat_arrays(lists + [side for side, there in zip(sides, (before, after), strict=True) if there])
    conv = np.append(rows.column("conv_id").to_numpy(), np.zeros(before + after, np.int64))
    side = np.concatenate([np.zeros(len(rows), int), [-1] * before, [1] * after])
    length = lists.value_lengths().to_numpy().astype(np.int64)
    first = np.cumsum(length) - length

    # Small numbers for the turns, in the order of their digests.
    ids = np.frombuffer(b"".join(lists.flatten().to_pylist()), ">u8").reshape(-1, 2)
    high, low = ids[:, 0].astype(np.uint64), ids[:, 1].astype(np.uint64)
    order = np.lexsort((low, high))
    codes = np.ones(max(1, len(order)), np.int64)
    codes[order[1:]] += np.cumsum((np.diff(high[order]) != 0) | (np.diff(low[order]) != 0))

    order = sorted_rows(codes, first, length, (conv, side))
    first, length = first[order], length[order]
    shared = shared_turns(codes, first, length)
    leaf = np.append(shared[1:] < length[:-1], True)  # a leaf counts at the last conversation that ends there
    own = slice(int(before), len(order) - int(after))
    # The first row's nodes that began in an earlier shard, and the last row's that go on in a later one.
    begun = _path(ids[first[own.start] :], shared[own.start]) if before else []
    going_on = _path(ids[first[own.stop] :], shared[own.stop]) if after else []
    conv, first, length, shared, leaf = (x[own] for x in (conv[order], first, length, shared, leaf))
    so_far = np.append(0, np.cumsum(rows.column("chars").combine_chunks().flatten().to_numpy()))

    found = {name: [] for name in _PIECES.names}
    active, node = np.arange(len(conv)), np.zeros(len(conv), np.int64)
    least, keys = np.zeros(0, np.int64), {}
    for depth in range(int(length.max()) + 1):
        active = active[length[active] >= depth]
        common, text = shared[active], first[active] + max(depth - 1, 0)
        starts = np.flatnonzero(np.append(True, common[1:] < depth))
        above = node[active[starts]]
        parents = [None] if depth == 0 else least[above].tolist()
        parent_keys = [keys.get(i) for i in above.tolist()] if keys and depth else [None] * len(starts)
        node[active] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(active))))
        least = np.minimum.reduceat(conv[active], starts)
        keys = {len(starts) - 1: going_on[depth]} if depth < len(going_on) else {}
        keys |= {0: begun[depth]} if depth < len(begun) else {}
        ending = np.add.reduceat((length[active] == depth).astype(np.int64), starts)
        ends = [_NOBODY] * len(starts)
        for i in np.flatnonzero(ending).tolist():
            listed = ",".join(map(str, conv[active[starts[i] : starts[i] + ending[i]]].tolist()))
            ends[i] = listed if i in keys else hashlib.sha256(listed.encode()).hexdigest()
        for i in keys:
            ends[i] = ends[i] if ending[i] else ""
        sums = {
            "n_convs": np.ones(len(active)),
            "n_children": (length[active] > depth) & (common <= depth),
            "n_leaves": leaf[active],
            # Characters from this depth on that the conversation before has too.
            "saved_tokens": so_far[np.maximum(first[active] + common, text)] - so_far[text],
        }
        sums = {k: np.add.reduceat(v.astype(np.int64), starts) for k, v in sums.items()}
        columns = {"key": [keys.get(i) for i in range(len(starts))] if keys else [None] * len(starts)}
        columns |= {"parent_key": parent_keys, "parent_conv_id": parents, "conv_id": least, "ends": ends} | sums
        columns |= {"depth": [depth] * len(starts), "shard": [edge.column("shard")[0].as_py()] * len(starts)}
        for name, values in columns.items():
            found[name].append(values)
    return pa.table({name: [x for values in parts for x in values] for name, parts in found.items()}, _PIECES)


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes from pieces that are sorted by key and shard; lists of who ends there are hashed piece by piece."""
    key, whole, digest, some = None, {}, None, False

    def done() -> Iterator[pa.RecordBatch]:
        if key is not None:
            yield pa.RecordBatch.from_pylist([whole | {"ends_sha256": digest.hexdigest()}], _NODES)

    for batch in batches:
        for piece in batch.to_pylist():
            if piece["key"] != key:
                yield from done()
                key, whole, digest, some = piece["key"], piece | dict.fromkeys(_SUMS, 0), hashlib.sha256(), False
            whole["conv_id"] = min(whole["conv_id"], piece["conv_id"])
            for name in _SUMS:
                whole[name] += piece[name]
            if piece["ends"]:
                digest.update(("," * some + piece["ends"]).encode())
                some = True
    yield from done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the trie over conversations, given as rows (conv_id, turn, role, text).

    A conversation is a ``conv_id`` in ``turns`` or in ``conversations``, which may name some without turns. Turns
    follow each other by ``turn``, null first; those with equal ``turn`` in a fixed order that depends on
    their content alone. Null roles and texts count as empty ones. Rows without a ``conv_id`` take no
    part, and other columns are ignored. Without conversations there is no node.

    Per node: ``conv_id``, the smallest id of its members, the conversations that start
    with its turns; ``depth``, its number of turns; ``parent_conv_id``, its parent's ``conv_id``;
    ``n_convs``, its members; ``n_children``; ``n_leaves``, childless nodes among it and those below;
    ``saved_tokens``, the characters that need not be read again if the shared turns in its subtree
    are read once; ``ends_sha256``, the SHA-256 hash of the ids of members without further turns, in
    numeric order and separated by commas.

    One conversation's digests, 24 bytes a turn, are held in memory by one task; texts are not.
    """
    by_value(__name__)
    lists = staged(turn_lists(turns, conversations), "turn-lists")
    count = lists.agg(F.coalesce(F.sum(F.size("ids") + 1), F.lit(0))).first()[0]
    ranges = lists.repartitionByRange(1 + count // shard_turns, "ids", "conv_id").withColumn("shard", F.spark_partition_id())
    shards = staged(ranges, "trie-shards")
    row, in_order = F.struct("ids", "conv_id"), Window.orderBy("shard")
    edges = shards.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    edges = edges.select("shard", F.lag("last.ids").over(in_order).alias("before"), F.lead("first.ids").over(in_order).alias("after"))
    pieces = shards.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(shard_nodes, from_arrow_schema(_PIECES))
    pieces = staged(pieces, "trie-pieces")

    shared = pieces.where("key IS NOT NULL")
    parents = shared.select("shard", F.col("key").alias("parent_key"), F.min("conv_id").over(Window.partitionBy("key")).alias("_parent"))
    pieces = pieces.join(parents, ["shard", "parent_key"], "left")
    pieces = pieces.withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id"))
    names = _NODES.names
    whole = pieces.where("key IS NULL").withColumnRenamed("ends", "ends_sha256").select(*names)
    parts = pieces.where("key IS NOT NULL").select("key", "shard", "ends", *names[:-1])
    return whole.unionByName(parts.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(_join_pieces, from_arrow_schema(_NODES)))
