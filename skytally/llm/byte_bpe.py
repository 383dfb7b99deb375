"""Byte-level BPE encoding and decoding with a rank queue.

The merges of one pre-token are found with a queue of merge ranks: a bucket per
rank holds the positions in a linked list of parts where that merge applies,
and a hierarchical bitmap over the ranks gives the smallest one in use by
find-first-set. Positions whose parts have changed since are skipped when they
come up. The work grows in proportion to a pre-token's length, so a text that is
one long run of letters is no special case.

Many pre-tokens share one queue: each bucket then holds the positions of a merge
in all of them, and the merge is applied to these at once.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.common import by_value, map_columns, read_table, tokenizer_file

#: The vocabulary's split pattern: contractions, letters, numbers, other characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_TOKENS = 600_000
#: Longer pre-tokens are not remembered.
REMEMBERED_CHARS = 64
#: Characters of text that are split at once, and of new pre-tokens that are merged at once.
TEXT_CHARS, TOKEN_CHARS = 4_000_000, 1_000_000
#: Stands for a missing rank, a part that is gone, and the space between pre-tokens.
NONE = 1 << 30


class RankQueue:
    """Positions by merge rank, under a bitmap of three levels of 64-bit words, each bit standing for a word below."""

    def __init__(self, size: int):
        self.buckets: list[list[int] | None] = [None] * size
        self.low, self.middle, self.top = [0] * (size // 64 + 1), [0] * (size // 4096 + 1), 0

    def push(self, rank: int, position: int) -> None:
        if (bucket := self.buckets[rank]) is not None:
            bucket.append(position)
            return
        self.buckets[rank] = [position]
        word, block = rank >> 6, rank >> 12
        self.low[word] |= 1 << (rank & 63)
        self.middle[block] |= 1 << (word & 63)
        self.top |= 1 << block

    def pop(self) -> tuple[int, list[int]]:
        """The smallest rank in use and its positions, taken out of the queue, which must not be empty."""
        block = (self.top & -self.top).bit_length() - 1
        word = block << 6 | (self.middle[block] & -self.middle[block]).bit_length() - 1
        rank = word << 6 | (self.low[word] & -self.low[word]).bit_length() - 1
        self.low[word] &= self.low[word] - 1
        if not self.low[word]:
            self.middle[block] &= self.middle[block] - 1
            if not self.middle[block]:
                self.top &= self.top - 1
        positions, self.buckets[rank] = self.buckets[rank], None
        return rank, positions


def merge_bytes(token: bytes, ranks: dict[bytes, int], queue: RankQueue) -> list[int]:
    """The ids of one pre-token: always the merge of lowest rank next, leftmost first. ``queue`` is empty before and after."""
    if token in ranks:
        return [ranks[token]]
    size, rank_of, push = len(token), ranks.get, queue.push
    end = list(range(1, size + 1))  # end[i]: where the part that begins at i ends; 0 once it is merged away
    before = list(range(-1, size))  # before[i]: where the part before i begins
    for i in range(size - 1):
        if (rank := rank_of(token[i : i + 2])) is not None:
            push(rank, i)
    while queue.top:
        rank, positions = queue.pop()
        positions.sort()
        for done, i in enumerate(positions, 1):
            middle = end[i]
            if not middle or middle == size or rank_of(token[i : end[middle]]) != rank:
                continue
            stop = end[i] = end[middle]
            end[middle] = 0
            least = rank
            if stop < size:
                before[stop] = i
                if (right := rank_of(token[i : end[stop]])) is not None:
                    push(right, i)
                    least = min(least, right)
            if i and (left := rank_of(token[before[i] : stop])) is not None:
                push(left, before[i])
                least = min(least, left)
            if least < rank:  # that merge comes first; the others wait
                for j in positions[done:]:
                    push(rank, j)
                break
    ids, i = [], 0
    while i < size:
        ids.append(ranks[token[i : end[i]]])
        i = end[i]
    return ids


def in_batches(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    """``texts`` in lists of about ``chars`` characters; a longer text is in a list that ends with it."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class TokenMerger:
    """Merges many pre-tokens at once.

    ``pairs`` holds, in ascending order, the pairs of ids that merge, as
    ``left << 32 | right``, ``ranks`` their ranks and ``ids`` the id that the merge of
    each rank makes. ``inner`` has the ids of the 256 bytes, ``last`` those of
    bytes at the end of a pre-token. ``alone`` gives the ids of a single pre-token.
    """

    def __init__(self, tables: tuple[np.ndarray, ...], alone: Callable[[str], list[int]]):
        self.pairs = tables[0]
        self.ranks, self.ids, self.inner, self.last = (t.astype(np.int32) for t in tables[1:])
        self.alone, self.queue = alone, RankQueue(len(self.ids))

    def merge(self, tokens: Iterable[str]) -> dict[str, bytes]:
        """The ids of each of some different, non-empty pre-tokens, as little-endian 32-bit integers."""
        merged = {}
        for batch in in_batches(tokens, TOKEN_CHARS):
            merged.update(zip(batch, self._merge(batch), strict=True))
        return merged

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], np.int32(NONE))

    def _push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, begin, end in zip(ranks[cuts[:-1]].tolist(), cuts[:-1], cuts[1:], strict=True):
            self.queue.push(rank, positions[begin:end])

    def _merge(self, tokens: list[str]) -> list[bytes]:
        encoded = [t.encode() for t in tokens]
        content = np.frombuffer(b"\0".join(encoded) + b"\0", np.uint8)
        gaps = np.cumsum([len(t) + 1 for t in encoded]) - 1
        size = len(content)
        part = self.inner[content]  # the id of the part that begins here
        part[gaps - 1] = self.last[content[gaps - 1]]
        part[gaps] = NONE
        after, before = np.arange(1, size + 1, dtype=np.int32), np.arange(-1, size - 1, dtype=np.int32)  # where the next part and the one before begin
        after[-1] = size - 1
        rank = self._rank(part, part[after])  # of the merge with the next part
        disordered = []
        starts = np.flatnonzero(rank < NONE)
        if len(starts):
            self._push(starts, rank[starts])
        while self.queue.top:
            now, found = self.queue.pop()
            at = np.concatenate(found)
            at = at[rank[at] == now]
            if (rank[after[at]] == now).any():
                at = _every_other(np.sort(at), after)
            gone = after[at]
            touching = at[rank[after[gone]] == now]  # the next merge follows at once; before it, its first part was there
            if len(touching):
                follows = part[after[after[touching]]]
                disordered.append(touching[self._rank(np.full(len(touching), self.ids[now]), follows) < now])
            part[at], part[gone], rank[gone] = self.ids[now], NONE, NONE
            after[at] = after[gone]
            before[after[at]] = at
            rank[at] = -1
            left = before[at]
            starts = np.concatenate((at, left[rank[left] >= 0]))
            rank[starts] = new = self._rank(part[starts], part[after[starts]])
            starts, new = starts[new < NONE], new[new < NONE]
            if len(starts):
                self._push(starts, new)
                disordered.append(starts[new < now])
        kept = part < NONE
        packed, ends = part[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept)[gaps]).tolist()
        merged = [packed[begin:end] for begin, end in zip([0, *ends[:-1]], ends, strict=True)]
        # A merge that comes before the one that made it possible should have come before others of that rank, too.
        if disordered:
            for i in np.unique(np.searchsorted(gaps, np.concatenate(disordered))).tolist():
                merged[i] = array("I", self.alone(tokens[i])).tobytes()
        return merged


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of merges in ascending order that overlap in a row, the first, third and so on."""
    place = np.arange(len(at))
    begins = np.ones(len(at), bool)
    begins[1:] = after[at[:-1]] != at[1:]
    return at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]


class TokenIds(dict):
    """Pre-tokens' ids as little-endian 32-bit integers, kept as long as there is room to remember them."""

    def __init__(self, ranks: dict[bytes, int], tables: tuple[np.ndarray, ...]):
        super().__init__()
        queue = RankQueue(max(ranks.values()) + 1)
        self.merger = TokenMerger(tables, lambda token: merge_bytes(token.encode(), ranks, queue))

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its pre-tokens."""
        used = set().union(*texts)
        new = used.difference(self)
        if len(self) + len(new) > REMEMBERED_TOKENS:
            self.clear()
            new = used
        self.update(self.merger.merge(new))
        encoded = [b"".join(map(self.__getitem__, tokens)) for tokens in texts]
        for token in new:
            if len(token) > REMEMBERED_CHARS:
                del self[token]
        return encoded


def merge_tables(ranks: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """The tables of a ``TokenMerger`` for a vocabulary in which a token's rank is also its id."""
    halves = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
    pairs = np.array(sorted((a << 32 | b, rank) for a, b, rank in halves if a is not None and b is not None), np.int64)
    single = np.array([ranks[bytes([i])] for i in range(256)])
    return pairs[:, 0], pairs[:, 1], np.arange(max(ranks.values()) + 1), single, single


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a file of lines with a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def encode_texts(
    docs: DataFrame, tokenizer_folder: str | None = None, text: str = "text", file: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Every row of ``docs`` with ``token_ids``, the whole text's ids as little-endian 32-bit integers.

    Text that looks like a special token is encoded as ordinary text. Null and
    empty texts have no ids. A ``token_ids`` column of ``docs`` is replaced.
    """
    ranks = read_ranks(tokenizer_file(file, tokenizer_folder))
    vocabulary = docs.sparkSession.sparkContext.broadcast((ranks, merge_tables(ranks)))
    by_value(__name__)

    def make():
        import regex

        known, split = TokenIds(*vocabulary.value), regex.compile(SPLIT).findall

        def encode(texts: pa.Array) -> list[pa.Array]:
            batches = in_batches((t.as_py() or "" for t in texts), TEXT_CHARS)
            return [pa.array((ids for batch in batches for ids in known.encode([split(t) for t in batch])), pa.binary())]

        return encode

    return map_columns(docs, [text], "token_ids binary", make)


def decode_ids(
    docs: DataFrame, tokenizer_folder: str | None = None, ids: str = "token_ids", file: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Every row of ``docs`` with ``decoded``, the bytes that ``ids`` stand for; null ids decode to no bytes."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_file(file, tokenizer_folder))
    by_value(__name__)

    def make():
        token = {rank: token for token, rank in read_ranks(content.value).items()}.__getitem__

        def decode(column: pa.Array) -> list[pa.Array]:
            packed = (np.frombuffer(x.as_py() or b"", dtype="<u4").tolist() for x in column)
            return [pa.array((b"".join(map(token, x)) for x in packed), pa.binary())]

        return decode

    return map_columns(docs, [ids], "decoded binary", make)


def encoded_documents(spark, folder: str) -> DataFrame:
    """Token counts of all ``documents``, with digests of their ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs).drop("text"))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
