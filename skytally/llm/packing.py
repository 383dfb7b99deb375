"""Pack tokenised documents into training sequences without padding.

Each task packs the documents it reads. A document is cut at the capacity as
long as it is longer; the shorter rest waits in a pool. When the pool holds
enough, windows are filled by minimum bin slack: a subset-sum dynamic program
over the pool's lengths, with the reachable sums kept as the bits of one
integer, finds the selection that comes closest to the capacity. What a window
then still lacks is cut from the next piece. The tokens left at a task's end go
into sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import itertools
import json
import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.byte_bpe import TokenMerger, in_batches
from skytally.llm.common import by_value, read_table, tokenizer_file

CAPACITY = 4096
END_OF_TEXT = 2
POOL_TOKENS = 32 * CAPACITY
#: Words that are remembered, and the bytes that they and their ids may take: text without spaces has long ones.
REMEMBERED_WORDS, REMEMBERED_BYTES = 800_000, 1 << 26
#: Characters of words that are given to the tokenizer at once; what it returns takes many times their size.
OTHER_CHARS = 100_000
#: Bytes of text that are turned into words and ids at a time; one longer text is still encoded at once.
ENCODED_BYTES = 1 << 23
#: What the tokenizer treats as white space, which it drops: Unicode's White_Space.
#: Arrow, like str.split(), also splits at these four separators, which are text to the tokenizer.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
#: A mark between a letter and white space has tokens of its own. Other letters can end in an accent, which goes with the mark.
_CLOSING_MARK = r"([A-Za-zß-öø-ÿ])([.,;:!?])(\s|$)"
#: Letters that the tokenizer puts in lower case one by one, as str.lower() does, and does not compose.
_LATIN = re.compile("[\\x00-\u024f]*").fullmatch
PIECE_SCHEMA = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def merge_tables(model: str) -> tuple[np.ndarray, ...]:
    """The tables of a ``TokenMerger`` from a tokenizer file whose tokens are written in letters for bytes."""
    bpe = json.loads(model)["model"]
    ids = bpe["vocab"]
    # Visible Latin-1 characters stand for themselves; the other bytes take the characters from 256 on.
    visible, others = {*range(33, 127), *range(161, 173), *range(174, 256)}, itertools.count(256)
    letters = [chr(b if b in visible else next(others)) for b in range(256)]
    merges = np.array([(ids[a] << 32 | ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(bpe["merges"])])
    by_pair = merges[np.argsort(merges[:, 0])]
    inner, last = ([ids[letter + end] for letter in letters] for end in ("", bpe["end_of_word_suffix"]))
    return by_pair[:, 0], by_pair[:, 1], merges[:, 2], np.array(inner), np.array(last)


class WordIds:
    """Ids of white-space separated words as little-endian 32-bit integers, each encoded once while it is remembered.

    Words and ids are kept as Arrow arrays, in which they take a fraction of the memory of Python objects.
    """

    def __init__(self, model: str, tables: tuple[np.ndarray, ...]):
        from tokenizers import Tokenizer

        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.merger = TokenMerger(tables, lambda run: self.tokenizer.encode(run, add_special_tokens=False).ids)

    def __len__(self) -> int:
        return len(self.words)

    def __iter__(self) -> Iterator[str]:
        return iter(self.words.to_pylist())

    def learn(self, words: pa.Array | list[str]) -> pa.Array:
        """Ids of some different words. New ones are encoded; if there is no room for them, all but ``words`` are forgotten."""
        words = pa.array(words, pa.large_string()) if isinstance(words, list) else words.cast(pa.large_string())
        at = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy().copy()
        unknown = np.flatnonzero(at < 0)
        at[unknown] = len(self) + np.arange(len(unknown))
        new = words.take(pa.array(unknown))
        known = pa.concat_arrays([self.words, new])
        known_ids = pa.concat_arrays([self.ids, pa.array(self._encoded(new.to_pylist()), pa.large_binary())])
        ids = known_ids.take(pa.array(at))
        full = len(known) > REMEMBERED_WORDS or known.nbytes + known_ids.nbytes > REMEMBERED_BYTES
        self.words, self.ids = (words, ids) if full else (known, known_ids)
        return ids

    def _encoded(self, words: list[str]) -> Iterator[bytes]:
        letters = [_letters(word) for word in words]
        merged = self.merger.merge({run for run in letters if run})
        others = in_batches((word for word, run in zip(words, letters, strict=True) if not run), OTHER_CHARS)
        encoded = (e for batch in others for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))
        return (merged[run] if run else _packed(next(encoded).ids) for run in letters)

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, null counting as empty: the same as encoding it at once, as no token spans white space.

        Texts are split, and the ids of their words put in a row, by Arrow; Python only sees words that are new.
        Texts with characters that Arrow takes for white space and the tokenizer does not are encoded whole.
        """
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, f"[{''.join(_NOT_SPACE)}]")
        # The tokenizer lower-cases too, but joins letters with the marks that follow them first.
        texts = pc.if_else(pc.match_substring_regex(texts, r"\p{M}"), texts, pc.ascii_lower(texts))
        split = pc.utf8_split_whitespace(pc.replace_substring_regex(pc.if_else(whole, "", texts), _CLOSING_MARK, r"\1 \2\3"))
        cuts, words = split.offsets.to_numpy(), split.values.dictionary_encode()
        del split
        ids = self.learn(words.dictionary).take(words.indices)
        _, ends, content = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[cuts] // 4
        content = np.frombuffer(content, "<u4", ends[-1])
        for i, odd in enumerate(whole.to_pylist()):
            if odd:
                yield np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4")
            else:
                yield content[ends[i] : ends[i + 1]]


def _letters(word: str) -> str:
    """A word of Latin letters in lower case; nothing for any other word."""
    letters = word.lower()
    return letters if letters.isalpha() and (letters.isascii() or _LATIN(word)) else ""


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def closest_fill(lengths: Counter, capacity: int) -> Counter:
    """The multiset of lengths, at most ``lengths`` of each, whose sum comes closest to ``capacity`` from below.

    Bit s of ``sums[i]`` says that the first i items can sum to s. Copies of a
    length are offered as bundles of 1, 2, 4, ... so that a length that many
    pieces have costs few steps; walking back through the steps gives the counts.
    """
    within = (1 << (capacity + 1)) - 1
    bundles, sums = [], [1]
    for length, count in sorted(lengths.items(), reverse=True):
        count, bundle = min(count, capacity // length), 1
        while count and not sums[-1] >> capacity:
            bundle = min(bundle, count)
            bundles.append((length, bundle))
            sums.append((sums[-1] | sums[-1] << length * bundle) & within)
            count, bundle = count - bundle, bundle * 2
    total = sums[-1].bit_length() - 1
    picked: Counter = Counter()
    for i in range(len(bundles), 0, -1):
        if not sums[i - 1] >> total & 1:
            length, bundle = bundles[i - 1]
            picked[length] += bundle
            total -= length * bundle
    return picked


def text_parts(batch: pa.RecordBatch, text: int, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in parts with up to ``most`` bytes in column ``text``, or one row with more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, before = 0, 0
    while start < len(ends):
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, end - start)
        start, before = end, ends[end - 1]


class Packer:
    """Fills sequences of one task; ``pieces`` collects (document, start, length, checksum of the ids, sequence, offset)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list[tuple[int, int, np.ndarray]]] = defaultdict(list)
        self.waiting, self.pieces = 0, []

    def add(self, doc: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self.emit([(doc, start, ids[start : start + self.capacity])])
        if whole < len(ids):
            self.put(doc, whole, ids[whole:])

    def put(self, doc: int, start: int, ids: np.ndarray) -> None:
        self.pool[len(ids)].append((doc, start, ids))
        self.waiting += len(ids)

    def take(self, length: int) -> tuple[int, int, np.ndarray]:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.waiting -= length
        return piece

    def emit(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids in pieces:
            self.pieces.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def fill(self, size: int) -> None:
        """Take ``size`` tokens from the pool as one sequence; the pool must hold as many."""
        chosen = closest_fill(Counter({n: len(p) for n, p in self.pool.items()}), size)
        pieces = [self.take(n) for n, count in chosen.items() for _ in range(count)]
        lacking = size - sum(len(ids) for _, _, ids in pieces)
        if lacking:  # every piece left is longer than what is lacking
            doc, start, ids = self.take(min(self.pool))
            pieces.append((doc, start, ids[:lacking]))
            self.put(doc, start + lacking, ids[lacking:])
        self.emit(pieces)

    def pack(self, keep: int) -> None:
        """Fill sequences until fewer than ``keep`` tokens and one capacity wait."""
        while self.waiting >= max(keep, self.capacity):
            self.fill(self.capacity)

    def finish(self) -> None:
        self.pack(0)
        while self.waiting:
            self.fill(1 << (self.waiting.bit_length() - 1))


def pack_documents(
    docs: DataFrame,
    tokenizer_folder: str | None = None,
    capacity: int = CAPACITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row for each piece of a document in a training sequence.

    Every row of ``docs`` is tokenised whole and closed by an end-of-text id,
    so null and empty texts have one token. ``start`` counts its ids before the
    piece, ``offset`` those before it in the sequence, ``ids_crc32`` is the
    checksum of the piece's ids as little-endian 32-bit integers. Repeated rows
    and null keys are packed like others. ``capacity`` must be a power of two.
    Columns other than ``key`` and ``text`` are left out. Memory is bounded by the
    pool and the longest text.
    """
    model = tokenizer_file("word_bpe_49k.json", tokenizer_folder).decode()
    # A Python worker keeps its copy of this for all its tasks, and in it the words that it has encoded.
    shared = docs.sparkSession.sparkContext.broadcast({"tables": (model, merge_tables(model))})
    by_value(__name__)
    by_value(TokenMerger.__module__)
    key_type = docs.schema[key].dataType.simpleString()
    names = [key, *(f.split()[0] for f in PIECE_SCHEMA.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "words" not in shared.value:
            shared.value["words"] = WordIds(*shared.value["tables"])
        words, end = shared.value["words"], np.array([END_OF_TEXT], "<u4")
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)

        def packed() -> pa.RecordBatch:
            pieces, packer.pieces = packer.pieces, []
            columns = [
                pa.array([doc[0] for doc, *_ in pieces], key_arrow),
                pa.array([start for _, start, *_ in pieces], pa.int64()),
                pa.array([length for _, _, length, *_ in pieces], pa.int64()),
                pa.array([crc32 for _, _, _, crc32, _, _ in pieces], pa.int64()),
                pa.array([doc[1] for doc, *_ in pieces], pa.int64()),
                pa.array([sequence for *_, sequence, _ in pieces], pa.int64()),
                pa.array([offset for *_, offset in pieces], pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=names)

        key_arrow = None
        for batch in (part for whole in batches for part in text_parts(whole, 1, ENCODED_BYTES)):
            key_arrow = batch.schema.field(0).type
            for doc_id, encoded in zip(batch.column(0).to_pylist(), words.encode_all(batch.column(1)), strict=True):
                ids = np.concatenate((encoded, end))
                packer.add((doc_id, len(ids)), ids)
                if packer.waiting >= 2 * POOL_TOKENS:
                    packer.pack(POOL_TOKENS)
            # Arrow keeps what it has freed, a part's size many times over.
            pa.default_memory_pool().release_unused()
            yield packed()
        if key_arrow is not None:
            packer.finish()
            yield packed()

    return docs.select(key, F.col(text)).mapInArrow(run, f"`{key}` {key_type}, {PIECE_SCHEMA}")


def packed_documents(spark, folder: str) -> DataFrame:
    """All of ``documents`` packed into sequences of up to 4,096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
