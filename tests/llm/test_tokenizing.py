import itertools
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from skytally.llm import packing
from skytally.llm.byte_bpe import SPLIT, RankQueue, TokenMerger, decode_ids, encode_texts, merge_bytes, merge_tables, read_ranks
from skytally.llm.common import tokenizer_file
from skytally.llm.packing import WordIds, closest_fill, pack_documents, text_parts
from tests.llm.helpers import prose

ODD = [None, "", " ", "a\x1cb c d e", "<|endoftext|> it's I'LL 12 345", "\n\n  x\t\ty  ", "é É 漢字 🙂🙂", "ab" * 3000, "a" * 5000, " " * 300]


def texts():
    pick = random.Random(1)
    return ODD + [prose(i, 40, "bb") for i in range(5)] + ["".join(chr(pick.choice([pick.randrange(32, 0x3000), 32, 10])) for _ in range(400)) for _ in range(20)]


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark):
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts())], "doc_id int, text string, token_ids int")
    for row in decode_ids(encode_texts(docs)).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")


def merged_one_by_one(token, ranks):
    parts = [bytes([b]) for b in token.encode()]
    while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]:
        i = min(found)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("seed", range(40))
def test_merging_many_tokens_at_once_keeps_the_order_of_merges(seed):
    """Vocabularies in random order, in which a longer token can come before its parts."""
    pick = random.Random(seed)
    longer = sorted({"".join(pick.choices("ab", k=pick.randint(2, 5))) for _ in range(20)})
    pick.shuffle(longer)
    ranks = {bytes([i]): i for i in range(256)} | {t.encode(): 256 + i for i, t in enumerate(longer)}
    queue = RankQueue(len(ranks))
    merger = TokenMerger(merge_tables(ranks), lambda token: merge_bytes(token.encode(), ranks, queue))
    tokens = {"".join(pick.choices("abc", k=pick.randint(1, 30))) for _ in range(60)} - set(longer)
    for token, ids in merger.merge(tokens).items():
        assert np.frombuffer(ids, "<u4").tolist() == merged_one_by_one(token, ranks)


def test_packed_pieces_hold_every_id_once_without_padding(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    documents = [*texts(), *(prose(i, 5 + 9 * i) for i in range(80))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(documents)], "doc_id int, text string, length int")
    rows = pack_documents(docs.repartition(3), capacity=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(documents):
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for piece in sorted(pieces[i], key=lambda r: r.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for piece in sorted(held, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 256 and at.bit_count() == 1


@pytest.mark.parametrize("seed", range(20))
def test_closest_fill_is_the_best_sum(seed):
    pick = random.Random(seed)
    lengths = Counter(pick.choice([7, 11, 13, 30, 45]) for _ in range(9))
    sums = {0}
    for n in lengths.elements():
        sums |= {s + n for s in sums if s + n <= 100}
    chosen = closest_fill(lengths, 100)
    assert chosen <= lengths
    assert sum(n * k for n, k in chosen.items()) == max(sums)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert pack_documents(none).count() == encode_texts(none).count() == 0


def test_words_that_lower_casing_splits_are_encoded_right(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "plain İstanbul ΑΣ, words. İ! été it's"
    (row,) = pack_documents(spark.createDataFrame([(1, text)], "doc_id int, text string"), capacity=4096).where("start = 0").collect()
    assert row.doc_tokens == len(library.encode(text, add_special_tokens=False).ids) + 1


def test_a_batch_is_encoded_in_parts_of_bounded_text():
    texts = ["ab", None, "é", "longer than a part", "", "abc", "d"]
    batch = pa.record_batch([pa.array(range(7)), pa.array(texts)], names=["doc_id", "text"])
    parts = [part.column(0).to_pylist() for part in text_parts(batch, 1, 4)]
    assert parts == [[0, 1, 2], [3], [4, 5, 6]]


def test_a_word_is_encoded_once_for_all_its_cases_and_closing_marks(monkeypatch):
    model = tokenizer_file("word_bpe_49k.json").decode()
    library, words = Tokenizer.from_str(model), WordIds(model, packing.merge_tables(model))
    texts = ["Tree tree, TREE.", None, "H\u0331 h\u0331; \u00c9T\u00c9!", " tree\x1ctree ", "tree? tree.tree ."]
    for text, ids in zip(texts, words.encode_all(pa.array(texts)), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert {w for w in words if "tree" in w.lower()} == {"tree", "tree.tree"}
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", len(words))
    monkeypatch.setattr(words.merger, "merge", lambda new: {w: b"" for w in new if w != "tree"})
    words.learn(["tree", "another"])
    assert set(words) == {"tree", "another"}


def test_remembered_words_take_little_memory(monkeypatch):
    model = tokenizer_file("word_bpe_49k.json").decode()
    words = WordIds(model, packing.merge_tables(model))
    different = ["".join(letters) for letters in itertools.product("aeinrst", repeat=5)]
    texts = pa.array([" ".join(different)])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    assert sum(map(len, words.encode_all(texts))) >= len(different)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert set(words) == set(different)
    assert held < 80 * len(different)

    # Long texts without spaces are one word each.
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 1 << 20)
    for letter in "abc":
        words.learn([letter * 200_000])
    assert sum(map(len, words)) < 1 << 20
