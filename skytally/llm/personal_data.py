"""Find personal data: strict patterns, and a conditional random field for what they miss.

E-mail addresses, IP addresses, card numbers and international phone numbers are found by
patterns. A linear-chain conditional random field adds spans that have no fixed form: e-mail addresses
written in words, local phone numbers, bank accounts, national ids and dates of birth. It is trained in
numpy from a small labelled table. Its features are the shapes of words (case, number of digits, the mark itself) and the few
words that the table knows, each within three words.

Such a span holds a number, or a word for @ before a domain. The stretches of text around these are labelled by
Viterbi, those of many texts at once.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.common import by_value, map_columns, read_table
from skytally.llm.personal_examples import EXAMPLES

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("written_email", "local_phone", "iban", "national_id", "birth_date")
#: How far the features of a word reach.
REACH = 3
STEPS = 100
_BATCH = 200_000
_PIECE, _CONTEXT = 400, 50
_REMEMBERED_WORDS = 100_000
_LONGEST_REMEMBERED = 24

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\s*(?:[^\W\d_]+|\d+|[^\w\s]|_)")
#: What every learned span holds: a number, or a word for @ with a dot or a word for it after the next word.
_ANCHOR = re.compile(r"\d+|\b(?:[Aa][Tt]|arroba|arobase)\b(?=[\])]?\s*[\w-]+[\s\[(]*(?:\.\w|(?:dot|DOT|punkt|point|punto)\b))")
#: Characters around an anchor that a span can reach.
AROUND = 80
_MARK = re.compile(r"\{(\w+):(.*?)\}")


def _emails(text: str) -> list[tuple[str, int, int]]:
    """A name, @ and a domain with a dot. Names are sought backwards from each @, so long texts take linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        begin = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append(("email", begin, free))
        at = text.find("@", free)
    return found


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the patterns find, by kind and then by start."""
    found = _emails(text)
    for match in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 4 and int(part or 0) < 256 for p in match.groups()):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0]) if match.end() - match.start() < 38 else ""
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if match.end() - match.start() >= 10 and 9 <= sum(c in string.digits for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def stretches(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Starts and ends of the parts of a text around anchors, without the spans that are ``taken``."""
    found: list[list[int]] = []
    for match in _ANCHOR.finditer(text):
        if not found or match.start() - AROUND > found[-1][1]:
            found.append([match.start() - AROUND, match.end() + AROUND])
        else:
            found[-1][1] = match.end() + AROUND
    parts, free, spans = [], 0, sorted((begin, end) for _, begin, end in taken)
    spans.reverse()
    for begin, end in found:
        # Words of usual length are not cut.
        free = max(free, text.find(" ", begin, begin + AROUND // 2) + 1 or begin) if begin > 0 else free
        end = max(text.rfind(" ", end - AROUND // 2, end), end - AROUND // 2) if end < len(text) else len(text)
        while spans and spans[-1][0] < end:
            begin, after = spans.pop()
            parts.append((free, begin))
            free = max(free, after)
        parts.append((free, end))
    return [(begin, end) for begin, end in parts if begin < end]


def _shape(word: str) -> str:
    """Case and length of a word, number of digits, or the mark itself; with a space if white space comes before."""
    plain = word.lstrip()
    space = " " * (len(plain) < len(word))
    if plain.isdecimal():
        return f"{space}9{min(len(plain), 24)}"
    if plain[:1].isalpha():
        case = "X" if plain.isupper() else "x" if plain.islower() else "Xx"
        return f"{space}{case}{min(len(plain), 5)}"
    return space + (plain if plain.isascii() else "?")


def _rough(shape: str) -> str:
    """The shape without spaces and exact lengths."""
    plain = shape.strip()
    if plain[:1] == "9" and (digits := int(plain[1:])) > 4:
        return "9 some" if digits < 9 else "9 many"
    return plain.rstrip("12345") if plain[:1] in "Xx" else plain


#: Every shape that a word can have.
_SHAPES = [
    space + shape
    for space in ("", " ")
    for shape in (*(f"9{n}" for n in range(1, 25)), *(f"{c}{n}" for c in ("X", "x", "Xx") for n in range(1, 6)), *string.punctuation)
]


def parse_examples(lines: str) -> list[tuple[list[str], list[int]]]:
    """Words and labels of each marked line; label 0 is none, k the k-th of ``LEARNED_KINDS``."""
    examples = []
    for line in lines.strip().splitlines():
        words, labels, at = [], [], 0
        for match in [*_MARK.finditer(line), None]:
            parts = [(line[at : match.start() if match else None], 0)]
            parts += [(match[2], LEARNED_KINDS.index(match[1]) + 1)] if match else []
            for part, label in parts:
                new = _WORD.findall(part)
                if words and new and line[at - 1 : at] == " ":
                    new[0] = " " + new[0].lstrip()
                # The white space before a mark stands at the end of the part before it.
                if label and match.start() and line[match.start() - 1] == " ":
                    new[0] = " " + new[0]
                words += new
                labels += [label] * len(new)
            at = match.end() if match else at
        examples.append((words, labels))
    return examples


class Tagger:
    """Weights of shapes and words at each distance, and of neighbouring labels; both ends of a text count as label 0."""

    def __init__(self, examples: list[tuple[list[str], list[int]]], seed: int = 5):
        """Fit by gradient steps on the likelihood of the labels.

        Every example is also used with some of its words unknown, as most words of other texts are. Texts of random
        words, numbers and marks from outside the spans show that these alone mean nothing.
        """
        known = sorted({w.strip().lower() for words, _ in examples for w in words if w.strip().isalpha()})
        # Number 0 is beyond the text; 1 any other shape or word.
        self.shapes, self.words = {s: i for i, s in enumerate(_SHAPES, 2)}, {w: i for i, w in enumerate(known, 2)}
        rough = sorted({_rough(s) for s in _SHAPES})
        #: The rough shape of each shape.
        self.rough = np.array([0, 1, *(rough.index(_rough(s)) + 2 for s in _SHAPES)])
        random = np.random.default_rng(seed)
        outside = np.array([self.features(w) for words, labels in examples for w, k in zip(words, labels, strict=True) if not k])
        rows = []
        for words, labels in examples:
            pairs = np.array([self.features(w) for w in words])
            for unknown in (0.0, 0.5, 1.0):
                seen = pairs.copy()
                seen[random.random(len(words)) < unknown, 1] = 1
                rows.append((seen, labels))
            for repeated in (0.5,):
                seen = outside[random.integers(len(outside), size=30)]
                seen[random.random(30) < 0.8, 1] = 1
                new = np.maximum.accumulate(np.where(random.random(30) >= repeated, np.arange(30), 0))
                rows.append((seen[new], [0] * 30))
        width = max(len(labels) for _, labels in rows)
        codes = np.zeros((len(rows), width + 2 * REACH, 2), int)
        labels, there = np.zeros((len(rows), width), int), np.zeros((len(rows), width), bool)
        for i, (seen, label) in enumerate(rows):
            codes[i, REACH : REACH + len(label)] = seen
            labels[i, : len(label)], there[i, : len(label)] = label, True
        self.fit(codes, labels, there)

    def features(self, word: str) -> tuple[int, int]:
        return self.shapes.get(_shape(word), 1), self.words.get(word.strip().lower(), 1)

    def fit(self, codes: np.ndarray, labels: np.ndarray, there: np.ndarray) -> None:
        kinds, width = len(LEARNED_KINDS) + 1, labels.shape[1]
        sizes = [len(self.shapes) + 2, len(self.words) + 2, int(self.rough.max()) + 1]
        weights = [np.zeros((2 * REACH + 1, n, kinds)) for n in sizes] + [np.zeros((kinds, kinds))]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
        codes = np.dstack([codes, self.rough[codes[..., 0]]])
        windows = [[codes[:, o : o + width, f] for o in range(2 * REACH + 1)] for f in range(3)]
        occurrences = {}
        for f in range(3):
            for o in range(2 * REACH + 1):
                order = np.argsort(found := windows[f][o][there], kind="stable")
                used, starts = np.unique(found[order], return_index=True)
                occurrences[f, o] = order, starts, used
        true = np.eye(kinds)[labels] * there[..., None]
        padded = np.pad(labels, ((0, 0), (1, 1)))  # beyond the text the label is 0
        steps = np.pad(there, ((0, 0), (1, 0)), constant_values=True)
        pairs = np.zeros((kinds, kinds))
        np.add.at(pairs, (padded[:, :-1][steps], padded[:, 1:][steps]), 1)
        for step in range(1, STEPS + 1):
            scores = sum(weights[f][o][windows[f][o]] for f in range(3) for o in range(2 * REACH + 1))
            here = np.exp(scores - scores.max(axis=2, keepdims=True))
            here[~there] = [1.0] + [0.0] * (kinds - 1)
            # Sums over all labellings before and after each word, scaled to a sum of 1.
            ways = np.exp(weights[3])
            before, after = np.empty_like(here), np.empty_like(here)
            now = np.eye(kinds)[[0] * len(here)]
            for i in range(width):
                now = (now @ ways) * here[:, i]
                now /= now.sum(axis=1, keepdims=True)
                before[:, i] = now
            now = np.tile(ways[:, 0], (len(here), 1))
            for i in range(width - 1, -1, -1):
                after[:, i] = now / now.sum(axis=1, keepdims=True)
                now = (here[:, i] * after[:, i]) @ ways.T
            share = before * after
            share *= there[..., None] / share.sum(axis=2, keepdims=True)
            left, right = before[:, :-1], (here * after)[:, 1:]
            total = ((left @ ways) * right).sum(axis=2)
            expected = ways * np.einsum("nia,nib->ab", left * (steps[:, 1:-1] / total)[..., None], right)
            expected[0] += share[:, 0].sum(axis=0)
            expected[:, 0] += share[:, -1].sum(axis=0)
            slopes = [np.zeros_like(w) for w in weights[:3]] + [pairs - expected]
            missing = (true - share)[there]
            for (f, o), (order, starts, used) in occurrences.items():
                slopes[f][o, used] = np.add.reduceat(missing[order], starts)
            for w, slope, moment in zip(weights, slopes, moments, strict=True):
                slope -= w
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.99 * moment[1] + 0.01 * slope**2
                w += 0.1 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
        self.scores = [(weights[0] + weights[2][:, self.rough]).astype(np.float32), weights[1].astype(np.float32)]
        self.between = weights[3].astype(np.float32)


class _Codes(dict):
    """One number for a word's shape and the word, remembered for short words up to a limit."""

    def __init__(self, tagger: Tagger):
        super().__init__()
        self.tagger, self.row = tagger, tagger.scores[1].shape[1]

    def __missing__(self, word: str) -> int:
        shape, known = self.tagger.features(word)
        code = shape * self.row + known
        if len(word) <= _LONGEST_REMEMBERED and len(self) < _REMEMBERED_WORDS:
            self[word] = code
        return code


class Decoder:
    """Finds the best labels of many stretches of text at once."""

    def __init__(self, tagger: Tagger):
        self.codes, self.between = _Codes(tagger), tagger.between
        shapes, words = tagger.scores
        #: Scores of each label by distance and code.
        self.scores = (shapes[:, :, None] + words[:, None]).reshape(len(shapes), -1, shapes.shape[-1])

    def labels(self, stretches: list[list[str]]) -> list[np.ndarray]:
        """The best label of every word. Long stretches are labelled in pieces that see ``_CONTEXT`` words on both sides."""
        pieces = [(i, at) for i, words in enumerate(stretches) for at in range(0, len(words), _PIECE)]
        size = [len(stretches[i][max(0, at - _CONTEXT) : at + _PIECE + _CONTEXT]) for i, at in pieces]
        found = [np.zeros(len(words), int) for words in stretches]
        order = sorted(range(len(pieces)), key=size.__getitem__)
        while order:
            # Pieces of similar length, so that little is padding.
            width = size[order[-1]]
            now = [p for p in order[-max(1, _BATCH // width) :] if 2 * size[p] >= width]
            del order[-len(now) :]
            codes = np.zeros((len(now), width + 2 * REACH), np.int32)
            for row, p in enumerate(now):
                i, at = pieces[p]
                words = stretches[i][max(0, at - _CONTEXT) : at + _PIECE + _CONTEXT]
                codes[row, REACH : REACH + size[p]] = np.fromiter(map(self.codes.__getitem__, words), np.int32, size[p])
            there = np.arange(width) < np.array([size[p] for p in now])[:, None]
            scores = sum(self.scores[o][codes[:, o : o + width]] for o in range(2 * REACH + 1))
            for p, best in zip(now, self.viterbi(scores, there), strict=True):
                i, at = pieces[p]
                own = min(_PIECE, len(stretches[i]) - at)
                found[i][at : at + own] = best[min(at, _CONTEXT) :][:own]
        return found

    def viterbi(self, scores: np.ndarray, there: np.ndarray) -> np.ndarray:
        """The best labels of stretches with label 0 on both sides; the padding has label 0 too."""
        scores[~there] = [0.0] + [-1e9] * (scores.shape[-1] - 1)
        best, back = self.between[0] + scores[:, 0], np.zeros(scores.shape, np.int8)
        for i in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.between
            back[:, i] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, i]
        labels = np.zeros(there.shape, np.int64)
        labels[:, -1] = (best + self.between[:, 0]).argmax(axis=1)
        for i in range(scores.shape[1] - 1, 0, -1):
            labels[:, i - 1] = back[np.arange(len(labels)), i, labels[:, i]]
        return labels

    def spans(self, texts: list[str], taken: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
        """What the tagger finds in each text outside the spans that are ``taken``, by start."""
        parts = [(i, *part) for i, (text, spans) in enumerate(zip(texts, taken, strict=True)) for part in stretches(text, spans)]
        words = [_WORD.findall(texts[i], begin, end) for i, begin, end in parts]
        found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        for (i, begin, _), said, labels in zip(parts, words, self.labels(words), strict=True):
            if not labels.any():
                continue
            ends = begin + np.cumsum([len(w) for w in said])
            bounds = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
            for first, after in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                start, end = int(ends[first]) - len(said[first].lstrip()), int(ends[after - 1])
                if labels[first] and _ANCHOR.search(texts[i], start, end):
                    found[i].append((LEARNED_KINDS[labels[first] - 1], start, end))
        return found


def find_personal_data(docs: DataFrame, text: str = "text", examples: str = EXAMPLES) -> DataFrame:
    """Every row of ``docs`` with ``spans``, an array of (kind, start, end) in code points, the end exclusive.

    Spans found by patterns come first, by kind as in ``BASE_KINDS`` and then by start. Spans that the tagger adds follow,
    by kind as in ``LEARNED_KINDS`` and start; they never overlap one found by a pattern. Null texts count as empty ones.
    A ``spans`` column of ``docs`` is replaced. ``examples`` are the labelled sentences to learn from.
    """
    by_value(__name__)
    tagger = Tagger(parse_examples(examples))

    def make():
        decoder = Decoder(tagger)

        def compute(column: pa.Array) -> list[pa.Array]:
            texts = [t or "" for t in column.to_pylist()]
            base = [pattern_spans(t) for t in texts]
            added = [sorted(a, key=lambda s: (LEARNED_KINDS.index(s[0]), s[1])) for a in decoder.spans(texts, base)]
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in b + a] for b, a in zip(base, added, strict=True)]
            return [pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]

        return compute

    return map_columns(docs, [text], "spans array<struct<kind string, start int, end int>>", make)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark, folder: str) -> DataFrame:
    """Personal data in all ``documents``: numbers of spans by pattern, their hash, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, _listed(F.col("spans")).alias("spans"))
