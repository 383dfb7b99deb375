"""Identify languages with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed character n-grams. Embeddings and the linear layer are trained together by
stochastic gradient descent on a bounded sample. A temperature, fitted on sampled
texts left out of training, turns the softmax into a calibrated probability;
predictions that are more likely wrong than right are rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.common import by_value, map_columns, read_table

#: Rows that the model is trained on at most, in expectation, dealt evenly to the languages.
TRAINING_ROWS = 4_000
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 16
EPOCHS = 5
LEAST_SCORE = 0.5
UNKNOWN = "und"
GRAMS = (1, 2, 3)
_OTHER = re.compile(r"[\W\d_]+")


def text_vector(text: str | None) -> np.ndarray | None:
    """Shares of the hashed character n-grams of a text's lower-cased words; null if it has no letter.

    Everything between words counts as one space, so n-grams mark where words begin and end.
    """
    words = _OTHER.sub(" ", text.lower()).strip() if text else ""
    if not any(c.isalpha() for c in words):
        return None
    code = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32)
    mixed, counts, total = np.zeros(len(code) + 1, np.uint32), np.zeros(BUCKETS), 0
    for n in GRAMS:
        # mixed[i] hashes the n characters from i on.
        mixed = (mixed[: len(code) - n + 1] ^ code[n - 1 :]) * np.uint32(2654435769)
        counts += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
        total += len(mixed)
    return counts / total


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(vectors: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, languages: int, rate: float = 4.0) -> np.ndarray:
    """Each bucket's contribution to each language's logit, calibrated on every fifth text."""
    random = np.random.default_rng(11)
    embeddings = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, languages))
    held = np.arange(len(vectors)) % 5 == 4
    steps = [i for _ in range(EPOCHS) for i in random.permutation(np.flatnonzero(~held))]
    for step, i in enumerate(steps):
        used, weights = vectors[i]
        now = rate * (1 - step / len(steps))
        hidden = weights @ embeddings[used]
        error = _softmax(hidden @ layer)
        error[targets[i]] -= 1
        back = layer @ error
        layer -= now * np.outer(hidden, error)
        embeddings[used] -= now * np.outer(weights, back)
    logits = embeddings @ layer
    left = [(weights @ logits[used], targets[i]) for i, (used, weights) in enumerate(vectors) if held[i]]
    if not left:
        return logits

    def loss(scale: float) -> float:
        return -sum(np.log(_softmax(scale * x)[y] + 1e-12) for x, y in left)

    return logits * min((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=loss)


class LanguageModel:
    """Languages and the logits of hashed subwords."""

    def __init__(self, languages: list[str], logits: np.ndarray):
        self.languages, self.logits = languages, logits

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Every row of ``docs`` with ``lang_pred``, ``score`` and ``rejected``.

        ``score`` is the probability of the predicted language. Texts that are
        null or have no letter get ``und`` and score 0. They are ``rejected``, and
        so is a prediction whose score is below ``LEAST_SCORE``. A model without
        languages cannot judge a text: all get ``und`` and score 0, and only those
        that are null or have no letter are rejected. Columns of ``docs`` with the
        names of new ones are replaced.
        """
        by_value(__name__)
        languages, logits = self.languages, self.logits

        def make():
            def compute(texts: pa.Array) -> list[pa.Array]:
                found, scores, rejected = [], [], []
                for value in texts:
                    vector = text_vector(value.as_py())
                    shares = _softmax(vector @ logits) if languages and vector is not None else None
                    found.append(UNKNOWN if shares is None else languages[int(shares.argmax())])
                    scores.append(0.0 if shares is None else float(shares.max()))
                    rejected.append(vector is None or (shares is not None and scores[-1] < LEAST_SCORE))
                return [pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]

            return compute

        return map_columns(docs, [text], "lang_pred string, score double, rejected boolean", make)


def is_held_out(key: str) -> Column:
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def fit_language(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model from documents with a ``lang`` whose id's crc32 leaves no remainder of 1 by 3; the others stay for judging it.

    About ``rows`` documents are used, chosen by a hash of the id and dealt evenly
    to the languages. Only their hashed subword weights, of a fixed length at
    most, come to the driver. Without any such document that has a letter, the model
    has no languages.
    """
    by_value(__name__)
    usable = docs.where("lang IS NOT NULL").where(~is_held_out("doc_id"))
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    each = max(1, rows // len(languages))
    limits = F.create_map(*(F.lit(x) for lang in languages for x in (lang, int(min(1.0, each / counts[lang]) * (1 << 20)))))
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language")), F.lit(1 << 20))
    chosen = usable.where(place < F.element_at(limits, F.col("lang"))).select("lang", "text")

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            vectors = [text_vector(t.as_py()) for t in texts]
            used = [None if v is None else np.flatnonzero(v).astype(np.int32) for v in vectors]
            weights = [None if v is None else v[u].astype(np.float32) for v, u in zip(vectors, used, strict=True)]
            return [pa.array(used, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))]

        return compute

    sample = map_columns(chosen, ["text"], "used array<int>, weights array<float>", make)
    table = sample.drop("text").where("size(used) > 0").toArrow()
    vectors = [
        (u.values.to_numpy(), w.values.to_numpy()) for u, w in zip(table["used"], table["weights"], strict=True)
    ]
    if not vectors:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    targets = np.array([languages.index(lang) for lang in table["lang"].to_pylist()], int)
    return LanguageModel(languages, train(vectors, targets, len(languages)))


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted languages of all ``documents``."""
    docs = read_table(spark, folder, "documents")
    predicted = fit_language(docs).predict(docs.select("doc_id", "text"))
    return predicted.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
