"""Score texts for toxicity with gradient-boosted trees over dense features.

A lexicon is learned from labelled rows: words and word beginnings that occur
far more often in toxic texts than chance allows. Every text then becomes a short
vector: densities of lexicon words, how many of them are near a second-person
pronoun, capitals, punctuation, and words obfuscated with look-alike characters.
The lexicon and the trees are fitted on most of the labelled rows and calibrated with
an isotonic regression on the others, so a score is a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.common import by_value, map_columns, read_table, staged

#: Labelled rows that the model is fitted on at most, in expectation.
TRAINING_ROWS = 20_000
LEXICON_SIZE = 2_000
#: Least log-likelihood ratio of a lexicon entry; chance reaches it about once in a million entries.
LEAST_EVIDENCE = 22.0
PREFIXES = (4, 6)
REMEMBERED_WORDS = 500_000
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch euer tu toi te ton ta tes vous votre vos ti tú tus usted ustedes vosotros".split()
)
#: Characters that stand for letters in obfuscated words.
LOOK_ALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "*": ""})
_WORD = re.compile(r"[^\W_]+(?:[@$*][^\W_]+)*")


def _entries(word: str) -> list[str]:
    """Lexicon entries that a word can match: itself, and its beginnings marked as such."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)]


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Entries with their log-odds from rows (text, label); text counts once per entry."""
    by_value(__name__)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, toxic = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                found = {e for w in set(_WORD.findall((text or "").lower())) for e in _entries(w)}
                docs.update(found)
                if label == 1:
                    toxic.update(found)
            yield pd.DataFrame({"entry": docs.keys(), "docs": docs.values(), "toxic": [toxic[e] for e in docs]})

    rows, positive = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < positive < rows:
        return {}
    share = positive / rows
    counts = labelled.select("text", "label").mapInPandas(count, "entry string, docs long, toxic long")
    counts = counts.groupBy("entry").agg(F.sum("docs").alias("n"), F.sum("toxic").alias("k"))
    # Twice the log-likelihood ratio of the entry's share of toxic texts against the overall share.
    evidence = F.expr(
        f"2 * (k * ln(k / n / {share}D) + if(k < n, (n - k) * ln((n - k) / n / {1 - share}D), 0D))"
    )
    found = counts.where(f"k > n * {share}D").withColumn("evidence", evidence).where(f"evidence >= {LEAST_EVIDENCE}")
    best = found.orderBy(F.desc("evidence"), "entry").limit(size).collect()
    return {r.entry: math.log((r.k + 0.5) / (r.n - r.k + 0.5) * (1 - share) / share) for r in best}


class _Weights(dict):
    """Lexicon weight of each word, as written or with look-alike characters undone; 0 for others."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        plain = word if word.isalpha() else word.translate(LOOK_ALIKES)
        weight = max((self.lexicon.get(e, 0.0) for e in {*_entries(word), *_entries(plain)}), default=0.0)
        if len(self) < REMEMBERED_WORDS:
            self[word] = weight
        return weight


def _features(text: str, weights: _Weights) -> list[float]:
    words = _WORD.findall(text.lower())
    count = max(1, len(words))
    found = np.fromiter(map(weights.__getitem__, words), float, len(words))
    hits = np.flatnonzero(found)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3) : i + 4]) for i in hits)
    disguised = sum(not words[i].isalpha() for i in hits)
    letters = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    capitals, small = letters[65:91].sum(), letters[97:123].sum()
    marks = letters[33:48].sum() + letters[58:65].sum()
    size = max(1, len(text))
    return [
        len(hits) / count,
        found.sum() / count,
        float(min(len(hits), 20)),
        near / count,
        capitals / max(1, capitals + small),
        (letters[33] + letters[63]) / size,
        marks / size,
        disguised / count,
        (letters[64] + letters[36] + letters[42]) / size,
        math.log(count),
    ]


def with_features(docs: DataFrame, lexicon: dict[str, float], text: str = "text") -> DataFrame:
    """Every row with ``_features``, the vector of its whole text; null counts as empty."""
    by_value(__name__)

    def make():
        weights = _Weights(lexicon)

        def compute(texts: pa.Array) -> list[pa.Array]:
            return [pa.array([_features(t.as_py() or "", weights) for t in texts], pa.list_(pa.float64()))]

        return compute

    return map_columns(docs, [text], "_features array<double>", make).withColumn("_features", array_to_vector("_features"))


class ToxicityModel:
    """Lexicon, trees and calibration; without both kinds of labels the score is the share of toxic rows."""

    def __init__(self, labelled: DataFrame):
        """Fit on rows (text, label), which should be stored, as they are read several times."""
        # The calibration needs rows that neither the lexicon nor the trees have seen.
        fold = F.pmod(F.xxhash64("text"), F.lit(4))
        self.lexicon = learn_lexicon(labelled.where(fold > 0))
        rows = staged(with_features(labelled.withColumn("fold", fold), self.lexicon).drop("text"), "toxicity-features")
        self.share = float(rows.agg(F.avg("label")).first()[0] or 0.0)
        kinds = rows.groupBy(F.expr("fold = 0").alias("held")).agg(F.countDistinct("label").alias("kinds")).collect()
        self.model = None
        if len(kinds) == 2 and all(r.kinds == 2 for r in kinds):
            columns = dict(featuresCol="_features", labelCol="label")
            boosting = GBTClassifier(**columns, maxIter=20, maxDepth=3, seed=7, predictionCol="_class")
            boosting = boosting.setRawPredictionCol("_raw").setProbabilityCol("_share")
            trees = boosting.fit(rows.where("fold > 0").coalesce(4))
            scored = trees.transform(rows.where("fold = 0")).withColumn("_margin", vector_to_array("_raw")[1])
            steps = IsotonicRegression(featuresCol="_margin", labelCol="label", predictionCol="score").fit(scored)
            self.model = trees, steps

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Every row of ``docs`` with ``score``, the probability that its text is toxic.

        Null texts are scored as empty ones. A ``score`` column of ``docs`` is replaced.
        """
        docs = docs.drop("score")
        if self.model is None:
            return docs.withColumn("score", F.lit(self.share))
        trees, steps = self.model
        scored = trees.transform(with_features(docs, self.lexicon, text)).withColumn("_margin", vector_to_array("_raw")[1])
        return steps.transform(scored).select(*docs.columns, "score")


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from the labels of documents whose id's crc32 is not divisible by 5; those stay for judging it.

    Of the labelled documents about ``rows`` are used, chosen by a hash of the
    id. Rows without a label take no part; a document with several counts as toxic if
    one says so.
    """
    usable = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~is_held_out("doc_id"))
    known = usable.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    share = rows / max(rows, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return ToxicityModel(staged(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label"), "labelled"))


def is_held_out(key: str):
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learned from ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = fit_toxicity(docs, read_table(spark, folder, "labels")).score(docs)
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
