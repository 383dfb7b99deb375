import random

import pytest

from corpus_pipeline import drop_unknown_language
from skytally.llm.language_id import fit_language
from skytally.llm.toxicity import fit_toxicity
from tests.llm.helpers import by_key, prose

ODD = [(9001, None), (9002, ""), (9003, "123 !?"), (9004, "²"), (9001, None)]


def test_languages_of_held_out_texts(spark):
    docs = [(i, prose(i, 30, "aa" if i % 3 else "bb"), "aa" if i % 3 else "bb") for i in range(300)]
    model = fit_language(spark.createDataFrame(docs, "doc_id int, text string, lang string"))
    new = [(i, prose(i, 12, "aa" if i % 2 else "bb"), 0) for i in range(1000, 1100)] + [(*o, 0) for o in ODD]
    rows = by_key(model.predict(spark.createDataFrame(new, "doc_id int, text string, score int")))
    assert sum(rows[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(1000, 1100)) >= 98
    assert all((rows[i].lang_pred, rows[i].score, rows[i].rejected) == ("und", 0.0, True) for i, _ in ODD)


def test_no_language_to_learn(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id int, text string, lang string")
    assert [r.lang_pred for r in fit_language(docs).predict(docs).collect()] == ["und"]
    assert fit_language(docs.limit(0)).predict(docs.limit(0)).count() == 0


@pytest.mark.parametrize("labelled", [[], [(7, "123", "aa"), (8, None, "bb"), (9, "?", "cc")]])
def test_documents_stay_without_a_language_to_learn(spark, labelled):
    docs = [(i, prose(i, 9), None) for i in range(20)] + [(*o, None) for o in ODD] + [(100 + i, t, x) for i, t, x in labelled]
    kept = drop_unknown_language(spark, spark.createDataFrame(docs, "doc_id int, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))


@pytest.fixture(scope="module")
def toxicity(spark):
    # Made-up insults stand for real ones.
    def text(i):
        return prose(i, 40) + (" you grumblo " + prose(i + 1, 9) + " snarfig" if i % 4 == 0 else "")

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(3, None), (None, 1)], "doc_id int, toxic int")
    return fit_toxicity(docs, labels)


def test_toxicity_of_new_texts(spark, toxicity):
    new = [(i, prose(i, 30) + (" grumblo" * (i % 2)), "x") for i in range(2000, 2060)] + [(*o, "x") for o in ODD]
    rows = toxicity.score(spark.createDataFrame(new, "doc_id int, text string, score string")).collect()
    assert len(rows) == len(new)
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in rows if r.doc_id < 3000) >= 58


def test_labels_without_a_cause_give_scores_near_their_share(spark):
    pick = random.Random(4)
    docs = spark.createDataFrame([(i, prose(i, 25)) for i in range(1500)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(pick.random() < 0.3)) for i in range(1500)], "doc_id int, toxic int")
    new = spark.createDataFrame([(i, prose(i, 25)) for i in range(5000, 5300)], "doc_id int, text string")
    scores = [r.score for r in fit_toxicity(docs, labels).score(new).collect()]
    assert abs(sum(scores) / len(scores) - 0.3) < 0.08
    assert sum(score >= 0.5 for score in scores) < 15


def test_without_both_kinds_of_labels(spark):
    docs = spark.createDataFrame([(i, "text") for i in range(9)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(9)], "doc_id int, toxic int")
    assert {r.score for r in fit_toxicity(docs, labels).score(docs).collect()} == {0.0}
    assert {r.score for r in fit_toxicity(docs, labels.limit(0)).score(docs).collect()} == {0.0}
