"""Turn a table of documents into packed training sequences, one filter after another.

``STAGES`` lists the steps in order. Each takes the documents that the one before
it kept and returns the ones it keeps, with the same columns; the last returns
the pieces of the packed sequences. ``run`` applies them and stores each result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.llm.common import read_table, staged
from skytally.llm.exact_dedup import mark_copies
from skytally.llm.language_id import fit_language
from skytally.llm.ngram_join import link_near_copies
from skytally.llm.packing import pack_documents
from skytally.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likelier clean than toxic, as the table ``labels`` marks it."""
    scored = fit_toxicity(docs, read_table(spark, sf_dir, "labels")).score(docs)
    return scored.where("score < 0.5").select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; all that have a letter if none has a ``lang`` to learn from."""
    return fit_language(docs).predict(docs).where("NOT rejected").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents with equal text."""
    return mark_copies(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return link_near_copies(docs).where("row = class_row").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
