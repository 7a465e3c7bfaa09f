"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents its predecessor kept and is written as Parquet
before the next one reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rental_analytics.llm.common import documents, stored
from rental_analytics.llm.mixing import mixed_corpus
from rental_analytics.llm.near_dedup import drop_near_duplicates
from rental_analytics.llm.quality import keep_good
from rental_analytics.llm.secret_scan import redact
from rental_analytics.llm.tokens import default_model, encode

#: Documents this similar, in percent, are one document to a model.
SIMILARITY = 80


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the limits of their language and source."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return drop_near_duplicates(docs, SIMILARITY)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with secrets masked."""
    return redact(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of rare sources more often."""
    return mixed_corpus(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the source bytes of each piece."""
    return encode(docs, default_model(), ["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixture", mixture),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
