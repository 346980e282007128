"""A corpus for language-model training: filter, deduplicate, mix and tokenize documents.

Each stage is a function of (spark, docs, folder) and works on all that the stage before it kept. Every
stage but the last returns the columns of the documents. ``run`` applies all of them, writing each
result to the shared checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import bpe, exact_dedup, mixing, simhash, toxicity
from salesmart.llm.common import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the target mix of their sources, repeated where the mix repeats them."""
    return mixing.draw_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids and decoded text."""
    return bpe.encode_texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
