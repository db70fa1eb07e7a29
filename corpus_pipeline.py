"""Preparation of a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame; ``docs`` is what the stage before it kept.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import packing, pii, queries, repeats, simhash, toxicity
from lakeledger.llm.common import limit_batches, read_documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    limit_batches(spark)
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity.score_column(docs, model, F.col("text")) < queries.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near duplicates."""
    limit_batches(spark)
    return simhash.keep_one_of_each(docs, queries.SIMHASH_WORDS, queries.SIMHASH_BITS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that several of them share."""
    limit_batches(spark)
    text = F.when(F.col("n_removed") > 0, repeats.readable("kept")).otherwise(F.col("text"))
    return _with_text(docs, repeats.without_repeats(docs).withColumn("text", text))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _with_text(docs, pii.masked(docs))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every document piece in the training sequences."""
    limit_batches(spark)
    return packing.packed_documents(docs, queries.tokenizer_file(queries.PACKING_VOCABULARY), queries.SEQUENCE_TOKENS)


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` in the columns of ``docs``, with the character count of the new text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``; each result is written and read again."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
