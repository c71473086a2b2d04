"""Cleaning a document corpus for training: language, toxicity, copies, benchmark passages, tokens.

Each stage takes (spark, documents, folder of the stored tables) and returns the documents it keeps,
with their columns as they are; the last one returns the encoded documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontaminate, language, near_duplicates, toxicity
from ledgerline.llm.jobs import RANK_FILE
from ledgerline.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without a letter."""
    model = language.train_language_model(docs)
    told = language.identify_language(docs, model, into="_language")
    return told.where(F.col("_language.lang") != language.UNDETERMINED).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.7, by a model of all labels."""
    model = toxicity.train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, model, into="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.TOXIC_FROM).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Documents without an id can't be told apart and all stay, as do rows that repeat a kept document's id.
    """
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.find_benchmark_passages(docs, benchmark, into="_overlap")
    return found.where(F.size("_overlap.items") == 0).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its exact text."""
    ranks = bpe.load_ranks(f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    encode = bpe.checked_encoder(spark, ranks)
    return docs.select("doc_id", encode("text").alias("tokens")).select(
        "doc_id", F.col("tokens.ids").alias("token_ids"), F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.col("tokens.exact").alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
