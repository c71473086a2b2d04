"""Jobs over the stored tables `documents`, `pages`, `embeddings`, `benchmark` and `labels` in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe, decontaminate, language, licenses, main_text, near_duplicates, nearest, ngram_join, resampling, token_alignment,
    toxicity, warc,
)
from ledgerline.session import new_run_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Two tokenizers whose tokens are aligned with each other.
ALIGNED_RANK_FILE = "byte_bpe_50k.tiktoken"
ALIGNED_PIECE_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def _tokenizers(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def _id_share(parts: int, id_col: str = "doc_id"):
    """Which of `parts` equal shares a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest.nearest_neighbours(_table(spark, path, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, path, "documents"), shingle_words=2, min_percent=80)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    documents = _table(spark, path, "documents")
    held_out = _id_share(4) == 2
    model = language.train_language_model(documents, usable=~held_out)
    return language.identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.ambiguous").alias("ambiguous"))


def encoded_documents(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the bytes they decode to.

    The rank file is in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names.
    """
    ranks = bpe.load_ranks(f"{_tokenizers(tokenizer_dir)}/{RANK_FILE}")
    digest = bpe.digester(spark, ranks)
    return _table(spark, path, "documents").select("doc_id", digest("text").alias("tokens")).select("doc_id", "tokens.*")


def benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and which items."""
    found = decontaminate.find_benchmark_passages(
        _table(spark, path, "documents").select("doc_id", "text"), _table(spark, path, "benchmark"))
    hit = decontaminate.span_words(F.col("overlap.spans"))
    items = F.array_sort(F.transform("overlap.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """A toxicity score for every document, by a model that has not seen the held-out third's labels."""
    documents = _table(spark, path, "documents").select("doc_id", "text")
    held_out = _id_share(3) == 1
    model = toxicity.train_toxicity_model(documents, _table(spark, path, "labels"), usable=~held_out)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """The licences that every document names."""
    documents = _table(spark, path, "documents").select("doc_id", "text")
    return licenses.find_licenses(documents, licenses.train_license_model(documents))


def archived_pages(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write every page to web archives in `out`, by default a new shared folder, and list what they hold."""
    out = out or new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, path, "pages"), out)
    return warc.read_archives(spark, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, path, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def similar_documents(spark: SparkSession, path: str) -> DataFrame:
    """Classes of documents joined by links between word triples that are at least 90 percent alike."""
    return ngram_join.join_similar(_table(spark, path, "documents"), shingle_words=3, min_percent=90)


def aligned_documents(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its id pairs are.

    The vocabularies are in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names.
    """
    folder = _tokenizers(tokenizer_dir)
    with open(f"{folder}/{ALIGNED_PIECE_FILE}", "rb") as model:
        pieces = model.read()
    return token_alignment.alignment_report(_table(spark, path, "documents"),
                                            bpe.load_ranks(f"{folder}/{ALIGNED_RANK_FILE}"), pieces)


def resampled_documents(spark: SparkSession, path: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark's texts; all others without a rank."""
    return resampling.resample(_table(spark, path, "documents"), _table(spark, path, "benchmark"))
