"""The corpus operators over the landed tables, with production parameters.

Each query takes ``(spark, data_dir)`` and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import (
    class_language_model, compression_quality, decontamination, embedding_duplicates, main_text, near_duplicates,
    private_data, repeated_passages, token_counts, toxicity, word_bpe)
from shopsight.llm.labelled import fold
from shopsight.sources.tables import table_path


def vocabulary_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names; executors need it at the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the class of near-duplicate texts it belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it repeats ten-word passages of benchmark items."""
    return decontamination.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), vocabulary_path("piece_bpe_32k.model"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: digests of its token ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents")
    return word_bpe.encoding_digests(word_bpe.encode_texts(docs, vocabulary_path("word_bpe_49k.json"), ["doc_id"]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, and the sentences that make it so."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, _table(spark, data_dir, "labels")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely it is of good quality."""
    docs = _table(spark, data_dir, "documents")
    return compression_quality.score_quality(docs, compression_quality.train(docs, _table(spark, data_dir, "labels")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: its main text."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: personal data and the words that reveal it."""
    return private_data.span_summary(private_data.find_private_data(_table(spark, data_dir, "documents")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others are close to it, and the class it belongs to."""
    return embedding_duplicates.embedding_classes(_table(spark, data_dir, "embeddings"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely a class-based language model finds it, against word frequencies alone."""
    docs = _table(spark, data_dir, "documents")
    seen = docs.where(fold(class_language_model.FOLDS) != class_language_model.HELD_OUT)
    return class_language_model.score_texts(docs, *class_language_model.train(seen))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words repeat passages of earlier documents, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
