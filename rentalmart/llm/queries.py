"""The text operators applied to the whole ``documents`` table of a folder.

Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rentalmart.llm import (divergence, languages, licences, nearest, packing, pieces, repeats, secrets, set_join,
                            token_counts)

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document declares, to keep or drop it by."""
    return licences.scan_licences(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document reads like ordinary text of some language."""
    return divergence.judge_texts(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, and how much of it is in that language."""
    return languages.predict_languages(documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies of one another but for small edits."""
    return set_join.group_similar(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return secrets.secret_report(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each document in words and in tokens of a unigram model."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_file(PIECE_MODEL))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's piece ids and of what they decode to."""
    return pieces.encoding_digests(documents(spark, folder), tokenizer_file(PIECE_MODEL))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that documents share with earlier ones."""
    return repeats.find_repeats(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file(BYTE_RANKS))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten closest rows of ``embeddings`` for each whose id is a multiple of 100."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest.nearest(rows.filter("vec_id % 100 = 0"), rows)
