"""Turn a folder's documents into packed training sequences.

Each stage takes (spark, documents, folder) and returns what it keeps, with the
columns of documents; the last returns the place of every piece in a sequence.
Rows without ``doc_id`` are dropped first, and one row of each ``doc_id`` is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalmart.llm import languages, packing, queries, repeats, secrets, set_join
from rentalmart.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that no language of the labelled ones explains; without labelled ones, keep all."""
    named = docs.select(COLUMNS).filter("doc_id is not null")
    learned = languages.learn_languages(docs.filter(~languages.held_out()))
    if learned[0]:
        found = languages.identify_languages(docs, learned).filter("explained")
        named = named.join(found.select("doc_id"), "doc_id", "left_semi")
    return named.dropDuplicates(["doc_id"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    kept = set_join.group_similar(docs).filter("doc_id = component_id")
    return docs.select(COLUMNS).join(kept.select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave each long passage in the first document that has it."""
    return repeats.remove_repeats(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file(queries.BYTE_RANKS))


STAGES = [
    ("languages", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents of ``folder``; each result is written and read again."""
    docs = queries.documents(spark, folder)
    written = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{i}")
        docs = spark.read.parquet(f"{written}/{i}")
    return docs
