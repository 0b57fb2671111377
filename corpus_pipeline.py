"""Preparing a corpus for training, from raw documents to token ids.

Each stage takes (spark, docs, data_dir) and works on everything that the stage before
it kept. All but the last return rows of the documents table; the last returns each remaining
document's token ids. ``run`` writes every stage's rows to the shared folder and reads them back, so
a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.llm import decontamination, exact_dedup, language_id, pieces, simhash
from tollgate.session import run_folder
from tollgate.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters or unlike all of them go."""
    model = language_id.learn_languages(docs)
    return docs.where(language_id.identify_language(docs["text"], model)["accepted"])


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each different text, the one with the smallest id."""
    return exact_dedup.distinct_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of 3-word shingles differ by 3 bits or fewer."""
    return simhash.without_near_duplicates(docs, run_folder(spark, "fingerprints"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_test_items(docs, read_table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, ids, n_tokens and restored of each document."""
    return pieces.encoded_documents(docs, pieces.read_vocabulary(pieces.default_model()))


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", distinct_texts),
    ("simhash_near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("sentencepiece", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
