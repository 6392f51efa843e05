"""Prepares a corpus for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before kept and the folder
of the tables. Its result is written to the shared scratch folder and read again. An empty
table passes all stages as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costcube.llm import language, mixing, near_duplicates, secrets, sentence_pieces
from costcube.llm.text import read_table
from costcube.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, null and empty ones included, or of no known language. Repeated rows stay."""
    return language.documents_of_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of exact and near copies, that of the smallest id; null counts as the empty text."""
    return near_duplicates.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces passwords, keys and other secrets by a mark. Null texts stay null."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes from each source what its weight allows; null is a source of its own. Texts without a word are left out."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turns texts into piece ids; a null text has none."""
    return sentence_pieces.encode_documents(docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_secrets", mask_secrets),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table of documents."""
    docs, path = read_table(spark, folder, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
