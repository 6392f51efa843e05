"""Column expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costcube.session import checkpoint_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE = r"[\x20\x09-\x0D]+"
WHITE_CHARACTERS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def kept(table: DataFrame) -> DataFrame:
    """The table, computed once and stored in the cluster's shared checkpoint folder."""
    checkpoint_root(table.sparkSession)
    return table.checkpoint()


def join_salted(large: DataFrame, small: DataFrame, on: list[str], salts: int = 16, how: str = "inner") -> DataFrame:
    """Join (inner or left) of a table in which one key may fill a large part with one that has each key once.

    The rows of a key go to ``salts`` tasks, to each of which the small table sends its row.
    """
    salt = F.pmod(F.xxhash64(*(c for c in large.columns if c not in on), *on), F.lit(salts)).cast("int")
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return large.withColumn("_salt", salt).join(copies, [*on, "_salt"], how).drop("_salt")
