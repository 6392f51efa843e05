"""Collapses cumulative chat logs and renders what is left for training.

A chat that is logged after every turn appears as many conversations, each the
start of the next. Rolling hashes of the first turns find them; only maximal
conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costcube.llm.text import read_table

#: Turn numbers per part: longer conversations are hashed and rendered in parts, which are then joined.
PART_TURNS = 256


def _turns(conversations: DataFrame) -> DataFrame:
    """One row per turn with its part and two 32-bit halves of a hash; repeated rows count once."""
    columns = F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    turns = conversations.select("conv_id", *columns).withColumn("hash", F.xxhash64("turn", "role", "text"))
    part = F.floor(F.coalesce("turn", F.lit(-1)) / PART_TURNS).alias("part")
    return turns.select("conv_id", part, "turn", "role", "text", "hash", F.shiftrightunsigned("hash", 32).alias("high"), F.col("hash").bitwiseAND(0xFFFFFFFF).alias("low"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Ids of the conversations that are not the start of a longer one.

    Of equal conversations, the smallest ``conv_id`` stays. The hash of a start is the
    sum of the hashes of its turns, each with its number, so that a long conversation is
    hashed part by part. Starts end where a turn number ends; a null number comes first.
    """
    steps = (
        _turns(conversations)
        .select("conv_id", "part", "turn", "hash", "high", "low")
        .dropDuplicates(["conv_id", "turn", "hash"])
        .groupBy("conv_id", "part", "turn")
        .agg(F.count("*").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low"))
    )
    sums = lambda w: [F.coalesce(F.sum(c).over(w), F.lit(0)).alias(c) for c in ("n", "high", "low")]
    parts = steps.groupBy("conv_id", "part").agg(*(F.sum(c).alias(c) for c in ("n", "high", "low")))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("conv_id", "part", F.struct(*sums(earlier)).alias("before"))
    inside = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    starts = steps.select("conv_id", "part", *sums(inside)).join(before, ["conv_id", "part"]).select("conv_id", *((F.col(c) + F.col(f"before.{c}")).alias(c) for c in ("n", "high", "low")))
    whole = parts.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in ("n", "high", "low")))
    distinct = whole.groupBy("n", "high", "low").agg(F.min("conv_id").alias("conv_id"))
    longest = starts.groupBy("high", "low", "n").agg(F.min("conv_id").alias("any"), F.max("conv_id").alias("other"), F.count("*").alias("holders"))
    ends = whole.groupBy("n", "high", "low").agg(F.count("*").alias("ends"))
    extended = longest.join(ends, ["n", "high", "low"]).where("holders > ends").select("n", "high", "low")
    return distinct.join(extended, ["n", "high", "low"], "left_anti").select("conv_id")


def render(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as text, each turn in role markers.

    Returns ``conv_id, n_turns, text``, one row for each conversation however long it is.
    Turns with the same number are ordered by role and text, rows that repeat count once, a
    null role is ``unknown`` and a null text empty. An empty table gives no rows.
    """
    turns = _turns(conversations).join(maximal_conversations(conversations), "conv_id", "left_semi")
    line = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit("<|end|>\n"))
    lines = F.array_sort(F.collect_set(F.struct("turn", "role", line.alias("line"))))
    parts = turns.groupBy("conv_id", "part").agg(lines.alias("lines")).select("conv_id", "part", F.size("lines").alias("n"), F.array_join("lines.line", "").alias("text"))
    whole = F.array_sort(F.collect_list(F.struct("part", "text")))
    return parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), whole.alias("parts")).select("conv_id", "n_turns", F.array_join("parts.text", "").alias("text"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of all maximal conversations."""
    return render(read_table(spark, folder, "conversations"))
