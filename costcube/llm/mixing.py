"""Mixes sources to target weights with Sainte-Laguë apportionment.

The mix is cut into blocks of equal word count. Each block goes to the source of
highest quotient ``target / (2 * blocks + 1)``, and a source's blocks go to its
shards in the same way. A shard lines its documents up in a seeded order and
takes its blocks from a seeded start, going round as often as its quota asks.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costcube.llm.text import WHITE, WORD, count_words, kept, read_table, whole_text

BLOCK_WORDS = 50
SHARD_WORDS = 4_000_000
MOST_REPEATS = 3


def apportion(shares: list[float], seats: int) -> list[int]:
    """Sainte-Laguë seats for each share; the earlier share wins a tie.

    Rounding all shares by one divisor gives the seats of a smaller house, so only
    the last few are dealt one by one.
    """
    total, most = sum(shares), seats - len(shares) / 2
    if total <= 0:
        return [0] * len(shares)
    given = [max(0, math.ceil(s * most / total - 0.5)) if most > 0 else 0 for s in shares]
    queue = [(-s / (2 * n + 1), i) for i, (s, n) in enumerate(zip(shares, given, strict=True)) if s > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        _, i = queue[0]
        given[i] += 1
        heapq.heapreplace(queue, (-shares[i] / (2 * given[i] + 1), i))
    return given


def target_words(sizes: list[int], weights: list[float], most: int = MOST_REPEATS) -> list[float]:
    """Shares all words by weight; none gets over ``most`` times its size, the rest share what is left."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def mix(documents: DataFrame, seed: int = 1) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Sources weigh 1, 2, 3 and so on again, by code point, null last. Returns
    ``doc_id, size, source_size, target, taken, skipped``; a part that is taken once
    more than the rest begins after ``skipped`` words. Documents without words
    take part with 0. Rows that repeat a ``doc_id`` count as documents of their
    own. The driver holds one row for each source and for each shard of
    ``SHARD_WORDS`` words.
    """
    spark = documents.sparkSession
    sizes = kept(documents.select(F.col("doc_id"), F.col("source").cast("string").alias("source"), count_words(whole_text()).alias("size")))
    totals = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source or ""))
    targets = target_words([r["size"] for r in totals], [1 + i % 3 for i in range(len(totals))])
    counts = [(i, r.source, r["size"], t, 1 + r["size"] // SHARD_WORDS) for i, (r, t) in enumerate(zip(totals, targets, strict=True))]
    sources = F.broadcast(spark.createDataFrame(counts, "place int, name string, source_size long, target double, shards long"))
    placed = (
        sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("shard", F.pmod(F.xxhash64("turn"), "shards"))
    )
    shards: dict[int, list] = {}
    for r in placed.groupBy("place", "shard").agg(F.sum("size").alias("size")).orderBy("place", "shard").collect():
        shards.setdefault(r.place, []).append(r)
    seats = apportion(targets, round(sum(targets) / BLOCK_WORDS))
    takes = [
        (r.place, r.shard, r["size"], min(n * BLOCK_WORDS, MOST_REPEATS * r["size"]))
        for place, own in shards.items()
        for r, n in zip(own, apportion([float(r["size"]) for r in own], seats[place]), strict=True)
    ]
    plan = F.broadcast(spark.createDataFrame(takes, "place int, shard long, words long, take long"))
    order = Window.partitionBy("place", "shard").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.pmod(F.xxhash64(F.lit(seed), "place", "shard"), F.greatest(F.expr(f"words div {BLOCK_WORDS}"), F.lit(1))) * BLOCK_WORDS
    overlap = lambda low: F.greatest(F.lit(0), F.least(F.col("at") + F.col("size"), low + F.col("rest")) - F.greatest(F.col("at"), low))
    return (
        placed.withColumn("at", F.coalesce(F.sum("size").over(order), F.lit(0)))
        .join(plan, ["place", "shard"])
        .withColumn("full", F.when(F.col("words") > 0, F.expr("take div greatest(words, 1)")).otherwise(0))
        .withColumn("rest", F.col("take") - F.col("full") * F.col("words"))
        .withColumn("start", start)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("full") * F.col("size") + overlap(F.col("start")) + overlap(F.col("start") - F.col("words"))).alias("taken"),
            F.when((F.col("start") > F.col("at")) & (F.col("start") < F.col("at") + F.col("size")), F.col("start") - F.col("at")).otherwise(0).alias("skipped"),
        )
    )


def mixed_documents(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The documents of the mix, with the columns of the input.

    A document comes once for each time it is taken whole. Of one that is taken in
    part, a further row holds the passage taken, cut out of the text with its line breaks and
    indents, with ``n_chars`` to match; one that runs over the end goes on at the start
    in a new line. Documents of which the mix takes nothing are left out, as are all null and
    empty texts. Rows with the same ``doc_id`` are all taken as often as one of them.
    """
    inner = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    plan = mix(documents, seed).select(F.col("doc_id").alias("id"), "size", "taken", "skipped").where("taken > 0").dropDuplicates(["id"])
    copies = F.expr("transform(sequence(1L, (taken + size - 1) div size), i -> least(size, taken - (i - 1) * size))")
    # Each word with the white space before it; the line break in front parts the end of a text from its start.
    words = F.regexp_extract_all(F.concat(F.lit("\n"), F.col("row.text")), F.lit(WHITE + WORD), F.lit(0))
    turned = F.concat(F.slice(words, F.col("skipped").cast("int") + 1, F.col("size").cast("int")), F.slice(words, F.lit(1), F.col("skipped").cast("int")))
    passage = F.substring(F.array_join(F.slice(turned, F.lit(1), F.col("part").cast("int")), ""), 2, 1 << 30)
    text = F.when(F.col("part") < F.col("size"), passage).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("part") < F.col("size"), F.length(text)).otherwise(F.col("row.n_chars")).cast("long")}
    return (
        inner.join(plan, "id")
        .withColumn("part", F.explode(copies))
        .select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    return mix(read_table(spark, folder, "documents")).drop("skipped")
