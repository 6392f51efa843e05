"""Judges URLs by lists of blocked and allowed sites, with a cascade of Bloom filters.

A rule such as ``example.net/en/`` holds for a host, its subdomains and all paths that begin
like its own. Every URL has a few keys that a rule could equal. The first filter holds the
listed keys; the next one holds those keys of the corpus that the first takes for
listed ones by mistake, the one after it the listed keys that the second takes for mistakes,
and so on until no mistake is left. Over the keys of this corpus the answer is exact, and no
page is joined with a list.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costcube.llm.text import kept, read_table

#: Rules with their verdicts: a host, then the start of a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A key sets some bits in each of so many 64-bit words of a filter; one in a billion other keys has them all.
LOOKUPS, BITS = 6, 5


class Filter(NamedTuple):
    """Words of bits; ``level`` makes the hashes of each filter its own."""

    level: int
    words: list[int]
    lookups: int


def _places(key: Column, level: int, n: int, lookups: int) -> list[tuple[Column, Column]]:
    """For each lookup the word and the bits that a key sets in it."""
    one, places = F.lit(1).cast("long"), []
    for i in range(lookups):
        drawn = F.xxhash64(F.lit(level), F.lit(i), key)
        bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(drawn, 34 + 6 * j).bitwiseAND(63).cast("int")) for j in range(BITS)]
        mask = bits[0]
        for bit in bits[1:]:
            mask = mask.bitwiseOR(bit)
        places.append((F.pmod(drawn, F.lit(n)).cast("int"), mask))
    return places


def encode(keys: DataFrame, level: int, lookups: int) -> Filter:
    """A filter of the column ``key``, with half of its bits set; its words reach the driver."""
    n = math.ceil(keys.count() * lookups * BITS / math.log(2) / 64)
    places = F.array(*(F.struct(word.alias("word"), mask.alias("mask")) for word, mask in _places(F.col("key"), level, n, lookups)))
    words = [0] * n
    for row in keys.select(F.inline(places)).groupBy("word").agg(F.bit_or("mask").alias("mask")).collect():
        words[row.word] = row.mask
    return Filter(level, words, lookups)


def holds(filter_: Filter, key: Column) -> Column:
    """Whether a filter takes a key for one of its own."""
    words = F.split(F.lit(",".join(map(str, filter_.words))), ",").cast("array<bigint>")
    found = F.lit(True)
    for word, mask in _places(key, filter_.level, len(filter_.words), filter_.lookups):
        found = found & (F.get(words, word).bitwiseAND(mask) == mask)
    return found


def cascade(universe: DataFrame, listed: DataFrame, lookups: int = LOOKUPS) -> list[Filter]:
    """Filters that tell the ``listed`` keys from all others of the ``universe`` (both: one column, ``key``).

    The universe is read once. Filters grow with the list; only the keys that a filter
    takes by mistake are compared with it.
    """
    filters = [encode(listed, 0, lookups)] if listed.head(1) else []
    mistaken, others = listed, universe
    while filters:
        found = others.where(holds(filters[-1], F.col("key")))
        mistaken, others = kept(found.subtract(listed) if len(filters) == 1 else found), mistaken
        if not mistaken.head(1):
            break
        filters.append(encode(mistaken, len(filters), lookups))
    return filters


def contains(filters: list[Filter], key: Column) -> Column:
    """Whether a key of the universe is listed."""
    found = F.lit(False)
    for i, filter_ in reversed(list(enumerate(filters))):
        found = holds(filter_, key) & ~found if i < len(filters) - 1 else holds(filter_, key)
    return found


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host``, what follows the first ``://``, and ``path``, up to a query or fragment; both empty if there is none."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _keys(rules: dict[str, str]) -> Column:
    """What a rule would have to equal, for each number of host labels and each length of path among the rules."""
    parts = [rule.partition("/") for rule in rules]
    shapes = sorted({(host.count(".") + 1, len(slash + path)) for host, slash, path in parts})
    return F.array(*(F.concat(F.substring_index("host", ".", -labels), F.left("path", F.lit(length))) for labels, length in shapes))


def judge_pages(pages: DataFrame, rules: dict[str, str], lookups: int = LOOKUPS) -> DataFrame:
    """``page_id, host, path``, the ``rule`` that decides on the ``url``, and its ``verdict`` (block or allow).

    Of several rules that fit, the longest decides, or of equally long ones that with the
    longer host. A page that no rule fits is allowed and has a null rule, as has one
    without a URL. Rows that repeat get a result each; an empty table gives none.
    """
    spark = pages.sparkSession
    parted = with_host_and_path(pages).select("page_id", "host", "path")
    if not rules:
        return parted.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    listed = spark.createDataFrame(list(rules.items()), "key string, verdict string")
    known = cascade(parted.select(F.explode(_keys(rules)).alias("key")), listed.select("key"), lookups)
    blocked = cascade(listed.select("key"), listed.where("verdict = 'block'").select("key"), lookups)
    fitting = F.filter(_keys(rules), lambda key: contains(known, key))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key), F.instr(key, "/"), key.alias("key"))))["key"]
    verdict = F.when(F.col("rule").isNotNull() & contains(blocked, F.col("rule")), "block").otherwise("allow")
    return parted.withColumn("rule", longest).withColumn("verdict", verdict)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the rules on every page."""
    return judge_pages(read_table(spark, folder, "pages"), RULES)
