"""Quality rules as weak supervision.

Each rule votes that a text is good or bad, or abstains. Expectation-maximisation
over the counts of equal vote patterns estimates how often each rule is right for
good and for bad texts; a text is kept by its posterior probability to be good,
not by passing every rule.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costcube.llm.text import WHITE, WHITE_CHARACTERS, kept, read_table, whole_text

SYMBOLS = r"[#*$%&|<>]"
#: A line that ends otherwise breaks off, as in lists of words, menus and garbled text.
LINE_ENDS = ".!?…。！？:;\"'”’»)"


def bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds twice or more."""
    windows = F.when(
        F.size(words) > 2,
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))),
    ).otherwise(F.array().cast("array<bigint>"))

    def starts(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, j: (x.h == F.get(s, j - 1).h) | (x.h == F.get(s, j + 1).h))
        return F.array_sort(F.transform(bound(ordered, lambda s: F.coalesce(twice(s), F.array())), lambda x: x.i))

    covered = lambda at: F.aggregate(F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), bound(starts(h), covered)).otherwise(0))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over each whole text, null counting as empty; one row for each row."""
    text = whole_text()
    words = F.filter(F.split(text, WHITE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    is_open = lambda line: F.instr(F.lit(LINE_ENDS), F.right(F.rtrim(line, F.lit(WHITE_CHARACTERS)), F.lit(1))) == 0
    counts = bound(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    return documents.select(
        "doc_id",
        counts.alias("counts"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"), F.size(F.filter(x, is_open)).alias("open"))).alias("lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
    ).select(
        "doc_id",
        "counts.n_words",
        "counts.word_chars",
        "n_symbols",
        (F.col("lines.all") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        "counts.n_repeat_words",
        F.col("lines.all").alias("n_lines"),
        F.col("lines.open").alias("n_open_lines"),
        "n_upper",
    )


#: For each rule a ratio, the value up to which it votes good, and that from which it votes bad.
RULES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.1),
    "repeated_lines": ("n_dup_lines / n_lines", 0.05, 0.3),
    "open_lines": ("n_open_lines / n_lines", 0.02, 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.1, 0.3),
    "capitals": ("n_upper / word_chars", 0.1, 0.3),
    "long_words": ("word_chars / n_words", 8.0, 12.0),
    "short_words": ("-word_chars / n_words", -3.5, -2.5),
}


def votes(statistics: DataFrame) -> DataFrame:
    """Adds a letter for each rule: g (good), b (bad) or - (abstains, as for a text without words)."""
    cast = [
        F.expr(f"case when n_words = 0 then '-' when {ratio} <= {good} then 'g' when {ratio} >= {bad} then 'b' else '-' end")
        for ratio, good, bad in RULES.values()
    ]
    return statistics.withColumn("votes", F.concat(*cast))


def posteriors(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """The probability that a text with these votes is good.

    For good and for bad texts, each rule has a rate of bad votes among those it casts.
    The rate for bad texts stays above that for good ones, and at least half of all
    texts count as good, so that the two classes can't change places.
    """
    good = {p: 0.1 if "b" in p else 0.9 for p in patterns}
    total = sum(patterns.values())
    for _ in range(rounds if total else 0):
        share = min(0.99, max(0.5, sum(n * good[p] for p, n in patterns.items()) / total))
        rates = []
        for j in range(len(RULES)):
            bad, all_ = [0.05, 0.5], [1.0, 1.0]
            for p, n in patterns.items():
                for k, part in enumerate((good[p], 1 - good[p])):
                    bad[k] += n * part * (p[j] == "b")
                    all_[k] += n * part * (p[j] != "-")
            low = min(0.5, bad[0] / all_[0])
            rates.append((low, max(low, min(0.95, bad[1] / all_[1]))))
        for p in patterns:
            odds = math.log(share / (1 - share))
            for vote, (low, high) in zip(p, rates, strict=True):
                odds += {"b": math.log(low / high), "g": math.log((1 - low) / (1 - high)), "-": 0.0}[vote]
            good[p] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return good


def judge(documents: DataFrame) -> DataFrame:
    """Statistics, votes and verdict of every document.

    ``base_failed`` marks texts of under 50 words and those of which over half lies
    in repeated windows; others are kept if their posterior is 0.5 or more. Only the
    counts of vote patterns, at most three to the power of the number of rules, reach
    the driver. A null text counts as empty; an empty table gives no rows.
    """
    voted = votes(kept(text_statistics(documents)))
    good = posteriors({r.votes: r["count"] for r in voted.groupBy("votes").count().collect()})
    table = F.broadcast(documents.sparkSession.createDataFrame(list(good.items()), "votes string, posterior double"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return voted.join(table, "votes", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("posterior") >= 0.5)).alias("kept"),
        "posterior",
        "votes",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document."""
    return judge(read_table(spark, folder, "documents"))
