"""Compares the word use of sources within each language, for an audit of a corpus.

Only terms count that enough documents of the language use. They are found by their
prefixes: a term can't be in more documents than its first bytes are, so each pass over the texts
counts the documents of longer prefixes, and only of those whose beginning was
frequent. A term that ends within its prefix is counted as a whole. When no longer prefix
is left, the complete terms to keep are known, and no other string is gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costcube.llm.hashing import BASE, mix
from costcube.llm.text import kept, read_table

#: Least number of documents of a language that use a term.
LEAST_DOCUMENTS = 3
#: Length of the first prefixes in bytes; each pass makes them four times as long.
FIRST_BYTES, LONGER = 8, 4
#: Frequent prefixes are marked in 2 to this power bits. Where two share a bit, a rare one is counted for longer.
FILTER_BITS = 26
#: Shares are whole numbers, with this for all terms together.
WHOLE = 1_000_000_000
MOST_TERMS = 200
#: Bytes of text, or numbers in a table of terms by sources, that are worked on at once.
CHUNK = 1 << 21
GROUP = ["lang", "source"]

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_IN_TERM = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Terms(NamedTuple):
    """The terms of some documents, as places in their bytes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    document: np.ndarray


def find_terms(texts: pa.StringArray) -> Terms:
    """Runs of ASCII letters and other characters beyond ASCII, in lower case as far as ASCII goes."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]]
    inside, first = _IN_TERM[data[:size]], np.zeros(size + 1, bool)
    first[bounds - bounds[0]] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.append(False, inside[:-1])[:size]))
    ends = np.flatnonzero(inside & (first[1:] | ~np.append(inside[1:], False)[:size])) + 1
    return Terms(data, starts, ends, np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds - bounds[0]))))


def prefix_codes(terms: Terms, length: int, key: np.ndarray) -> np.ndarray:
    """A hash of the first bytes of each term, and of the ``key`` of its document."""
    codes, sizes = key[terms.document], np.minimum(terms.ends - terms.starts, length)
    eight = np.ndarray(max(0, len(terms.data) - 7), np.uint64, terms.data, strides=(1,))
    live, at = np.arange(len(codes)), 0
    while len(live):
        codes[live] = mix(codes[live] * np.uint64(BASE) + (eight[terms.starts[live] + at] & _FIRST[np.minimum(sizes[live] - at, 8)]))
        at += 8
        live = live[sizes[live] > at]
    return codes


def _level_codes(terms: Terms, length: int, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term up to ``length`` bytes, which tells complete terms from prefixes, and whether it goes on."""
    longer = terms.ends - terms.starts > length
    return mix(prefix_codes(terms, length, language) + longer), longer


def frequent_terms(terms: Terms, filters: dict[int, np.ndarray], language: np.ndarray) -> Terms:
    """The terms that are frequent as far as the ``filters``, by length of prefix, can tell."""
    shorter = 0
    for length, bits in filters.items():
        at = _level_codes(terms, length, language)[0] >> np.uint64(64 - FILTER_BITS)
        decided = terms.ends - terms.starts <= shorter
        stays = decided | ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
        terms, shorter = Terms(terms.data, terms.starts[stays], terms.ends[stays], terms.document[stays]), length
    return terms


def _counted(codes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct code the place where it first stands, how often it occurs and in how many documents."""
    if not len(codes):
        return (np.empty(0, np.int64),) * 3
    numbers, _ = pd.factorize(codes)
    first = np.flatnonzero(np.diff(np.maximum.accumulate(numbers), prepend=-1))
    held = np.sort(numbers * (document[-1] + 1) + document)
    return first, np.bincount(numbers), np.bincount(held[np.diff(held, prepend=-1) > 0] // (document[-1] + 1))


def _hashes(column: pa.StringArray) -> np.ndarray:
    """A hash of each of some names, of which few differ."""
    names = column.dictionary_encode()
    return pd.util.hash_array(np.array(names.dictionary.to_pylist(), object), categorize=False)[names.indices.to_numpy()]


def _chunks(batches: Iterator[pa.RecordBatch], filters: dict[int, np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Terms, np.ndarray]]:
    """Some documents at a time with their frequent terms and a hash of each one's language."""
    for batch in batches:
        part = np.frombuffer(batch["text"].buffers()[1], np.int32)[batch["text"].offset :][: len(batch)] // CHUNK
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start < end:
                some = batch.slice(start, end - start)
                language = _hashes(some["lang"])
                yield some, frequent_terms(find_terms(some["text"]), filters, language), language


def _strings(terms: Terms, chosen: np.ndarray) -> pa.StringArray:
    """Some of the terms as text."""
    starts, sizes = terms.starts[chosen], (terms.ends - terms.starts)[chosen]
    offsets = np.append(0, np.cumsum(sizes))
    data = terms.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _frequent_prefixes(documents: DataFrame, length: int, filters: dict[int, np.ndarray], least: int) -> tuple[np.ndarray, bool]:
    """Bits that mark the prefixes, or complete terms, which enough documents hold, and whether one of them goes on."""
    shorter = max(filters, default=0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, terms, language in _chunks(batches, filters):
            undecided = terms.ends - terms.starts > shorter
            codes, longer = _level_codes(terms, length, language)
            first, _, n = _counted(codes[undecided], terms.document[undecided])
            yield pa.RecordBatch.from_pydict({"code": codes[undecided][first].view(np.int64), "longer": longer[undecided][first], "documents": n})

    counts = documents.select("lang", "text").mapInArrow(count, "code long, longer boolean, documents long").groupBy("code", "longer").agg(F.sum("documents").alias("documents"))
    # Spark's bitmaps count from 1.
    bit = F.shiftrightunsigned("code", 64 - FILTER_BITS) + 1
    marked = counts.where(F.col("documents") >= least).groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
    found = marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"), F.bool_or("longer").alias("longer")).toArrow()
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, part in zip(found["bucket"].to_pylist(), found["bits"].to_pylist(), strict=True):
        bits[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits, any(found["longer"].to_pylist())


def term_counts(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, sources, counts``: how often each source uses each term that ``least`` documents of the language hold.

    Null texts, languages and sources count as empty.
    """
    docs = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))
    filters, length, more = {}, FIRST_BYTES, True
    while more:
        filters[length], more = _frequent_prefixes(docs, length, filters, least)
        length *= LONGER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, terms, language in _chunks(batches, filters):
            group = language + _hashes(some["source"]) * np.uint64(BASE)
            first, n, holders = _counted(prefix_codes(terms, len(terms.data), group), terms.document)
            rows = pa.array(terms.document[first])
            yield pa.RecordBatch.from_pydict({"lang": some["lang"].take(rows), "source": some["source"].take(rows), "term": _strings(terms, first), "n": n, "documents": holders})

    counts = docs.mapInArrow(count, "lang string, source string, term string, n long, documents long").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    by_term = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("uses"))
    return by_term.where(F.col("documents") >= least).select("lang", "term", F.col("uses.source").alias("sources"), F.col("uses.n").alias("counts"))


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """One more than ``WHOLE * (counts + 1) / (total + terms)``, rounded down; exact for any corpus that fits in 2**53 terms."""
    of = np.asarray(total + terms, np.int64)
    found, rest = np.divmod(counts + 1, of)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, of)
        found = found * 1000 + more
    return found + 1


def _pair_divergence(used: DataFrame, totals: dict[str, tuple[int, dict[str, int]]]) -> DataFrame:
    """``lang, source, item, value`` for all pairs of sources, summed over the terms of some rows at a time."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False):
                terms, total = totals[lang]
                names, size = list(total), max(1, CHUNK // len(total))
                place, sums = {name: i for i, name in enumerate(names)}, np.zeros((len(names), len(names)), np.int64)
                for start in range(0, len(rows), size):
                    some = rows.iloc[start : start + size]
                    counts = np.zeros((len(some), len(names)), np.int64)
                    at = np.repeat(np.arange(len(some)), some.sources.str.len())
                    counts[at, [place[s] for own in some.sources for s in own]] = np.concatenate(some.counts.to_numpy())
                    p = shares(counts, np.array(list(total.values())), terms)
                    for i in range(len(names)):
                        sums[i] += ((p[:, i : i + 1] - p) ** 2 // p).sum(axis=0)
                one, other = np.nonzero(~np.eye(len(names), dtype=bool))
                yield pd.DataFrame({"lang": lang, "source": np.array(names, object)[one], "item": np.array(names, object)[other], "value": sums[one, other]})

    return used.mapInPandas(compare, "lang string, source string, item string, value long")


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """How far the sources of each language lie apart, and by which terms each stands out.

    Returns ``lang, source, part, item, value, rank``. With ``p`` the smoothed share of a term in the
    source and ``q`` that in what it is compared with, a term adds ``(p - q) ** 2 / q``, rounded down.
    Part ``pair`` sums this over all terms for every other source of the language. Part
    ``term`` holds the terms that the source uses more than the whole language does, ``most_terms`` at
    most. Equal values rank by item.

    Null texts, languages and sources count as empty. Sources without a term have
    pairs too; an empty table gives no rows. The driver holds one row for each source of each
    language, of which the result has the square.
    """
    spark = documents.sparkSession
    used = kept(term_counts(documents, least))
    everywhere = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("all_n")
    each = used.select("lang", F.col("term").alias("item"), everywhere, F.inline(F.arrays_zip("sources", "counts")).alias("source", "n"))
    groups = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP)).distinct()
    sizes = {r.lang: r["count"] for r in used.groupBy("lang").count().collect()}
    totals: dict[str, tuple[int, dict[str, int]]] = {}
    for r in groups.join(each.groupBy(GROUP).agg(F.sum("n").alias("total")), GROUP, "left").orderBy(GROUP).collect():
        totals.setdefault(r.lang, (sizes.get(r.lang, 0), {}))[1][r.source] = r.total or 0
    rows = [(lang, source, n, sum(own.values()), terms) for lang, (terms, own) in totals.items() for source, n in own.items()]
    known = spark.createDataFrame(rows, "lang string, source string, own long, whole long, terms long")
    others = known.select(*GROUP).join(known.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.withColumn("value", F.lit(0).cast("long")).union(_pair_divergence(used, totals)).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    share = lambda n, total: F.expr(f"1 + (cast({WHOLE} as decimal(10, 0)) * ({n} + 1)) div ({total} + terms)")
    apart = each.join(F.broadcast(known), GROUP).withColumn("p", share("n", "own")).withColumn("q", share("all_n", "whole")).where("p > q").select(*GROUP, "item", F.expr("((p - q) * (p - q)) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy(GROUP).orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda table, part: table.select(*GROUP, F.lit(part).alias("part"), "item", "value", rank)
    return ranked(pairs, "pair").union(ranked(apart, "term").where(F.col("rank") <= most_terms))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources of the documents."""
    return source_divergence(read_table(spark, folder, "documents"))
