"""Order MinHash: document fingerprints that are sensitive to edit distance.

Each character k-mer of a text is numbered by its occurrence, so that repeats
count. Every hash function selects the ``TUPLE`` k-mers of smallest hash, puts
them back into text order and hashes that tuple. Two texts agree in a component
if they hold the same selected k-mers in the same order; the share of equal
components is their likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costcube.llm.hashing import BASE, code_points, mix, run_hashes
from costcube.llm.text import read_table, whole_text

K = 12
TUPLE = 2
FUNCTIONS = 32
_BLOCK = 2048


@lru_cache(maxsize=4)
def _factors(functions: int) -> tuple[np.ndarray, np.ndarray]:
    """The odd factor of each hash function, repeated along its row for fast products, and room for these."""
    factors = mix(np.arange(1, functions + 1, dtype=np.uint64) * np.uint64(BASE)).astype(np.uint32) | np.uint32(1)
    repeated = np.repeat(factors[:, None], _BLOCK, axis=1)
    return repeated, np.empty_like(repeated)


def _kmers(text: str) -> np.ndarray:
    """A hash of each k-mer; a shorter text counts as one k-mer."""
    codes = code_points(text)
    k = min(K, len(codes))
    return run_hashes(codes, slice(None, len(codes) - k + 1), slice(k, None)) if k else codes.astype(np.uint64)


def _elements(kmers: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each k-mer and of how often it stood before, in text order."""
    bits = np.uint64(len(kmers).bit_length())
    keyed = np.sort((kmers << bits) | np.arange(len(kmers), dtype=np.uint64))
    at = (keyed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    index = np.arange(len(kmers))
    same = np.concatenate([[False], (keyed[1:] >> bits) == (keyed[:-1] >> bits)])
    before = np.empty(len(kmers), np.uint64)
    before[at] = index - np.maximum.accumulate(np.where(same, 0, index))
    return (mix(kmers + before * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)


def _least(elements: np.ndarray, start: int, end: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each block of a range and each function, the smallest hashes and their places."""
    (factors, room), rows, values, places = _factors(FUNCTIONS), np.arange(FUNCTIONS), [], []
    for at in range(start, end, _BLOCK):
        block = elements[at : min(end, at + _BLOCK)]
        hashed = np.multiply(block, factors[:, : len(block)], out=room[:, : len(block)])
        for _ in range(min(TUPLE, len(block))):
            least = hashed.argmin(axis=1)
            values.append(hashed[rows, least])
            places.append(least + at)
            hashed[rows, least] = np.uint32(0xFFFFFFFF)
    return values, places


def _tuples(kmers: np.ndarray, values: list[np.ndarray], places: list[np.ndarray]) -> np.ndarray:
    """Hashes, for each function, the k-mers of smallest hash in text order."""
    order = np.argsort(np.array(values), axis=0, kind="stable")[:TUPLE]
    joined = np.zeros(FUNCTIONS, np.uint64)
    for place in np.sort(np.take_along_axis(np.array(places), order, 0), axis=0):
        joined = mix(joined * np.uint64(0x9FB21C651E98DF25) + kmers[place])
    return (joined >> np.uint64(48)).astype(np.uint16)


def sketches(texts: list[str], shared: int = 0) -> list[np.ndarray]:
    """Fingerprints, as 16-bit components, of texts whose first ``shared`` characters are the same.

    The smallest hashes of the shared part are found once. The empty text has zeros.
    """
    out, common, split = [], None, max(0, shared - K + 1)
    for text in texts:
        kmers = _kmers(text)
        if not len(kmers):
            out.append(np.zeros(FUNCTIONS, np.uint16))
            continue
        elements = _elements(kmers)
        common = common or _least(elements, 0, split)
        own = _least(elements, split, len(elements))
        out.append(_tuples(kmers, common[0] + own[0], common[1] + own[1]))
    return out


def to_text(components: np.ndarray) -> str:
    return components.astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def with_tail_of(text: str, other: str) -> str:
    """The text, its last third replaced by as many characters from the start of another."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares each row of a range with the one after it; the last one only serves as a neighbour."""
    row = result = own = None
    ended = False
    for batch in batches:
        out = []
        for doc_id, text, halo in zip(batch.doc_id, batch.text, batch.halo, strict=True):
            if ended:
                break
            if row:
                last_id, last = row
                edited = with_tail_of(last, text)
                before, (own, changed) = own, sketches([last, edited], len(last) - len(last) // 3)
                if result:
                    out.append((*result, likeness(before, own)))
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                result = (last_id, len(last), digest, to_text(own), to_text(changed), likeness(own, changed))
            row = doc_id, text
            if halo:
                out.append((*result, likeness(own, sketches([text])[0])))
                ended = True
        yield pd.DataFrame(out, columns=[field.split()[0] for field in COMPARED.split(", ")])


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its edited form, and their likeness.

    The edited form ends in the start of the next document, by descending
    ``doc_id``; after the last document comes the first. Ranges of ids are
    processed side by side: each gets a copy of the first document of the range
    that follows, so that texts move once. Only the range limits, one a
    partition, reach the driver.

    A null text counts as empty; empty texts have equal fingerprints. Documents
    with the same id follow each other by text. An empty table gives no rows;
    columns other than ``doc_id`` and ``text`` are not read.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    ids = docs.select("doc_id", F.col("doc_id").cast("double").alias("place"))
    inner = ids.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges) or [0.0]
    into = Bucketizer(splits=[-np.inf, *sorted(set(inner)), np.inf], inputCol="place", outputCol="range")
    firsts = into.transform(ids).groupBy("range").agg(F.max("doc_id").alias("doc_id")).orderBy(F.desc("range")).collect()
    follows = [(after.doc_id, int(row.range)) for row, after in zip(firsts, firsts[1:] + firsts[:1], strict=True)]
    halo = F.broadcast(spark.createDataFrame(follows, "doc_id long, before int"))
    placed = (
        into.transform(docs.withColumn("place", F.col("doc_id").cast("double")))
        .join(halo, "doc_id", "left")
        .select(
            "doc_id",
            "text",
            F.explode(
                F.array_compact(
                    F.array(
                        F.struct(F.col("range").cast("int").alias("range"), F.lit(False).alias("halo")),
                        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("range"), F.lit(True).alias("halo"))),
                    )
                )
            ).alias("to"),
        )
        .select("doc_id", "text", "to.range", "to.halo")
    )
    return (
        placed.repartitionById(len(inner) + 2, F.col("range"))
        .sortWithinPartitions("halo", F.desc("doc_id"), "text")
        .mapInPandas(_compare, COMPARED)
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of all documents, with a check of how they react to an edit."""
    return compare_neighbours(read_table(spark, folder, "documents"))
