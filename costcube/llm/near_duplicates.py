"""Near-duplicate documents by ProbMinHash.

The five-word shingles of a text, weighted by how often they occur, arrive as
Poisson processes: each arrival falls on one component of the signature, and the
first to fall there stays. The search ends as soon as no later arrival can win.
Two signatures agree in a component with the probability Jaccard similarity of
their texts. Bands of components give candidates, which are verified exactly. Texts
in a large bucket are first compared with a few centres; those that this leaves in
different classes are then paired by the rare shingles that near duplicates must share.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costcube.llm.hashing import BASE, code_points, mix, run_hashes
from costcube.llm.text import join_salted, kept, read_table, whole_text

WORDS = 5
LEAST_SIMILARITY = 0.8
#: 25 bands of 5 components miss a pair of similarity 0.8 once in 20,000 times.
BANDS, ROWS, COMPONENTS = 25, 5, 128
#: Texts that are compared with one centre in one task.
GROUP = 1000
#: Counters for how many texts hold a shingle, as a power of two; shingles share them by hash.
COUNTER_BITS = 20
#: Size of the bitmap, in 64-bit words, that stands for all shingles of a text; a power of two.
BITMAP_WORDS = 16
#: Most ids that are sent to every task.
MOST_SENT = 1_000_000


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles and their counts; a text of fewer words is one shingle."""
    codes = code_points(text.lower())
    white = np.concatenate([[True], (codes == 32) | ((codes >= 9) & (codes <= 13)), [True]])
    starts, ends = np.flatnonzero(white[:-1] & ~white[1:]), np.flatnonzero(~white[:-1] & white[1:])
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    words = run_hashes(codes, starts, ends)
    n = min(WORDS, len(words))
    joined = words[: len(words) - n + 1]
    for i in range(1, n):
        joined = joined * np.uint64(BASE) + words[i : len(words) - n + 1 + i]
    return np.unique(mix(joined), return_counts=True)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each text (its shingles and their weights) the element that first reaches each component."""
    first, winner = np.full(len(texts) * COMPONENTS, np.inf), np.zeros(len(texts) * COMPONENTS, np.uint64)
    of = np.repeat(np.arange(len(texts)), [len(t[0]) for t in texts])
    elements, weights = (np.concatenate([t[i] for t in texts]) for i in (0, 1))
    time, step, at_once = np.zeros(len(of)), 0, 1
    while len(of):
        drawn = mix(mix(elements[:, None] + np.arange(step + 1, step + at_once + 1, dtype=np.uint64) * np.uint64(BASE)))
        gaps = np.log((drawn >> np.uint64(11)) * 2.0**-53 + 2.0**-54)
        times = time[:, None] - np.cumsum(gaps, axis=1) / weights[:, None]
        component = (drawn & np.uint64(COMPONENTS - 1)).astype(np.int64) + of[:, None] * COMPONENTS
        flat, at = times.ravel(), component.ravel()
        np.minimum.at(first, at, flat)
        won = np.flatnonzero(flat == first[at])
        winner[at[won]] = elements[won // at_once]
        going = times[:, -1] < first.reshape(-1, COMPONENTS).max(axis=1)[of]
        of, elements, weights, time = of[going], elements[going], weights[going], times[going, -1]
        step, at_once = step + at_once, min(64, 2 * at_once)
    return winner.reshape(-1, COMPONENTS)


def bands(winner: np.ndarray) -> np.ndarray:
    """For each signature one signed 64-bit hash for each band, which includes its number."""
    hashed = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in winner[:, : BANDS * ROWS].reshape(-1, ROWS, BANDS).transpose(1, 0, 2):
        hashed = mix(hashed * np.uint64(BASE) + row)
    return hashed.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity: for each common element, the chance that it arrives first in both."""
    elements = np.union1d(a[0], b[0])
    x, y = np.zeros(len(elements)), np.zeros(len(elements))
    x[np.searchsorted(elements, a[0])], y[np.searchsorted(elements, b[0])] = a[1], b[1]
    with np.errstate(divide="ignore"):
        ratio = y / x
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    common = (x > 0) & (y > 0)
    below, above = np.cumsum(x), y.sum() - np.cumsum(y)
    return float((x[common] / (below[common] + above[common] / ratio[common])).sum())


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for whole in batches:
        for start in range(0, len(whole), 128):
            batch = whole.iloc[start : start + 128]
            weighted = [shingles(text) for text in batch.text]
            found = bands(signatures(weighted))
            yield pd.DataFrame(
                {
                    "doc_id": batch.doc_id,
                    "copy": [hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest() for text in batch.text],
                    "bands": [own if len(elements) else [] for own, (elements, _) in zip(found, weighted, strict=True)],
                }
            )


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares texts with the centre that comes before them."""
    centre = held = None
    for batch in batches:
        links = []
        for first, doc_id, text in zip(batch.centre, batch.doc_id, batch.text, strict=True):
            if doc_id == first:
                centre, held = first, shingles(text)
            elif similarity(held, shingles(text)) >= LEAST_SIMILARITY:
                links.append((centre, doc_id))
        yield pd.DataFrame(links, columns=["a", "b"])


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Pairs ``a < b`` to compare, from ``doc_id, bands``.

    Every member of a bucket is paired with the smallest, the largest and one further
    member, which keeps the pairs in proportion to the members however large a
    bucket is.
    """
    members = texts.select("doc_id", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("any")
    )
    linked = join_salted(members, centres.where("n > 1").select("band", F.array_distinct(F.array("low", "high", "any")).alias("centres")), ["band"])
    pairs = linked.select("doc_id", F.explode("centres").alias("centre")).where("doc_id != centre")
    return pairs.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()


def verified_links(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts (``doc_id, text``) are similar enough."""
    pairs = pairs.select("a", "b", F.pmod(F.xxhash64("b"), F.lit(1 << 20)).cast("int").alias("draw"))
    groups = pairs.groupBy("a").agg((F.count("*") / GROUP).cast("int").alias("more"))
    dealt = kept(join_salted(pairs, groups, ["a"]).select("a", "b", F.pmod("draw", F.col("more") + 1).alias("part")))
    uses = dealt.select(F.col("b").alias("doc_id"), F.col("a").alias("centre"), "part").union(dealt.select("a", "a", "part").distinct())
    placed = texts.join(uses, "doc_id").repartition("centre", "part")
    return placed.sortWithinPartitions("centre", "part", F.col("doc_id") != F.col("centre")).select("centre", "doc_id", "text").mapInPandas(_verify, "a long, b long")


def undecided_texts(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of texts in a bucket that holds several classes and pairs without a centre."""
    known = texts.join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "bands")
    members = known.select("doc_id", "class_id", F.explode("bands").alias("band"))
    mixed = members.groupBy("band").agg(F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("n > 3 and low < high")
    return join_salted(members, mixed.select("band"), ["band"]).select("doc_id", "class_id").distinct()


def _holders(texts: DataFrame) -> np.ndarray:
    """For each counter the number of texts with a shingle that falls on it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch.text:
                counts[shingles(text)[0] >> np.uint64(64 - COUNTER_BITS)] += 1
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": at, "n": counts[at]})

    found = texts.select("text").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(1 << COUNTER_BITS, np.int64)
    holders[found["counter"].to_numpy()] = found["n"].to_numpy()
    return holders


def bitmap(elements: np.ndarray) -> np.ndarray:
    """Signed 64-bit words with a bit set for each shingle, chosen by its hash."""
    bits = np.zeros(64 * BITMAP_WORDS, np.uint8)
    bits[elements & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits).view(np.int64)


def _rare_shingles(holders: np.ndarray):
    """The rarest shingles of each text, with the share of its weight that rarer ones have.

    Shingles that no other text holds count in the share but give no row. Each row has the bitmap of
    all shingles, the weight of the text and how much of it exceeds the number of bits.
    """

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, class_id, text in zip(batch.doc_id, batch.class_id, batch.text, strict=True):
                elements, weights = shingles(text)
                n = holders[elements >> np.uint64(64 - COUNTER_BITS)]
                order = np.lexsort((elements, n))
                rarer = (np.cumsum(weights[order]) - weights[order]) / weights.sum()
                wanted = (rarer <= 1 - LEAST_SIMILARITY + 1e-9) & (n[order] > 1)
                if not wanted.any():
                    continue
                bits, weight = bitmap(elements), int(weights.sum())
                hidden = weight - int(np.bitwise_count(bits.view(np.uint64)).sum())
                yield pd.DataFrame(
                    {
                        "shingle": elements[order][wanted].view(np.int64),
                        "doc_id": doc_id,
                        "class_id": class_id,
                        "rarer": rarer[wanted],
                        "bits": [bits] * int(wanted.sum()),
                        "weight": weight,
                        "hidden": hidden,
                    }
                )

    return rare


def pairs_by_rare_shingles(texts: DataFrame) -> DataFrame:
    """Every pair ``a < b`` of different classes that can be similar enough, from ``doc_id, class_id, text``.

    If shares ``x`` and ``y`` of the weights of two texts come before their first common
    shingle, their similarity is at most ``1 / (1 / (1 - x) + 1 / (1 - y) - 1)``. This holds for any
    order of the shingles; with rare ones first, what many texts share gives no pairs.

    Variants of one long text share all but a few shingles. For them the same bound is taken with the
    shares that the other text surely lacks: a bit that only one bitmap has stands for such a shingle.
    """
    most = 1 + 1 / LEAST_SIMILARITY + 1e-9
    rare = kept(texts.mapInPandas(_rare_shingles(_holders(texts)), "shingle long, doc_id long, class_id long, rarer double, bits array<bigint>, weight long, hidden long"))
    groups = rare.groupBy("shingle").agg((F.count("*") / GROUP).cast("int").alias("more"), F.min("rarer").alias("least"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    shared = join_salted(rare, groups.where((F.col("low") < F.col("high")) & (2 / (1 - F.col("least")) <= most)).select("shingle", "more"), ["shingle"])
    # One text of a pair has a share of at most 1/9 before the shingle; its row goes to all parts of the group.
    about = ["class_id", "rarer", "bits", "weight", "hidden"]
    first = shared.where(2 / (1 - F.col("rarer")) <= most).select(
        "shingle", F.explode(F.sequence(F.lit(0), "more")).alias("part"), F.col("doc_id").alias("other"), *(F.col(name).alias(f"other_{name}") for name in about)
    )
    dealt = shared.select("shingle", F.pmod(F.xxhash64("doc_id"), F.col("more") + 1).cast("int").alias("part"), "doc_id", *about)
    common = sum((F.bit_count(F.get("bits", F.lit(i)).bitwiseAND(F.get("other_bits", F.lit(i)))) for i in range(BITMAP_WORDS)), F.lit(0))
    near = (
        (F.col("class_id") != F.col("other_class_id"))
        & (1 / (1 - F.col("rarer")) + 1 / (1 - F.col("other_rarer")) <= most)
        & (F.col("weight") / (F.col("hidden") + common) + F.col("other_weight") / (F.col("other_hidden") + common) <= most)
    )
    # Few bytes make many comparisons, so the tasks are not merged by the size of what they read.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt, first = (rows.repartition(tasks, "shingle", "part") for rows in (dealt, first))
    return dealt.join(first, ["shingle", "part"]).where(near).select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of all linked documents, the class being its smallest id.

    Large-star and small-star steps by turns link every document to the smallest
    one it reaches, until nothing changes.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        """edges: each with ``a < b``. Links the larger (or else the smaller) neighbours of a node to its smallest."""
        both = edges.union(edges.select("b", "a")) if large else edges.select("b", "a")
        both = both.toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).where("least < node")
        if large:
            wide = edges.toDF("node", "other")
            moved = join_salted(wide, least, ["node"]).select(F.col("least").alias("a"), F.col("other").alias("b"))
            fixed = wide.join(least, "node", "left_anti").toDF("a", "b")
            return fixed.union(moved).union(least.select("least", "node")).distinct()
        moved = both.join(least, "node").where("other > least").select(F.col("least").alias("a"), F.col("other").alias("b"))
        return moved.union(least.select("least", "node")).distinct()

    state = lambda edges: edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = kept(links.distinct())
    before, now = None, state(edges)
    while now != before:
        edges = kept(star(star(edges, True), False))
        before, now = now, state(edges)
    return edges.select(F.col("b").alias("doc_id"), F.col("a").alias("class_id"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, copy_of, n_links`` for every document.

    Documents in one class are linked through texts of probability Jaccard similarity
    0.8 or more; the class is named after its smallest id. ``copy_of`` is the smallest id with
    exactly the same text, ``n_links`` the number of links verified between that text and
    others to find the classes; not all pairs within a class are compared. A null text counts as empty, and texts without words only match their
    exact copies. Every id has one row.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    described = kept(docs.mapInPandas(_describe, "doc_id long, copy binary, bands array<bigint>"))
    texts = described.groupBy("copy").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("n"), F.min_by("bands", "doc_id").alias("bands"))
    banded = texts.select(F.col("copy_of").alias("doc_id"), "bands")
    links = kept(verified_links(docs, candidate_pairs(banded)))
    classes = components(links)
    undecided = kept(undecided_texts(banded, classes))
    if n := undecided.count():
        close = docs.join(F.broadcast(undecided) if n <= MOST_SENT else undecided, "doc_id")
        more = kept(verified_links(close.select("doc_id", "text"), pairs_by_rare_shingles(close)))
        links = links.union(more)
        classes = components(classes.select("class_id", "doc_id").toDF("a", "b").union(more))
    copies = join_salted(described.select("doc_id", "copy"), texts.where("n > 1").select("copy", "copy_of"), ["copy"]).select("doc_id", "copy_of").where("doc_id != copy_of").distinct()
    counts = links.select(F.explode(F.array("a", "b")).alias("copy_of")).groupBy("copy_of").agg(F.count("*").alias("n_links"))
    about = classes.withColumnRenamed("doc_id", "copy_of").join(counts, "copy_of", "full")
    own = described.select("doc_id").distinct().join(copies, "doc_id", "left").select("doc_id", F.coalesce("copy_of", "doc_id").alias("copy_of"))
    known = join_salted(own, about, ["copy_of"])
    return own.join(known.select("doc_id", "class_id", "n_links"), "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "copy_of").alias("class_id"), "copy_of", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one of each class, that of the smallest id; columns stay those of the input.

    Of rows with the same ``doc_id``, any one stays.
    """
    gone = near_duplicate_classes(documents).where("class_id != doc_id").select("doc_id")
    return documents.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(*documents.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
