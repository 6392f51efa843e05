"""Removes passages that occur more than once, by a distributed merge of sorted suffixes.

Every window of ``LENGTH`` bytes holds an anchor, a place that its content alone
selects, so that equal windows meet at equal anchors. Suffixes that start at
repeated anchors are sorted into runs, written front-coded (without the beginning
that they share with the one before) and merged by a loser tree. The tree keeps how
much each suffix shares with the last winner and compares only what follows. The
shared lengths and the text before the anchors then tell which windows are equal.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costcube.llm.hashing import BASE, mix, run_hashes
from costcube.llm.text import read_table, whole_text

LENGTH = 200
ANCHOR = 64
#: The windows of an anchor with more copies are dealt one by one, so that no task gets them all.
MOST_COPIES = 200_000
_RUN, _BATCH = 100_000, 20_000


def anchors(text: bytes) -> tuple[np.ndarray, ...]:
    """Hash and place of each anchor, the first window that it stands for, and their number.

    A window's anchor is its first byte string of length ``ANCHOR`` with the smallest hash.
    """
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(codes) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    hashes = run_hashes(codes, slice(None, len(codes) - ANCHOR + 1), slice(ANCHOR, None))
    mask = np.uint64((1 << len(codes).bit_length()) - 1)
    least, width, wanted = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    places, first, count = np.unique((least & mask).astype(np.int64), return_index=True, return_counts=True)
    return hashes[places].view(np.int64), places, first, count


def shared(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common beginning, of which ``start`` bytes are known."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[start:n]) ^ int.from_bytes(b[start:n])
    return n - (differ.bit_length() + 7) // 8


def front_coded(entries: list[tuple[bytes, bytes, list]]) -> bytes:
    """A sorted run: each suffix as the length shared with the last one and its rest."""
    run, last = [], b""
    for suffix, before, uses in entries:
        same = shared(last, suffix)
        run.append((same, suffix[same:], before, uses))
        last = suffix
    return pickle.dumps(run)


def merge(runs: list[bytes]) -> Iterator[tuple[int, bytes, bytes, list]]:
    """All entries of sorted runs in order, each with the length it shares with the one before.

    Every loser in the tree knows what it shares with the winner that passed it. Of
    two suffixes, the one that shares more with the last winner is smaller; only
    if both share as much are they compared, from there on.
    """

    def read(run: bytes) -> Iterator[list]:
        suffix = b""
        for same, rest, before, uses in pickle.loads(run):
            suffix = suffix[:same] + rest
            yield [same, suffix, before, uses]

    sources = [read(run) for run in runs]
    size = 1 << max(0, len(sources) - 1).bit_length()
    heads = [next(s, None) for s in sources] + [None] * (size - len(sources))
    for head in heads:
        if head:
            head[0] = 0

    def play(i: int, j: int) -> tuple[int, int]:
        """Winner and loser; the loser learns what it shares with the winner."""
        a, b = heads[i], heads[j]
        if a is None or b is None:
            return (j, i) if a is None else (i, j)
        if a[0] != b[0]:
            return (i, j) if a[0] > b[0] else (j, i)
        same = shared(a[1], b[1], a[0])
        if a[1][same : same + 1] <= b[1][same : same + 1]:
            b[0] = same
            return i, j
        a[0] = same
        return j, i

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best]:
        yield tuple(heads[best])
        heads[best] = next(sources[best], None)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_windows(entries: list[tuple[int, bytes, bytes, list]]) -> Iterator[tuple[int, int, int]]:
    """Entry, start and end of the repeated parts around the anchors of a merged batch.

    A window that starts ``o`` bytes before its anchor equals another if no suffix
    between the two shares less than ``LENGTH - o`` bytes with the one before it, and
    the ``o`` bytes before both anchors are equal.
    """
    lengths = np.array([e[0] for e in entries])
    before = np.array([len(e[2]) for e in entries])
    least = LENGTH - np.array([len(e[1]) for e in entries])
    counts = before - least + 1
    entry = np.repeat(np.arange(len(entries)), counts)
    offset = np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts, counts) + least[entry]
    ends = np.cumsum(before)[entry]
    codes = np.frombuffer(b"".join(e[2] for e in entries), np.uint8).astype(np.uint32)
    keys = run_hashes(codes, ends - offset, ends) if len(codes) else np.zeros(len(entry), np.uint64)
    index = np.arange(len(entries))
    group = np.stack([np.maximum.accumulate(np.where(lengths < LENGTH - o, index, 0)) for o in range(LENGTH - ANCHOR + 1)])
    keys = mix(keys + mix((group[offset, entry] * LENGTH + offset).astype(np.uint64) * np.uint64(BASE)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    twice |= np.array([len(e[3]) > 1 for e in entries])[entry]
    at = np.flatnonzero(twice)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(entry[at]) > 0)])) if len(at) else at
    for first, last in zip(at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at, strict=True):
        yield int(entry[first]), -int(offset[last]), LENGTH - int(offset[first])


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for whole in batches:
        for start in range(0, len(whole), 500):
            batch = whole.iloc[start : start + 500]
            found = [anchors(text) for text in batch.text]
            sizes = [len(f[0]) for f in found]
            hashes, places, firsts, counts = (np.concatenate([f[i] for f in found]) for i in range(4))
            yield pd.DataFrame(
                {
                    "doc_id": np.repeat(batch.doc_id.to_numpy(), sizes),
                    "version": np.repeat(batch.version.to_numpy(), sizes),
                    "anchor": hashes,
                    "place": (places * LENGTH + places - firsts) * LENGTH + counts,
                }
            )


def _suffixes(batch: pd.DataFrame) -> Iterator[tuple[int, bytes, bytes, tuple[int, int, int]]]:
    """For each anchor the key it is dealt by, its suffix, the text before it and where it stands.

    The windows of a crowded anchor are suffixes of their own, each dealt by its bytes.
    """
    for doc_id, version, text, found in zip(batch.doc_id, batch.version, batch.text, batch.found, strict=True):
        for a in found:
            (place, before), count = divmod(a["place"] // LENGTH, LENGTH), a["place"] % LENGTH
            first, end = place - before, place - before + count
            if a["crowded"]:
                for i in range(first, end):
                    window = text[i : i + LENGTH]
                    yield int.from_bytes(hashlib.blake2b(window, digest_size=8).digest()), window, b"", (doc_id, version, i)
            else:
                yield a["anchor"], text[place : end - 1 + LENGTH], text[first:place], (doc_id, version, place)


def _sorted_runs(tasks: int):
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, dict[tuple[bytes, bytes], list]] = {}
        size = 0

        def full() -> pd.DataFrame:
            return pd.DataFrame({"task": list(held), "run": [front_coded([(*k, held[t][k]) for k in sorted(held[t])]) for t in held]})

        for batch in batches:
            for key, suffix, before, use in _suffixes(batch):
                held.setdefault(key % tasks, {}).setdefault((suffix, before), []).append(use)
                size += 1
                if size >= _RUN:
                    yield full()
                    held, size = {}, 0
        if held:
            yield full()

    return runs


REPEATED = "doc_id long, version int, start long, end long"


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def repeated(entries: list) -> pd.DataFrame:
        rows = [(doc_id, version, place + start, place + end) for i, start, end in repeated_windows(entries) for doc_id, version, place in entries[i][3]]
        return pd.DataFrame(rows, columns=["doc_id", "version", "start", "end"])

    held: list = []
    for same, suffix, before, uses in merge([run for batch in batches for run in batch.run]):
        if held and same == len(suffix) == len(held[-1][1]) and before == held[-1][2]:
            held[-1][3].extend(uses)
            continue
        if len(held) >= _BATCH and same < ANCHOR:
            yield repeated(held)
            held = []
        held.append((same, suffix, before, uses))
    if held:
        yield repeated(held)


def repeated_parts(texts: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``doc_id, version, start, end`` of byte ranges that consist of repeated windows.

    ``place`` holds an anchor's place, how far its first window starts before it and
    their number, in base ``LENGTH``, as there is a row for each anchor of the corpus.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = texts.mapInPandas(_anchor_rows, "doc_id long, version int, anchor long, place long")
    repeated = rows.withColumn("copies", F.count("*").over(Window.partitionBy("anchor"))).where("copies > 1")
    found = F.struct("anchor", "place", (F.col("copies") > most_copies).alias("crowded"))
    by_text = repeated.groupBy("doc_id", "version").agg(F.collect_set(found).alias("found"))
    runs = texts.join(by_text, ["doc_id", "version"]).select("doc_id", "version", "text", "found").mapInPandas(_sorted_runs(tasks), "task int, run binary")
    return runs.repartitionById(tasks, F.col("task")).mapInPandas(_merged, REPEATED)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, parts in zip(batch.doc_id, batch.text, batch.parts, strict=True):
            pieces, at, spans = [], 0, 0
            for start, end in sorted((p["start"], p["end"]) for p in (parts if parts is not None else [])):
                if start > at or not spans:
                    pieces.append(text[at:start])
                    spans += 1
                at = max(at, end)
            pieces.append(text[at:])
            kept = b"".join(pieces)
            rows.append((doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(documents: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Every text without the bytes that any repeated string of ``LENGTH`` bytes covers.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``, the last in bytes as a
    cut may split a character. Strings are judged on the input: all copies go, overlaps in
    one document count, and none reaches over the end of a document. A null text counts as
    empty and a null id as -1. A row that repeats another loses all that is long enough.
    """
    text = whole_text()
    # Without nulls in the keys, both joins need the same rows, and texts are shuffled once for the two.
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id")
    texts = documents.select(doc_id, F.hash(text).alias("version"), text.cast("binary").alias("text"))
    parts = repeated_parts(texts, most_copies).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("parts"))
    cut = texts.join(parts, ["doc_id", "version"], "left").select("doc_id", "text", "parts")
    return cut.mapInPandas(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
