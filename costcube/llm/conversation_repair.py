"""Repairs the order of roles in conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. What it costs to repair the rest of a conversation depends only on the turn
before, so the state of the work is a vector of four costs. After its least cost is
subtracted, few vectors remain, and a table holds the next one for each vector and each
block of four turns. A conversation is solved from its end, a block at a time by lookup;
then the blocks are expanded from their right edges to find the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costcube.llm.text import WHITE_CHARACTERS, join_salted, kept

#: What it costs to delete a turn, to change its role, to insert an empty turn, and to leave a truncated text.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
BLOCK = 4
#: A turn is one digit: 0 none, 1 to 8 its role (s, u, a or other) and whether its text is truncated, 9 to be deleted.
GONE, DIGITS = 9, 10
#: The states are: at the start, after a system turn, after a user turn and after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: For each state the turn that may be inserted or made there, and for each role the states in which it may stay.
WANTED = (USER, USER, ASSISTANT, USER)
STAYS = {1: ({START}, SYSTEM), 2: ({START, SYSTEM, ASSISTANT}, USER), 3: ({USER}, ASSISTANT)}
#: Costs from each state when no turn is left.
END = (0, 2 * INSERT, INSERT, 0)


def _before(costs: tuple[int, ...], digit: int) -> list[int]:
    """Costs before a turn, given those after it."""
    if not digit:
        return list(costs)
    found = [DELETE + c for c in costs]
    if digit != GONE:
        role, extra = (digit + 1) // 2, TRUNCATED * (digit % 2 == 0)
        for state, wanted in enumerate(WANTED):
            found[state] = min(found[state], REROLE + extra + costs[wanted])
            if role in STAYS and state in STAYS[role][0]:
                found[state] = min(found[state], extra + costs[STAYS[role][1]])
    for _ in range(3):
        found = [min(c, INSERT + found[wanted]) for c, wanted in zip(found, WANTED, strict=True)]
    return found


def _trace(costs: tuple[int, ...], digit: int, state: int) -> tuple[str, str, int]:
    """The least letters of the cheapest edits up to a turn, the turns that they make, and the state after it.

    Turns made are u and a if inserted, U and A if their role changed, and K if kept.
    """
    left, edits, made = _before(costs, digit), "", ""
    while digit:
        rest, wanted = left[state], WANTED[state]
        if rest == DELETE + costs[state]:
            return edits + "D", made, state
        if rest == INSERT + left[wanted]:
            edits, made, state = edits + "I", made + "  ua"[wanted], wanted
            continue
        role, extra = (digit + 1) // 2, TRUNCATED * (digit % 2 == 0)
        if role in STAYS and state in STAYS[role][0] and rest == extra + costs[STAYS[role][1]]:
            return edits + "K", made + "K", STAYS[role][1]
        return edits + "R", made + "  UA"[wanted], wanted
    return edits, made, state


class Tables(NamedTuple):
    vectors: list[tuple[int, ...]]  #: all normalised cost vectors, the first for the end of a conversation
    step: np.ndarray  #: by vector after a turn and digit: the vector before it
    block: np.ndarray  #: by vector after a block and its digits: the vector before it
    states: np.ndarray  #: by vector after a block, its digits and the state before it: the state after it


@lru_cache(maxsize=1)
def tables() -> Tables:
    """The transitions of every block, made by putting one turn after another in front."""
    vectors, step = {END: 0}, []
    for costs in (queue := [END]):
        row = []
        for digit in range(DIGITS):
            found = _before(costs, digit)
            found = tuple(c - min(found) for c in found)
            if found not in vectors:
                vectors[found] = len(vectors)
                queue.append(found)
            row.append(vectors[found])
        step.append(row)
    step = np.array(step)
    ends = np.array([[[_trace(v, digit, state)[2] for state in range(4)] for digit in range(DIGITS)] for v in queue])
    block, states = step, ends
    for _ in range(BLOCK - 1):
        first = ends[block[:, None, :], np.arange(DIGITS)[None, :, None]]
        states = np.take_along_axis(states[:, None], first, axis=3).reshape(len(queue), -1, 4)
        block = step[block[:, None, :], np.arange(DIGITS)[None, :, None]].reshape(len(queue), -1)
    return Tables(queue, step, block, states)


@lru_cache(maxsize=1 << 16)
def _expand(vector: int, code: int, state: int) -> tuple[list[tuple[str, str]], int]:
    """Edits and turns made for each turn of a block, given the vector after it and the state before it."""
    known, digits, found = tables(), [int(d) for d in f"{code:0{BLOCK}d}"], []
    after = [vector]
    for digit in digits[:0:-1]:
        after.append(int(known.step[after[-1], digit]))
    for digit, right in zip(digits, after[::-1], strict=True):
        edits, made, state = _trace(known.vectors[right], digit, state)
        if digit:
            found.append((edits, made))
    return found, state


def blocks(digits: np.ndarray) -> list[int]:
    """The digits of a conversation by blocks, the last one filled up with zeros."""
    filled = np.zeros(-(-len(digits) // BLOCK) * BLOCK, np.int64)
    filled[: len(digits)] = digits
    return (filled.reshape(-1, BLOCK) @ (10 ** np.arange(BLOCK - 1, -1, -1))).tolist()


def cheapest_edits(codes: list[int], vector: int = 0, state: int = START) -> tuple[list[tuple[str, str]], int]:
    """Edits and turns made for each turn, and the last state; ``vector`` holds what the turns after these cost."""
    step, rights, found = tables().block, [], []
    for code in reversed(codes):
        rights.append(vector)
        vector = int(step[vector, code])
    for code, right in zip(codes, reversed(rights), strict=True):
        more, state = _expand(right, code, state)
        found += more
    return found, state


def transfer(codes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """What a part of a conversation does for every vector after it: the vector before it, and each state's successor."""
    known = tables()
    vectors = np.arange(len(known.vectors))
    rights = []
    for code in reversed(codes):
        rights.append(vectors)
        vectors = known.block[vectors, code]
    states = np.tile(np.arange(4), (len(vectors), 1))
    for code, right in zip(codes, reversed(rights), strict=True):
        states = np.take_along_axis(known.states[right, code], states, axis=1)
    return vectors, states


# ----------------------------------------------------------------- conversations as sorted rows

FAULTS = ("blank", "duplicate", "truncated")
ROW = ["conv_id", "turn", "role", "head", "digest", "id"]


def _sorted_turns(conversations: DataFrame) -> DataFrame:
    """A small row for each turn with its fault and digit, in order over all partitions; texts are left out.

    Turns are ordered by number, null first, then by role and text. A long conversation
    spreads over as many partitions as its share of all rows asks for.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    trimmed = F.rtrim(text, F.lit(WHITE_CHARACTERS))
    turns = kept(
        conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            role.alias("role"),
            F.left(text, F.lit(16)).alias("head"),
            F.unhex(F.md5(text)).alias("digest"),
            F.monotonically_increasing_id().alias("id"),
            F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
        )
    )
    content = ["conv_id", "role", "digest"]
    firsts = turns.groupBy(content).agg(F.count("*").alias("n"), F.min(F.struct("turn", "id")).alias("first")).where("n > 1")
    seen = join_salted(turns, firsts.select(*content, F.col("first.id").alias("first_id")), content, how="left")
    fault = F.when((F.col("fault") == "blank").eqNullSafe(True), "blank").when(F.col("first_id") != F.col("id"), "duplicate").otherwise(F.col("fault"))
    role_digit = 2 * F.coalesce(F.nullif(F.instr(F.lit("sua"), F.nullif(F.left("role", F.lit(1)), F.lit(""))), F.lit(0)), F.lit(4)) - 1
    digit = F.when(F.col("fault").isin("blank", "duplicate"), GONE).otherwise(role_digit + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    return kept(seen.select(*ROW, fault.alias("fault")).withColumn("digit", digit.cast("int")).repartitionByRange(*ROW).sortWithinPartitions(*ROW))


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, slice]]]]:
    """The rows of a partition, cut only between conversations, and where each of them lies."""

    def located(parts: list[pd.DataFrame]) -> tuple[pd.DataFrame, list[tuple[int, slice]]]:
        rows = pd.concat(parts, ignore_index=True)
        ids = rows.conv_id.to_numpy()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        return rows, [(int(ids[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:], strict=False)]

    held: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch):
            last = int(np.searchsorted(batch.conv_id, batch.conv_id.iloc[-1]))
            if held and (last or held[0].conv_id.iloc[0] != batch.conv_id.iloc[0]):
                yield located([*held, batch.iloc[:last]])
                held = []
            elif last:
                yield located([batch.iloc[:last]])
            held.append(batch.iloc[last:])
    if held:
        yield located(held)


class Edge(NamedTuple):
    """Where a part of a conversation stands among the parts in other partitions."""

    vector: int = 0  #: what the turns after it cost
    state: int = START  #: the state before it
    role: str | None = None  #: the role before it
    last: bool = True


def _edges(turns: DataFrame) -> dict[tuple[int, int], Edge]:
    """By ``conv_id`` and partition, the edges of conversations that lie in several partitions.

    Only the first and the last conversation of a partition can go on in another one, so at
    most two rows of a partition reach the driver.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ends: dict[int, pd.DataFrame] = {}
        for rows, runs in _conversations(batches):
            ends = dict([*list(ends.items())[:1], *((conv_id, rows.iloc[run]) for conv_id, run in (runs[0], runs[-1]))])
            ends = {conv_id: ends[conv_id] for conv_id in (next(iter(ends)), runs[-1][0])}
        for conv_id, run in ends.items():
            vectors, states = transfer(blocks(run.digit.to_numpy()))
            yield pd.DataFrame({"conv_id": [conv_id], "part": [run.part.iloc[0]], "vectors": [vectors], "states": [states.ravel()], "role": [run.role.iloc[-1]]})

    found: dict[int, list] = {}
    for row in sorted(turns.select("conv_id", "part", "role", "digit").mapInPandas(describe, "conv_id long, part int, vectors array<int>, states array<int>, role string").collect(), key=lambda r: r.part):
        found.setdefault(row.conv_id, []).append(row)
    known = {}
    for conv_id, parts in found.items():
        rights, state, role = [0], START, None
        for row in parts[:0:-1]:
            rights.append(row.vectors[rights[-1]])
        for row, right in zip(parts, reversed(rights), strict=True):
            known[conv_id, row.part] = Edge(right, state, role, row is parts[-1])
            state, role = row.states[4 * right + state], row.role
    return known


def planned_edits(conversations: DataFrame) -> DataFrame:
    """The edits that make every conversation sound at the least cost; one row for each turn.

    Returns ``conv_id, part, place`` (which order the turns), ``turn, role, digest`` (of the text),
    ``fault`` (blank, duplicate, truncated or null), ``illegal`` (the role may not follow the one before),
    ``edits`` and ``made``. ``edits`` holds a letter for each edit up to and with this turn: Keep, Rerole,
    Delete, Insert. Of equally cheap repairs, that with the least letters is taken. ``made`` holds a letter
    for each turn that this gives: K for the turn itself, U and A for it with another role, u and a for an
    inserted user or assistant turn.

    Null roles and texts count as one space; blank and duplicate turns are always
    deleted. Rows that repeat are duplicates of the first. Rows without ``conv_id`` belong to
    no conversation and give no rows, nor does an empty table.
    """
    turns = _sorted_turns(conversations).withColumn("part", F.spark_partition_id())
    edges = _edges(turns)

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = 0
        for rows, runs in _conversations(batches):
            digits, part, found = rows.digit.to_numpy(), int(rows.part.iloc[0]), []
            pairs = (rows.role.str[:1].shift(1) + rows.role.str[:1]).to_numpy(object)
            for conv_id, run in runs:
                edge = edges.get((conv_id, part), Edge())
                edits, state = cheapest_edits(blocks(digits[run]), edge.vector, edge.state)
                if edge.last and END[state]:
                    trailing = "ua"[-(END[state] // INSERT) :]
                    edits[-1] = (edits[-1][0] + "I" * len(trailing), edits[-1][1] + trailing)
                found += edits
                pairs[run.start] = "su" if edge.role is None else edge.role[:1] + rows.role.iloc[run.start][:1]
            edits, made = zip(*found, strict=True)
            legal = np.isin(pairs.astype(str), ["su", "ua", "au"])
            yield rows.drop(columns="digit").assign(place=np.arange(place, place + len(rows)), illegal=~legal, edits=edits, made=made)
            place += len(rows)

    schema = "conv_id long, part int, number long, numbered boolean, role string, digest binary, fault string, place long, illegal boolean, edits string, made string"
    # A number may be null, which pandas can't hold beside large whole numbers.
    number = F.coalesce("turn", F.lit(0)).alias("number"), F.col("turn").isNotNull().alias("numbered")
    planned = turns.select("conv_id", "part", *number, "role", "digest", "fault", "digit").mapInPandas(plan, schema)
    return planned.withColumn("turn", F.when(F.col("numbered"), F.col("number"))).drop("number", "numbered")


def repaired_turns(conversations: DataFrame, planned: DataFrame) -> DataFrame:
    """The turns that the edits leave or make: ``conv_id, part, place, nth`` (which order them), ``role, text``.

    Inserted turns have an empty text.
    """
    text = F.coalesce("text", F.lit(" "))
    texts = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.md5(text)).alias("digest"), text.alias("text")).dropDuplicates(["conv_id", "digest"])
    made = planned.where("made <> ''").select("conv_id", "part", "place", "role", "digest", F.posexplode(F.split("made", "(?<=.)(?=.)")).alias("nth", "kind"))
    own = made.where("kind in ('K', 'U', 'A')").join(texts, ["conv_id", "digest"])
    role = F.when(F.col("kind") == "K", F.col("role")).when(F.lower("kind") == "u", "user").otherwise("assistant").alias("role")
    columns = ["conv_id", "part", "place", "nth", role]
    return own.select(*columns, "text").union(made.where("kind in ('u', 'a')").select(*columns, F.lit("")))


def _digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its lines ``role:text``, in order.

    A digest takes its text in sequence, so each conversation streams through one task; it is
    sorted on disk if need be and never held as a whole.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = running = None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch.conv_id, batch.role, batch.text, strict=True):
                line = f"{role}:{text}".encode("utf-8", "surrogatepass")
                if conv_id == now:
                    running.update(b"\n" + line)
                    continue
                if running:
                    done.append((now, running.hexdigest()))
                now, running = conv_id, hashlib.sha256(line)
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if running:
            yield pd.DataFrame({"conv_id": [now], "sha256": [running.hexdigest()]})

    placed = turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place", "nth")
    return placed.select("conv_id", "role", "text").mapInPandas(digest, "conv_id long, sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text; one row for each conversation.

    ``gaps`` counts the turn numbers missing between the least and the greatest. Each turn
    counts for its first fault only. ``audit`` holds all edits in order. See
    ``planned_edits`` for odd rows.
    """
    planned = kept(planned_edits(conversations))
    count = lambda condition: F.count_if(condition).cast("long")
    letters = lambda letter: F.length(F.regexp_replace("edits", f"[^{letter}]", ""))
    left = (F.col("fault") == "truncated") & ~F.col("edits").contains("D")
    cost = DELETE * letters("D") + REROLE * letters("R") + INSERT * letters("I") + F.when(left, TRUNCATED).otherwise(0)
    joined = lambda order: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "edits"))), lambda x: x["edits"]), "")
    # Turns of a partition are joined before those of a whole conversation.
    parts = planned.groupBy("conv_id", "part").agg(
        *(count(F.col("fault") == fault).alias(fault) for fault in FAULTS), count(F.col("illegal")).alias("illegal"), F.sum(cost).alias("cost"), joined("place").alias("edits")
    )
    sums = parts.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in (*FAULTS, "illegal", "cost")), joined("part").alias("audit"))
    numbers = planned.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    digests = _digests(repaired_turns(conversations, planned))
    return sums.join(numbers, "conv_id").join(digests, "conv_id", "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), *FAULTS, "illegal", "cost", "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
