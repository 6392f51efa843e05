"""Repaired conversations against a search over all edits, one turn at a time."""

import hashlib
from functools import lru_cache

import pytest

from costcube.llm import conversation_repair

ROWS = "conv_id long, turn long, role string, text string, id string, part string, seen int"
WHITE = " \t\n\x0b\x0c\r"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost, letters and turns of the least repair; a turn is role, text, truncated, gone."""

    @lru_cache(None)
    def rest(i, last, inserted):
        found = []
        if inserted < 3:
            cost, letters, made = rest(i, NEXT[last], inserted + 1)
            found.append((cost + 3, "I" + letters, ((NEXT[last], ""), *made)))
        if i == len(turns):
            return min([*found, (0, "", ()) if last in ("", "a") else (10**9, "", ())])
        role, text, truncated, gone = turns[i]
        cost, letters, made = rest(i + 1, last, 0)
        found.append((cost + 4, "D" + letters, made))
        if not gone:
            cost, letters, made = rest(i + 1, NEXT[last], 0)
            found.append((cost + 3 + 3 * truncated, "R" + letters, ((NEXT[last], text), *made)))
            if role[:1] and role[0] in FOLLOWS[last]:
                cost, letters, made = rest(i + 1, role[0], 0)
                found.append((cost + 3 * truncated, "K" + letters, ((role, text), *made)))
        return min(found)

    return rest(0, "", 0)


def plain_report(rows):
    turns, seen, counts = [], set(), [0, 0, 0]
    rows = sorted((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text) for turn, role, text in rows)
    for _, _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        turns.append((role, text, fault == 2, fault in (0, 1)))
    cost, letters, made = cheapest(tuple(turns))
    lines = [f"{ {'u': 'user', 'a': 'assistant'}.get(role, role)}:{text}" for role, text in made]
    numbers = {turn for numbered, turn, _, _ in rows if numbered}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (gaps, *counts, illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture
def spread(spark):
    """Keeps small tables in many partitions, so that conversations are cut."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repairs_match_a_full_search(spark, spread):
    # Made-up turns: all roles, truncated, blank, repeated and null ones, in short and long conversations.
    roles, texts = ["user", "assistant", "system", "user", None, "assistant", "tool", ""], ["Yes.", "No", "Why?\n", "  ", None, "Go!", "a" * 40 + ".", "a" * 40 + "?", "好。", ""]
    pick = lambda i, j, n: int(hashlib.md5(f"{i}:{j}".encode()).hexdigest(), 16) % n
    conversations = {c: [(None if pick(c, i, 9) == 0 else 2**60 + i // 2 + 3 * (i > 4), roles[pick(c, -i - 1, 8)], texts[pick(i, c, 10)] if i % 3 else f"{i}.") for i in range(n)] for c, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 13, 90, 200, 3, 3])}
    conversations[12] = [(0, "user", "Same."), (1, "assistant", "Same."), (1, "assistant", "Same.")]
    conversations[13] = [(None, None, None)] * 3
    rows = [(c, *turn, "x", "y", 1) for c, turns in conversations.items() for turn in turns]
    found = conversation_repair.repair_report(spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x", "y", 1)], ROWS)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {c: plain_report(turns) for c, turns in conversations.items()}


def test_no_conversations(spark):
    assert conversation_repair.repair_report(spark.createDataFrame([], ROWS)).count() == 0
