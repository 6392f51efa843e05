"""Divergence of sources against plain counting with whole numbers of any size."""

import collections
import re

import numpy as np
import pyarrow as pa
import pytest

from costcube.llm import divergence

DOCUMENTS = "doc_id long, text string, lang string, source string, term string, n int"


def plain_divergence(documents, least=3, most=200):
    uses, holders = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in documents:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    rows = []
    for lang in holders:
        terms = [t for t, n in holders[lang].items() if n >= least]
        own = {source: n for (of, source), n in uses.items() if of == lang}
        share = lambda n, total: {t: 1 + 10**9 * (n[t] + 1) // (total + len(terms)) for t in terms}
        shares = lambda n: share(n, sum(n[t] for t in terms))
        p, q = {source: shares(n) for source, n in own.items()}, shares(sum(own.values(), collections.Counter()))
        apart = lambda a, b: (a - b) ** 2 // b
        for source in own:
            pairs = [(sum(apart(p[source][t], p[item][t]) for t in terms), item) for item in own if item != source]
            found = [(apart(p[source][t], q[t]), t) for t in terms if own[source][t] and p[source][t] > q[t]]
            for part, values, limit in (("pair", pairs, None), ("term", found, most)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:limit]
                rows += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return rows


@pytest.fixture(scope="module")
def documents():
    """Made-up texts of three languages and some sources, with long, odd, empty and null ones."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeXYZéß日🙂"), rng.integers(1, 14))) for _ in range(150)] + ["long" * 50, "long" * 49 + "x"]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 60))), [None, "", "aa", "bb"][i % 4], [None, "", "x", "é", "y"][i % 5]) for i in range(160)]
    return [*rows, ("word " * 50_000, "aa", "x"), (None, "cc", "x"), ("", "cc", None), ("@[`{\x7f 12", "cc", "y"), ("only-one", "dd", "z")]


@pytest.mark.parametrize(("least", "most"), [(3, 200), (1, 5), (40, 200)])
def test_divergence_matches_plain_counting(spark, documents, least, most):
    table = spark.createDataFrame([(i, *row, "t", 1) for i, row in enumerate(documents)], DOCUMENTS).repartition(5)
    found = [tuple(r) for r in divergence.source_divergence(table, least, most).collect()]
    assert len(found) == len(set(found)) and set(found) == set(plain_divergence(documents, least, most))


def test_rare_prefixes_leave_no_terms():
    terms, language = divergence.find_terms(pa.array(["abcdef abcdefgh", "abcdefgh", "abc"])), np.zeros(3, np.uint64)
    lengths = lambda filters: (lambda t: (t.ends - t.starts).tolist())(divergence.frequent_terms(terms, filters, language))
    all_, none = (np.full((1 << divergence.FILTER_BITS) // 8, bits, np.uint8) for bits in (255, 0))
    assert (lengths({6: all_, 12: all_}), lengths({6: all_, 12: none}), lengths({6: none, 12: all_})) == ([6, 8, 8, 3], [6, 3], [])


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([[0, 10**13, 123_456_789_012]]), np.array([10**13, 10**13, 2 * 10**13 + 7])
    found = divergence.shares(counts, total, 10**6)
    assert found.tolist() == [[1 + 10**9 * (c + 1) // (t + 10**6) for c, t in zip(counts[0].tolist(), total.tolist(), strict=True)]]


def test_no_documents(spark):
    assert not divergence.source_divergence(spark.createDataFrame([], DOCUMENTS)).count()
