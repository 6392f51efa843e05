"""Verdicts on URLs against a plain search through all rules."""

import pytest

from costcube.llm import url_filters

URLS = [
    "http://a.example.net/en/1?x=/de/", "https://EXAMPLE.net/de/", "https://example.net", "ftp://net/en", "http://planet/", "http://x.org/fr/a#b", "http://x.org/fr",
    "x.org/fr/", None, "", "://", "http://example.com/de/?q", "http://a.b.example.com/de/x://y", "http://example.com:80/de/", "http://.net/", "http://É.NET//", "http://net/\n/en/",
]
RULES = {**url_filters.RULES, "example.net/en/1": "block", "b.example.com/": "allow", "example.net": "allow"}


def plain_verdict(url, rules):
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].partition("?")[0].partition("#")[0]
    fitting = []
    for rule in rules:
        site, slash, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
            fitting.append((len(rule), len(site), rule))
    rule = max(fitting)[2] if fitting else None
    return host, path, rule, rules.get(rule, "allow")


@pytest.mark.parametrize("rules", [RULES, url_filters.RULES, {"net/": "allow"}, {}])
def test_verdicts_match_a_search_through_all_rules(spark, rules):
    rows = [(i, url, "x", "y") for i, url in enumerate([*URLS, *URLS])]
    found = url_filters.judge_pages(spark.createDataFrame(rows, "page_id long, url string, rule string, key string"), rules).collect()
    assert {r.page_id: tuple(r[1:]) for r in found} == {i: plain_verdict(url, rules) for i, url, *_ in rows}
    assert not url_filters.judge_pages(spark.createDataFrame([], "page_id long, url string"), rules).count()


def test_a_cascade_corrects_its_mistakes(spark):
    keys = spark.range(20_000).selectExpr("cast(id as string) as key")
    listed = keys.where("key % 50 = 7")
    filters = url_filters.cascade(keys, listed, lookups=1)
    assert len(filters) > 2
    wrong = keys.where(url_filters.contains(filters, keys.key) != (keys.key % 50 == 7))
    assert wrong.count() == 0
