"""Verdicts on addresses, against every rule tried on every address."""

from __future__ import annotations

import re

from logtally.llm import url_rules

# Invented addresses.
URLS = [
    "http://Example.com/en/1", "https://www.example.com/en/?q=1", "https://m.www.example.com/en/", "http://a.net/es/x",
    "http://net/fr/", "http://anet/fr/", "http://example.com", "http://example.com?x=/en/", "http://example.com#/en/",
    "http://example.com/en", "http://example.com/EN/1", "http://notexample.com/en/1", "http://example.com:80/en/1",
    "no scheme", None, "", "://", "http://", "ftp://x.org/casino/now", "http://a.net/es/a://b/c", "http://ads.b.com/",
    "http://É.com/é/", "http://org/poker",
]


def brute(url):
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if found else ""
    path = re.split("[?#]", rest[len(host) :])[0] if found else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [
        r for r in url_rules.SITE_RULES
        if (host == (site := r.name.partition("/"))[0] or host.endswith("." + site[0])) and path.startswith("/" + site[2])
    ]
    best = max(fitting, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_matches_rules_tried_one_by_one(spark):
    pages = spark.createDataFrame([(i, u, u) for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_rules.judged(pages).collect()}
    assert len(rows) == len(URLS) * 2
    for i, url in enumerate(URLS * 2):
        host, path, rule, verdict = brute(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rows[i].verdict == (verdict or ("block" if rows[i].word_rule else "allow"))
    assert rows[URLS.index("ftp://x.org/casino/now")].word_rule == "casino"
    assert rows[URLS.index("http://org/poker")].verdict == "block"


def test_rule_ending_inside_a_word_still_fits(spark):
    rules = [url_rules.site_rule("block", "example.com/pre")]
    pages = spark.createDataFrame([(1, "http://example.com/prefix"), (2, "http://example.com/p")], "page_id long, url string")
    rows = {r.page_id: r.verdict for r in url_rules.judged(pages, rules, ()).collect()}
    assert rows == {1: "block", 2: "allow"}


def test_empty_table(spark):
    assert url_rules.judged(spark.createDataFrame([], "page_id long, url string")).collect() == []
