"""URL verdicts against a plain search through the rules."""

import re

from pyspark.sql import functions as F

from dimweave.llm.url_rules import judge_urls

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.net", "/en", "block"),
    ("example.com", "/de/", "block"),
    ("a.example.com", "/de", "allow"),
    ("org", "", "block"),
    ("org", "/a/b/c", "allow"),
    ("", "/x", "block"),
    (None, "/", "block"),
]
URLS = [
    "http://Sub.Example.NET/en/page?q=/",
    "http://example.net/english",
    "http://example.net",
    "https://badexample.net/en/",
    "https://a.example.com/de/1#x",
    "https://b.a.example.com/de",
    "http://x.org?y=http://example.net/en/",
    "http://x.org/a/b/cd/e",
    "http://x.org/a/b/",
    "http:///x",
    "no scheme/en/",
    "",
    None,
    "ftp://ÉX.net/\n/a",
    "http://x.net//" + "a/" * 3000,
]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h + p), len(h), v == "block", h + p, v)
        for h, p, v in RULES
        if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = [(k % 9, url, "old") for k, url in enumerate(URLS * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = judge_urls(pages, rules)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    want = [(k, url, *plain(url)) for k, url, _ in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert judge_urls(pages.limit(0), rules).count() == 0
    named = pages.withColumnsRenamed({"rule": "found"}).withColumn("a.b", F.lit(1)).withColumn("page", F.lit(2))
    assert judge_urls(named, rules).columns == ["page_id", "url", "found", "a.b", "page", "host", "path", "rule", "verdict"]
    assert judge_urls(named, rules).where("rule = 'net/' AND page = 2").count() > 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
