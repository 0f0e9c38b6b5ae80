"""URL rules on hand-written pages."""

import time

from pyspark.sql import functions as F

from tallystream.llm import url_rules

SCHEMA = "url string, page_id long, html string, host int, verdict int"


def judged(spark, pages, redirects=None):
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    rows = [(u, i, h, 0, 0) for i, (u, h) in enumerate(pages)]
    if redirects:
        redirects = spark.createDataFrame(redirects, "source string, target string")
    found = url_rules.judge_urls(spark.createDataFrame(rows, SCHEMA), rules, redirects)
    return {r[0]: tuple(r)[1:] for r in found.collect()}


def test_own_rules(spark):
    pages = ["http://A.Example.NET/en/1?x=/fr/", "http://example.net/fr/1", "https://notexample.net/en/1", "http://x.example.com/de/1#a",
             "http://example.com/en/1", "http://b.org/fr/1", "http://net", "http://anet/", None, "", "no url", "http://net?a/b", "a://b://net/",
             "http://example.net/EN/"]
    got = judged(spark, [(u, None) for u in pages])
    assert [got[i] for i in range(len(pages))] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/fr/1", "net/", "block"),
        ("notexample.net", "/en/1", "net/", "block"), ("x.example.com", "/de/1", "example.com/de/", "block"),
        ("example.com", "/en/1", None, "allow"), ("b.org", "/fr/1", "org/fr/", "allow"), ("net", "", None, "allow"),
        ("anet", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("net", "", None, "allow"), ("b:", "//net/", None, "allow"), ("example.net", "/EN/", "net/", "block")]


def test_aliases_follow_and_allow_comes_first(spark):
    canonical = '<html><LINK href="{}" rel="canonical"><body>'
    pages = [
        ("http://mirror.test/1", canonical.format("http://bad.net/1")),  # alias of a blocked page
        ("http://www.mirror.test/1/?utm_source=x#top", None),            # redirects to the page above
        ("http://far.test/1", None),                                     # through a known redirect
        ("http://good.test/2", '<meta http-equiv="refresh" content="0; url=http://bad.net/2">'),
        ("http://good.test/3", canonical.format("/2")),                  # allowed through its alias
        ("http://alone.test/", canonical.format("elsewhere")),
    ]
    redirects = [("http://far.test/1", "https://mirror.test/1"), ("http://good.test/3", "http://example.net/en/2")]
    assert [v[-1] for _, v in sorted(judged(spark, pages, redirects).items())] == ["block", "block", "block", "allow", "allow", "allow"]


def test_relative_links(spark):
    page, canonical = "http://a.test/x/y/page?id=1#top", '<link rel="canonical" href="{}">'
    cases = {
        "b.html": "http://a.test/x/y/b.html", "../b?q=/../c": "http://a.test/x/b?q=/../c", "./": "http://a.test/x/y/", "..": "http://a.test/x/",
        "../../../../b": "http://a.test/b", "?id=3": "http://a.test/x/y/page?id=3", "/c/./d/../e": "http://a.test/c/e", "b?to=http://c.net/": "http://a.test/x/y/b?to=http://c.net/",
        "//c.net/1": "https://c.net/1", "http://c.net/1": "http://c.net/1", "#top": None, "mailto:me": None, "": None}
    rows = [(page, canonical.format(link), want) for link, want in cases.items()]
    rows += [("http://a.test", canonical.format("b"), "http://a.test/b"), ("no url", canonical.format("b"), None), (page, None, None),
             (page, '<base href="/z/">' + canonical.format("b"), "http://a.test/z/b"), (page, '<meta http-equiv=refresh content="0; url=b">', "http://a.test/x/y/b")]
    df = spark.createDataFrame(rows, "url string, html string, want string")
    for r in df.withColumn("got", url_rules.linked_address(F.col("url"), F.col("html"))).collect():
        assert r.got == r.want, r
    assert judged(spark, [("http://good.test/a/1", canonical.format("../2")), ("http://good.test/2", canonical.format("http://bad.net/"))])[0][-1] == "block"


def test_pages_of_unclosed_tags(spark):
    tags = {tag: tag * (5_000_000 // len(tag)) for tag in ("<link ", "<meta http-equiv=", "<base\n", "<link rel=canonical ", "<")}
    pages = [(f"http://long.test/{i}", html) for i, html in enumerate(tags.values())] + [("http://long.test/5", "<link " + "rel=canonical " * 350_000)]
    end = '<link rel="canonical" href="http://bad.net/1">'
    started = time.monotonic()
    assert [v[-1] for _, v in sorted(judged(spark, [*pages, ("http://long.test/end", tags["<link "] + end)]).items())] == ["allow"] * 6 + ["block"]
    assert time.monotonic() - started < 60


def test_empty_and_repeated(spark):
    assert judged(spark, []) == {}
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.net/", None, None, 0, 0)] * 2, SCHEMA)
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules).collect()] == [(None, "a.net", "/", None, "allow")] * 2
