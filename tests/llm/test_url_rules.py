"""Verdicts for addresses with rules, with aliases, and without either."""

import os
import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from hexfire.llm.queries import URL_RULES, url_verdicts
from hexfire.llm.url_rules import declared_links, judge, resolved

RULES = [("block", "bad.com", "/"), ("allow", "bad.com", "/good/"), ("block", "com", "/x/")]


def test_aliases_share_decisions_and_allowing_rules_win(spark):
    # made-up addresses; links form chains, a ring and a hub
    html = {
        "http://a.org/1": '<LINK href="https://b.org/2" rel="canonical">',
        "http://b.org/2": "<meta http-equiv='refresh' content='0; URL=http://bad.com/3'>",
        "http://c.org/1": '<link rel=canonical href="http://bad.com/3">',
        "http://bad.com/good/9": '<link rel="canonical" href="http://d.org/">',
        "http://d.org": '<link rel="canonical" href="http://bad.com/5">',
        "http://e.org/": '<link rel="canonical" href="/relative">',
    }
    urls = ["http://a.org/1/?utm_source=x#top", "https://sub.BAD.com/3?q", "http://bad.com/3", "http://bad.com/5", "http://notbad.com/", "http://y.com/x/1", "http://bad.com", None, "no address", "http://a.org/1?page=2"]
    pages = spark.createDataFrame([(k, u, html.get(u), "x") for k, u in enumerate([*html, *urls, urls[0]])], "page_id long, url string, html string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(pages, RULES, declared_links(pages)).collect()}
    assert [got[k][3] for k in range(6)] == ["block", "block", "block", "allow", "allow", "allow"]
    assert [got[k] for k in range(6, 17)] == [
        ("a.org", "/1/", None, "block"), ("sub.bad.com", "/3", "bad.com/", "block"), ("bad.com", "/3", "bad.com/", "block"), ("bad.com", "/5", "bad.com/", "block"),
        ("notbad.com", "/", None, "allow"), ("y.com", "/x/1", "com/x/", "block"), ("bad.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.org", "/1", None, "allow"), ("a.org", "/1/", None, "block"),
    ]
    assert judge(pages.limit(0), RULES, declared_links(pages.limit(0))).count() == 0


def test_relative_links_reach_their_page(spark):
    # made-up addresses
    pages = ["http://a.org/x/y/z.html?q=1#f", "https://a.org", "http://a.org/", "http://a.org/x/"]
    links = ["/p", "p", "./p/", "../p?r=/../s", "../../../p", "..", ".", "a/./b/../c", "?page=2", "//b.org/p", "http://b.org/../p", "p:8/x://y"]
    rows = spark.createDataFrame([(p, k) for p in pages for k in links], "page string, link string")
    for r in rows.select("*", resolved(F.col("link"), F.col("page")).alias("got")).collect():
        assert r.got == (None if r.link.startswith("p:") else urljoin(r.page, r.link)), (r.page, r.link)
    odd = spark.createDataFrame([(None, "/p"), ("no address", "/p"), ("http://a.org/", "mailto:x@a.org")], "page string, link string")
    assert [r.got for r in odd.select(resolved(F.col("link"), F.col("page")).alias("got")).collect()] == [None] * 3

    html = [("http://old.org/a/1", "<meta http-equiv=refresh content='0; url=../2'>"), ("http://old.org/2", '<link rel="canonical" href="//bad.com/3">'), ("http://old.org/3", None), ("http://bad.com/3", None)]
    pages = spark.createDataFrame([(k, *x) for k, x in enumerate(html)], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in judge(pages, RULES, declared_links(pages)).collect()} == {0: "block", 1: "block", 2: "allow", 3: "block"}


def test_pages_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.page_id: r for r in url_verdicts(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        host, path = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", r.url or "").groups() if "://" in (r.url or "") else ("", "")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for v, h, p in URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        g = got.pop(r.page_id)
        assert (g.host, g.path, g.rule) == (host, path, max(fits)[1] if fits else None)
        assert g.verdict == (max(fits)[2] if fits else "allow")
    assert not got
