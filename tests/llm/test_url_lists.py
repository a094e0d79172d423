"""Lists of single page addresses: their canonical form, and the filter with its exact join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trailwatch.llm import url_rules


@pytest.mark.parametrize("url,expected", [
    ("HTTP://User:pw@WWW.Example.com:80/A/b/?b=2&utm_source=x&a=1#top", "www.example.com/A/b?a=1&b=2"),
    ("https://example.com", "example.com"), ("https://example.com.:443/?", "example.com"),
    ("https://example.com:8080/x?ref=y&reference=z", "example.com:8080/x?reference=z"),
    ("x://h/a?u=http://g/b", "h/a?u=http://g/b"), ("no scheme", None), (None, None), ("://", ""),
])
def test_canonical_form(spark, url, expected):
    rows = spark.createDataFrame([(url,)], "url string")
    assert rows.select(url_rules.canonical_url(F.col("url"))).first()[0] == expected


def test_a_large_list_matches_exactly(spark):
    # Made-up addresses: every third page is listed, under another spelling of its address.
    pages = spark.range(30_000).select(F.col("id").alias("page_id"), F.format_string("http://h%d.org/p/%d?b=1&a=2", F.col("id") % 7, "id").alias("url"),
                                       F.lit("x").alias("listed"), F.lit("y").alias("address"))
    blocked = spark.range(0, 60_000, 3).select(F.format_string("https://H%d.org:443/p/%d/?a=2&b=1&ref=q#z", F.col("id") % 7, "id").alias("url"))
    rules = spark.createDataFrame([("h1.org", "/p/1", "allow"), ("h2.org", "/", "block")], "host string, path string, verdict string")
    found = url_rules.judge_urls(pages.union(pages.limit(1)), rules, blocked=blocked.union(blocked)).collect()
    assert len(found) == 30_001
    for row in found:
        k = row.page_id
        expected = "block" if k % 7 == 2 else "allow" if k % 7 == 1 and str(k).startswith("1") else "block" if k % 3 == 0 else "allow"
        assert (row.listed, row.verdict) == (k % 3 == 0, expected)


def test_empty_tables_and_addresses_without_host(spark):
    pages = spark.createDataFrame([(1, None), (2, "nothing"), (None, "http://a.org")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    for blocked in (pages.limit(0), pages.where("page_id > 0")):
        assert [r.verdict for r in url_rules.judge_urls(pages, rules, blocked=blocked).collect()] == ["allow"] * 3
    assert url_rules.judge_urls(pages.limit(0), rules, blocked=pages).count() == 0
