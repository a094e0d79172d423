"""Allow and block lists of any size for page addresses.

There are two kinds of list: rules, each a host and the start of a path, and single
addresses, compared in canonical form.  A blocked Bloom filter of a list sorts out
most pages; the rest go to an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwatch.llm.tables import blocked_filter, possible_members, stored

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that say where a visitor came from, not which page is shown.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"
#: A filter block holds about this many addresses; with the most blocks the filter takes 12 MB.
BLOCK_KEYS, MOST_BLOCKS = 5, 1 << 20


def canonical_url(url: Column) -> Column:
    """One form for the addresses of one page: without scheme, user, default port, fragment, tracking and final slashes.

    The host is lower-cased and the query's parameters are sorted.  Null for a null address or one without ``://``.
    """
    host = F.regexp_replace(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), ASCII_UPPER, ASCII_LOWER),
                            r"^.*@|\.?(:(80|443)?)?$", "")
    path = F.regexp_replace(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.filter(
        F.split(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.when(url.contains("://"), F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _with_listed(pages: DataFrame, addresses: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``listed``: whether the page's address is one of ``addresses`` (column url), both in canonical form.

    Only pages that pass the filter of the list are moved to be compared; all others stay where they are read.
    """
    known = stored(addresses.select(canonical_url(F.col("url")).alias("address")).where("address is not null").distinct(),
                   "listed-addresses")
    blocks = 1 << 10
    total = known.count()
    while blocks < MOST_BLOCKS and blocks * BLOCK_KEYS < total:
        blocks *= 2
    members = stored(blocked_filter(known, F.col("address"), blocks), "address-filter")
    key = canonical_url(F.col(url_col))
    others = possible_members(pages, key, members, blocks, others=True).withColumn("listed", F.lit(False))
    likely = possible_members(pages, key, members, blocks)
    found = likely.join(known, key == known["address"], "left")
    return others.unionByName(found.withColumn("listed", F.col("address").isNotNull()).drop("address"))


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds host (A-Z lower-cased) and path; both are empty for a null address or one without ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(url, parts, 1), ASCII_UPPER, ASCII_LOWER),
                              "path": F.regexp_extract(url, parts, 2)})


def judge_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", blocked: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every row of ``pages``.

    ``listed`` has host, path and verdict.  An entry fits its host and all
    subdomains when the path starts with the entry's.  The longest entry wins; of
    equally long ones that with the longer host, then block.  Of pages without
    an entry, those whose address is in ``blocked`` (column url) in canonical form are blocked, and the others get
    ``default``.  An entry with a null host or path is ignored, and so is a null address.
    """
    rules = listed.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict")
    lengths = [r[0] for r in listed.where("path is not null").select(F.length("path")).distinct().collect()]
    addresses = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    addresses = addresses.withColumn("listed", F.lit(False)) if blocked is None else _with_listed(addresses, blocked)
    addresses = with_host_and_path(addresses).drop("url")

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None).cast("string")]),
                      F.isnotnull)
    keys = (addresses.select("host", "path").distinct()
            .select("host", "path", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
            .select("host", "path", F.length("suffix").alias("host_length"), "suffix", F.explode("starts").alias("start"))
            .withColumn("rule", F.concat("suffix", "start")))
    likely = possible_members(keys, F.col("rule"), blocked_filter(rules, F.col("rule")))
    best = (likely.join(rules, ["rule", "host_length"])
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "host_length", "verdict", "rule")).alias("hit"))
            .select("host", "path", "hit.rule", "hit.verdict"))
    return (addresses.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("listed"), "block").otherwise(default)).alias("verdict"), "listed"))
