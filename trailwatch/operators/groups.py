"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwatch.session import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a, b); component is the smallest node reachable.

    In each round every node joins the one of lowest draw among itself and its
    neighbours, and links then lead between those.  Draws are made anew each round, so nodes
    dwindle by a constant factor, long chains included, and links within a group
    vanish at once.  A node linked only to itself is a group of its own.  An empty table of links gives an empty result.
    """
    links = stored(links.select("a", "b").distinct(), "links")
    led = stored(links.select(F.col("a").alias("node"), F.col("a").alias("leader")).limit(0), "leaders")
    rounds = [led]
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        draw = [F.struct(F.xxhash64(c, F.lit(len(rounds))).alias("draw"), F.col(c).alias("node")) for c in "ab"]
        led = stored(both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.min(draw[0]), F.min(draw[1]))["node"].alias("leader")), "leaders")
        rounds.append(led)
        a, b = (led.select(F.col("node").alias(c), F.col("leader").alias(f"leader_{c}")) for c in "ab")
        links = stored(links.join(a, "a").join(b, "b").where("leader_a != leader_b").select(
            F.least("leader_a", "leader_b").alias("a"), F.greatest("leader_a", "leader_b").alias("b")).distinct(), "links")

    def followed(last: DataFrame, led: DataFrame) -> DataFrame:
        """Where the nodes of an earlier round end up."""
        ends = last.select(F.col("node").alias("leader"), F.col("leader").alias("end"))
        return led.join(ends, "leader", "left").select("node", F.coalesce("end", "leader").alias("leader"))

    found = stored(reduce(followed, reversed(rounds[1:] or rounds)), "groups")
    return found.join(found.groupBy("leader").agg(F.min("node").alias("component")), "leader").select("node", "component")
