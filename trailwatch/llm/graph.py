"""Links between documents, for finding the groups that they connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwatch.operators.groups import connected_groups as components

__all__ = ["components", "star_links"]


def star_links(near: DataFrame) -> DataFrame:
    """Distinct links (a, b) that connect every ``node`` with all in its array ``near``, which must not be empty.

    Each goes to the smallest of them only, and that one to the others.  Nodes that
    are near the same others then share these links, so there is little more than one a node.
    """
    return near.select(F.array_min("near").alias("a"), F.explode(F.array_append("near", F.col("node"))).alias("b")).where(
        "a != b").distinct()
