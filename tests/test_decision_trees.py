"""The attack classifier's trees: best splits, a forest that stays small on the driver, and attributions of many rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from trailwatch.models.isolation_forest import IsolationForest


def _peak_of(spark, work) -> int:
    """The most memory that Python takes on the driver, where Spark is not told to hand over Arrow columns."""
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(setting, before)


def test_the_pool_of_an_isolation_forest_takes_little_memory_on_the_driver(spark):
    rows = spark.range(40_000).select(F.col("id").cast("string").alias("session_id"),
                                      F.array(*[F.rand(i) for i in range(15)]).alias("features"))
    assert _peak_of(spark, lambda: IsolationForest(num_trees=120, max_samples=256).fit(rows)) < 25_000_000
