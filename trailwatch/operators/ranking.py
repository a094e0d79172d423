"""Global running sums and ranks without moving all rows to one task.

A window with no ``partitionBy`` sends the whole table to a single task.  Here
rows are dealt out in ranges of the full order, each range is windowed on its own,
and the running totals of earlier ranges are added from a small table of
per-range totals.  Rows that tie on the first columns of the order are split by
the later ones, so a value that most rows share does not fill one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailwatch.session import checkpoint_root


def global_running_sums(df: DataFrame, order: Sequence[Column], values: Mapping[str, Column]) -> DataFrame:
    """Add ``cum_<name>`` (inclusive running sum in ``order``) and ``total_<name>``.

    ``order`` must be a total order for running sums to be deterministic.  The
    dealt-out rows are checkpointed, so all later reads see the same ranges.
    """
    checkpoint_root(df.sparkSession)
    d = (df.select("*", *[v.alias(f"_val_{name}") for name, v in values.items()])
         .repartitionByRange(*order).withColumn("_rg", F.spark_partition_id()).checkpoint())
    w_in = Window.partitionBy("_rg").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # One row per range: no more than there are partitions, so this table is small by construction.
    totals = d.groupBy("_rg").agg(*[F.sum(f"_val_{n}").alias(f"_t_{n}") for n in values])
    w_prev = Window.orderBy("_rg").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(F.lit(0))
    offsets = totals.select(
        "_rg",
        *[F.coalesce(F.sum(f"_t_{n}").over(w_prev), F.lit(0)).alias(f"_off_{n}") for n in values],
        *[F.sum(f"_t_{n}").over(w_all).alias(f"total_{n}") for n in values],
    )
    run = d.select("*", *[F.sum(f"_val_{n}").over(w_in).alias(f"_in_{n}") for n in values])
    return run.join(F.broadcast(offsets), "_rg", "inner").select(
        *df.columns,
        *[(F.col(f"_off_{n}") + F.col(f"_in_{n}")).alias(f"cum_{n}") for n in values],
        *[F.col(f"total_{n}") for n in values],
    )


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based position in ``order`` (a total order), computed range by range."""
    out = global_running_sums(df, order, {"_rn": F.lit(1).cast("long")})
    return out.withColumnRenamed("cum__rn", name).drop("total__rn")


def exact_quantile(df: DataFrame, value: Column, p: float) -> DataFrame:
    """One row, ``quantile``: the linearly interpolated ``p`` quantile of the non-null values.

    Positions are found in running counts of the distinct values; NULL when there are no values.
    """
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    counts = df.select(value.cast("double").alias("_v")).where("_v is not null").groupBy("_v").agg(
        F.count("*").alias("_n"))
    run = global_running_sums(counts, [F.col("_v").asc()], {"n": F.col("_n")})
    position = F.lit(p) * (F.col("total_n") - 1)

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("cum_n") > rank, F.col("_v")))

    ends = run.agg(value_at(F.floor(position)).alias("_lo"), value_at(F.ceil(position)).alias("_hi"),
                   F.max(position - F.floor(position)).alias("_f"))
    return ends.select((F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_f")).alias("quantile"))
