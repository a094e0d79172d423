"""Replay of the stored log as a paced feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailwatch.functions.columns import epoch_micros

MAX_DELAY_SECONDS = 2.0


def replay_schedule(log: DataFrame, limit: int = 20000, duration: float = 120.0) -> DataFrame:
    """The oldest ``limit`` events, ties by session id, with compressed send delays.

    ``scale = max(span of those rows in seconds, 1) / duration``; each delay is the
    gap to the previous row over the scale, clipped to 0-2 s, 0 for the first row.
    Fewer than two rows is an error.  Only the ``limit`` selected rows are windowed, so the single ordered window is bounded.
    """
    if limit < 2 or len(log.select("session_id").take(2)) < 2:
        raise ValueError("a replay needs at least two rows")
    order = [F.col("timestamp").asc(), F.col("session_id").asc()]
    head = log.select("session_id", "timestamp").orderBy(*order).limit(int(limit))
    w = Window.orderBy(*order)
    w_all = Window.partitionBy(F.lit(0))
    us = epoch_micros("timestamp")
    rows = head.select(
        "session_id", "timestamp",
        F.row_number().over(w).alias("pos"),
        ((us - F.lag(us).over(w)) / 1e6).alias("_gap"),
        ((F.max(us).over(w_all) - F.min(us).over(w_all)) / 1e6).alias("_span"),
    )
    scale = F.greatest(F.col("_span"), F.lit(1.0)) / F.lit(float(duration))
    delay = F.coalesce(F.least(F.greatest(F.col("_gap") / scale, F.lit(0.0)), F.lit(MAX_DELAY_SECONDS)),
                       F.lit(0.0))
    rows = rows.select("pos", "session_id", "timestamp", delay.cast("double").alias("delay_seconds"))
    return rows.select("pos", "session_id", "timestamp", "delay_seconds",
                       F.sum("delay_seconds").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                       .alias("send_offset_seconds"))
