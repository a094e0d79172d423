"""The backtest of daily refitting, with a detector simple enough to follow by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trailwatch.operators.backtest import retraining_backtest


class AboveMean:
    """Scores a session by its value, and flags those above the mean of the training rows."""

    def __init__(self, train):
        self.threshold = train.agg(F.avg("value")).first()[0]

    def transform(self, rows, output_col):
        return rows.withColumn(output_col, F.col("value"))


def test_backtest_refits_daily_and_leaves_out_unlabelled_sessions(spark):
    day = [dt.date(2026, 3, d) for d in (1, 2, 3, 4)]
    rows = [("a", day[0], 0.0), ("b", day[0], 2.0),                                              # mean 1
            ("c", day[1], 9.0), ("d", day[1], 1.5), ("e", day[1], 0.5), ("f", day[1], 5.0),      # mean 3 with the day before
            ("g", day[3], 2.0), ("h", day[3], 4.0), ("i", day[3], 0.1)]
    labels = [("a", "normal"), ("c", "brute_force"), ("d", "normal"), ("e", "normal"),           # f has no label
              ("g", "normal"), ("h", "insider_drift"), ("i", "lateral_movement")]
    log = spark.createDataFrame(rows, "session_id string, day date, value double")
    truth = spark.createDataFrame(labels, "session_id string, label string")
    got = {(r.test_date, r.model): tuple(r)[2:] for r in retraining_backtest(log, truth, day[0], AboveMean).collect()}
    assert got == {(day[1], "frozen"): (2, 4, 1, 0.5, 1.0, 0.5), (day[1], "refitted"): (2, 4, 1, 0.5, 1.0, 0.5),
                   (day[3], "frozen"): (2, 3, 2, 0.5, 0.5, 1.0), (day[3], "refitted"): (6, 3, 2, 1.0, 0.5, 0.0)}
    assert retraining_backtest(log, truth, day[3], AboveMean).count() == 0
