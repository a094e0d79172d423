"""Results at the edges: exact cut positions, one-sided populations, too short logs and very late events."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from trailwatch.operators.evaluation import average_precision, budget_metrics, roc_curve
from trailwatch.operators.labels import MissingLabelsError, require_labels, temporal_split
from trailwatch.operators.ranking import exact_quantile, global_running_sums
from trailwatch.operators.replay import replay_schedule
from trailwatch.operators.sequence import trailing_sums
from trailwatch.plans import models
from trailwatch.session import scratch_path


def events(spark, n):
    start = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(f"s{i:03}", start + dt.timedelta(minutes=i)) for i in range(n)],
                                 "session_id string, timestamp timestamp_ntz")


def test_split_position_is_exact(spark):
    assert temporal_split(events(spark, 90)).where("split = 'train'").count() == 63


def test_every_session_without_a_label_is_listed(spark):
    log = events(spark, 50)
    require_labels(log, log)
    with pytest.raises(MissingLabelsError, match="30 sessions") as error:
        require_labels(log, log.where("session_id < 's020'"))
    listed = {r.session_id for r in spark.read.parquet(error.value.path).collect()}
    assert listed == {f"s{i:03}" for i in range(20, 50)}


def test_curves_without_attacks(spark):
    none = spark.createDataFrame([("a", 0, 5.0), ("b", 0, 1.0)], "session_id string, truth int, score double")
    assert average_precision(none).first().pr_auc is None
    first = roc_curve(none).orderBy(F.desc("threshold")).first()
    assert (first.fpr, first.tpr) == (0.0, 0.0)


def test_one_frequent_score_is_ranked_in_many_ranges(spark):
    n = 60_000
    rows = spark.range(n).select(F.format_string("s%06d", "id").alias("session_id"),
                                 (F.col("id") % 100 == 7).cast("int").alias("truth"),
                                 F.when(F.col("id") % 50 == 0, F.col("id") / n).otherwise(0.0).alias("score"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        order = [F.desc("score"), F.asc("session_id")]
        ranked = global_running_sums(rows, order, {"rank": F.lit(1)})
        assert [r.cum_rank for r in ranked.orderBy(*order).collect()] == list(range(1, n + 1))
        largest = rows.repartitionByRange(*order).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < n / 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    local = sorted((-r.score, r.session_id, r.truth) for r in rows.collect())
    found = budget_metrics(rows, ["0.01", "0.10"]).orderBy("k").collect()
    assert [(r.k, r.tp) for r in found] == [(k, sum(t for *_, t in local[:k])) for k in (600, 6000)]
    values = sorted(-s for s, *_ in local)
    for p in (0.0, 0.5, 0.985, 1.0):
        at = p * (n - 1)
        low, high = values[int(at)], values[min(int(at) + 1, n - 1)]
        assert exact_quantile(rows, F.col("score"), p).first()[0] == pytest.approx(low + (high - low) * (at % 1))


@pytest.mark.parametrize("bucket", [1, 2, 3, 5, 10, 40])
def test_trailing_sums_for_any_bucket_size(spark, bucket):
    times = [0, 0, 3, 9, 10, 11, 19, 20, 21, 40]
    df = spark.createDataFrame([("k", t, i) for i, t in enumerate(times)], "k string, t long, i long")
    got = trailing_sums(df, ["k"], "t", "i", 9, {"n": F.lit(1).cast("long")}, bucket_micros=bucket)
    want = {i: sum(t - 9 <= u for u in times[:i]) for i, t in enumerate(times)}
    assert {r.i: r.trail_n for r in got.collect()} == want


def test_models_are_loaded_until_the_input_changes(spark, data_root):
    folder = scratch_path(spark, "model-input")
    for name in ("access_events", "session_labels"):
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first = models.training_run(spark, folder, num_trees=5)
    models._RUNS.clear()  # as in another application
    again = models.training_run(spark, folder, num_trees=5)
    assert (again.detector_path, again.classifier_path) == (first.detector_path, first.classifier_path)
    assert again.detector.params == first.detector.params
    events = spark.read.parquet(f"{folder}/access_events.parquet").limit(1)
    events.withColumn("session_id", F.lit("added")).write.mode("append").parquet(f"{folder}/access_events.parquet")
    changed = models.training_run(spark, folder, num_trees=5)
    assert changed.detector_path != first.detector_path
    assert changed.features.where("session_id = 'added'").count() == 1


@pytest.mark.parametrize("n", [0, 1])
def test_replay_needs_two_rows(spark, n):
    with pytest.raises(ValueError, match="two rows"):
        replay_schedule(events(spark, n))
