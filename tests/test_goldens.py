"""Small hand-built cases with known answers: window boundaries, ties, metrics and schedules."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from trailwatch import schemas
from trailwatch.operators import analyst as an
from trailwatch.operators import evaluation as ev
from trailwatch.operators import features as fx
from trailwatch.operators import labels as lb
from trailwatch.operators.replay import replay_schedule

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def log_rows(spark, rows):
    """A clean log from (session_id, entity_id, source_ip, seconds after T0, auth_result, extra) tuples."""
    out = []
    for sid, ent, ip, secs, result, extra in rows:
        rec = dict.fromkeys(schemas.ACCESS_LOG_COLUMNS)
        rec.update(session_id=sid, event_id=f"e-{sid}", entity_id=ent, entity_type="user", source_ip=ip,
                   timestamp=T0 + dt.timedelta(seconds=secs), auth_result=result, session_duration=60.0)
        rec.update(extra or {})
        out.append(tuple(rec[c] for c in schemas.ACCESS_LOG_COLUMNS))
    return spark.createDataFrame(out, schemas.ACCESS_LOG)


def by_id(df, col):
    return {r["session_id"]: r[col] for r in df.collect()}


def test_ip_window_boundaries_and_distinct_entities(spark):
    log = log_rows(spark, [
        ("s1", "A", "1.1.1.1", 0, "failure", None),
        ("s2", "B", "1.1.1.1", 0, "failure", None),
        ("s3", "A", "1.1.1.1", 600, "success", None),
        ("s4", "C", "1.1.1.1", 600.000001, "success", None),
        ("s5", "A", "1.1.1.1", 1201, "success", None),
    ])
    out = fx.ip_window_features(log)
    assert by_id(out, "ip_recent_distinct_entities") == {"s1": 0, "s2": 1, "s3": 2, "s4": 1, "s5": 0}
    assert by_id(out, "ip_recent_event_count") == {"s1": 0, "s2": 1, "s3": 2, "s4": 1, "s5": 0}
    assert by_id(out, "ip_recent_failure_count") == {"s1": 0, "s2": 1, "s3": 2, "s4": 0, "s5": 0}


def test_ip_counts_equal_a_direct_count_over_many_time_buckets(spark):
    """A three-second window makes buckets of 24 seconds, so frames, runs and ties often cross their borders."""
    rng = random.Random(8)
    rows = [(f"s{i:03d}", rng.choice("ABCD"), rng.choice(["1.1.1.1", "2.2.2.2"]), rng.randrange(0, 480) / 2,
             rng.choice(["success", "failure"]), None) for i in range(600)]
    got = {r["session_id"]: tuple(r)[1:] for r in fx.ip_window_features(log_rows(spark, rows), 3).collect()}
    plain = {r["session_id"]: tuple(r)[1:] for r in fx.ip_event_counts(log_rows(spark, rows), 3).collect()}
    for session, _, ip, at, _, _ in rows:
        frame = [r for r in rows if r[2] == ip and (r[3], r[0]) < (at, session) and r[3] >= at - 3]
        failed = sum(r[4] == "failure" for r in frame)
        assert got[session] == (len(frame), failed, len({r[1] for r in frame}))
        assert plain[session] == (len(frame), failed)


def test_entity_frame_includes_rows_exactly_five_days_old(spark):
    day = 86400
    rows = [(f"s{i}", "E", f"10.0.0.{i}", i * 60, "success", None) for i in range(5)]
    rows.append(("s9", "E", "10.0.0.9", 5 * day, "failure", None))            # exactly 5 days after s0
    rows.append(("sa", "E", "10.0.0.10", 5 * day + 60.000001, "success", None))  # s0 and s1 have expired
    out = fx.entity_window_sums(log_rows(spark, rows))
    n = by_id(out, "n")
    assert n["s0"] == 0 and n["s4"] == 4 and n["s9"] == 5 and n["sa"] == 4
    fails = by_id(out, "fails")
    assert fails["sa"] == 1 and fails["s9"] == 0


def test_geo_velocity_example(spark):
    log = log_rows(spark, [
        ("s1", "E", "1.0.0.1", 0, "success", {"geo_lat": 0.0, "geo_lon": 0.0}),
        ("s2", "E", "1.0.0.2", 3 * 3600, "success", {"geo_lat": 0.0, "geo_lon": 1.0}),
        ("s3", "E", "1.0.0.3", 4 * 3600, "success", {}),
        ("s4", "E", "1.0.0.4", 5 * 3600, "success", {"geo_lat": 0.0, "geo_lon": 1.0}),
    ])
    out = {r["session_id"]: r for r in fx.previous_event_features(log).collect()}
    assert out["s1"]["time_gap_seconds"] is None
    assert out["s2"]["geo_distance_km"] == pytest.approx(111.194927, abs=1e-6)
    assert out["s2"]["implied_speed_kmh"] == pytest.approx(37.064976, abs=1e-6)
    assert out["s3"]["geo_distance_km"] is None and out["s4"]["geo_distance_km"] is None
    assert out["s3"]["time_gap_seconds"] == pytest.approx(3600.0)


def test_novelty_ties_and_nulls(spark):
    log = log_rows(spark, [
        ("s1", "E", "1.0.0.1", 0, "failure", {"resource_accessed": "vpn", "device_fingerprint": None}),
        ("s2", "E", "1.0.0.2", 0, "success", {"resource_accessed": "vpn", "device_fingerprint": "a|b|c"}),
        ("s3", "E", "1.0.0.3", 10, "success", {"resource_accessed": None, "device_fingerprint": "a|b|c"}),
        ("s4", "E", "1.0.0.4", 20, "success", {"resource_accessed": None, "device_fingerprint": "A|b|c"}),
    ])
    out = fx.novelty_flags(log)
    assert by_id(out, "new_resource_flag") == {"s1": 1, "s2": 0, "s3": 1, "s4": 0}
    assert by_id(out, "new_device_flag") == {"s1": 0, "s2": 1, "s3": 0, "s4": 1}


def test_temporal_split_example(spark):
    times = [1, 2, 3, 4, 5, 6, 7, 7, 8, 9]
    log = log_rows(spark, [(f"s{i}", "E", "1.0.0.1", t, "success", None) for i, t in enumerate(times)])
    out = lb.temporal_split(log, 0.7).collect()
    assert {r["cutoff"] for r in out} == {T0 + dt.timedelta(seconds=7)}
    assert sum(r["split"] == "train" for r in out) == 6


RANKING = [("a", 1, 90.0), ("b", 1, 80.0), ("c", 0, 80.0), ("d", 0, 60.0), ("e", 1, 50.0), ("f", 0, 40.0),
           ("g", 0, 30.0), ("h", 0, 10.0)]


def population(spark):
    return spark.createDataFrame([(s, t, 0, sc) for s, t, sc in [(a, b, c) for a, b, c in RANKING]],
                                 "session_id string, truth int, predicted int, score double")


def test_roc_auc_and_average_precision_examples(spark):
    pop = population(spark)
    assert ev.roc_auc(pop).first()["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert ev.average_precision(pop).first()["pr_auc"] == pytest.approx(0.755556, abs=1e-6)
    roc = ev.roc_curve(pop).orderBy(F.desc("threshold")).collect()
    assert (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0) and (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)


def test_budget_example(spark):
    row = ev.budget_metrics(population(spark), ("0.25",)).first()
    assert (row["k"], row["tp"]) == (2, 2)
    assert row["precision"] == 1.0 and row["recall"] == pytest.approx(0.666667, abs=1e-6)


def test_detection_metrics_example(spark):
    rows = [(f"n{i}", 0, 0, 0.0) for i in range(32086)] + [(f"f{i}", 0, 1, 0.0) for i in range(4)] + \
           [(f"m{i}", 1, 0, 0.0) for i in range(252)] + [(f"t{i}", 1, 1, 0.0) for i in range(367)]
    pop = spark.createDataFrame(rows, "session_id string, truth int, predicted int, score double")
    m = ev.detection_metrics(pop).first()
    assert m["precision"] == pytest.approx(0.989218, abs=1e-6)
    assert m["recall"] == pytest.approx(0.592892, abs=1e-6)
    assert m["f1"] == pytest.approx(0.741414, abs=1e-6)


def test_classification_report_example(spark):
    classes = ["a", "b", "c", "d", "e", "f", "g"]
    matrix = [[214, 1, 0, 0, 0, 0, 0], [0, 164, 0, 0, 0, 0, 0], [0, 0, 8, 1, 0, 0, 0], [0, 0, 0, 6, 3, 0, 1],
              [0, 0, 0, 0, 50, 4, 10], [0, 0, 0, 0, 0, 49, 7], [0, 0, 0, 1, 28, 2, 70]]
    pairs = [(t, p) for i, t in enumerate(classes) for j, p in enumerate(classes) for _ in range(matrix[i][j])]
    report = {r["class"]: r for r in ev.classification_report(
        ev.multiclass_confusion(spark.createDataFrame(pairs, "t string, p string"))).collect()}
    assert report["accuracy"]["f1"] == pytest.approx(0.906300, abs=1e-6)
    assert report["macro avg"]["f1"] == pytest.approx(0.845107, abs=1e-6)
    assert report["weighted avg"]["f1"] == pytest.approx(0.907160, abs=1e-6)


def test_replay_example(spark):
    log = log_rows(spark, [("s1", "E", "1", 0, "success", None), ("s2", "E", "1", 1, "success", None),
                           ("s3", "E", "1", 100, "success", None)])
    out = replay_schedule(log, limit=20000, duration=10.0).orderBy("pos").collect()
    assert [r["delay_seconds"] for r in out] == pytest.approx([0.0, 0.1, 2.0])
    assert out[-1]["send_offset_seconds"] == pytest.approx(2.1)


def test_risk_histogram_example(spark):
    alerts = spark.createDataFrame([(f"s{i}", r) for i, r in enumerate([0.0, 9.99, 10.0, 100.0])],
                                   "session_id string, risk_score double")
    out = {r["bin"]: r["n"] for r in an.risk_histogram(alerts).collect()}
    assert out["0-10"] == 2 and out["10-20"] == 1 and out["90-100"] == 1 and sum(out.values()) == 4
    assert len(out) == 10


def test_risk_band_boundaries(spark):
    alerts = spark.createDataFrame([("a", 80.0), ("b", 50.0), ("c", 49.9999)], "session_id string, risk_score double")
    assert by_id(an.alert_risk_bands(alerts), "band") == {"a": "high", "b": "medium", "c": "low"}
