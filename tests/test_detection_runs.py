"""Detection runs from the raw tables to coverage, and incidents, on made-up and stored tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from trailwatch.operators.incidents import alert_incidents


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def test_incidents_match_linking_all_pairs(spark):
    rng = random.Random(6)
    start = dt.datetime(2026, 3, 2, 11, 55)
    rows = [(f"s{k:04}", start + dt.timedelta(seconds=rng.randrange(40_000)), f"user{rng.randrange(40)}", f"ip{rng.randrange(40)}")
            for k in range(200)]
    # Made up: a chain longer than any window, one busy address, and gaps of exactly ten minutes and just over.
    rows += [(f"t{k:04}", start + dt.timedelta(minutes=10 * k), "chain", f"own{k}") for k in range(30)]
    rows += [(f"u{k:04}", start + dt.timedelta(seconds=7 * k), f"victim{k}", "busy") for k in range(300)]
    rows += [("v1", start, "late", "x1"), ("v2", start + dt.timedelta(minutes=10, microseconds=1), "late", "x2")]
    group = {r[0]: r[0] for r in rows}

    def first(s):
        while group[s] != s:
            s = group[s]
        return s

    for a in rows:
        for b in rows:
            if a[0] < b[0] and (a[2] == b[2] or a[3] == b[3]) and abs(a[1] - b[1]) <= dt.timedelta(minutes=10):
                low, high = sorted((first(a[0]), first(b[0])))
                group[high] = low
    expected = {}
    for r in rows:
        expected.setdefault(first(r[0]), []).append(r)
    log = spark.createDataFrame(rows, "session_id string, timestamp timestamp_ntz, entity_id string, source_ip string")
    alerts = log.select("session_id", F.lit(5.0).alias("risk_score"), F.when(F.col("entity_id") == "chain", "brute_force").alias(
        "predicted_type")).union(spark.createDataFrame([("gone", 1.0, "x")], "a string, b double, c string"))
    found = {r.incident_id: r for r in alert_incidents(alerts, log.repartition(5)).collect()}
    assert {k: r.n_alerts for k, r in found.items()} == {k: len(v) for k, v in expected.items()}
    for k, own in expected.items():
        assert found[k].n_entities == len({r[2] for r in own}) and found[k].n_source_ips == len({r[3] for r in own})
        assert (found[k].first_ts, found[k].last_ts) == (min(r[1] for r in own), max(r[1] for r in own))
        assert found[k].predicted_types == (["brute_force"] if any(r[2] == "chain" for r in own) else [])
    assert alert_incidents(alerts.limit(0), log).count() == 0
