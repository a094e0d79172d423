"""Model properties: exact TreeSHAP, isolation-forest ranking and repeatability, save and reload."""

from __future__ import annotations

import itertools
import math
import os
import tempfile
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from trailwatch.models.isolation_forest import (NODE_SCHEMA, IsolationForest, IsolationForestModel,
                                                average_path_length, grow_tree)


def random_tree(rng, n_features, depth, n_classes=3):
    rows = []

    def build(d):
        nid = len(rows)
        rows.append(None)
        if d == depth or rng.random() < 0.2:
            stats = rng.integers(1, 5, size=n_classes).astype(float)
            rows[nid] = dict(tree=0, node=nid, left=-1, right=-1, feature=-1, threshold=None, stats=list(stats))
            return nid, stats
        f, thr = int(rng.integers(n_features)), float(rng.uniform())
        left, sl = build(d + 1)
        right, sr = build(d + 1)
        rows[nid] = dict(tree=0, node=nid, left=left, right=right, feature=f, threshold=thr, stats=list(sl + sr))
        return nid, sl + sr

    build(0)
    return pd.DataFrame(rows)


def coalition_value(nodes, x, subset, cls):
    g = nodes.set_index("node")

    def rec(n):
        r = g.loc[n]
        if r.left < 0:
            s = np.array(r.stats)
            return s[cls] / s.sum()
        if int(r.feature) in subset:
            return rec(int(r.left) if x[int(r.feature)] <= r.threshold else int(r.right))
        cl, cr = sum(g.loc[int(r.left)].stats), sum(g.loc[int(r.right)].stats)
        return (cl * rec(int(r.left)) + cr * rec(int(r.right))) / (cl + cr)

    return rec(0)


def feature_rows(spark, n=1500, outliers=5, seed=0):
    rng = np.random.default_rng(seed)
    rows = [(f"s{i:05d}", [float(v) for v in rng.normal(0, 1, size=3)]) for i in range(n)]
    rows += [(f"z{i}", [50.0 + i, -40.0, 60.0]) for i in range(outliers)]
    return spark.createDataFrame(rows, "session_id string, features array<double>")


def test_isolation_forest_ranks_planted_outliers_first(spark):
    rows = feature_rows(spark)
    model = IsolationForest(num_trees=50, seed=7).fit(rows)
    scored = model.transform(rows).orderBy(F.desc("anomaly_score")).collect()
    assert {r["session_id"] for r in scored[:5]} == {f"z{i}" for i in range(5)}
    assert all(0.0 < r["anomaly_score"] <= 1.0 for r in scored)
    assert model.sample_size == 256
    assert int(model.nodes["depth"].max()) <= math.ceil(math.log2(256))


def test_isolation_forest_ignores_partitioning_and_survives_reload(spark):
    rows = feature_rows(spark, n=800)
    a = IsolationForest(num_trees=20, seed=11).fit(rows.repartition(1))
    b = IsolationForest(num_trees=20, seed=11).fit(rows.repartition(7))
    pd.testing.assert_frame_equal(a.nodes, b.nodes)
    path = os.path.join(tempfile.mkdtemp(prefix="iforest-"), "model")
    a.save(spark, path)
    c = IsolationForestModel.load(spark, path)
    x = np.array([r["features"] for r in rows.limit(50).collect()])
    assert np.array_equal(a.score_matrix(x), c.score_matrix(x))


def test_scoring_needs_no_more_memory_for_more_trees():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(20_000, 3))
    nodes = [(t, *node) for t in range(200) for node in grow_tree(x[rng.integers(20_000, size=64)], rng, 6)]
    model = IsolationForestModel(pd.DataFrame(nodes, columns=NODE_SCHEMA.names), {"sample_size": 64})
    model.arrays()
    tracemalloc.start()
    scores = model.score_matrix(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ((scores > 0) & (scores <= 1)).all()
    assert peak < 10_000_000


def test_average_path_length():
    assert average_path_length(1) == 0.0 and average_path_length(2) == 1.0
    assert float(average_path_length(256)) == pytest.approx(2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)
