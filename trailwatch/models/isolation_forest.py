"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied as Spark jobs.

Fitting never multiplies the data by the tree count.  One pool of at most
``num_trees x max_samples`` rows is drawn as the rows with the smallest seeded
hash of their id; it is a uniform sample without replacement, so the
``max_samples`` rows each tree then takes from it by a second, tree-specific
hash are a uniform sample of the whole input as well.  The pool is bounded by
the parameters, never by the data, and is the only thing sent to the tree
builders.  Trees are grown in parallel tasks over ``spark.range(num_trees)``;
each tree sorts its sample by id before growing, so the forest depends only on
the seed and the ids, never on partitioning.

Scoring ships the node arrays (bounded by ``num_trees x (2 x max_samples - 1)``
nodes) to the executors, where each Arrow batch walks down the trees one by one.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailwatch.models.columns import flat_values
from trailwatch.session import stored

EULER_GAMMA = 0.5772156649
_MASK64 = np.uint64(0xFFFFFFFFFFFFFFFF)

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()), T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType()), T.StructField("depth", T.IntegerType()),
])


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary search tree of m items."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out = np.where(m == 2, 1.0, out)
    big = m > 2
    mm = np.where(big, m, 3.0)
    return np.where(big, 2.0 * (np.log(mm - 1.0) + EULER_GAMMA) - 2.0 * (mm - 1.0) / mm, out)


def _splitmix64(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function; equal inputs give equal outputs on every machine."""
    with np.errstate(over="ignore"):
        z = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK64
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK64
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK64
        return z ^ (z >> np.uint64(31))


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """One isolation tree over the rows of ``x``: (node, feature, threshold, left, right, size, depth).

    A split picks a random feature among those not constant in the node, and a
    threshold uniform between the node's minimum and maximum; rows at or below
    it go left.  Growth stops at ``max_depth``, at one row, or when every
    feature is constant.
    """
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_left = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
        if parent >= 0:
            nodes[parent][3 if is_left else 4] = node_id
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        f = int(candidates[rng.integers(len(candidates))])
        thr = float(rng.uniform(lo[f], hi[f]))
        if thr >= hi[f]:
            thr = float(np.nextafter(hi[f], lo[f]))
        go_left = sub[:, f] <= thr
        nodes[node_id][1] = f
        nodes[node_id][2] = thr
        stack.append((idx[~go_left], depth + 1, node_id, False))
        stack.append((idx[go_left], depth + 1, node_id, True))
    return [tuple(n) for n in nodes]


class IsolationForestModel:
    """A fitted forest: node arrays plus the fit parameters and the training outlier threshold."""

    def __init__(self, nodes: pd.DataFrame, params: dict):
        self.nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        self.params = dict(params)
        self._arrays = None

    # -- parameters ---------------------------------------------------------
    @property
    def sample_size(self) -> int:
        return int(self.params["sample_size"])

    @property
    def threshold(self) -> float | None:
        return self.params.get("threshold")

    def with_threshold(self, threshold: float) -> "IsolationForestModel":
        return IsolationForestModel(self.nodes, {**self.params, "threshold": float(threshold)})

    def with_params(self, **extra) -> "IsolationForestModel":
        return IsolationForestModel(self.nodes, {**self.params, **extra})

    # -- scoring ------------------------------------------------------------
    def arrays(self) -> dict:
        if self._arrays is None:
            nd, n_trees, depth = self.nodes, int(self.nodes["tree_id"].max()) + 1, int(self.nodes["depth"].max())
            tree, node, left, right = (nd[c].to_numpy() for c in ("tree_id", "node_id", "left", "right"))
            # The root has place 1 and the children of place i are at 2i and 2i + 1.
            place = np.zeros((n_trees, int(node.max()) + 1), dtype=np.int64)
            place[:, 0] = 1
            feat, thr = np.zeros((n_trees, 2 << depth), dtype=np.int64), np.full((n_trees, 2 << depth), np.inf)
            plen = np.zeros((n_trees, 2 << depth))
            ends = nd["depth"].to_numpy() + average_path_length(nd["size"].to_numpy())
            for level in range(depth + 1):
                here = nd["depth"].to_numpy() == level
                inner, leaf = here & (left >= 0), here & (left < 0)
                t, at = tree[inner], place[tree[inner], node[inner]]
                feat[t, at], thr[t, at] = nd["feature"].to_numpy()[inner], nd["threshold"].to_numpy()[inner]
                place[t, left[inner]], place[t, right[inner]] = 2 * at, 2 * at + 1
                # Rows walk on below a leaf, and find its path length wherever they end.
                below = depth - level
                at = (place[tree[leaf], node[leaf]] << below)[:, None] + np.arange(1 << below)
                plen[tree[leaf][:, None], at] = ends[leaf][:, None]
            self._arrays = {"feat": feat, "thr": thr, "plen": plen, "depth": depth,
                            "c": float(average_path_length(self.sample_size))}
        return self._arrays

    def score_matrix(self, x: np.ndarray) -> np.ndarray:
        return score_with_arrays(self.arrays(), x)

    def transform(self, df: DataFrame, features_col: str = "features", output_col: str = "anomaly_score") -> DataFrame:
        """Add the anomaly score 2^(-mean path length / c(sample size)) of an array<double> column."""
        arrays = self.arrays()
        bc = df.sparkSession.sparkContext.broadcast(arrays)

        @F.pandas_udf(T.DoubleType())
        def _score(col: pd.Series) -> pd.Series:
            if len(col) == 0:
                return pd.Series([], dtype=float)
            x = np.stack(col.to_numpy()).astype(float)
            return pd.Series(score_with_arrays(bc.value, x))

        return df.withColumn(output_col, _score(F.col(features_col)))

    # -- storage ------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table and parameters as Parquet and JSON under ``path``."""
        spark.createDataFrame(pa.Table.from_pandas(self.nodes, preserve_index=False), NODE_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/nodes")
        spark.createDataFrame([(json.dumps(self.params),)], "params string").coalesce(1) \
            .write.mode("errorifexists").json(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes").toArrow().to_pandas()
        params = json.loads(spark.read.schema("params string").json(f"{path}/params").first()["params"])
        return cls(nodes, params)


def score_with_arrays(a: dict, x: np.ndarray) -> np.ndarray:
    """Anomaly scores of the rows of ``x``, which walk down one tree after another together."""
    rows = len(x)
    values, row = np.ascontiguousarray(x.T).ravel(), np.arange(rows)
    h = np.zeros(rows)
    # Every step writes into the same few arrays, which stay in the processor's cache.
    node, at, right = np.empty(rows, dtype=np.int64), np.empty(rows, dtype=np.int64), np.empty(rows, dtype=bool)
    value, limit = np.empty(rows), np.empty(rows)
    for feat, thr, plen in zip(a["feat"] * rows, a["thr"], a["plen"]):
        node.fill(1)
        for _ in range(a["depth"]):
            feat.take(node, out=at, mode="clip")
            at += row
            values.take(at, out=value, mode="clip")
            thr.take(node, out=limit, mode="clip")
            np.less_equal(value, limit, out=right)
            np.logical_not(right, out=right)
            node += node
            node += right
        h += plen.take(node, out=value, mode="clip")
    c = a["c"] if a["c"] > 0 else 1.0
    return np.power(2.0, -(h / len(a["feat"])) / c)


class IsolationForest:
    """Estimator: ``fit(df)`` over an id column and an array<double> features column."""

    def __init__(self, num_trees: int = 300, max_samples: int = 256, contamination: float = 0.02,
                 seed: int = 42, id_col: str = "session_id", features_col: str = "features"):
        self.num_trees = int(num_trees)
        self.max_samples = int(max_samples)
        self.contamination = float(contamination)
        self.seed = int(seed)
        self.id_col = id_col
        self.features_col = features_col

    def _pool(self, rows: DataFrame, n: int) -> pa.Table:
        """The ``min(n, trees x samples)`` rows with the smallest seeded hash of their id."""
        k = min(n, self.num_trees * self.max_samples)
        h = F.xxhash64(F.lit(self.seed), F.col(self.id_col))
        keyed = rows.select(h.alias("_h"), F.col(self.id_col).alias("_id"), F.col(self.features_col).alias("_x"))
        if k < n:
            # Hash values are uniform over the signed 64-bit range; keep a margin of six
            # standard deviations above the expected count so the k smallest survive the cut.
            q = min(1.0, (k + 6.0 * math.sqrt(k) + 16.0) / n)
            cut = int(-(2 ** 63) + q * (2 ** 64))
            if q < 1.0:
                keyed = keyed.filter(F.col("_h") < F.lit(cut))
        pool = keyed.orderBy("_h", "_id").limit(k).toArrow()
        if pool.num_rows < k:
            pool = rows.select(h.alias("_h"), F.col(self.id_col).alias("_id"), F.col(self.features_col).alias("_x")) \
                .orderBy("_h", "_id").limit(k).toArrow()
        return pool

    def fit(self, df: DataFrame) -> IsolationForestModel:
        spark = df.sparkSession
        rows = df.select(self.id_col, self.features_col)
        n = rows.count()
        if n == 0:
            raise ValueError("cannot fit an isolation forest on no rows")
        pool = self._pool(rows, n)
        psi = min(self.max_samples, n)
        max_depth = int(math.ceil(math.log2(max(psi, 2))))
        x_pool = flat_values(pool["_x"]).astype(float).reshape(pool.num_rows, -1)
        h_pool = pool["_h"].to_numpy().view(np.uint64)
        ids = pool["_id"].to_pandas().astype(str).to_numpy()
        bc = spark.sparkContext.broadcast({"x": x_pool, "h": h_pool, "ids": ids})
        seed, n_samples = self.seed, psi

        def build(batches):
            data = bc.value
            for b in batches:
                out = []
                for t in b["id"].to_numpy():
                    t = int(t)
                    key = _splitmix64(data["h"] ^ _splitmix64(np.full(len(data["h"]), t, dtype=np.uint64)))
                    chosen = np.argsort(key, kind="stable")[:n_samples]
                    chosen = chosen[np.argsort(data["ids"][chosen], kind="stable")]
                    rng = np.random.default_rng([seed, t])
                    for node in grow_tree(data["x"][chosen], rng, max_depth):
                        out.append((t, *node))
                yield pd.DataFrame(out, columns=[f.name for f in NODE_SCHEMA.fields]).astype(
                    {"tree_id": "int32", "node_id": "int32", "feature": "int32", "left": "int32",
                     "right": "int32", "size": "int64", "depth": "int32"})

        parts = max(1, min(self.num_trees, spark.sparkContext.defaultParallelism * 2))
        nodes = spark.range(self.num_trees, numPartitions=parts).mapInPandas(build, NODE_SCHEMA).toArrow().to_pandas()
        bc.unpersist()
        return IsolationForestModel(nodes, {"num_trees": self.num_trees, "sample_size": psi,
                                            "contamination": self.contamination, "seed": self.seed,
                                            "n_train": n})


def fit_detector(rows: DataFrame, num_trees: int = 300, seed: int = 42) -> IsolationForestModel:
    """A forest fitted on ``rows``, with the outlier threshold and the range of their own scores."""
    from trailwatch.operators.ranking import exact_quantile

    detector = IsolationForest(num_trees=num_trees, seed=seed).fit(rows)
    scores = stored(detector.transform(rows).select("session_id", "anomaly_score"), "training-scores")
    span = scores.agg(F.min("anomaly_score").alias("lo"), F.max("anomaly_score").alias("hi")).first()
    threshold = exact_quantile(scores, F.col("anomaly_score"), 1.0 - detector.params["contamination"]).first()["quantile"]
    return detector.with_params(threshold=float(threshold), train_min=float(span["lo"]), train_max=float(span["hi"]))


def risk_from_score(score: Column, lo: Column, hi: Column, clip: bool = False) -> Column:
    """100 x (score - lo) / max(hi - lo, 1e-9), optionally clipped to 0-100."""
    r = F.lit(100.0) * (score - lo) / F.greatest(hi - lo, F.lit(1e-9))
    return F.least(F.greatest(r, F.lit(0.0)), F.lit(100.0)) if clip else r


def risk_over_batch(df: DataFrame, score_col: str = "anomaly_score", output_col: str = "risk_score") -> DataFrame:
    """Rescale a score to 0-100 by the minimum and maximum over the non-null scores of ``df``."""
    from trailwatch.operators.evaluation import attach_one_row

    rng = df.agg(F.min(score_col).alias("_lo"), F.max(score_col).alias("_hi"))
    out = attach_one_row(df, rng)
    return out.withColumn(output_col, risk_from_score(F.col(score_col), F.col("_lo"), F.col("_hi"))) \
        .drop("_lo", "_hi")


def outlier_threshold(train_scores: DataFrame, score_col: str = "anomaly_score",
                      contamination: float = 0.02) -> DataFrame:
    """One row, ``threshold``: the interpolated (1 - contamination) quantile of the training scores."""
    from trailwatch.operators.ranking import exact_quantile

    return exact_quantile(train_scores, F.col(score_col), 1.0 - contamination).select(
        F.col("quantile").alias("threshold"))


def flag_outliers(df: DataFrame, threshold: DataFrame, score_col: str = "anomaly_score") -> DataFrame:
    """Attach ``threshold`` and ``is_outlier`` (1 when the score is strictly above it; NULL scores give 0)."""
    from trailwatch.operators.evaluation import attach_one_row

    out = attach_one_row(df, threshold)
    return out.withColumn("is_outlier", F.coalesce((F.col(score_col) > F.col("threshold")), F.lit(False))
                          .cast("int"))
