"""Nearest neighbours by inner product, searched in balanced posting lists.

Vectors are listed under their nearest centroids.  One that lies between
several clusters is listed in each of them, so a query finds it from either
side.  A query reads a fixed number of lists, fewer if the further ones are much more distant than its
closest one, and more only until they hold enough vectors.  So the work of a query
does not grow with the number of lists.  Both compare themselves with every centroid, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trailwatch.llm.tables import stored

LIST_VECTORS, MAX_LISTS, SAMPLED_VECTORS = 5_000, 4_096, 20_000
#: A vector is listed twice when its second list is hardly further away, and a query reads at most eight lists.
COPIES, COPY_RATIO, SEARCHED_LISTS, SEARCH_RATIO = 2, 1.005, 8, 1.15
BLOCK_VECTORS, BLOCK_QUERIES = 8_000, 4_000


def nearest_centroids(x: np.ndarray, centroids: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` closest centroids of each row, or all if there are fewer, and their distances, closest first."""
    middle = centroids.mean(axis=0)  # taken off, so that small differences of long vectors are not rounded away
    x, centroids = x - middle, centroids - middle
    squared = np.square(x).sum(axis=1)[:, None] + np.square(centroids).sum(axis=1) - 2 * (x @ centroids.T)
    near = np.argpartition(squared, wanted - 1, axis=1)[:, :wanted] if wanted < len(centroids) else np.tile(
        np.arange(len(centroids)), (len(x), 1))
    squared = np.take_along_axis(squared, near, axis=1)
    order = np.argsort(squared, axis=1, kind="stable")
    return (np.take_along_axis(near, order, axis=1),
            np.sqrt(np.maximum(0, np.take_along_axis(squared, order, axis=1))))


def fit_centroids(sample: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """Centres of clusters of about equal size, made by halving the largest cluster again and again.

    A cluster is cut at the median along its widest direction.  Clusters of equal vectors are not cut.
    """
    rng = np.random.default_rng(seed)
    clusters = [sample]
    while len(clusters) < lists:
        clusters.sort(key=len)
        own = clusters.pop()
        spread = own - own.mean(axis=0)
        axis = rng.normal(size=own.shape[1])
        for _ in range(8):
            axis = spread.T @ (spread @ axis)
            axis /= np.linalg.norm(axis) or 1
        order = np.argsort(spread @ axis, kind="stable")
        half = len(order) // 2
        if not half or np.ptp(own, axis=0).max() == 0:
            clusters.append(own)
            break
        clusters += [own[order[:half]], own[order[half:]]]
    return np.unique(np.array([c.mean(axis=0) for c in clusters]), axis=0)


def _listed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, longest: float, wanted: int, ratio: float,
            held: np.ndarray | None = None, least: int = 0) -> Iterator[pa.RecordBatch]:
    """The lists that hold a vector, or that a query reads: of the ``wanted`` closest, those up to ``ratio`` times as far as the first.

    Queries are told how many vectors each list is the closest of (``held``), and
    read further lists until these numbers add up to ``least``.

    Vectors get one more component that makes all of them equally long; the
    closest of them by distance are then those of the largest inner product.
    """
    is_query = held is not None
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            x = np.array(part.column(1).to_pylist(), np.float64)
            length = np.linalg.norm(x, axis=1)
            if is_query:
                lifted = np.column_stack([x * (longest / length)[:, None], np.zeros(len(x))])
            else:
                lifted = np.column_stack([x, np.sqrt(np.maximum(0, longest ** 2 - length ** 2))])
            near, distance = nearest_centroids(lifted, centroids, len(centroids) if is_query else wanted)
            taken = distance <= ratio * distance[:, :1]
            if is_query:
                taken[:, wanted:] = False
                taken |= np.cumsum(held[near], axis=1) - held[near] < least
            of = pa.array(np.nonzero(taken)[0])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(of), part.column(1).take(of), pa.array(near[taken], pa.int32()),
                 pa.array(np.full(len(of), is_query)), pa.array(np.nonzero(taken)[1] == 0)],
                ["vec_id", "vector", "list", "is_query", "is_closest"])


def _best_in_block(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    queries, held = rows[rows.is_query], rows[~rows.is_query].sort_values("vec_id")
    if queries.empty or held.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    ids, found = held.vec_id.to_numpy(), []
    x = np.array(held.vector.to_list(), np.float64)
    for at in range(0, len(queries), 256):
        some = np.array(queries.vector.iloc[at:at + 256].to_list(), np.float64)
        for query_id, query, row in zip(queries.vec_id.iloc[at:at + 256], some, some @ x.T, strict=True):
            row[ids == query_id] = -np.inf
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            best = np.flatnonzero((row >= least - 1e-9 * abs(least)) & np.isfinite(row)) if np.isfinite(
                least) else np.flatnonzero(np.isfinite(row))
            # Summed again one by one, so that equal vectors have equal scores.
            scores = (x[best] * query).sum(axis=1)
            first = np.argsort(-scores, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best[first]], "score": scores[first]}))
    return pd.concat(found, ignore_index=True)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    list_vectors: int = LIST_VECTORS, max_lists: int = MAX_LISTS,
                    sampled_vectors: int = SAMPLED_VECTORS, copies: int = COPIES, copy_ratio: float = COPY_RATIO,
                    searched_lists: int = SEARCHED_LISTS, search_ratio: float = SEARCH_RATIO) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the ``k`` nearest others found.

    Score is the inner product in double precision; ties go to the smaller id.
    Vectors all have one length.  Those that are null, zero, or hold a null or
    a value that is not finite take no part, and neither do rows without an id.

    Centroids are fitted on ``sampled_vectors`` vectors of smallest hash of their id; all
    vectors are listed.  Of equal vectors only the first k + 1 ids can be among
    anyone's nearest, so only these are listed.  Lists and their queries are
    searched in blocks, so a long list is shared by several tasks.
    """
    usable = F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.col("vec_id").isNotNull() & usable)
    rows = rows.dropDuplicates(["vec_id"])
    turn = F.row_number().over(W.partitionBy("vector").orderBy("vec_id"))
    listed = rows.withColumn("turn", turn).where(F.col("turn") <= k + 1).drop("turn")
    asked = rows.where("is_query")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double")))
    many, longest = rows.agg(F.count("*"), F.max(length)).first()
    if not many:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r.vector for r in listed.orderBy(F.xxhash64("vec_id")).limit(sampled_vectors)
                       .select("vector").collect()], np.float64)
    lifted = np.column_stack([sample, np.sqrt(np.maximum(0, longest ** 2 - np.square(sample).sum(axis=1)))])
    centroids = vectors.sparkSession.sparkContext.broadcast(
        fit_centroids(lifted, max(1, min(max_lists, many // list_vectors))))

    def lists(frame: DataFrame, wanted: int, ratio: float, *enough) -> DataFrame:
        return frame.select("vec_id", F.col("vector").cast("array<double>")).mapInArrow(
            lambda b: _listed(b, centroids.value, longest, wanted, ratio, *enough),
            "vec_id long, vector array<double>, list int, is_query boolean, is_closest boolean")

    filed = stored(lists(listed, copies, copy_ratio), "posting-lists")
    held = np.zeros(len(centroids.value), np.int64)
    for row in filed.where("is_closest").groupBy("list").count().collect():  # a row per list, so max_lists at most
        held[row["list"]] = row["count"]
    placed = filed.union(stored(lists(asked, searched_lists, search_ratio, held, k + 1), "query-lists"))
    sizes = placed.groupBy("list").agg(
        F.ceil(F.count_if(~F.col("is_query")) / BLOCK_VECTORS).cast("int").alias("vector_blocks"),
        F.ceil(F.count_if("is_query") / BLOCK_QUERIES).cast("int").alias("query_blocks")).where(
        "vector_blocks > 0 and query_blocks > 0")
    own, other = (F.when(F.col("is_query"), a).otherwise(b) for a, b in (
        (F.col("query_blocks"), F.col("vector_blocks")), (F.col("vector_blocks"), F.col("query_blocks"))))
    blocks = (placed.join(F.broadcast(sizes), "list")  # a row per list, so max_lists at most
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), own).cast("int"))
              .withColumn("across", F.explode(F.sequence(F.lit(0), other - 1)))
              .withColumn("vector_block", F.when(F.col("is_query"), F.col("across")).otherwise(F.col("block")))
              .withColumn("query_block", F.when(F.col("is_query"), F.col("block")).otherwise(F.col("across"))))
    found = blocks.select("list", "vector_block", "query_block", "vec_id", "vector", "is_query").groupBy(
        "list", "vector_block", "query_block").applyInPandas(
        lambda block: _best_in_block(block, k), "query_id long, vec_id long, score double")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
