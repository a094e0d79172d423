"""Document quality by regularised quadratic discriminant analysis of text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwatch.llm.tables import stored
from trailwatch.llm.text_statistics import STATISTICS, statistics

SHRINKAGE = 0.05


@dataclass(frozen=True)
class Discriminant:
    """Per class its mean, the inverse Cholesky factor of its covariance, and the constant of its log density."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1, from the difference of the log densities."""
        log_density = [c - 0.5 * np.square((x - m) @ f.T).sum(axis=1)
                       for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def fit_discriminant(sums: dict[int, np.ndarray], shrinkage: float = SHRINKAGE) -> Discriminant:
    """From each class's sums of products of (1, statistics): count, sums and second moments.

    Each covariance is shrunk towards its own variances and, by the same share,
    towards the covariance of all rows, which keeps small classes well defined.
    """
    size = len(next(iter(sums.values()))) - 1
    pooled = sum(sums.values(), np.zeros((size + 1, size + 1)))
    total = pooled[0, 0]
    spread = pooled[1:, 1:] / total - np.outer(pooled[0, 1:], pooled[0, 1:]) / total ** 2
    floor = np.diag(np.diag(spread) * 1e-3 + 1e-6)
    means, factors, constants = [], [], []
    for label in (0, 1):
        moments = sums[label]
        n = moments[0, 0]
        mean = moments[0, 1:] / n
        own = moments[1:, 1:] / n - np.outer(mean, mean)
        own = (1 - 2 * shrinkage) * own + shrinkage * np.diag(np.diag(own)) + shrinkage * spread + floor
        factor = np.linalg.cholesky(own)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        constants.append(np.log(n / total) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sums of products that a task has seen, per class, as rows of (label, cell, value)."""
    sums = {}
    for batch in batches:
        x = np.column_stack([np.ones(len(batch)), np.array(batch.statistics.to_list()).reshape(-1, len(STATISTICS))])
        for label in (0, 1):
            own = x[batch.label.to_numpy() == label]
            sums[label] = sums.get(label, 0) + own.T @ own
    for label, moments in sums.items():
        yield pd.DataFrame({"label": label, "cell": np.arange(moments.size), "value": moments.ravel()})


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", shrinkage: float = SHRINKAGE) -> DataFrame:
    """(doc_id, score, predicted) for every row: the probability that a document is of good quality.

    ``labels`` has one row per labelled document, 1 for good and 0 for poor;
    other values are ignored.  All of them are used, as sums made in the tasks.
    Without labels of both classes every score is 0.5.
    A null text counts as empty.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                texts = batch.column(1).slice(at, 250).cast(pa.binary()).to_pylist()
                found = pa.array(list(statistics([t or b"" for t in texts])), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 250), found], ["doc_id", "statistics"])

    rows = stored(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        described, "doc_id long, statistics array<double>"), "text-statistics")
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    sums = {}
    for r in (rows.join(known, "doc_id").select("statistics", "label")
              .mapInPandas(_moments, "label int, cell int, value double")
              .groupBy("label", "cell").agg(F.sum("value").alias("value")).collect()):
        sums.setdefault(r.label, np.zeros((len(STATISTICS) + 1) ** 2))[r.cell] = r.value
    sums = {k: v.reshape(len(STATISTICS) + 1, -1) for k, v in sums.items() if v[0]}
    if len(sums) < 2:
        return rows.select("doc_id", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    model = fit_discriminant(sums, shrinkage)

    @F.pandas_udf("double")
    def score(found: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(found.to_list()).reshape(-1, len(STATISTICS))))

    return rows.select("doc_id", score("statistics").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
