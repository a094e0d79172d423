"""Toxic documents by a chain of linear classifiers, from mild to general.

Labels say only whether a document is toxic.  The chain first predicts how
strongly it is worded, in levels drawn from the labelled rows themselves, and each
later classifier also sees the probabilities of those before it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwatch.llm.tables import stored

LABELLED_ROWS, TERMS, FOLDS = 12_000, 200, 3
#: Categories in the order of the chain: a toxic document with this many marked terms at least, whatever its length.
CATEGORIES = {"severe": 4, "repeated": 2, "toxic": 0}
_WORD = re.compile(r"[^\W\d_]+")


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method with a ridge penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = linear_probability(x, weights)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def linear_probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))


def fit_chain(x: np.ndarray, categories: np.ndarray, folds: int = FOLDS, penalty: float = 0.1) -> list[np.ndarray]:
    """One classifier per column of ``categories``.

    While fitting, a later classifier sees what earlier ones predict for rows
    left out of their training, as it will see predictions for new rows.
    """
    fold = np.arange(len(x)) % folds
    chain = []
    for y in categories.T:
        chain.append(fit_linear(x, y, penalty))
        unseen = np.zeros(len(x))
        for k in range(folds):
            out = fold == k
            weights = fit_linear(x[~out], y[~out], penalty)
            unseen[out] = linear_probability(np.column_stack([x[out], np.ones(out.sum())]), weights)
        x = np.column_stack([x, unseen])
    return chain


def chain_probabilities(x: np.ndarray, chain: list[np.ndarray]) -> np.ndarray:
    found = []
    for weights in chain:
        p = linear_probability(np.column_stack([x, np.ones(len(x))]), weights)
        found.append(p)
        x = np.column_stack([x, p])
    return np.column_stack(found)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [sorted(set(_WORD.findall((text.as_py() or "").lower()))) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(words, pa.list_(pa.string()))],
                                         ["doc_id", "toxic", "words"])


def toxicity_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", labelled_rows: int = LABELLED_ROWS,
                    terms: int = TERMS) -> Callable[[Column], Column]:
    """A function from a text column to a struct of the probabilities of ``CATEGORIES``.

    The classifiers are fitted on at most ``labelled_rows`` labelled documents,
    those of smallest hash of their id.  They see which of up to ``terms`` words
    occur in a document, chosen there as words that mark toxic documents.
    Documents are scored by all their words.  A null text counts as empty.
    Without labelled documents of both kinds all probabilities are 0.
    """
    sample = (labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # The sample has a fixed number of rows of two numbers, so it is safe to broadcast.
    known = stored(source.join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text").mapInArrow(
        _words, "doc_id long, toxic int, words array<string>"), "labelled-words")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    vocabulary, chain = _fit_on(known, counts, terms) if len(counts) == 2 else ([], [])

    @F.arrow_udf(", ".join(f"{c} double" for c in CATEGORIES))
    def score(texts: pa.Array) -> pa.Array:
        index = {term: k for k, term in enumerate(vocabulary)}
        x = np.zeros((len(texts), len(index)), np.float32)
        for i, text in enumerate(texts):
            for word in index.keys() & set(_WORD.findall((text.as_py() or "").lower())):
                x[i, index[word]] = 1
        found = chain_probabilities(x, chain) if chain else np.zeros((len(x), len(CATEGORIES)))
        return pa.StructArray.from_arrays(list(map(pa.array, np.ascontiguousarray(found.T))), list(CATEGORIES))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   **settings) -> DataFrame:
    """(doc_id, severe, repeated, toxic, is_toxic) for every row: probabilities, and whether toxic reaches 0.5.

    ``settings`` are those of ``toxicity_scorer``.
    """
    score = toxicity_scorer(docs, labels, id_col, text_col, **settings)
    return (docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("found"))
            .select("doc_id", "found.*").withColumn("is_toxic", F.col("toxic") >= 0.5))


def _fit_on(known: DataFrame, counts: dict[int, int], terms: int) -> tuple[list[str], list[np.ndarray]]:
    """The chosen words and the chain, from the labelled documents; only words that may be chosen reach the driver."""
    in_clean = F.col("documents") - F.col("in_toxic")
    # How much likelier a word is in a toxic document, less two standard errors, so rare words need clear evidence.
    surely = (F.log((F.col("in_toxic") + 0.5) / counts[1]) - F.log((in_clean + 0.5) / counts[0])
              - 2 * F.sqrt(1 / (F.col("in_toxic") + 0.5) + 1 / (in_clean + 0.5)))
    candidates = [r.word for r in known.select("toxic", F.explode("words").alias("word")).groupBy("word")
                  .agg(F.count("*").alias("documents"), F.sum("toxic").alias("in_toxic"))
                  .select("word", surely.alias("surely")).where("surely > 0").orderBy(F.desc("surely"), "word")
                  .limit(10 * terms).collect()]
    found = F.array_intersect("words", F.array(*map(F.lit, candidates)).cast("array<string>"))
    rows = known.select("doc_id", "toxic", found.alias("words")).orderBy("doc_id", "toxic").collect()
    index = {word: k for k, word in enumerate(candidates)}
    x = np.zeros((len(rows), len(index)), np.float32)
    for i, row in enumerate(rows):
        x[i, [index[w] for w in row.words]] = 1
    toxic = np.array([r.toxic for r in rows], bool)
    chosen = choose_terms(x[toxic], x[~toxic].sum(axis=0), terms)
    x = x[:, chosen].astype(np.float64)
    marked = x.sum(axis=1)
    y = np.column_stack([toxic & (marked >= least) for least in CATEGORIES.values()]).astype(np.float64)
    return [candidates[k] for k in chosen], fit_chain(x, y)


def choose_terms(toxic: np.ndarray, clean_counts: np.ndarray, terms: int) -> list[int]:
    """Terms (columns) that together cover the toxic documents (rows).

    A document counts for less with each chosen term that it holds, so many
    copies of one document do not fill the vocabulary with its words.
    """
    weight, chosen = np.ones(len(toxic)), []
    gain = weight @ toxic - clean_counts
    while len(chosen) < terms and len(gain) and gain.max() >= 1:
        best = int(gain.argmax())
        chosen.append(best)
        weight *= np.where(toxic[:, best] > 0, 0.6, 1.0)
        gain = weight @ toxic - clean_counts
        gain[chosen] = 0
    return chosen
