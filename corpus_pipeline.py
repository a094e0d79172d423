"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage before
it kept, and ``folder`` holds the other stored tables.  All but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.exact_duplicates import duplicate_groups
from trailwatch.llm.mixing import mix_sources
from trailwatch.llm.near_duplicates import near_duplicate_classes
from trailwatch.llm.packing import pack_documents
from trailwatch.llm.tables import stored, without_ids
from trailwatch.llm.toxicity import toxicity_scorer

#: Documents per batch handed to Python.  Texts are long, and Spark's default of 10,000 makes batches of many megabytes.
BATCH_DOCUMENTS = 1_000


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the stored labels, does not find toxic."""
    _small_batches(spark)
    toxicity = toxicity_scorer(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity(F.col("text"))["toxic"] < 0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, letter case aside: the one with the largest id."""
    dropped = stored(duplicate_groups(docs).where("not kept").select("doc_id"), "exact-duplicates")
    return without_ids(docs, "doc_id", dropped)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles: the one with the smallest id."""
    _small_batches(spark)
    dropped = stored(near_duplicate_classes(docs).where("not kept").select("doc_id"), "near-duplicates")
    return without_ids(docs, "doc_id", dropped)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and those of small sources up to twice, in the order in which the mixture reads them."""
    return mix_sources(docs).orderBy("mix_block", "mix_order").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, or piece of it, in sequences of 2048 tokens."""
    _small_batches(spark)
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("exact duplicates", drop_exact_duplicates),
          ("near duplicates", drop_near_duplicates), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
