"""Corpus jobs over a folder of stored tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm import (exact_duplicates, fill_in_middle, fingerprints, mixing, near_duplicates, nearest_vectors, packing,
                            quality, secrets, toxicity, url_rules)
from trailwatch.llm.token_rollups import TokenRollup, count_tokens
from trailwatch.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-equal documents that each document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"), percent=85)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one to keep."""
    return exact_duplicates.duplicate_groups(table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokeniser, from a new rollup holding the whole table."""
    rollup = TokenRollup(spark, scratch_path(spark, "token-rollup"))
    rollup.commit("documents", upserts=count_tokens(table(spark, folder, "documents")))
    return rollup.totals()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys, long hexadecimal strings and other assigned secrets."""
    return secrets.span_summary(secrets.find_secrets(table(spark, folder, "documents")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a classifier chain fitted on the stored labels."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


#: Hosts and path starts that the crawl allows or blocks.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
               ("org", "/fr/", "allow")]


def crawl_verdicts(spark: SparkSession, folder: str, blocked: DataFrame | None = None) -> DataFrame:
    """Whether each crawled page is allowed or blocked, by the crawl's rules or else by a list of single addresses."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules, blocked=blocked)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, by a model that a third of the documents, drawn by checksum, is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, folder, "labels").where(~held_out)
    return quality.quality_scores(table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which a mixture that reads small sources up to twice takes the documents."""
    return mixing.mix_sources(table(spark, folder, "documents")).select("doc_id", "source", *mixing.ADDED)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document, and the class of documents with fingerprints like it."""
    return fingerprints.fingerprint_classes(table(spark, folder, "documents"))


def middle_last_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for filling in its middle, with digests of the new text and of the one restored from it."""
    cut = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    output, form = F.col("output"), F.col("form")
    prefix, middle, _ = fill_in_middle.parts(output, form)
    moved = form != "plain"
    return cut.select("doc_id", "n", "form", F.when(moved, F.length(prefix)).cast("long").alias("prefix_chars"),
                      F.when(moved, F.length(middle)).cast("long").alias("middle_chars"),
                      F.sha2(output, 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restored(output, form), 256).alias("restored_sha256"))
