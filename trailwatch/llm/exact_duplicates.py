"""Exact duplicates by grouping equal texts.

Grouping compares the texts.  Its results are stored in buckets of an extendible
hash, where different texts with one key are chained, and looked up by key.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trailwatch.llm.tables import stored

BUCKET_TEXTS = 25_000


def same_case(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def bucket_directory(entries: DataFrame, bucket_texts: int) -> tuple[DataFrame, int]:
    """The bucket of every cell, and the number of leading key bits that name a cell.

    A bucket covers all keys that share its leading bits.  It starts with all
    keys, and while it holds more than ``bucket_texts`` texts it is split by one
    more bit.  Keys are hashes, so sizes even out; two bits beyond the even
    split are enough unless many texts share one key, which no split parts.
    """
    depth = 2
    total = entries.count()
    while bucket_texts << (depth - 2) < total:
        depth += 1
    cells = entries.groupBy(F.shiftrightunsigned("key", 64 - depth).cast("int").alias("cell")).agg(
        F.count("*").alias("texts"))
    bucket = F.concat_ws("-", F.lit(depth), "cell")
    for bits in range(depth - 1, max(depth - 5, -1), -1):
        prefix = F.shiftright("cell", depth - bits)
        held = F.sum("texts").over(W.partitionBy(prefix))
        bucket = F.when(held <= bucket_texts, F.concat_ws("-", F.lit(bits), prefix)).otherwise(bucket)
    return cells.select("cell", bucket.alias("bucket")), depth


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_bits: int = 64,
                bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Index of all different texts: (bucket, key, chain), one row per key.

    Texts are grouped by key and compared as a whole, after every task has
    merged its own copies.  Different texts with one key are chained in its row,
    each with text_sha256, keep_id (largest id) and group_size.  ``key_bits``
    below 64 makes such collisions likely, for tests.
    """
    text = same_case(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), index_key(text, key_bits).alias("key"))
    entries = stored(texts.groupBy("key", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                     .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "texts")
    directory, depth = bucket_directory(entries, bucket_texts)
    owned = (entries.withColumn("cell", F.shiftrightunsigned("key", 64 - depth).cast("int"))
             .join(directory, "cell").repartition("bucket"))
    return stored(owned.groupBy("bucket", "key").agg(
        F.collect_list(F.struct("text_sha256", "keep_id", "group_size")).alias("chain")), "text-index")


def index_key(text: Column, key_bits: int) -> Column:
    return F.call_function("shiftleft", F.shiftrightunsigned(F.xxhash64(text), 64 - key_bits), F.lit(64 - key_bits))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_bits: int = 64,
                     bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z only; a null
    text counts as empty.  The row with the largest id of each group is kept; rows
    that repeat that id are all marked as kept.  A null id is smaller than any other.
    """
    index = build_index(docs, id_col, text_col, key_bits, bucket_texts)
    text = same_case(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), index_key(text, key_bits).alias("key"),
                       F.sha2(text, 256).alias("digest"))
    found = rows.join(index.select("key", "chain"), "key").select(
        "doc_id", F.filter("chain", lambda e: e.text_sha256 == F.col("digest"))[0].alias("found"))
    return found.select("doc_id", "found.keep_id", "found.group_size",
                        F.col("doc_id").eqNullSafe(F.col("found.keep_id")).alias("kept"), "found.text_sha256")
