"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two signature values, its
smallest and its largest, so half as many permutations are evaluated as with
minimum hashing alone.  Bands of signature values propose which documents may
be alike; the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwatch.llm.graph import components, star_links
from trailwatch.llm.shingles import shingle_sets
from trailwatch.llm.tables import blocked_filter, possible_members, stored

BANDS, ROWS = 36, 7
BLOCK_DOCUMENTS = 400
_SEED = 20_011


def min_max_signatures(sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """For each non-empty set, the smallest value under every permutation, then the largest."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begins = np.cumsum([0] + [len(s) for s in sets[:-1]])
    factors, shifts = np.random.default_rng(_SEED).integers(0, 1 << 32, (2, permutations), dtype=np.uint32)
    out = np.empty((2 * permutations, len(sets)), np.uint32)
    for k, (factor, shift) in enumerate(zip(factors | np.uint32(1), shifts, strict=True)):
        turned = values * factor + shift
        out[k] = np.minimum.reduceat(turned, begins)
        out[permutations + k] = np.maximum.reduceat(turned, begins)
    return out.T


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per document and band; band j takes the values j, j + bands, j + 2 * bands and so on."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    for r in range(rows):
        keys = (keys ^ signatures[:, r * bands:(r + 1) * bands]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch], shingle_words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 250):
            texts = batch.column(1).slice(at, 250).cast(pa.binary()).to_pylist()
            sets = shingle_sets([t or b"" for t in texts], shingle_words)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys, digests = [None] * len(sets), [None] * len(sets)
            if full:
                found = band_keys(min_max_signatures([sets[i] for i in full], -(-bands * rows // 2)), bands, rows)
                for i, own in zip(full, found, strict=True):
                    s = sets[i]
                    keys[i] = own
                    digests[i] = np.array([len(s), s.sum(), (s * (s >> np.uint64(7) | np.uint64(1))).sum()],
                                          np.uint64).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, 250), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same_set", "bands"])


def _links_in_block(rows: pd.DataFrame, shingle_words: int, percent: int) -> pd.DataFrame:
    """Links that connect the documents of a block as all links of the block would: no more than documents."""
    rows = rows.sort_values("doc_id", ignore_index=True)
    sets = shingle_sets([t or b"" for t in rows.text], shingle_words)
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    begins = np.cumsum(sizes) - sizes
    crossing = (rows.left_block != rows.right_block).iloc[0]
    side = rows.block.to_numpy()
    group, ids, links = np.arange(len(rows)), rows.doc_id.to_numpy(), []
    marked = np.zeros(codes.max() + 1, bool)
    for i in range(len(rows)):
        own = codes[begins[i]:begins[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes], begins, dtype=np.int64)
        marked[own] = False
        alike = 100 * shared >= percent * (sizes + sizes[i] - shared)
        if crossing:
            alike &= side != side[i]
        others, first = np.unique(group[alike], return_index=True)
        for other, j in zip(others, np.flatnonzero(alike)[first], strict=True):
            if other != group[i]:
                links.append((ids[i], ids[j]))
                group[group == other] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                           shingle_words: int = 5, bands: int = BANDS, rows: int = ROWS,
                           block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when their shingle sets share at least ``percent`` of
    their union; component_id is the smallest id that links reach, and the
    document with that id is kept.  Documents without words are linked with
    nothing.  Rows without an id are left out; rows that repeat an id should be
    exact repeats, and each gives a row.

    1. Documents with equal shingle sets collapse to the one of smallest id.
    2. Documents that share a band of their signature form families.  With 36
       bands of 7 values, a pair at 80 % is missed about twice in 10,000 cases,
       a pair at 85 % about once in a million.
    3. In each family all sets are compared in full.  A large family is cut into
       blocks of ``block_documents``, and a task compares two blocks, so no task
       holds a whole family.  A task returns only links that join something new.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.col(text_col).alias("text")).where("doc_id is not null")
    signed = stored(source.mapInArrow(lambda b: _signed(b, shingle_words, bands, rows),
                                      "doc_id long, n_shingles long, same_set binary, bands array<long>"), "signatures")
    firsts = stored(signed.where("n_shingles > 0").groupBy("same_set")
                    .agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("same_set", "first.*"), "first-of-set")

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    families = components(star_links(banded.join(shared.select("band", "a"), "band")
                                     .groupBy(F.col("doc_id").alias("node")).agg(F.collect_set("a").alias("near"))))

    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / block_documents).cast("int").alias("blocks"))
    members = stored(families.join(sizes, "component").select(
        F.col("node").alias("doc_id"), "component", "blocks",
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")), "family-members")
    texts = possible_members(source, F.col("doc_id"), blocked_filter(members, F.col("doc_id")))
    placed = (texts.dropDuplicates(["doc_id"]).join(members, "doc_id")
              .select("doc_id", F.col("text").cast("binary").alias("text"), "component", "block",
                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .withColumn("left_block", F.least("block", "other"))
              .withColumn("right_block", F.greatest("block", "other")).drop("other"))
    links = placed.groupBy("component", "left_block", "right_block").applyInPandas(
        lambda block: _links_in_block(block, shingle_words, percent), "a long, b long")

    classes = components(links).select(F.col("node").alias("first_id"), "component")
    by_set = firsts.select("same_set", F.col("doc_id").alias("first_id")).join(classes, "first_id", "left").select(
        "same_set", F.coalesce("component", "first_id").alias("component"))
    return (signed.select("doc_id", "n_shingles", "same_set").join(by_set, "same_set", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
