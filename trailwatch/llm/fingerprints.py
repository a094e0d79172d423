"""Near duplicates by fingerprints of 64 bits that differ in few bits.

Fingerprints are looked up by their bytes.  Two of them that differ in at most four bits have at
least four of their eight bytes in common, so the index lists
fingerprints under every choice of four bytes and their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trailwatch.llm.graph import components, star_links
from trailwatch.llm.tables import blocked_filter, possible_members, stored

DIFFERENT_BITS, SHARED_BYTES = 4, 4
SHINGLE_WORDS, SEED = 4, 42
#: Comparing a fingerprint with this many others costs about as much as writing its 2,081 neighbours of two bits.
COMPARED = 1_000
_RUN = 1 << 14


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits that are set in over half of the hashes of a text's shingles; 0 for a text without words.

    A-Z are lower-cased, and words are what blanks part.  A shingle is that many words,
    joined by spaces; a text of fewer words is one shingle.  Repeated shingles count each time.
    """
    raw = np.frombuffer(text.lower() + b" ", np.uint8)
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    joined = np.where(gap, np.uint8(32), raw)[~(gap & np.concatenate([[True], gap[:-1]]))]
    ends = np.flatnonzero(joined == 32)
    if not len(ends):
        return 0
    data = joined.tobytes()
    size = min(shingle_words, len(ends))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends) - size + 1]
    ends = ends[size - 1:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), _RUN):
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in zip(
            starts[at:at + _RUN].tolist(), ends[at:at + _RUN].tolist(), strict=True)], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def _marked(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint((text.as_py() or "").encode(), shingle_words) for text in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _alike(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= DIFFERENT_BITS


def leaders(values: np.ndarray) -> np.ndarray:
    """For each of some different fingerprints, the smallest that it reaches among them over others that are alike."""
    order = np.argsort(values)
    rest, found, todo = order, np.empty_like(values), []
    bits = values.view(np.uint64)
    while len(rest) or todo:
        if not todo:
            leader, todo, rest = values[rest[0]], [rest[0]], rest[1:]
        at = todo.pop()
        found[at] = leader
        alike = np.bitwise_count(bits[rest] ^ bits[at]) <= DIFFERENT_BITS
        todo += rest[alike].tolist()
        rest = rest[~alike]
    return found


def fingerprint_links(fingerprints: DataFrame, compared: int = COMPARED) -> DataFrame:
    """(a, b), links that connect all of the different ``fingerprints`` that are alike, directly or through others.

    Lists of up to ``compared`` fingerprints are compared pair by pair, and each fingerprint there gets
    one link, to the smallest that it reaches.  Those in a
    longer list are linked through what lies between them: two fingerprints differ in at
    most four bits exactly when changing up to two bits in each can make them equal.
    So the work for a fingerprint is bounded, however many others are like it.
    """
    places = [sum(0xFF << 8 * place for place in chosen) for chosen in combinations(range(8), SHARED_BYTES)]
    masks = [int(np.array(m, np.uint64).view(np.int64)) for m in places]
    listed = fingerprints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(mask)) for k, mask in enumerate(masks)])).alias("list"))
    lists = stored(listed.groupBy("list").agg(F.count("*").alias("held"), F.min("fingerprint").alias("a"),
                                              F.max("fingerprint").alias("b")).where("held > 1"), "fingerprint-lists")
    pairs = lists.where("held = 2").where(_alike(F.col("a"), F.col("b"))).select("a", "b")

    longer = lists.where("held > 2").select("list", "held")
    members = stored(possible_members(listed, F.col("list"), blocked_filter(longer, F.col("list"))).join(longer, "list"),
                     "listed-fingerprints")

    @F.pandas_udf("array<long>")
    def led(lists: pd.Series) -> pd.Series:
        return lists.map(lambda held: leaders(np.array(held, np.int64)))

    short = members.where(F.col("held") <= compared).groupBy("list").agg(F.collect_list("fingerprint").alias("b"))
    links = F.filter(F.arrays_zip(led("b").alias("a"), "b"), lambda link: link["a"] != link["b"])
    short = short.select(F.explode(links).alias("link")).select("link.*").distinct()

    changes = [0, *(1 << i for i in range(64)), *(1 << i | 1 << j for i, j in combinations(range(64), 2))]
    changes = np.array(changes, np.uint64).view(np.int64).tolist()
    between = members.where(F.col("held") > compared).select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.transform(F.lit(changes), lambda c: F.col("fingerprint").bitwiseXOR(c))).alias("between"))
    firsts = between.groupBy("between").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last")).where(
        "a < last").select("between", "a")
    through = between.join(firsts, "between").groupBy(F.col("fingerprint").alias("node")).agg(F.collect_set("a").alias("near"))
    return pairs.union(short).union(star_links(through))


def fingerprint_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = SHINGLE_WORDS, compared: int = COMPARED) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    Documents whose fingerprints differ in at most four bits are linked; component_id is
    the smallest id that links reach.  A null text counts as empty, and all texts without words are alike.
    Rows that repeat an id are rows of their own.  A row without an id takes part, but names no
    class unless all rows of its class lack one; component_id is then null.  Fingerprints are written as 16 hexadecimal digits.
    """
    marked = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _marked(batches, shingle_words), "doc_id long, fingerprint long"), "fingerprints")
    # Copies meet in one fingerprint, so however many there are, they are compared once.
    firsts = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "different-fingerprints")
    classes = stored(components(fingerprint_links(firsts, compared)).withColumnRenamed("node", "fingerprint"),
                     "fingerprint-classes")
    smallest = classes.join(firsts, "fingerprint").groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    named = firsts.join(classes.join(smallest, "component"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest_id", "first_id").alias("component_id"))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
