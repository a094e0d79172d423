"""Packing tokenised documents into sequences of fixed capacity, planned on a histogram of lengths.

Best fit runs over the counts per length, of which there are no more than the
capacity, and not over documents.  Documents then take the planned places by
their rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trailwatch.llm.tables import stored
from trailwatch.llm.tokens import default_vocabulary, encoding, read_ranks, token_ids

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long")


def best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, as runs of equal places.

    A run (length, first_rank, sequence_id, offset) gives the pieces of ranks
    first_rank, first_rank + 1, ... the same offset in consecutive sequences, up to
    the next run of that length.  Lengths are taken from the longest to the shortest, and each
    piece goes to the open sequence with the least room that holds it.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    runs, opened = [], 0

    def add(left: int, first: int, many: int) -> None:
        if left and many:
            if left not in room:
                rooms.insert(bisect_left(rooms, left), left)
                room[left] = []
            room[left].append((first, many))

    for length in sorted(counts, reverse=True):
        rest, rank = counts[length], 0
        while rest:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                first, many = room[left].pop()
                if not room[left]:
                    del room[left], rooms[at]
            else:
                left, first, many = capacity, opened, -(-rest // (capacity // length))
                opened += many
            each = min(left // length, rest)
            used = min(many, rest // each)
            for k in range(each):
                runs.append((length, rank, first, capacity - left + k * length))
                rank += used
            rest -= each * used
            add(left - each * length, first, used)
            add(left, first + used, many - used)
    return pd.DataFrame(runs, columns=["length", "first_rank", "sequence_id", "offset"], dtype="int64")


def _pieces(batches: Iterator[pa.RecordBatch], ranks: bytes, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, part, seen = encoding(ranks), TaskContext.get().partitionId(), Counter()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = np.append(token_ids(encoder, text.as_py() or ""), 0).astype("<u4")
            n = len(ids)
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
            for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                length = stop - start
                rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:stop]), part, seen[length]))
                seen[length] += 1
        if rows:
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                   vocabulary: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece.

    A document is the ids of its text and then id 0; a null text counts as empty.
    Documents of more than ``capacity`` tokens are cut into pieces of that many,
    of which only the first may be shorter.  Sequences have no gaps.  ids_crc32 is the
    checksum of a piece's ids as little-endian 32-bit integers.  Every row is
    packed, rows that repeat an id or have none too.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary or default_vocabulary()))
    pieces = stored(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        lambda b: _pieces(b, ranks.value, capacity), PIECES), "pieces")

    held = pieces.groupBy("part", "length").agg(F.count("*").alias("held"))
    before = held.select("part", "length", F.coalesce(F.sum("held").over(
        W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in held.groupBy("length").agg(F.sum("held").alias("n")).collect()}
    plan = best_fit(counts, capacity)
    plan = plan.sort_values(["length", "first_rank"])
    # Length above, rank below: one sorted key finds the run of any piece.
    keys = (plan.length.to_numpy() << 48) + plan.first_rank.to_numpy()
    runs = docs.sparkSession.sparkContext.broadcast(
        (keys, plan.first_rank.to_numpy(), plan.sequence_id.to_numpy(), plan.offset.to_numpy()))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, firsts, sequences, offsets = runs.value
        run = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + rank.to_numpy() - firsts[run], "offset": offsets[run]})

    return (pieces.join(before, ["part", "length"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
