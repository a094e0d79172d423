"""Intermediate tables and the fixed-size membership filter that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwatch.session import stored

FILTER_BLOCKS = 1 << 18


def block_of(key: Column, blocks: int = FILTER_BLOCKS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def mask_of(key: Column) -> Column:
    """Four of the 64 bits of a key's block."""
    mixed = F.xxhash64(key, F.lit(1))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(mixed, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return mask


def blocked_filter(keys: DataFrame, key: Column, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Blocked Bloom filter of ``key``: at most ``blocks`` rows of (block, mask), however many keys there are."""
    return (keys.where(key.isNotNull()).groupBy(block_of(key, blocks).alias("filter_block"))
            .agg(F.bit_or(mask_of(key)).alias("filter_mask")))


def possible_members(frame: DataFrame, key: Column, members: DataFrame, blocks: int = FILTER_BLOCKS,
                     others: bool = False) -> DataFrame:
    """Rows of ``frame`` whose key may be in the filter: all true members and a few others.

    With ``others``, the remaining rows instead, of which none is a member.  The
    filter has at most ``blocks`` rows of 12 bytes, so it is safe to broadcast.
    """
    mask = mask_of(key)
    return frame.join(F.broadcast(members), (block_of(key, blocks) == members["filter_block"])
                      & (members["filter_mask"].bitwiseAND(mask) == mask), "left_anti" if others else "left_semi")


def without_ids(frame: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``frame`` without the rows whose id is in ``dropped`` (column doc_id); rows without an id stay.

    Only rows that may be dropped are moved between tasks; the others, texts
    and all, stay where they are read.
    """
    members = stored(blocked_filter(dropped, F.col("doc_id")), "id-filter")
    listed = dropped.select(F.col("doc_id").alias("dropped_id"))
    checked = possible_members(frame, F.col(id_col), members)
    return possible_members(frame, F.col(id_col), members, others=True).union(
        checked.join(listed, checked[id_col] == listed["dropped_id"], "left_anti"))
