"""Versioned table folders: every write is a new snapshot, readers take the latest.

A table root holds ``snapshot-<millis>-<id>`` folders.  Replacing a table writes
a new snapshot instead of deleting the old one, so a failed or concurrent run
never leaves a reader without a complete table, and nothing the caller pointed
at is ever removed.  Paths go through Hadoop's FileSystem, so roots may live on
any store Spark can write.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PREFIX = "snapshot-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def snapshots(spark: SparkSession, root: str, prefix: str = PREFIX, start: str = "") -> list[str]:
    """Complete snapshots under ``root`` (those with a ``_SUCCESS`` marker), oldest first.

    ``prefix`` leaves out folders of other names, and ``start`` those that sort before it, before their markers are looked up.
    """
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()
                   and s.getPath().getName().startswith(prefix) and s.getPath().getName() >= start)
    out = []
    for n in names:
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{n}/_SUCCESS")
        if fs.exists(marker):
            out.append(f"{root.rstrip('/')}/{n}")
    return out


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    found = snapshots(spark, root)
    return found[-1] if found else None


def new_snapshot_path(root: str) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def batch_prefix(batch_id: int) -> str:
    """How the snapshots of one micro-batch are named; the names sort by batch."""
    return f"{PREFIX}{batch_id:012d}"


def batch_of(path: str) -> int:
    """The micro-batch that a snapshot named by :func:`batch_prefix` belongs to."""
    return int(path.rsplit("/", 1)[1].removeprefix(PREFIX).split("-")[0])


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    total = 0
    for path in paths:
        fs, p = _fs(spark, path)
        total += fs.getContentSummary(p).getLength()
    return total


def store_batch(frame: DataFrame, root: str, batch_id: int) -> tuple[str, bool]:
    """The snapshot that holds ``frame`` for a micro-batch, and whether this call wrote it.

    A batch that is replayed after a stop finds what it completed before and writes only the rest.
    """
    done = snapshots(frame.sparkSession, root, batch_prefix(batch_id))
    if done:
        return done[0], False
    path = f"{root.rstrip('/')}/{batch_prefix(batch_id)}-{uuid.uuid4().hex[:8]}"
    frame.write.mode("errorifexists").parquet(path)
    return path, True


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All that micro-batches stored under ``root``, as the columns of ``schema``."""
    paths = snapshots(spark, root)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a snapshot that the calling run has written itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
