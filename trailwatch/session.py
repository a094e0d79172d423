"""Spark session defaults and the shared scratch location for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "trailwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and Arrow enabled."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Rows of the log that a task can sort with all their columns in a few hundred megabytes.
ROWS_PER_TASK = 250_000


def parts_for(spark: SparkSession, rows: int) -> int | None:
    """Among how many tasks to deal out ``rows`` so that each sorts its share in memory.

    None where the session's own number of partitions is enough, which Spark may then lower for small tables.
    """
    parts = -(-rows // ROWS_PER_TASK)
    return parts if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(frame: DataFrame, parts: int | None, *columns: str) -> DataFrame:
    """``frame`` dealt out by ``columns`` among ``parts`` tasks, or as it is where no number is given."""
    return frame.repartition(parts, *columns) if parts else frame


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also set as the checkpoint folder.

    On a cluster the setting must name shared storage.  Only a local-mode
    session without the setting gets a private folder, made once per application
    (the setting itself cannot change on a running session).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        app = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.setdefault(app, tempfile.mkdtemp(prefix="trailwatch-ckpt-"))
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one written table."""
    return f"{checkpoint_root(spark)}/trailwatch/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once under the checkpoint root and read back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def work_root(spark: SparkSession, base_dir: str) -> str:
    """Where derived tables and models of one input folder are kept, under the checkpoint folder."""
    digest = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/trailwatch/{digest}"
