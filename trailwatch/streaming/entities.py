"""The entity table that arriving profile changes keep current.

The table is kept in buckets of entities.  A batch of changes rewrites only the
buckets it touches; a list of the current files of every bucket is written last, so
readers see all of a batch or nothing of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailwatch import schemas
from trailwatch.session import stored
from trailwatch.sources import snapshots as snap

BUCKETS = 64
VERSION = ("updated_at", "update_id")
_SCHEMA = T.StructType([*schemas.ENTITY_PROFILES, T.StructField("updated_at", T.TimestampNTZType()),
                        T.StructField("update_id", T.LongType())])


class EntityTable:
    """Profiles by entity, each with the time of the change that it comes from.

    The latest change of an entity wins, by ``updated_at`` and then ``update_id``, in whatever order
    changes arrive.  So applying a batch again, or in parts, gives the same table.
    One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _files(self) -> dict[int, str]:
        """The folder of each bucket: no more rows than buckets."""
        latest = snap.latest_snapshot(self.spark, f"{self.root}/current")
        return {r.bucket: r.path for r in self.spark.read.parquet(latest).collect()} if latest else {}

    def read(self, of: list[int] | None = None) -> DataFrame:
        """The table, or the buckets ``of`` it."""
        paths = [path for bucket, path in self._files().items() if of is None or bucket in of]
        return self.spark.read.schema(_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], _SCHEMA)

    def exists(self) -> bool:
        return bool(self._files())

    def merge(self, changes: DataFrame) -> None:
        """Apply rows of entity_id, the profile fields and, unless they are first profiles, updated_at and update_id."""
        absent = {c: F.lit(None).cast(_SCHEMA[c].dataType) for c in VERSION if c not in changes.columns}
        changes = stored(changes.where("entity_id is not null").withColumns(absent).select(*_SCHEMA.names), "profile-changes")
        bucket = F.pmod(F.xxhash64("entity_id"), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in changes.select(bucket).distinct().collect()]
        if not touched:
            return
        latest = F.max_by(F.struct(*_SCHEMA.names), F.struct(*VERSION)).alias("latest")
        merged = self.read(touched).unionByName(changes).groupBy("entity_id").agg(latest).select("latest.*")
        folder = snap.new_snapshot_path(f"{self.root}/buckets")
        merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        files = self._files() | {b: f"{folder}/bucket={b}" for b in touched}
        self.spark.createDataFrame(sorted(files.items()), "bucket int, path string").coalesce(1).write.parquet(
            snap.new_snapshot_path(f"{self.root}/current"))
