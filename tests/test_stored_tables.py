"""Stored tables: reused while they match their input, and laid out so that lookups read little."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from trailwatch.operators import storage
from trailwatch.session import scratch_path
from trailwatch.sources import snapshots as snap
from trailwatch.sources.tables import read_clean_log, read_table


def test_feature_table_is_reused_until_sessions_or_windows_change(spark, data_root):
    log, root = read_clean_log(spark, f"{data_root}/sf0.001").limit(300).cache(), scratch_path(spark, "features")

    def versions(*args):
        storage.build_feature_table(spark, *args)
        return len(snap.snapshots(spark, root))

    assert versions(log, root) == 1
    assert versions(log.orderBy(F.desc("event_id")).repartition(3), root) == 1
    one = F.col("session_id") == log.agg(F.min("session_id")).first()[0]
    assert versions(log.withColumn("event_id", F.when(one, "other").otherwise(F.col("event_id"))), root) == 2
    assert versions(log.where(~one), root) == 3
    assert versions(log.where(~one), root, 86_400) == 4
    log.unpersist()


def test_lookup_of_an_entity_skips_files_of_the_log(spark, sf_dir):
    folder = scratch_path(spark, "tables")
    raw = read_table(spark, sf_dir, "access_events")
    raw.write.parquet(f"{folder}/access_events.parquet")
    # So small a log would otherwise be written as one file.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        log = read_clean_log(spark, folder)
    finally:
        spark.conf.set(merging, before)
    ranges = []
    for path in log.inputFiles():
        footer = pq.ParquetFile(path.removeprefix("file://")).metadata
        column = footer.schema.names.index("entity_id")
        ranges += [(s.min, s.max) for g in range(footer.num_row_groups) for s in [footer.row_group(g).column(column).statistics]]
    quiet = raw.groupBy("entity_id").count().where("entity_id is not null and count < 20").limit(20).collect()
    assert len(ranges) >= 5 and quiet
    assert all(sum(low <= r.entity_id <= high for low, high in ranges) <= 2 for r in quiet)
