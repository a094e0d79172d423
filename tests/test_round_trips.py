"""Hand-off files read back equal to what was written; ingest and upsert write snapshots and keep keys."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trailwatch import schemas
from trailwatch.operators import storage
from trailwatch.sources import snapshots as snap
from trailwatch.sources.tables import (read_access_log_csv, read_clean_log, read_labels, read_labels_csv,
                                       read_profiles_json, read_table)


def same_rows(a, b):
    """Equal as multisets of rows (compared on the driver; the test tables are small)."""
    cols = a.columns
    ra = sorted(repr(tuple(r)) for r in a.select(*cols).collect())
    rb = sorted(repr(tuple(r)) for r in b.select(*cols).collect())
    return ra == rb


def test_export_round_trip(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="export-")
    log, labels = read_clean_log(spark, sf_dir), read_labels(spark, sf_dir)
    profiles = read_table(spark, sf_dir, "entity_profiles")
    full = storage.export_labelled_dataset(spark, log, labels, profiles, out)
    folder = glob.glob(os.path.join(out, "snapshot-*"))[0]
    back = read_access_log_csv(spark, f"{folder}/log")
    assert same_rows(back, log.select(*schemas.ACCESS_LOG_COLUMNS))
    assert same_rows(read_labels_csv(spark, f"{folder}/labels"),
                     labels.join(log.select("session_id"), "session_id", "left_semi")
                     .select("session_id", "event_id", "entity_id", "label"))
    assert same_rows(read_profiles_json(spark, f"{folder}/profiles"), profiles)
    sample = read_access_log_csv(spark, f"{folder}/sample")
    assert sample.count() == 200
    assert same_rows(sample, log.select(*schemas.ACCESS_LOG_COLUMNS).orderBy("session_id").limit(200))
    assert full.count() == log.count()


def test_ingest_reset_and_append(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="ingest-")
    raw = read_table(spark, sf_dir, "access_events")
    stored = storage.ingest_access_log(spark, raw, root)
    assert stored.count() == read_clean_log(spark, sf_dir).count()
    assert stored.groupBy("session_id").count().filter("count > 1").count() == 0
    q = spark.read.parquet(snap.latest_snapshot(spark, f"{root}/quarantine"))
    assert q.count() == raw.filter(F.col("entity_id").isNull() | F.col("timestamp").isNull()
                                   | F.col("source_ip").isNull()).count()
    with pytest.raises(storage.DuplicateKeyError):
        storage.ingest_access_log(spark, raw, root, mode=storage.APPEND)
    again = storage.ingest_access_log(spark, raw, root, mode=storage.RESET)
    assert same_rows(again, stored)
    assert len(snap.snapshots(spark, f"{root}/events")) == 2


def test_upsert_is_idempotent(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="upsert-")
    profiles = read_table(spark, sf_dir, "entity_profiles")
    updates = read_table(spark, sf_dir, "profile_updates")
    log = read_clean_log(spark, sf_dir)
    once = storage.upsert_entity_profiles(spark, profiles, updates, log, root)
    twice = storage.upsert_entity_profiles(spark, once.select("entity_id", *schemas.PROFILE_COLUMNS), updates,
                                           log, root)
    assert same_rows(once, twice)
    ids = profiles.select("entity_id").union(updates.select("entity_id")).distinct()
    assert once.count() == ids.count()
