"""Profile changes in any order and division give one entity table; hand-off files keep every value."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from trailwatch import schemas
from trailwatch.operators import storage
from trailwatch.session import scratch_path
from trailwatch.sources.tables import read_table, write_csv
from trailwatch.streaming.entities import EntityTable


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, sf_dir):
    table = EntityTable(spark, scratch_path(spark, "buckets"), buckets=8)
    profiles = read_table(spark, sf_dir, "entity_profiles")
    table.merge(profiles)
    before = table._files()
    change = profiles.limit(1).withColumns({"role_sensitivity": F.lit("new"), "update_id": F.lit(1).cast("long"),
                                            "updated_at": F.lit(dt.datetime(2026, 3, 9)).cast("timestamp_ntz")})
    table.merge(change)
    after = table._files()
    assert sum(before[b] != after[b] for b in before) == 1
    assert table.read().where("role_sensitivity = 'new'").count() == 1 and table.read().count() == profiles.count()
    table.merge(change.withColumns({"role_sensitivity": F.lit("older"), "update_id": F.lit(0).cast("long")}))
    assert table.read().where("role_sensitivity = 'new'").count() == 1


@pytest.mark.parametrize("text", ["", " a b\t", 'say "hi", \\ and \\" end"', "two\nlines\r\nand\rmore", "é ,;|", None, "null", '""', "\\N"])
def test_handoff_files_keep_every_value(spark, sf_dir, text):
    files = scratch_path(spark, "files")
    log = read_table(spark, sf_dir, "access_events").limit(3).withColumns({
        "command_sequence": F.lit(text).cast("string"), "geo_city": F.lit(text).cast("string"),
        "geo_lat": F.lit(0.1 + 0.2), "auth_result": F.lit(" \tFailure\n")}).coalesce(1)
    write_csv(log, f"{files}/log")
    write_csv(read_table(spark, sf_dir, "session_labels"), f"{files}/labels")
    profiles = read_table(spark, sf_dir, "entity_profiles")
    storage.profiles_keyed(profiles).write.text(f"{files}/profiles")
    root = scratch_path(spark, "loaded")
    loaded = storage.load_handoff_files(spark, files, root)
    expected = storage.event_table(log).withColumn("auth_result", F.lit("failure")).select(*schemas.ACCESS_LOG_COLUMNS)
    assert rows_of(loaded.drop("label")) == rows_of(expected)
    assert len(os.listdir(root.removeprefix("file:") + "/entities")) == 1
