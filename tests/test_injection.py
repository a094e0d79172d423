"""Injection properties on the stored tables: shapes, unused addresses, unseen devices, repeatability."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from trailwatch.operators import injection as inj
from trailwatch.operators.mix import inject_attack_mix
from trailwatch.sources.tables import read_clean_log, read_table


@pytest.fixture(scope="module")
def inputs(spark, sf_dir):
    return inj.InjectionInputs(read_clean_log(spark, sf_dir), read_table(spark, sf_dir, "entity_profiles"),
                               read_table(spark, sf_dir, "resource_catalog"))


@pytest.fixture(scope="module")
def rows(spark, sf_dir, inputs):
    return inj.inject_requests(read_table(spark, sf_dir, "injection_requests"), inputs).cache()


def test_addresses_are_unused_and_keys_unique(rows, inputs):
    used = inputs.log.select("source_ip").distinct()
    assert rows.join(used, "source_ip", "left_semi").count() == 0
    assert rows.groupBy("episode_id", "step").count().filter("count > 1").count() == 0


def test_brute_force_shape(rows):
    bf = rows.filter(F.col("label") == "brute_force")
    sizes = bf.groupBy("episode_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("source_ip").alias("ips"),
                                         F.countDistinct("device_fingerprint").alias("devs"),
                                         F.count_if(F.col("auth_result") == "success").alias("ok"),
                                         F.max(F.when(F.col("auth_result") == "success", F.col("step"))).alias("ok_step"))
    for r in sizes.collect():
        assert 15 <= r["n"] <= 60 and r["ips"] == 1 and r["devs"] == 1 and r["ok"] <= 1
        assert r["ok"] == 0 or r["ok_step"] == r["n"] - 1


def test_new_devices_are_not_in_the_profile(rows, inputs):
    known = inputs.profiles.select("entity_id", F.explode(inj._known_fps(F.col("device_fingerprints"))).alias("fp"))
    new = rows.filter(F.col("label").isin("brute_force", "credential_stuffing", "device_spoofing")
                      | ((F.col("label") == "impossible_travel") & (F.col("step") == 1)))
    clash = new.join(known, (new.entity_id == known.entity_id) & (new.device_fingerprint == known.fp), "inner")
    assert clash.count() == 0


def test_stuffing_victims_are_distinct(rows):
    st = rows.filter(F.col("label") == "credential_stuffing")
    per = st.groupBy("episode_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("entity_id").alias("v"),
                                       F.countDistinct("source_ip").alias("ips"))
    for r in per.collect():
        assert r["n"] == r["v"] and 1 <= r["ips"] <= 3


def test_same_seed_same_rows_whatever_the_partitioning(spark, sf_dir, inputs):
    req = read_table(spark, sf_dir, "injection_requests")
    a = inj.inject_requests(req.repartition(1), inputs).select("episode_id", "step", "event_id", "timestamp")
    b = inj.inject_requests(req.repartition(5), inputs).select("episode_id", "step", "event_id", "timestamp")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_attack_mix_reaches_the_rate_with_whole_episodes(spark, inputs):
    combined = inject_attack_mix(spark, inputs, 0.02, 42).cache()
    n = inputs.log.count()
    injected = combined.filter(F.col("episode_id").isNotNull())
    target = int(n * 0.02 / 0.98)
    assert injected.count() >= target
    assert combined.filter(F.col("episode_id").isNull()).count() == n
    assert combined.groupBy("session_id").count().filter("count > 1").count() == 0
    span = inputs.log.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    assert injected.filter((F.col("timestamp") < span["lo"]) | (F.col("timestamp") > span["hi"])).count() == 0
