"""Physical plans: batch features stay in the JVM and never gather the log into one partition;
lookups reach the Parquet scan with their filter."""

from __future__ import annotations

import re

import pandas as pd

from trailwatch.operators import features as fx
from trailwatch.operators.labels import temporal_split
from trailwatch.plans import analyst
from trailwatch.session import parts_for
from trailwatch.sources.tables import clean_log, read_clean_log, read_table, sorted_clean_log


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_matrix_has_no_python_and_no_single_partition(spark, sf_dir):
    plan = physical_plan(fx.feature_matrix(read_clean_log(spark, sf_dir)))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert "SinglePartition" not in plan


def test_feature_matrix_shuffles_little_without_broadcasts(spark, sf_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log = read_clean_log(spark, sf_dir)
        assert physical_plan(fx.feature_matrix(log)).count("Exchange hashpartitioning") <= 10
        assert physical_plan(fx.ip_event_counts(log)).count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_address_features_move_rows_once(spark, sf_dir):
    assert physical_plan(fx.ip_window_features(read_clean_log(spark, sf_dir))).count("Exchange ") == 1


def test_split_does_not_rank_the_log_again(spark, sf_dir):
    plan = physical_plan(temporal_split(read_clean_log(spark, sf_dir)))
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan


def test_clean_log_is_moved_and_sorted_once(spark, sf_dir):
    raw = read_table(spark, sf_dir, "access_events")
    plan = physical_plan(sorted_clean_log(raw))
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1
    log = sorted_clean_log(raw.union(raw.limit(500)))
    assert log.orderBy("session_id").collect() == clean_log(raw).orderBy("session_id").collect()


def test_entity_lookup_filter_reaches_the_scan(spark, sf_dir):
    plan = physical_plan(analyst.entity_history(spark, sf_dir, entity_id="dev_0000000"))
    assert "EqualTo(entity_id,dev_0000000)" in plan


def test_session_lookup_prunes_columns(spark, sf_dir):
    plan = physical_plan(analyst.history_with_alerts(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "session_id" in line]
    assert scan and all("command_sequence" not in line for line in scan)


def test_large_logs_are_shared_by_more_tasks_than_the_session_sets(spark, sf_dir):
    assert parts_for(spark, 2_000_000) is None and parts_for(spark, 12_300_000) == 50
    log = read_clean_log(spark, sf_dir)
    plan = physical_plan(fx.feature_matrix(log, parts=50))
    # Sessions with all their columns are sorted by address, by entity and where novelty is joined on.
    assert len(re.findall(r"Exchange hashpartitioning\((?:source_ip|entity_id|session_id)[^\n]*, 50\), REPARTITION_BY_NUM", plan)) >= 3
    rows = [fx.feature_matrix(log, parts=n).orderBy("session_id").toPandas() for n in (None, 50)]
    pd.testing.assert_frame_equal(*rows)
