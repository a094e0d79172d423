"""Behaviour-feature jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables and returns the
lazy result.  They share the operators of :mod:`trailwatch.operators.features`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch import vocab
from trailwatch.operators import features as fx
from trailwatch.operators.commands import command_surprise as surprise_of_commands
from trailwatch.operators.labels import temporal_split
from trailwatch.operators.ranking import global_row_number
from trailwatch.session import checkpoint_root
from trailwatch.sources.tables import read_clean_log


def peer_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.peer_group_stats(read_clean_log(spark, base_dir))


def _entity(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.entity_window_features(read_clean_log(spark, base_dir))


def cold_start(spark: SparkSession, base_dir: str) -> DataFrame:
    sums = fx.entity_window_sums(read_clean_log(spark, base_dir), carry=["entity_id"])
    return sums.select("session_id", "entity_id", F.col("n").alias("prior_session_count"),
                       (F.col("n") < vocab.COLD_START_MIN_SESSIONS).cast("int").alias("is_cold_start"))


def hour_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _entity(spark, base_dir).select("session_id", "hour_zscore", "off_hours_flag")


def duration_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _entity(spark, base_dir).select("session_id", "duration_zscore")


def rolling_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return _entity(spark, base_dir).select("session_id", "rolling_failure_rate")


def new_resource(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.novelty_flags(read_clean_log(spark, base_dir)).select("session_id", "new_resource_flag")


def new_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.novelty_flags(read_clean_log(spark, base_dir)).select("session_id", "new_device_flag")


def time_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.previous_event_features(read_clean_log(spark, base_dir)).select("session_id", "time_gap_seconds")


def geo_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.previous_event_features(read_clean_log(spark, base_dir)).select(
        "session_id", "geo_distance_km", "implied_speed_kmh")


def _ip(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.ip_window_features(read_clean_log(spark, base_dir))


def ip_event_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.ip_event_counts(read_clean_log(spark, base_dir)).select("session_id", "ip_recent_event_count")


def ip_failure_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.ip_event_counts(read_clean_log(spark, base_dir)).select("session_id", "ip_recent_failure_count")


def ip_distinct_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ip(spark, base_dir).select("session_id", "ip_recent_distinct_entities")


def event_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.event_flags(read_clean_log(spark, base_dir))


def log_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_matrix(spark, base_dir).select("session_id", *[c for c in fx.FEATURE_COLUMNS if c.startswith("log_")])


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.feature_matrix(read_clean_log(spark, base_dir))


def model_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen model inputs per session, from the stored feature table (rebuilt only when stale)."""
    from trailwatch.plans.models import feature_table

    return fx.model_input(feature_table(spark, base_dir))


def new_device_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.new_device_rule(read_clean_log(spark, base_dir))


def command_surprise(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unusual the commands of each later session are, against the earlier 70 % of the log."""
    rows = temporal_split(read_clean_log(spark, base_dir))
    return surprise_of_commands(rows.where("split = 'train'"), rows.where("split = 'test'"))


def new_device_travel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule hits with the travel they imply, fastest first.

    Answers "which established entities just appeared on a new device, and how
    fast would they have had to travel?"  The ranking is a global order over the
    rule hits only, a small fraction of the log.
    """
    rows = fx.new_device_travel(read_clean_log(spark, base_dir))
    # The hits are few but costly to derive, and dealing them out in ranges reads them twice, so store them once.
    checkpoint_root(spark)
    rows = rows.checkpoint()
    # Ranked range by range on the speed (NULL speeds last), so no task holds every hit.
    order = [F.col("implied_speed_kmh").desc_nulls_last(), F.col("session_id").asc()]
    ranked = global_row_number(rows, order, name="speed_rank")
    return ranked.select("session_id", "entity_id", "timestamp", "source_ip", "device_fingerprint",
                         "time_gap_seconds", "geo_distance_km", "implied_speed_kmh",
                         F.col("speed_rank").cast("long").alias("speed_rank"))
