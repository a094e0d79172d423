"""Loading, storing and handing off the tables: ingest, upsert, feature store and export.

Writes never delete: a reset or rebuild writes a new snapshot of the table
(see :mod:`trailwatch.sources.snapshots`), and an append adds files to the
latest snapshot after checking that no key is already stored.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch import schemas, vocab
from trailwatch.operators import analyst as an
from trailwatch.operators import features as fx
from trailwatch.session import parts_for
from trailwatch.sources import snapshots as snap
from trailwatch.sources.tables import (clean_log, quarantine, read_access_log_csv, read_labels_csv, read_profiles_json,
                                       write_csv)

RESET, APPEND = "reset", "append"


class DuplicateKeyError(ValueError):
    """An append would store a key that the table already holds."""


def _check_mode(mode: str) -> None:
    if mode not in (RESET, APPEND):
        raise ValueError(f"mode must be {RESET!r} or {APPEND!r}")


def _write_keyed(spark: SparkSession, rows: DataFrame, root: str, key: str, mode: str,
                 partition_by: str | None = None) -> str:
    """Write ``rows`` as a new snapshot (reset) or into the latest one (append, keys must be new)."""
    _check_mode(mode)
    target = snap.latest_snapshot(spark, root) if mode == APPEND else None
    if target is not None:
        stored = spark.read.parquet(target).select(key)
        clash = rows.select(key).join(stored, key, "left_semi").limit(20).collect()
        if clash:
            raise DuplicateKeyError(f"{key} already stored: {[r[0] for r in clash]}")
    path = target or snap.new_snapshot_path(root)
    writer = rows.write.mode("append" if target else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


# ---------------------------------------------------------------------------
# Ingest

def event_table(raw: DataFrame) -> DataFrame:
    """The validated event table: the clean log plus ``event_date``."""
    return clean_log(raw).withColumn("event_date", F.to_date("timestamp"))


def ingest_access_log(spark: SparkSession, raw: DataFrame, root: str, mode: str = RESET) -> DataFrame:
    """Store the event table partitioned by date, and the quarantined rows with their reason.

    Returns the stored event table.  Reset writes a new snapshot; append rejects
    a ``session_id`` that is already stored.
    """
    events = event_table(raw).select(*schemas.ACCESS_LOG_COLUMNS, "event_date")
    path = _write_keyed(spark, events, f"{root.rstrip('/')}/events", "session_id", mode, partition_by="event_date")
    q_root = f"{root.rstrip('/')}/quarantine"
    q_target = snap.latest_snapshot(spark, q_root) if mode == APPEND else None
    quarantine(raw).write.mode("append" if q_target else "errorifexists").parquet(
        q_target or snap.new_snapshot_path(q_root))
    return spark.read.parquet(path).select(*schemas.ACCESS_LOG_COLUMNS, "event_date")


def read_event_table(spark: SparkSession, root: str) -> DataFrame:
    path = snap.latest_snapshot(spark, f"{root.rstrip('/')}/events")
    if path is None:
        raise FileNotFoundError(f"no event table under {root}")
    return spark.read.parquet(path)


def ingest_ground_truth(spark: SparkSession, labels: DataFrame, root: str, mode: str = RESET) -> DataFrame:
    """Store one label row per session, apart from the log."""
    rows = labels.dropDuplicates(["session_id"]).select("session_id", "event_id", "entity_id", "label")
    path = _write_keyed(spark, rows, f"{root.rstrip('/')}/labels", "session_id", mode)
    return spark.read.parquet(path)


def ingest_entity_profiles(spark: SparkSession, profiles: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Store profiles with first activity and session count from the clean log."""
    rows = an.entity_activity(profiles, log)
    path = snap.new_snapshot_path(f"{root.rstrip('/')}/entities")
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def upsert_entity_profiles(spark: SparkSession, profiles: DataFrame, updates: DataFrame, log: DataFrame,
                           root: str) -> DataFrame:
    """Merge updates into profiles and store the result as a new snapshot of the entity table."""
    rows = an.upsert_profiles(profiles, updates, log)
    path = snap.new_snapshot_path(f"{root.rstrip('/')}/entities")
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Feature store

def _feature_params(entity_window_seconds: int, ip_window_seconds: int) -> dict:
    return {"entity_window_seconds": int(entity_window_seconds), "ip_window_seconds": int(ip_window_seconds)}


def session_digest(log: DataFrame) -> dict:
    """Number of sessions and two sums of hashes of their (session_id, event_id) pairs, in whatever order they come."""
    sums = [F.sum(F.xxhash64("session_id", "event_id", F.lit(k)).cast("decimal(38,0)")) for k in range(2)]
    sessions, *pairs = log.agg(F.count("*"), *sums).first()
    return {"sessions": sessions, "pairs": [str(s) for s in pairs]}


def stored_features_fresh(spark: SparkSession, path: str, params: dict) -> bool:
    """Whether a stored feature snapshot was built with ``params``: the same windows and digest of sessions.

    These are kept beside the table, so none of its rows are read.
    """
    meta_path = f"{path}/_params"
    return snap.path_exists(spark, meta_path) and json.loads(spark.read.text(meta_path).first()[0]) == params


def build_feature_table(spark: SparkSession, log: DataFrame, root: str,
                        entity_window_seconds: int = vocab.ENTITY_WINDOW_SECONDS,
                        ip_window_seconds: int = vocab.IP_WINDOW_SECONDS) -> DataFrame:
    """The stored per-session feature table, rebuilt as a new snapshot unless the latest one is fresh."""
    params = _feature_params(entity_window_seconds, ip_window_seconds) | session_digest(log)
    latest = snap.latest_snapshot(spark, root)
    if latest is not None and stored_features_fresh(spark, latest, params):
        return spark.read.parquet(f"{latest}/table")
    path = snap.new_snapshot_path(root)
    table = fx.feature_matrix(log, entity_window_seconds, ip_window_seconds, parts=parts_for(spark, params["sessions"]))
    table.write.mode("errorifexists").parquet(f"{path}/table")
    spark.createDataFrame([(json.dumps(params),)], "value string").coalesce(1).write.text(f"{path}/_params")
    spark.createDataFrame([], "value string").coalesce(1).write.text(f"{path}/_SUCCESS")
    return spark.read.parquet(f"{path}/table")


# ---------------------------------------------------------------------------
# Hand-off

def labelled_log(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Every clean-log session with its 19 columns and its label, NULL without one."""
    return log.select(*schemas.ACCESS_LOG_COLUMNS).join(labels.select("session_id", "label"), "session_id", "left") \
        .select(*schemas.ACCESS_LOG_COLUMNS, "label")


def profiles_keyed(profiles: DataFrame) -> DataFrame:
    """One JSON line per profile, ``{"<entity_id>": {profile fields}}``; together they form the keyed document."""
    body = F.to_json(F.struct(*schemas.PROFILE_COLUMNS))
    return profiles.select(F.concat(F.lit("{"), F.to_json(F.array(F.col("entity_id"))).substr(F.lit(2), F.length(
        F.to_json(F.array(F.col("entity_id")))) - 2), F.lit(": "), body, F.lit("}")).alias("value"))


def export_labelled_dataset(spark: SparkSession, log: DataFrame, labels: DataFrame, profiles: DataFrame,
                            out_dir: str, sample_rows: int = 200) -> DataFrame:
    """Write the hand-off set under a new folder of ``out_dir`` and return the labelled full log.

    Written: the label-free log (CSV with header), the labelled full log (CSV),
    the label rows of log sessions (CSV), the ``sample_rows`` rows with the
    smallest session ids without label (CSV), and the profiles keyed by entity id
    (JSON lines).
    """
    folder = snap.new_snapshot_path(out_dir)
    full = labelled_log(log, labels)
    write_csv(full.drop("label"), f"{folder}/log")
    write_csv(full, f"{folder}/log_labelled")
    write_csv(labels.join(log.select("session_id"), "session_id", "left_semi")
        .select("session_id", "event_id", "entity_id", "label"), f"{folder}/labels")
    write_csv(full.drop("label").orderBy("session_id").limit(sample_rows).coalesce(1), f"{folder}/sample")
    profiles_keyed(profiles).write.text(f"{folder}/profiles")
    spark.createDataFrame([], "value string").coalesce(1).write.text(f"{folder}/_SUCCESS")
    return full


def load_handoff_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load ``log`` and ``labels`` (CSV) and ``profiles`` (JSON) of a hand-off folder into the stored tables under ``root``.

    Returns the stored events with their labels.  Events without entity, time or address are quarantined.
    """
    events = ingest_access_log(spark, read_access_log_csv(spark, f"{folder}/log"), root)
    labels = ingest_ground_truth(spark, read_labels_csv(spark, f"{folder}/labels"), root)
    ingest_entity_profiles(spark, read_profiles_json(spark, f"{folder}/profiles"), events, root)
    return labelled_log(events, labels)
