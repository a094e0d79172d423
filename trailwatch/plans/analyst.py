"""Analyst jobs over a folder of stored tables: profiles, sessions, alerts and summaries.

Each function takes a session and the folder holding the tables, plus the job's
own parameters, and returns the lazy result.  Filters reach the Parquet scans;
paged queries sort with a bounded limit, so only the page leaves the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.operators import analyst as an
from trailwatch.operators import coverage as cov
from trailwatch.operators import features as fx
from trailwatch.operators import incidents, review
from trailwatch.operators.replay import replay_schedule as _replay_schedule
from trailwatch.sources.tables import normalized_result, read_clean_log, read_labels, read_table


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "entity_profiles")


def _alerts(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """The given alerts, such as those of a detection run, or else the stored ones."""
    return read_table(spark, base_dir, "detector_alerts") if alerts is None else alerts


def dataset_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline totals of the clean log and the entity profiles."""
    return an.dataset_stats(read_clean_log(spark, base_dir), _profiles(spark, base_dir))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per ground-truth label and the overall anomaly rate."""
    return an.label_distribution(read_labels(spark, base_dir))


def alert_type_counts(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Stored alerts per predicted type, plus a total row."""
    return an.alert_type_counts(_alerts(spark, base_dir, alerts))


def risk_histogram(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Stored alerts in ten risk bins, empty bins kept."""
    return an.risk_histogram(_alerts(spark, base_dir, alerts))


def attack_coverage(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Per attack type: labelled, alerted, correctly typed and explained sessions."""
    return cov.attack_coverage(read_labels(spark, base_dir), _alerts(spark, base_dir, alerts))


def overall_coverage(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Share of true attack sessions that reached the alert queue."""
    return cov.overall_coverage(read_labels(spark, base_dir), _alerts(spark, base_dir, alerts))


def coverage_checks(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Named pass/fail data-quality checks of log, labels and alerts."""
    return cov.coverage_checks(read_clean_log(spark, base_dir), read_labels(spark, base_dir),
                               _alerts(spark, base_dir, alerts))


def device_trust(spark: SparkSession, base_dir: str, flagged_only: bool = False,
                 alerts: DataFrame | None = None) -> DataFrame:
    """Known and spoofed device fingerprints per entity, with a trust status."""
    alerts = _alerts(spark, base_dir, alerts)
    spoofed = alerts.filter(F.col("predicted_type") == F.lit("device_spoofing"))
    return an.device_trust(_profiles(spark, base_dir), read_clean_log(spark, base_dir, sessions=spoofed), alerts,
                           flagged_only=flagged_only)


def history_with_alerts(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Every clean-log session marked with whether it raised a stored alert."""
    return an.history_with_alerts(read_clean_log(spark, base_dir), _alerts(spark, base_dir, alerts))


def entities_with_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles with first activity time and session count from the clean log."""
    return an.entity_activity(_profiles(spark, base_dir), read_clean_log(spark, base_dir))


def list_entities(spark: SparkSession, base_dir: str, entity_type: str | None = None, limit: int = 50,
                  offset: int = 0) -> DataFrame:
    """One page of entity profiles in id order, optionally of one type."""
    return an.list_entities(_profiles(spark, base_dir), entity_type, limit, offset)


def get_entity(spark: SparkSession, base_dir: str, entity_id: str = "") -> DataFrame:
    """One entity profile with its activity fields; no rows for an unknown id."""
    profiles = an.get_entity(_profiles(spark, base_dir), entity_id)
    log = read_clean_log(spark, base_dir, F.col("entity_id") == F.lit(entity_id))
    return an.entity_activity(profiles, log)


def search_entities(spark: SparkSession, base_dir: str, q: str = "") -> DataFrame:
    """Entities whose id contains ``q``, first thirty in id order."""
    return an.search_entities(_profiles(spark, base_dir), q)


def profile_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile devices written as the pipe-joined fingerprints the log carries."""
    return an.profile_fingerprint_lists(_profiles(spark, base_dir))


def entity_history(spark: SparkSession, base_dir: str, entity_id: str = "", limit: int = 200) -> DataFrame:
    """An entity's most recent sessions, newest first."""
    log = read_clean_log(spark, base_dir, F.col("entity_id") == F.lit(entity_id))
    return an.entity_history(log, entity_id, limit)


def list_sessions(spark: SparkSession, base_dir: str, entity_id: str | None = None,
                  resource_accessed: str | None = None, auth_result: str | None = None, limit: int = 100,
                  offset: int = 0) -> DataFrame:
    """One page of the filtered log, newest first."""
    cond = F.lit(True)
    if entity_id:
        cond = cond & (F.col("entity_id") == F.lit(entity_id))
    if resource_accessed:
        cond = cond & (F.col("resource_accessed") == F.lit(resource_accessed))
    if auth_result:
        cond = cond & (normalized_result("auth_result") == F.lit(auth_result))
    return an.list_sessions(read_clean_log(spark, base_dir, cond), entity_id, resource_accessed, auth_result, limit,
                            offset)


def alert_details(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Stored alerts with their session context."""
    alerts = _alerts(spark, base_dir, alerts)
    return an.alert_details(alerts, read_clean_log(spark, base_dir, sessions=alerts))


def alert_queue(spark: SparkSession, base_dir: str, predicted_type: str | None = None,
                entity_id: str | None = None, min_risk_score: float | None = 0.0, limit: int = 50,
                offset: int = 0, alerts: DataFrame | None = None) -> DataFrame:
    """The analyst's alert queue, highest risk first."""
    return an.alert_queue(alert_details(spark, base_dir, alerts), predicted_type, entity_id, min_risk_score, limit, offset)


def get_alert(spark: SparkSession, base_dir: str, session_id: str | None = None,
              alerts: DataFrame | None = None) -> DataFrame:
    """One alert with its session context; without an id, the highest-risk alert."""
    details = alert_details(spark, base_dir, alerts)
    if session_id is None:
        return an.top_alert(details)
    return an.get_alert(details, session_id)


def alert_incidents(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None,
                    minutes: int = incidents.MINUTES) -> DataFrame:
    """Alerts that belong to one burst or sweep, joined into one incident each."""
    alerts = _alerts(spark, base_dir, alerts)
    return incidents.alert_incidents(alerts, read_clean_log(spark, base_dir, sessions=alerts), minutes)


def entity_alert_summary(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Per entity with stored alerts: counts, risk and most frequent predicted type, for triage."""
    return an.entity_alert_summary(_alerts(spark, base_dir, alerts), _profiles(spark, base_dir))


def alert_reason_factors(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Every stored alert's explanation factors, one row each."""
    return an.alert_reason_factors(_alerts(spark, base_dir, alerts))


def risk_band(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Severity band of every stored alert."""
    return an.alert_risk_bands(_alerts(spark, base_dir, alerts))


def recommended_action(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Response advice for every stored alert's predicted type."""
    return an.alert_actions(_alerts(spark, base_dir, alerts))


def hybrid_flag(spark: SparkSession, base_dir: str, outlier_risk: float = 50.0) -> DataFrame:
    """Sessions that are stored high-risk alerts or new-device rule hits, with the flag source."""
    log = read_clean_log(spark, base_dir)
    return an.hybrid_flag(log, _alerts(spark, base_dir), fx.new_device_rule(log), outlier_risk)


def replay_schedule(spark: SparkSession, base_dir: str, limit: int = 20000, duration: float = 120.0) -> DataFrame:
    """The oldest events with replay delays compressed to a fixed demo duration."""
    return _replay_schedule(read_clean_log(spark, base_dir), limit, duration)


def access_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each entity is listed to use against what it did use, for withdrawing or questioning access."""
    return review.access_review(_profiles(spark, base_dir), read_clean_log(spark, base_dir),
                                read_table(spark, base_dir, "resource_catalog"))


def slow_access_campaigns(spark: SparkSession, base_dir: str, alerts: DataFrame | None = None) -> DataFrame:
    """Entities that keep reaching beyond their usual resources over several days."""
    return review.slow_access_campaigns(read_clean_log(spark, base_dir), _profiles(spark, base_dir),
                                        _alerts(spark, base_dir, alerts))
