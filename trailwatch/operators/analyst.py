"""Analyst-facing queries: profiles, sessions, alerts and their summaries.

Optional filters are ANDed, and an absent or empty value means no filter.  Page
sizes are capped as in an interactive tool; ties are broken by the table key so
every page is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailwatch import schemas, vocab
from trailwatch.functions.columns import profile_fingerprints, recommended_action, risk_band

MAX_ENTITY_PAGE = 500
MAX_SESSION_PAGE = 2000
MAX_HISTORY = 2000
SEARCH_LIMIT = 30


def _given(v) -> bool:
    return v is not None and v != ""


def _cap(limit: int, cap: int) -> int:
    return max(0, min(int(limit), cap))


# ---------------------------------------------------------------------------
# Profiles

def entity_activity(profiles: DataFrame, log: DataFrame, *more: str) -> DataFrame:
    """Profiles with ``first_seen`` and ``session_count`` from the clean log, and the columns named in ``more``.

    Idle entities get NULL and 0; log entities without a profile add nothing.
    """
    activity = log.groupBy("entity_id").agg(F.min("timestamp").alias("first_seen"),
                                            F.count(F.lit(1)).alias("session_count"))
    return profiles.join(activity, "entity_id", "left").select(
        "entity_id", *schemas.PROFILE_COLUMNS, "first_seen",
        F.coalesce("session_count", F.lit(0)).cast("long").alias("session_count"), *more)


def latest_updates(updates: DataFrame) -> DataFrame:
    """The winning update per entity: latest ``updated_at``, ties to the larger ``update_id``."""
    win = F.max(F.struct("updated_at", "update_id", *schemas.PROFILE_COLUMNS)).alias("_w")
    return updates.groupBy("entity_id").agg(win).select(
        "entity_id", *[F.col(f"_w.{c}").alias(c) for c in schemas.PROFILE_COLUMNS])


def upsert_profiles(profiles: DataFrame, updates: DataFrame, log: DataFrame) -> DataFrame:
    """Merge updates into profiles by id; a winning update replaces all profile fields.

    Activity fields are recomputed from the log, so reapplying the same updates
    gives the same table.
    """
    win = latest_updates(updates).select("entity_id", F.lit(True).alias("_u"),
                                         *[F.col(c).alias(f"_u_{c}") for c in schemas.PROFILE_COLUMNS])
    merged = profiles.select("entity_id", *schemas.PROFILE_COLUMNS).join(win, "entity_id", "full_outer")
    merged = merged.select(
        "entity_id",
        *[F.when(F.col("_u"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in schemas.PROFILE_COLUMNS])
    return entity_activity(merged, log)


def list_entities(profiles: DataFrame, entity_type: str | None = None, limit: int = 50,
                  offset: int = 0) -> DataFrame:
    df = profiles
    if _given(entity_type):
        df = df.filter(F.col("entity_type") == F.lit(entity_type))
    return df.orderBy("entity_id").offset(max(0, int(offset))).limit(_cap(limit, MAX_ENTITY_PAGE))


def get_entity(entities: DataFrame, entity_id: str) -> DataFrame:
    return entities.filter(F.col("entity_id") == F.lit(entity_id))


def search_entities(profiles: DataFrame, q: str = "") -> DataFrame:
    df = profiles if q == "" else profiles.filter(F.col("entity_id").contains(F.lit(q)))
    return df.select("entity_id", "entity_type").orderBy("entity_id").limit(SEARCH_LIMIT)


def profile_fingerprint_lists(profiles: DataFrame) -> DataFrame:
    return profiles.select("entity_id", profile_fingerprints(F.col("device_fingerprints")).alias("fingerprints"))


# ---------------------------------------------------------------------------
# Sessions

def entity_history(log: DataFrame, entity_id: str, limit: int = 200) -> DataFrame:
    top = (log.filter(F.col("entity_id") == F.lit(entity_id))
           .orderBy(F.col("timestamp").desc(), F.col("session_id").desc())
           .limit(_cap(limit, MAX_HISTORY)))
    # At most MAX_HISTORY rows remain, so numbering them in one window is bounded.
    pos = F.row_number().over(Window.orderBy(F.col("timestamp").desc(), F.col("session_id").desc()))
    return top.select(pos.alias("pos"), *schemas.ACCESS_LOG_COLUMNS)


def list_sessions(log: DataFrame, entity_id: str | None = None, resource_accessed: str | None = None,
                  auth_result: str | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    df = log
    for col, v in (("entity_id", entity_id), ("resource_accessed", resource_accessed), ("auth_result", auth_result)):
        if _given(v):
            df = df.filter(F.col(col) == F.lit(v))
    offset = max(0, int(offset))
    order = [F.col("timestamp").desc(), F.col("session_id").desc()]
    page = df.orderBy(*order).offset(offset).limit(_cap(limit, MAX_SESSION_PAGE))
    pos = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return page.select(pos.cast("int").alias("pos"), "session_id", "entity_id", "timestamp", "source_ip",
                       "resource_accessed", "auth_result", "device_fingerprint")


def history_with_alerts(log: DataFrame, alerts: DataFrame) -> DataFrame:
    marks = alerts.select("session_id", F.col("risk_score"), F.lit(True).alias("_a"))
    return log.select("session_id", "entity_id", "timestamp").join(marks, "session_id", "left").select(
        "session_id", "entity_id", "timestamp", F.coalesce("_a", F.lit(False)).alias("has_alert"), "risk_score")


# ---------------------------------------------------------------------------
# Alerts

def alert_details(alerts: DataFrame, log: DataFrame) -> DataFrame:
    """Each stored alert with its session context; alerts without a session drop out."""
    ctx = log.select("session_id", "timestamp", "source_ip", "resource_accessed", "auth_result")
    return alerts.join(ctx, "session_id", "inner").select(
        "session_id", "entity_id", "risk_score", "predicted_type", "predicted_type_confidence", "created_at",
        "timestamp", "source_ip", "resource_accessed", "auth_result")


def alert_queue(details: DataFrame, predicted_type: str | None = None, entity_id: str | None = None,
                min_risk_score: float | None = 0.0, limit: int = 50, offset: int = 0) -> DataFrame:
    df = details
    if _given(predicted_type):
        df = df.filter(F.col("predicted_type") == F.lit(predicted_type))
    if _given(entity_id):
        df = df.filter(F.col("entity_id") == F.lit(entity_id))
    if min_risk_score is not None:
        df = df.filter(F.col("risk_score") >= F.lit(float(min_risk_score)))
    offset = max(0, int(offset))
    order = [F.col("risk_score").desc(), F.col("session_id").asc()]
    page = df.orderBy(*order).offset(offset).limit(_cap(limit, MAX_SESSION_PAGE))
    pos = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return page.select(pos.cast("int").alias("pos"), "session_id", "entity_id", "risk_score", "predicted_type",
                       "timestamp", "source_ip", "resource_accessed", "auth_result")


def get_alert(details: DataFrame, session_id: str) -> DataFrame:
    return details.filter(F.col("session_id") == F.lit(session_id))


def top_alert(details: DataFrame) -> DataFrame:
    """The alert with the highest risk, ties to the smallest session id."""
    first = details.orderBy(F.col("risk_score").desc(), F.col("session_id").asc()).limit(1).select("session_id")
    return details.join(first, "session_id", "left_semi")


def alert_type_counts(alerts: DataFrame) -> DataFrame:
    return (alerts.rollup("predicted_type")
            .agg(F.count(F.lit(1)).alias("n"), F.grouping("predicted_type").alias("_g"))
            .select(F.when(F.col("_g") == 1, F.lit(None).cast("string")).otherwise(F.col("predicted_type"))
                    .alias("predicted_type"), (F.col("_g") == 1).alias("is_total"), "n"))


def risk_histogram(alerts: DataFrame) -> DataFrame:
    spark = alerts.sparkSession
    counts = alerts.select(F.least(F.floor(F.col("risk_score") / 10), F.lit(9)).cast("int").alias("bin_index")) \
        .groupBy("bin_index").agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(10).select(F.col("id").cast("int").alias("bin_index"))
    return bins.join(counts, "bin_index", "left").select(
        F.format_string("%d-%d", F.col("bin_index") * 10, F.col("bin_index") * 10 + 10).alias("bin"),
        "bin_index", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def alert_risk_bands(alerts: DataFrame) -> DataFrame:
    return alerts.select("session_id", "risk_score", risk_band(F.col("risk_score")).alias("band"))


def alert_actions(alerts: DataFrame) -> DataFrame:
    known = F.coalesce(F.col("predicted_type").isin(*vocab.RECOMMENDED_ACTIONS), F.lit(False))
    return alerts.select("session_id", "predicted_type", recommended_action(F.col("predicted_type")).alias("action"),
                         (~known).alias("is_default"))


def device_trust(profiles: DataFrame, log: DataFrame, alerts: DataFrame, flagged_only: bool = False) -> DataFrame:
    """Known fingerprints per entity, fingerprints on spoofing alerts, and a trust status."""
    known = profiles.select(
        "entity_id", F.array_sort(F.array_distinct(profile_fingerprints(F.col("device_fingerprints"))))
        .alias("known_fingerprints"))
    spoof_ids = alerts.filter(F.col("predicted_type") == F.lit("device_spoofing")).select("session_id")
    spoofed = (log.filter(F.col("device_fingerprint").isNotNull())
               .join(spoof_ids, "session_id", "left_semi")
               .groupBy("entity_id")
               .agg(F.array_sort(F.collect_set("device_fingerprint")).alias("spoofed_fingerprints")))
    out = known.join(spoofed, "entity_id", "left").select(
        "entity_id", "known_fingerprints",
        F.coalesce("spoofed_fingerprints", F.array().cast("array<string>")).alias("spoofed_fingerprints"))
    out = out.withColumn("status", F.when(F.size("spoofed_fingerprints") > 0, F.lit("flagged"))
                         .otherwise(F.lit("trusted")))
    return out.filter(F.col("status") == "flagged") if flagged_only else out


# ---------------------------------------------------------------------------
# Dataset summaries

def dataset_stats(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row of totals from the log and the profiles, in a single aggregation."""
    a = log.select(F.lit(1).alias("_s"), F.lit(None).cast("string").alias("_t"), F.col("timestamp"),
                   F.lit(None).cast("int").alias("_p"))
    b = profiles.select(F.lit(None).cast("int").alias("_s"), F.col("entity_type").alias("_t"),
                        F.lit(None).cast("timestamp_ntz").alias("timestamp"), F.lit(1).alias("_p"))
    return a.unionByName(b).agg(
        F.count("_s").alias("n_sessions"),
        F.count("_p").alias("n_entities"),
        F.count_if(F.col("_t") == "user").alias("n_users"),
        F.count_if(F.col("_t") == "service_account").alias("n_service_accounts"),
        F.count_if(F.col("_t") == "edge_device").alias("n_edge_devices"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def label_distribution(labels: DataFrame) -> DataFrame:
    """Sessions per label, and the anomaly rate in percent on every row."""
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct label: a small table, so one window over it is cheap.
    w = Window.partitionBy(F.lit(0))
    total = F.sum("n").over(w)
    anomalies = F.sum(F.when(F.col("label") != F.lit(vocab.NORMAL_LABEL), F.col("n")).otherwise(0)).over(w)
    rate = F.when(total > 0, F.round(100.0 * anomalies / total, 3)).otherwise(F.lit(0.0))
    return counts.select("label", "n", rate.alias("anomaly_rate_pct"))


# ---------------------------------------------------------------------------
# Flags

def stored_outliers(alerts: DataFrame, min_risk: float = 50.0) -> DataFrame:
    """Sessions a stored detector run scored at or above ``min_risk``, as an outlier signal."""
    return alerts.filter(F.col("risk_score") >= F.lit(float(min_risk))).select("session_id")


def hybrid_flag(log: DataFrame, alerts: DataFrame, rule_hits: DataFrame, outlier_risk: float = 50.0) -> DataFrame:
    """Sessions that are outliers or new-device rule hits, each once, naming the flag source.

    An outlier is ``statistical`` whether or not the rule also fired; a rule-only
    hit is ``rule_based_device_check``.  ``risk_score`` is the alert's, 0 without one.
    """
    outl = stored_outliers(alerts, outlier_risk).select("session_id", F.lit(True).alias("_o"))
    rule = rule_hits.select("session_id", F.lit(True).alias("_r"))
    flagged = outl.join(rule, "session_id", "full_outer")
    risk = alerts.select("session_id", F.col("risk_score").alias("_risk"))
    rows = (log.select("session_id", "entity_id").join(flagged, "session_id", "inner")
            .join(risk, "session_id", "left"))
    source = F.when(F.col("_o"), F.lit(vocab.FLAG_STATISTICAL)).otherwise(F.lit(vocab.FLAG_RULE))
    return rows.select("session_id", "entity_id", F.coalesce("_risk", F.lit(0.0)).alias("risk_score"),
                       source.alias("flag_source"))


def alert_reason_factors(alerts: DataFrame) -> DataFrame:
    """Each stored alert's reason as one row per explanation factor, for review and search.

    ``explanation`` is ``deviation`` (distance from normal) or ``attribution``
    (Shapley contribution to the predicted type); ``value`` is the magnitude or
    the contribution, and ``direction`` is set for attributions only.  Missing
    or unparsable reasons give no rows.
    """
    r = F.from_json(F.col("reason"), schemas.REASON)
    rows = alerts.select("session_id", r.alias("r"))
    dev = rows.select("session_id", F.posexplode("r.top_factors").alias("_i", "f")).select(
        "session_id", F.lit("deviation").alias("explanation"), (F.col("_i") + 1).cast("int").alias("factor_rank"),
        F.col("f.feature").alias("feature"), F.col("f.deviation_magnitude").alias("value"),
        F.lit(None).cast("string").alias("direction"))
    att = rows.select("session_id", F.posexplode("r.classification.top_factors").alias("_i", "f")).select(
        "session_id", F.lit("attribution").alias("explanation"), (F.col("_i") + 1).cast("int").alias("factor_rank"),
        F.col("f.feature").alias("feature"), F.col("f.shap_contribution").alias("value"),
        F.col("f.direction").alias("direction"))
    return dev.unionByName(att)


def entity_alert_summary(alerts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per entity with stored alerts: how many, how many high-risk, highest and mean risk, and the
    most frequent predicted type (ties alphabetical), with the profile's entity type.

    Two partial aggregations (per entity and type, then per entity), so a busy
    entity is combined map-side.
    """
    per_type = (alerts.filter(F.col("predicted_type").isNotNull())
                .groupBy("entity_id", "predicted_type").agg(F.count(F.lit(1)).alias("_c"))
                .groupBy("entity_id")
                .agg(F.min(F.struct((-F.col("_c")).alias("_n"), F.col("predicted_type")))["predicted_type"]
                     .alias("top_type")))
    per = alerts.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_if(F.col("risk_score") >= 80).alias("n_high"),
        F.max("risk_score").alias("max_risk"), F.avg("risk_score").alias("mean_risk"))
    types = profiles.select("entity_id", "entity_type")
    return (per.join(per_type, "entity_id", "left").join(types, "entity_id", "left")
            .select("entity_id", "entity_type", "n_alerts", "n_high", "max_risk", "mean_risk", "top_type"))
