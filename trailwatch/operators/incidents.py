"""Alerts that belong to one attack, joined into incidents for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailwatch.functions.columns import epoch_micros
from trailwatch.operators.groups import connected_groups

MINUTES = 10
_HOUR_MICROS = 3600 * 1_000_000


def alert_links(events: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """(a, b) links that connect alerted sessions as all pairs within ``minutes`` of each other would.

    ``events`` has session_id, timestamp, entity_id and source_ip.  Sessions of one entity or one address form
    chains in time order, which break where a gap is longer.  Each session is linked to the first of its
    chain.  Chains are cut at every full hour, so that a busy address is shared by many tasks,
    and joined again where the gap across the hour is short enough.
    """
    if not 0 < minutes <= 60:
        raise ValueError("minutes must lie between 1 and 60")
    gap = minutes * 60 * 1_000_000
    keyed = events.select("session_id", epoch_micros("timestamp").alias("at"), F.explode(F.array(
        F.struct(F.lit("entity").alias("kind"), F.col("entity_id").alias("key")),
        F.struct(F.lit("address").alias("kind"), F.col("source_ip").alias("key")))).alias("k")).select(
        "session_id", "at", "k.*", F.floor(F.col("at") / F.lit(_HOUR_MICROS)).alias("hour"))
    own = Window.partitionBy("kind", "key", "hour").orderBy("at", "session_id")
    earlier = F.lag("at").over(own)
    chained = (keyed.withColumn("starts", earlier.isNull() | (F.col("at") - earlier > gap))
               .withColumn("a", F.last(F.when(F.col("starts"), F.col("session_id")), ignorenulls=True).over(own)))
    within = chained.select("a", F.col("session_id").alias("b"))
    ends = chained.groupBy("kind", "key", "hour").agg(
        F.min("at").alias("from"), F.min_by("a", F.struct("at", "session_id")).alias("b"),
        F.max("at").alias("to"), F.max_by("a", F.struct("at", "session_id")).alias("last"))
    before = Window.partitionBy("kind", "key").orderBy("hour")
    across = (ends.withColumns({"since": F.lag("to").over(before), "a": F.lag("last").over(before)})
              .where(F.col("from") - F.col("since") <= gap).select("a", "b"))
    return within.union(across)


def alert_incidents(alerts: DataFrame, log: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """One row per incident: alerts linked by entity or address within ``minutes``, directly or through others.

    Times, entities and addresses are those of the log; alerts without a session there are left out.
    An incident is named by its smallest session id.
    """
    events = alerts.select("session_id", "risk_score", "predicted_type").join(
        log.select("session_id", "timestamp", "entity_id", "source_ip"), "session_id")
    groups = connected_groups(alert_links(events, minutes)).select(
        F.col("node").alias("session_id"), F.col("component").alias("incident_id"))
    return events.join(groups, "session_id").groupBy("incident_id").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.count("*").alias("n_alerts"),
        F.countDistinct("entity_id").alias("n_entities"), F.countDistinct("source_ip").alias("n_source_ips"),
        F.max("risk_score").alias("max_risk_score"),
        F.array_sort(F.collect_set("predicted_type")).alias("predicted_types"))
