"""Access that differs from what an entity is meant to use: idle rights, unlisted use, and slow campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailwatch.functions.columns import epoch_micros
from trailwatch.sources.tables import normalized_result

CAMPAIGN_GAP_DAYS = 5
_DAY_MICROS = 24 * 3600 * 1_000_000


def access_review(profiles: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per entity and resource that its pool lists or that it has touched, with successes and failures."""
    listed = profiles.select("entity_id", F.explode("resource_pool").alias("resource")).where(
        "resource is not null").distinct().withColumn("in_pool", F.lit(True))
    succeeded = normalized_result() == "success"
    used = log.where("resource_accessed is not null").groupBy("entity_id", F.col("resource_accessed").alias("resource")).agg(
        F.count_if(succeeded).alias("successes"), F.count_if(normalized_result() == "failure").alias("failures"),
        F.max(F.when(succeeded, F.col("timestamp"))).alias("last_success"))
    return (listed.join(used, ["entity_id", "resource"], "full_outer")
            .join(catalog.select("resource", "sensitive"), "resource", "left")
            .select("entity_id", "resource", F.coalesce("in_pool", F.lit(False)).alias("listed"), "sensitive",
                    F.coalesce("successes", F.lit(0)).alias("n_success"),
                    F.coalesce("failures", F.lit(0)).alias("n_failure"), "last_success"))


def slow_access_campaigns(log: DataFrame, profiles: DataFrame, alerts: DataFrame,
                          gap_days: int = CAMPAIGN_GAP_DAYS) -> DataFrame:
    """Runs of successful access outside an entity's pool that last over several dates, with breaks of up to ``gap_days``.

    Sessions are first summed up by entity and date, so a busy entity adds only as many rows as there are
    dates.  duration_growth is the slope of a least-squares line through the session durations, in seconds per day.
    """
    pools = profiles.where("resource_pool is not null").select("entity_id", "resource_pool")
    outside = (log.where((normalized_result() == "success") & F.col("resource_accessed").isNotNull())
               .select("session_id", "entity_id", "timestamp", "resource_accessed", "session_duration")
               .join(pools, "entity_id")
               .where(~F.exists("resource_pool", lambda r: r.eqNullSafe(F.col("resource_accessed"))))
               .join(alerts.select("session_id", F.lit(1).alias("alerted")), "session_id", "left"))
    date, micros = F.to_date("timestamp"), epoch_micros("timestamp")
    y = F.col("session_duration")
    x = F.when(y.isNotNull(), F.pmod(micros, F.lit(_DAY_MICROS)) / F.lit(_DAY_MICROS))
    days = outside.groupBy("entity_id", date.alias("date")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.count("*").alias("sessions"),
        F.count("alerted").alias("alerted"), F.collect_set("resource_accessed").alias("resources"),
        F.count(y).alias("n"), F.coalesce(F.sum(x), F.lit(0.0)).alias("x"), F.coalesce(F.sum(x * x), F.lit(0.0)).alias("xx"),
        F.coalesce(F.sum(y), F.lit(0.0)).alias("y"), F.coalesce(F.sum(x * y), F.lit(0.0)).alias("xy"),
        F.min(F.when(y.isNotNull(), micros)).alias("from"), F.max(F.when(y.isNotNull(), micros)).alias("to"))
    own = Window.partitionBy("entity_id").orderBy("date")
    since = epoch_micros("first_ts") - epoch_micros(F.lag("last_ts").over(own))
    campaigns = days.withColumn("starts", F.coalesce(since > gap_days * _DAY_MICROS, F.lit(True)).cast("int")).withColumn(
        "campaign", F.sum("starts").over(own))
    d = F.datediff("date", F.min("date").over(Window.partitionBy("entity_id", "campaign")))
    moved = campaigns.withColumn("d", d)
    n, x, y = F.sum("n"), F.sum(F.col("x") + F.col("d") * F.col("n")), F.sum("y")
    xx = F.sum(F.col("xx") + 2 * F.col("d") * F.col("x") + F.col("d") * F.col("d") * F.col("n"))
    slope = (n * F.sum(F.col("xy") + F.col("d") * F.col("y")) - x * y) / (n * xx - x * x)
    return moved.groupBy("entity_id", "campaign").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("sessions").alias("n_sessions"),
        F.count("*").alias("n_days"), F.sum("alerted").alias("n_alerted"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("resources")))).alias("resources"),
        F.when(F.min("from") < F.max("to"), F.round(slope, 2)).alias("duration_growth")).where("n_days >= 2").drop("campaign")
