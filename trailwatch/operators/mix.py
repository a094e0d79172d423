"""Injecting a weighted mix of attack episodes into a log until a target attack rate is reached."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailwatch import schemas, vocab
from trailwatch.functions.columns import epoch_micros
from trailwatch.operators import injection as inj
from trailwatch.operators.evaluation import attach_one_row
from trailwatch.operators.ranking import global_running_sums
from trailwatch.session import checkpoint_root
from trailwatch.sources.snapshots import new_snapshot_path

MIX_COLUMNS = (*schemas.ACCESS_LOG_COLUMNS, "label", "episode_id")


def _weighted_pattern(draw) -> F.Column:
    """A pattern chosen by its weight from one uniform draw."""
    expr = None
    acc = 0.0
    items = list(vocab.PATTERN_WEIGHTS.items())
    total = sum(w for _, w in items)
    for name, weight in items[:-1]:
        acc += weight / total
        cond = draw < F.lit(acc)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(items[-1][0]))


def candidate_episodes(spark: SparkSession, inputs: inj.InjectionInputs, count: int, seed: int) -> DataFrame:
    """``count`` drawn episodes: pattern by weight, a uniform victim and an anchor inside the log's span."""
    e = F.col("episode_id")
    eps = spark.range(count).select(F.col("id").alias("episode_id"))
    eps = eps.withColumn("pattern", _weighted_pattern(inj.u(seed, e, "pattern")))
    eps = eps.withColumn("victim_index", F.floor(inj.u(seed, e, "victim") * inputs.n_profiles).cast("long"))
    eps = eps.join(inputs.numbered, "victim_index", "inner").drop("victim_index")
    eps = attach_one_row(eps, inputs.facts)
    # Episodes of daily accesses take up to the whole log, so they begin in its first quarter; others take hours.
    lasts_days = F.col("pattern").isin("low_and_slow_exfiltration", "insider_drift")
    length = epoch_micros("log_end") - epoch_micros("log_start")
    room = F.when(lasts_days, length / 4).otherwise(F.greatest(length - 6 * inj.HOUR, length / 2))
    return eps.withColumn("anchor_ts", inj.shift(F.col("log_start"), F.floor(inj.u(seed, e, "anchor") * room))).drop(
        "log_start", "log_end", "log_days")


def inside_log(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Episodes that run past the log's end begin whole days earlier; those too long for the log are left out."""
    episode = Window.partitionBy("episode_id")
    spans = attach_one_row(rows.withColumns({"_first": F.min("timestamp").over(episode),
                                             "_last": F.max("timestamp").over(episode)}), facts)
    days = F.greatest(F.lit(0), F.ceil((epoch_micros("_last") - epoch_micros("log_end")) / inj.DAY))
    fits = spans.withColumn("_back", days * inj.DAY).where(
        epoch_micros("_first") - F.col("_back") >= epoch_micros("log_start"))
    return fits.withColumn("timestamp", inj.shift(F.col("timestamp"), -F.col("_back"))).select(*rows.columns)


def inject_attack_mix(spark: SparkSession, inputs: inj.InjectionInputs, rate: float = 0.02,
                      seed: int = inj.DEFAULT_SEED) -> DataFrame:
    """Every log row labelled ``normal`` plus whole injected episodes, added in episode order while the
    injected total is below ``int(n x rate / (1 - rate))``.

    Candidate episodes are expanded in bulk, sized by a grouped count, and cut at
    the target with a distributed running sum over episode ids; more candidates
    are drawn only if the first batch falls short.  Episodes lie
    inside the log's span as a whole and injected session ids never take the log's form.
    """
    if not 0.0 < rate < 1.0:
        raise ValueError("rate must lie strictly between 0 and 1")
    log = inputs.log
    n = log.count()
    target = int(n * rate / (1.0 - rate))
    normal = log.select(*schemas.ACCESS_LOG_COLUMNS, F.lit(vocab.NORMAL_LABEL).alias("label"),
                        F.lit(None).cast("long").alias("episode_id"))
    if target <= 0 or inputs.n_profiles == 0:
        return normal
    count = int(math.ceil(target / 8.0)) + 64
    while True:
        eps = candidate_episodes(spark, inputs, count, seed)
        rows = None
        for p in vocab.ATTACK_TYPES:
            part = inj.expand(p, eps, inputs, seed)
            rows = part if rows is None else rows.unionByName(part)
        checkpoint_root(spark)
        rows = inside_log(rows, inputs.facts).checkpoint()
        sizes = rows.groupBy("episode_id").agg(F.count(F.lit(1)).alias("size"))
        run = global_running_sums(sizes, [F.col("episode_id").asc()], {"c": F.col("size")})
        kept = run.filter(F.col("cum_c") - F.col("size") < target).select("episode_id", "total_c")
        total = run.agg(F.max("total_c")).first()[0] or 0
        if total >= target:
            break
        if count > 64 * (target + 64):
            raise ValueError(f"the profiles allow only {total} attack events of the {target} asked for")
        count *= 2
    rows = rows.join(kept.select("episode_id"), "episode_id", "left_semi")
    rows = inj.ensure_unused_ips(rows, log, seed)
    injected = rows.select(
        F.format_string("sess_inj_%d_%d", F.col("episode_id"), F.col("step")).alias("session_id"),
        *inj.ROW_COLUMNS, "label", F.col("episode_id").cast("long"))
    return normal.unionByName(injected.select(*MIX_COLUMNS))


def write_injected_dataset(combined: DataFrame, out_root: str) -> str:
    """Write the combined log, its labels and the episode log under a new folder; returns the folder."""
    folder = new_snapshot_path(out_root)
    combined.write.mode("errorifexists").parquet(f"{folder}/log")
    stored = combined.sparkSession.read.parquet(f"{folder}/log")
    stored.select("session_id", "event_id", "entity_id", "label").write.parquet(f"{folder}/labels")
    stored.filter(F.col("episode_id").isNotNull()).groupBy("episode_id").agg(
        F.first("label").alias("pattern"), F.count(F.lit(1)).alias("n_events"),
        F.min("timestamp").alias("first_event")).write.parquet(f"{folder}/episodes")
    return folder
