"""How unusual the commands of a session are for its kind of entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwatch.operators.evaluation import attach_one_row


def _steps(log: DataFrame) -> DataFrame:
    """``log`` with its commands, and pairs of a command (a) and the next one (b)."""
    rows = log.where("command_sequence is not null").select(
        "session_id", "entity_id", "entity_type", F.split("command_sequence", r"\|").alias("commands"))
    return rows.withColumn("steps", F.transform(F.slice("commands", 1, F.size("commands") - 1), lambda a, i: F.struct(
        a.alias("a"), F.get("commands", i + 1).alias("b"))))


def command_surprise(history: DataFrame, sessions: DataFrame) -> DataFrame:
    """Mean and highest surprise, in bits, over the steps from one command to the next, per row of ``sessions``.

    A step's probability comes from the sessions of the same entity type in ``history``, with one added to
    each count, so unseen steps stay possible.  Sessions with fewer than two commands are left
    out.  ``rarest_transition`` is the least probable step, ties to the smallest text.
    """
    known = _steps(history)
    size = known.select(F.explode("commands").alias("command")).agg(F.count_distinct("command").alias("vocabulary"))
    kind = F.coalesce(F.concat(F.lit("="), "entity_type"), F.lit("")).alias("kind")

    def explode(steps: DataFrame, *columns: str) -> DataFrame:
        return steps.select(*columns, kind, F.explode("steps").alias("step")).select(*columns, "kind", "step.a", "step.b")

    pairs = explode(known).groupBy("kind", "a", "b").agg(F.count("*").alias("seen"))
    starts = pairs.groupBy("kind", "a").agg(F.sum("seen").alias("seen_a"))
    # Steps repeat much, so each session's are counted before they meet the counts of the history.
    steps = explode(_steps(sessions), "session_id", "entity_id").groupBy("session_id", "entity_id", "kind", "a", "b").agg(
        F.count("*").alias("times"))
    judged = attach_one_row(steps.join(pairs, ["kind", "a", "b"], "left").join(starts, ["kind", "a"], "left"), size)
    likely = (F.coalesce("seen", F.lit(0)) + 1) / (F.coalesce("seen_a", F.lit(0)) + F.col("vocabulary") + 1)
    judged = judged.withColumns({"likely": likely, "step": F.concat_ws("|", "a", "b")})
    return judged.groupBy("session_id", "entity_id").agg(
        F.sum("times").alias("n_transitions"),
        (F.sum(-F.log2("likely") * F.col("times")) / F.sum("times")).alias("mean_surprise"),
        (-F.log2(F.min("likely"))).alias("max_surprise"),
        F.min(F.struct("likely", "step"))["step"].alias("rarest_transition"))
