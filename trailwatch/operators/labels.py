"""Ground truth handling, the temporal split, session ids and freshness checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailwatch import vocab
from trailwatch.operators.evaluation import attach_one_row
from trailwatch.operators.ranking import global_row_number, global_running_sums
from trailwatch.session import scratch_path, stored
from trailwatch.sources.snapshots import new_snapshot_path


class MissingLabelsError(ValueError):
    """Raised when a training run finds sessions without a ground-truth label."""

    def __init__(self, sessions: list[str], total: int, path: str):
        self.sessions = sessions
        self.total = total
        self.path = path
        super().__init__(f"{total} sessions have no label, e.g. {sessions}; all are listed in {path}")


def binarize_labels(labels: DataFrame) -> DataFrame:
    return labels.select("session_id", "label",
                         (F.col("label") != F.lit(vocab.NORMAL_LABEL)).cast("int").alias("is_attack"))


def attach_labels(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Each log session with its label, NULL and ``has_label`` false when it has none."""
    lab = labels.select("session_id", "label", F.lit(True).alias("_l"))
    return log.select("session_id", "entity_id").join(lab, "session_id", "left").select(
        "session_id", "entity_id", "label", F.coalesce("_l", F.lit(False)).alias("has_label"))


def unlabelled_sessions(log: DataFrame, labels: DataFrame) -> DataFrame:
    return log.select("session_id").join(labels.select("session_id"), "session_id", "left_anti")


def list_unlabelled(log: DataFrame, labels: DataFrame, root: str | None = None) -> tuple[DataFrame, str]:
    """The list of all log sessions without a label, stored under ``root``, and its path."""
    path = new_snapshot_path(root) if root else scratch_path(log.sparkSession, "unlabelled-sessions")
    unlabelled_sessions(log, labels).write.parquet(path)
    return log.sparkSession.read.schema("session_id string").parquet(path), path


def require_labels(log: DataFrame, labels: DataFrame, sample: int = 20, root: str | None = None) -> None:
    """Fail when any log session lacks a label; the error names some and the table that lists all of them."""
    missing, path = list_unlabelled(log, labels, root)
    head = [r.session_id for r in missing.orderBy("session_id").limit(sample).collect()]
    if head:
        raise MissingLabelsError(head, missing.count(), path)


def split_cutoff(log: DataFrame, fraction: float = 0.7) -> DataFrame:
    """One row: the timestamp at zero-based position ``floor(n * fraction)`` in time order."""
    if not 0.0 < fraction < 1.0:
        raise ValueError("fraction must lie strictly between 0 and 1")
    per = log.groupBy("timestamp").agg(F.count(F.lit(1)).alias("_c"))
    run = global_running_sums(per, [F.col("timestamp").asc()], {"c": F.col("_c")})
    pos = F.floor(F.col("total_c") * F.lit(Decimal(str(fraction)))).cast("long")
    # The cutoff timestamp holds position pos: rows before it number at most pos, with it more than pos.
    hit = run.filter((F.col("cum_c") - F.col("_c") <= pos) & (F.col("cum_c") > pos))
    return hit.select(F.col("timestamp").alias("cutoff"))


def temporal_split(log: DataFrame, fraction: float = 0.7) -> DataFrame:
    """``split`` is train for rows strictly before the cutoff, test otherwise.

    The cutoff is found and stored at once, so that no later step ranks the log again.
    """
    rows = attach_one_row(log, stored(split_cutoff(log, fraction), "cutoff"))
    return rows.withColumn("split", F.when(F.col("timestamp") < F.col("cutoff"), F.lit("train"))
                           .otherwise(F.lit("test")))


def label_counts_per_split(log: DataFrame, labels: DataFrame, fraction: float = 0.7) -> DataFrame:
    """Sessions per split and label, with the attack rate among the labelled sessions of each split in percent."""
    counts = (temporal_split(log.select("session_id", "timestamp"), fraction)
              .join(labels.select("session_id", "label"), "session_id", "left")
              .groupBy("split", "label").agg(F.count("*").alias("n")))
    whole = Window.partitionBy("split")  # a row per label
    labelled = F.sum(F.when(F.col("label").isNotNull(), F.col("n"))).over(whole)
    attacks = F.sum(F.when(F.col("label") != F.lit(vocab.NORMAL_LABEL), F.col("n")).otherwise(0)).over(whole)
    return counts.withColumn("anomaly_rate_pct", F.coalesce(F.round(100.0 * attacks / labelled, 2), F.lit(0.0)))


def assign_session_ids(log: DataFrame) -> DataFrame:
    """Gapless chronological ids ``sess_0000000`` onward, in (timestamp, session_id) order."""
    ranked = global_row_number(log.select("session_id", "timestamp"),
                               [F.col("timestamp").asc(), F.col("session_id").asc()], name="_pos")
    return ranked.select("session_id", F.format_string("sess_%07d", F.col("_pos") - 1).alias("new_session_id"))


def feature_freshness(log_pairs: DataFrame, stored_pairs: DataFrame) -> DataFrame:
    """Compare two (session_id, event_id) sets: counts, differences both ways, and a decision."""
    lp = log_pairs.select("session_id", "event_id")
    sp = stored_pairs.select("session_id", "event_id")
    j = lp.select(F.col("session_id").alias("ls"), F.col("event_id").alias("le"), F.lit(1).alias("_l")).join(
        sp.select(F.col("session_id").alias("ss"), F.col("event_id").alias("se"), F.lit(1).alias("_s")),
        F.col("ls").eqNullSafe(F.col("ss")) & F.col("le").eqNullSafe(F.col("se")), "full_outer")
    agg = j.agg(F.count("_l").alias("log_rows"), F.count("_s").alias("stored_rows"),
                F.count_if(F.col("_s").isNull()).alias("missing_in_stored"),
                F.count_if(F.col("_l").isNull()).alias("extra_in_stored"))
    return agg.withColumn("fresh", (F.col("missing_in_stored") == 0) & (F.col("extra_in_stored") == 0)
                          & (F.col("log_rows") == F.col("stored_rows")))


def training_attacks(train_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows whose label is an attack; rows without a label are not attacks."""
    lab = labels.filter(F.col("label") != F.lit(vocab.NORMAL_LABEL)).select("session_id", "label")
    return train_rows.join(lab, "session_id", "inner")


def class_weights(attacks: DataFrame, label_col: str = "label") -> DataFrame:
    """Balancing weight per class: all rows / (number of classes x rows of the class).

    The result has one row per class, a handful of rows.
    """
    counts = attacks.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    totals = counts.agg(F.sum("n_rows").alias("_all"), F.count(F.lit(1)).alias("_k"))
    return attach_one_row(counts, totals).select(
        "label", "n_rows", (F.col("_all") / (F.col("_k") * F.col("n_rows"))).cast("double").alias("weight"))


def attack_class_weights(train_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Per attack type among training attacks: row count and balancing weight."""
    return class_weights(training_attacks(train_rows.select("session_id"), labels))
