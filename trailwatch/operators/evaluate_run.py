"""Held-out evaluation of a training run, stored as one summary document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch import vocab
from trailwatch.operators import evaluation as ev
from trailwatch.operators.alerts import score_sessions
from trailwatch.operators.evaluation import attach_one_row
from trailwatch.sources.snapshots import new_snapshot_path


def evaluate(spark: SparkSession, run, labels: DataFrame, out_root: str) -> DataFrame:
    """One row of split sizes, detection metrics on test rows and type metrics on true test attacks.

    Detection measures the forest's outlier flag (prediction) and anomaly score
    (ranking) against ``label != normal``; test sessions without a label are
    scored and then left out.  The classifier is measured on the true attacks among test rows.
    The row, with dataset and coverage figures, is also written as JSON under
    a new folder of ``out_root``.
    """
    split = run.split
    test = split.filter(F.col("split") == "test").drop("split", "cutoff")
    scored = score_sessions(test, run.detector).join(labels.select("session_id", "label"), "session_id").checkpoint()
    pop = scored.select("session_id", "label", (F.col("label") != F.lit(vocab.NORMAL_LABEL)).cast("int").alias("truth"),
                        F.col("is_outlier").alias("predicted"), F.col("anomaly_score").alias("score"))
    sizes = split.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                      F.count_if(F.col("split") == "test").alias("n_test"), F.max("cutoff").alias("cutoff"))
    det = ev.detection_metrics(pop).select("precision", "recall", "f1", "fpr",
                                           F.col("n_positive").alias("test_positives"))
    auc = ev.roc_auc(pop)
    ap = ev.average_precision(pop)
    attacks = scored.filter(F.col("label") != F.lit(vocab.NORMAL_LABEL))
    typed = run.classifier.predict(attacks, keep=["session_id", "label"]).select(
        "session_id", F.col("label").alias("t"), F.col("predicted_type").alias("p"))
    report = ev.classification_report(ev.multiclass_confusion(typed))
    types = report.agg(
        F.max(F.when(F.col("class") == "accuracy", F.col("f1"))).alias("type_accuracy"),
        F.max(F.when(F.col("class") == "macro avg", F.col("f1"))).alias("macro_f1"),
        F.max(F.when(F.col("class") == "weighted avg", F.col("f1"))).alias("weighted_f1"))
    row = sizes
    for part in (det, auc, ap, types):
        row = attach_one_row(row, part)
    row = row.select("n_train", "n_test", "cutoff", "test_positives", "precision", "recall", "f1", "fpr",
                     "roc_auc", "pr_auc", "type_accuracy", "macro_f1", "weighted_f1").cache()

    coverage = scored.filter(F.col("label") != F.lit(vocab.NORMAL_LABEL)).groupBy("label").agg(
        F.count(F.lit(1)).alias("injected"), F.sum("is_outlier").alias("flagged"))
    dataset = run.features.agg(F.count(F.lit(1)).alias("n_sessions"),
                               F.countDistinct("entity_id").alias("n_entities"))
    doc = attach_one_row(row, dataset).select(
        F.struct(*[F.col(c) for c in row.columns]).alias("metrics"),
        F.struct("n_sessions", "n_entities").alias("dataset"))
    doc = attach_one_row(doc, coverage.agg(F.collect_list(F.struct("label", "injected", "flagged"))
                                           .alias("coverage")))
    doc.coalesce(1).write.mode("errorifexists").json(new_snapshot_path(out_root))
    return row
