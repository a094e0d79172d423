"""Ground-truth and evaluation jobs over a folder of stored tables.

The detection population is the clean log's labelled sessions; the stored
detector alerts supply the prediction (an alert exists) and the score (its risk,
0 without one).  Curves aggregate by distinct score before any running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.operators import evaluation as ev
from trailwatch.operators import labels as lb
from trailwatch.sources.tables import read_clean_log, read_labels, read_table


def _population(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.detection_population(read_clean_log(spark, base_dir), read_labels(spark, base_dir),
                                   read_table(spark, base_dir, "detector_alerts"))


def binarize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labelled session, 1 for an attack and 0 for normal."""
    return lb.binarize_labels(read_labels(spark, base_dir))


def temporal_split(spark: SparkSession, base_dir: str, fraction: float = 0.7) -> DataFrame:
    """Train/test assignment of every clean-log session by time, with the cutoff."""
    return lb.temporal_split(read_clean_log(spark, base_dir), fraction).select("session_id", "split", "cutoff")


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean-log session with its label, and whether it has one."""
    return lb.attach_labels(read_clean_log(spark, base_dir), read_labels(spark, base_dir))


def unlabelled_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean-log sessions without a ground-truth label."""
    return lb.unlabelled_sessions(read_clean_log(spark, base_dir), read_labels(spark, base_dir))


def binary_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """TN, FP, FN and TP of the stored alerts against ground truth."""
    return ev.binary_confusion(_population(spark, base_dir))


def detection_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and false-positive rate of the stored alerts."""
    return ev.detection_metrics(_population(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points at every distinct stored risk score."""
    return ev.roc_curve(_population(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of the stored risk scores."""
    return ev.roc_auc(_population(spark, base_dir))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision-recall points at every distinct stored risk score."""
    return ev.pr_curve(_population(spark, base_dir))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step-wise average precision of the stored risk scores."""
    return ev.average_precision(_population(spark, base_dir))


def precision_at_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall in the top 1, 2 and 5 percent by risk."""
    return ev.budget_metrics(_population(spark, base_dir), ev.PRECISION_BUDGETS)


def alert_budget_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and false-positive rate at 29 review budgets."""
    return ev.budget_metrics(_population(spark, base_dir), ev.CURVE_BUDGETS, with_fpr=True)


def multiclass_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense confusion matrix of stored predicted types over alerted true attacks."""
    pairs = ev.type_population(read_clean_log(spark, base_dir), read_labels(spark, base_dir),
                               read_table(spark, base_dir, "detector_alerts"))
    return ev.multiclass_confusion(pairs)


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-type precision, recall, F1 and support, with accuracy and averages."""
    return ev.classification_report(multiclass_confusion(spark, base_dir))


def score_distribution(spark: SparkSession, base_dir: str, n_bins: int = 50) -> DataFrame:
    """Per true class, a density histogram of stored risk scores."""
    return ev.score_distribution(_population(spark, base_dir), n_bins)


def assign_session_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gapless chronological session ids for the clean log."""
    return lb.assign_session_ids(read_clean_log(spark, base_dir))


def label_counts_per_split(spark: SparkSession, base_dir: str, fraction: float = 0.7) -> DataFrame:
    """Sessions per label in the training and the test part, and each part's attack rate."""
    return lb.label_counts_per_split(read_clean_log(spark, base_dir), read_labels(spark, base_dir), fraction)


def attack_class_weights(spark: SparkSession, base_dir: str, fraction: float = 0.7) -> DataFrame:
    """Balancing weight per attack type over the training split's attacks."""
    log = read_clean_log(spark, base_dir)
    train = lb.temporal_split(log, fraction).filter(F.col("split") == "train")
    return lb.attack_class_weights(train, read_labels(spark, base_dir))
