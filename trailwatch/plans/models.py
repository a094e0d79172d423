"""Model jobs: fit, score, classify, explain and evaluate over a folder of stored tables.

Fitting is shared: :func:`training_run` builds (or reuses) the stored feature
table, splits it in time, fits the isolation forest on all training rows and
the attack classifier on the training attacks, and saves both models under the
session's checkpoint folder.  Later jobs and applications load them for as long as
the access log, the labels and the settings are the same.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch import vocab
from trailwatch.models.classifier import AttackTypeClassifier, AttackTypeModel
from trailwatch.models.isolation_forest import IsolationForestModel, fit_detector
from trailwatch.models.treeshap import shap_values_df
from trailwatch.operators import explain as xp
from trailwatch.operators import features as fx
from trailwatch.operators import labels as lb
from trailwatch.operators import storage
from trailwatch.operators.backtest import BACKTEST_SCHEMA
from trailwatch.operators.backtest import retraining_backtest as backtest
from trailwatch.operators.alerts import build_alerts as _build_alerts
from trailwatch.operators.ranking import exact_quantile
from trailwatch.session import stored, work_root
from trailwatch.sources import snapshots as snap
from trailwatch.sources.tables import read_clean_log, read_labels, read_table, source_fingerprint, table_path


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feature table of the clean log, rebuilt only when stale."""
    return storage.build_feature_table(spark, read_clean_log(spark, base_dir), f"{work_root(spark, base_dir)}/features")


@dataclass
class TrainingRun:
    """Both fitted models, and the feature table, in ``split`` with the columns ``split`` and ``cutoff``."""

    features: DataFrame
    split: DataFrame
    detector: IsolationForestModel
    classifier: AttackTypeModel
    detector_path: str
    classifier_path: str
    extras: dict = field(default_factory=dict)

    def model_rows(self, df: DataFrame) -> DataFrame:
        return df.select("session_id", F.array(*fx.model_vector_columns()).alias("features"))


_RUNS: dict[tuple[str, str], TrainingRun] = {}


def _run_tag(spark: SparkSession, base_dir: str, *settings: float) -> str:
    """Names a training run by the versions of its input tables and its settings."""
    versions = [source_fingerprint(spark, table_path(base_dir, t)) for t in ("access_events", "session_labels")]
    return hashlib.sha1(repr((versions, settings)).encode()).hexdigest()[:16]


def training_run(spark: SparkSession, base_dir: str, fraction: float = 0.7, num_trees: int = 300,
                 seed: int = 42) -> TrainingRun:
    """Split, and fit both models on the training rows and save them, or load those saved for the same input."""
    tag = _run_tag(spark, base_dir, fraction, num_trees, seed)
    key = (spark.sparkContext.applicationId, tag)
    if key in _RUNS:
        return _RUNS[key]
    feats = feature_table(spark, base_dir)
    split = lb.temporal_split(feats, fraction)
    root = f"{work_root(spark, base_dir)}/models"
    # The list of a run's models is written last, so it names complete models only.
    saved = [p for p in snap.snapshots(spark, root) if p.endswith(f"-{tag}")]
    if saved:
        paths = spark.read.parquet(saved[-1]).first()
        _RUNS[key] = TrainingRun(feats, split, IsolationForestModel.load(spark, paths.detector),
                                 AttackTypeModel.load(paths.classifier), paths.detector, paths.classifier)
        return _RUNS[key]
    train = split.filter(F.col("split") == "train")
    detector = fit_detector(train.select("session_id", F.array(*fx.model_vector_columns()).alias("features")), num_trees, seed)
    attacks = lb.training_attacks(train, read_labels(spark, base_dir))
    classifier = AttackTypeClassifier(num_trees=num_trees, seed=seed).fit(attacks)
    own = uuid.uuid4().hex[:8]
    detector_path = f"{root}/detector-{own}"
    classifier_path = f"{root}/classifier-{own}"
    detector.save(spark, detector_path)
    classifier.save(classifier_path)
    spark.createDataFrame([(detector_path, classifier_path)], "detector string, classifier string").write.parquet(
        f"{snap.new_snapshot_path(root)}-{tag}")
    run = TrainingRun(feats, split, detector, classifier, detector_path, classifier_path)
    _RUNS[key] = run
    return run


def _forest_stage_path(classifier_path: str) -> str:
    """Folder of the forest stage inside a saved classifier pipeline."""
    stages = f"{classifier_path}/stages"
    from trailwatch.sources.snapshots import _fs

    fs, p = _fs(SparkSession.getActiveSession(), stages)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p))
    return f"{stages}/{names[-1]}"


# ---------------------------------------------------------------------------
# Jobs

def isolation_forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tree of the fitted forest: node and leaf counts, depth and sample size."""
    run = training_run(spark, base_dir)
    nodes = spark.createDataFrame(run.detector.nodes)
    return nodes.groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("n_nodes"), F.count_if(F.col("feature") < 0).alias("n_leaves"),
        F.max("depth").alias("max_depth"), F.max(F.when(F.col("node_id") == 0, F.col("size"))).alias("sample_size"),
    ).withColumn("outlier_threshold", F.lit(run.detector.threshold))


def anomaly_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean-log session, the isolation-forest anomaly score."""
    run = training_run(spark, base_dir)
    return run.detector.transform(run.model_rows(run.features)).select("session_id", "anomaly_score")


def attack_classifier_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tree of the fitted classifier: node count and depth, with the class list."""
    run = training_run(spark, base_dir)
    df = run.classifier.trees.select(F.col("tree").cast("int").alias("tree_id"), F.size("left").alias("n_nodes"), "depth")
    return df.withColumn("classes", F.array(*[F.lit(c) for c in run.classifier.classes]))


def predict_attack_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean-log session, the most probable attack type and its probability."""
    run = training_run(spark, base_dir)
    return run.classifier.predict(run.features).select("session_id", "predicted_type", "predicted_type_confidence")


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classifier's impurity importance of each model input, ranked."""
    return training_run(spark, base_dir).classifier.feature_importances(spark)


def persist_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload both saved models and compare their scores with the fitted ones over the whole log."""
    run = training_run(spark, base_dir)
    det2 = IsolationForestModel.load(spark, run.detector_path)
    # Both models of a pair score a row in turn, so that no scores are joined.
    scored = det2.transform(run.detector.transform(run.model_rows(run.features), output_col="a"), output_col="b")
    det_cmp = scored.agg(F.count(F.lit(1)).alias("rows_scored"),
                         F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_difference"))
    cls2 = AttackTypeModel.load(run.classifier_path)
    typed = run.classifier.predict(run.features, keep=vocab.MODEL_FEATURES).withColumnsRenamed(
        {"predicted_type": "t1", "predicted_type_confidence": "c1"})
    cls_cmp = cls2.predict(typed, keep=["t1", "c1"]).withColumnsRenamed(
        {"predicted_type": "t2", "predicted_type_confidence": "c2"}).agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.max(F.when(F.col("t1") == F.col("t2"), F.abs(F.col("c1") - F.col("c2"))).otherwise(F.lit(1.0)))
        .alias("max_abs_difference"))
    det_cmp = det_cmp.select(F.lit("isolation_forest").alias("model"), F.lit(run.detector_path).alias("path"), "*")
    cls_cmp = cls_cmp.select(F.lit("attack_classifier").alias("model"), F.lit(run.classifier_path).alias("path"),
                             "*")
    out = det_cmp.unionByName(cls_cmp)
    return out.withColumn("identical", F.col("max_abs_difference") == 0)


def _alerted_features(spark: SparkSession, base_dir: str, run: TrainingRun | None = None) -> DataFrame:
    """Feature rows of the stored alerts' sessions that are in the clean log."""
    feats = run.features if run is not None else feature_table(spark, base_dir)
    alerts = read_table(spark, base_dir, "detector_alerts").select("session_id")
    return feats.join(alerts, "session_id", "left_semi")


def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored-alert session and model input, the TreeSHAP value toward the predicted type."""
    run = training_run(spark, base_dir)
    rows = _alerted_features(spark, base_dir, run)
    typed = run.classifier.predict(rows, keep=["session_id", *vocab.MODEL_FEATURES])
    shap = shap_values_df(spark, _forest_stage_path(run.classifier_path), run.classifier.classes, typed)
    names = F.array(*[F.lit(c) for c in vocab.MODEL_FEATURES])
    return shap.filter(F.size("shap") > 0).select(
        "session_id", F.posexplode("shap").alias("_i", "shap_value"), "base_value").select(
        "session_id", F.element_at(names, F.col("_i") + 1).alias("feature"), "shap_value", "base_value")


def normal_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of each model input over sessions labelled normal."""
    return xp.normal_baseline(feature_table(spark, base_dir), read_labels(spark, base_dir))


def _deviation_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = feature_table(spark, base_dir)
    baseline = xp.normal_baseline_wide(feats, read_labels(spark, base_dir))
    return xp.deviation_factor_arrays(_alerted_features(spark, base_dir), baseline)


def deviation_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored-alert session, the up to three inputs furthest from normal."""
    return xp.deviation_factors(_deviation_arrays(spark, base_dir))


def deviation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored-alert session, a sentence from its deviation factors, marking rule-only flags."""
    from trailwatch.plans.analyst import hybrid_flag

    return xp.deviation_summary(_deviation_arrays(spark, base_dir), hybrid_flag(spark, base_dir))


def build_alerts(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Score, flag, classify and explain the whole clean log with the fitted models.

    The run is stored as a new snapshot of the alerts table (replacing the
    previous run for readers) and the stored rows are returned.
    """
    from trailwatch.operators.alerts import write_alerts

    run = training_run(spark, base_dir)
    alerts = _build_alerts(spark, run.features, run.detector, run.classifier,
                           _forest_stage_path(run.classifier_path), labels=read_labels(spark, base_dir))
    path = write_alerts(alerts, out_root or f"{work_root(spark, base_dir)}/alerts")
    return spark.read.parquet(path)


def train_and_evaluate(spark: SparkSession, base_dir: str, unlabelled: str = "fail") -> DataFrame:
    """Fit on the training split and measure both models on the held-out rows; one summary row.

    The list of sessions without a label is always stored.  ``unlabelled="fail"`` stops if it
    holds any; with ``"exclude"`` they are scored, but left out of all metrics.
    """
    from trailwatch.operators.evaluate_run import evaluate

    if unlabelled not in ("fail", "exclude"):
        raise ValueError("unlabelled must be 'fail' or 'exclude'")
    labels = read_labels(spark, base_dir)
    check = lb.require_labels if unlabelled == "fail" else lb.list_unlabelled
    check(feature_table(spark, base_dir), labels, root=f"{work_root(spark, base_dir)}/unlabelled")
    run = training_run(spark, base_dir)
    return evaluate(spark, run, labels, f"{work_root(spark, base_dir)}/evaluation")


def tune_contamination(spark: SparkSession, base_dir: str, contaminations: tuple[float, ...] = (0.01, 0.02, 0.05)) -> DataFrame:
    """Per outlier share and label, how many held-out sessions a threshold at that share would flag."""
    run = training_run(spark, base_dir)
    rows = run.split.select("session_id", "split", F.array(*fx.model_vector_columns()).alias("features"))
    scores = stored(run.detector.transform(rows).drop("features"), "split-scores")
    train, test = (scores.where(F.col("split") == part) for part in ("train", "test"))
    limits = [(c, exact_quantile(train, F.col("anomaly_score"), 1.0 - c).first()["quantile"]) for c in contaminations]
    tried = F.explode(F.array(*[F.struct(F.lit(c).alias("contamination"), F.lit(limit).alias("limit")) for c, limit in limits]))
    return (test.join(read_labels(spark, base_dir).select("session_id", "label"), "session_id")
            .select("label", "anomaly_score", tried.alias("tried")).groupBy("tried.contamination", "label")
            .agg(F.count("*").alias("n"), F.count_if(F.col("anomaly_score") > F.col("tried.limit")).alias("flagged"))
            .withColumn("flag_rate_pct", F.round(100.0 * F.col("flagged") / F.col("n"), 1)))


def retraining_backtest(spark: SparkSession, base_dir: str, fraction: float = 0.7, num_trees: int = 300,
                        seed: int = 42) -> DataFrame:
    """Per day after the training split, what a detector refitted that day catches beside one never refitted.

    Shows how fast a model ages, and so how often to retrain.
    """
    feats = feature_table(spark, base_dir)
    cutoff = lb.split_cutoff(feats, fraction).first()
    if cutoff is None:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    rows = feats.select("session_id", F.to_date("timestamp").alias("day"), F.array(*fx.model_vector_columns()).alias("features"))
    return backtest(rows, read_labels(spark, base_dir), cutoff["cutoff"].date(), lambda train: fit_detector(train, num_trees, seed))
