"""Detection and classification quality against ground truth.

Every metric takes a population table with ``session_id``, a 0/1 ``truth``, a
0/1 ``predicted`` flag and a numeric ``score``.  Threshold curves aggregate by
distinct score first and then take distributed running sums, so nothing is
ranked in a single task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailwatch import vocab
from trailwatch.operators.ranking import global_running_sums

PRECISION_BUDGETS = ("0.01", "0.02", "0.05")
CURVE_BUDGETS = tuple(f"{i / 1000:.3f}" for i in range(1, 11)) + tuple(f"{i / 100:.2f}" for i in range(2, 21))


def _div(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _with_constant_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row (broadcast, one row by construction)."""
    return _with_constant_key(df).join(F.broadcast(_with_constant_key(one_row)), "_one").drop("_one")


def detection_population(log: DataFrame, labels: DataFrame, alerts: DataFrame) -> DataFrame:
    """Clean-log sessions with a label; truth from the label, prediction and score from stored alerts."""
    lab = labels.select("session_id", "label")
    al = alerts.select("session_id", F.col("risk_score").alias("_risk"), F.lit(1).alias("_flag"))
    return (log.select("session_id").join(lab, "session_id", "inner").join(al, "session_id", "left")
            .select("session_id", "label",
                    (F.col("label") != F.lit(vocab.NORMAL_LABEL)).cast("int").alias("truth"),
                    F.coalesce("_flag", F.lit(0)).alias("predicted"),
                    F.coalesce("_risk", F.lit(0.0)).alias("score")))


def binary_confusion(pop: DataFrame) -> DataFrame:
    t, p = F.col("truth") == 1, F.col("predicted") == 1
    return pop.agg(F.count_if(~t & ~p).alias("tn"), F.count_if(~t & p).alias("fp"),
                   F.count_if(t & ~p).alias("fn"), F.count_if(t & p).alias("tp"))


def detection_metrics(pop: DataFrame) -> DataFrame:
    c = binary_confusion(pop)
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _div(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        precision.alias("precision"), recall.alias("recall"),
        _div(2 * precision * recall, precision + recall).alias("f1"),
        (F.col("fp") / F.greatest(F.col("fp") + F.col("tn"), F.lit(1))).cast("double").alias("fpr"),
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_total"),
        (F.col("tp") + F.col("fn")).alias("n_positive"),
        (F.col("tp") + F.col("fp")).alias("n_flagged"),
    )


def score_points(pop: DataFrame) -> DataFrame:
    """One row per distinct score, descending: counts at the score and running counts at or above it."""
    per = pop.groupBy("score").agg(F.sum("truth").cast("long").alias("pos"),
                                   F.sum(1 - F.col("truth")).cast("long").alias("neg"))
    return global_running_sums(per, [F.col("score").desc()], {"pos": F.col("pos"), "neg": F.col("neg")})


def roc_curve(pop: DataFrame) -> DataFrame:
    pts = score_points(pop)
    P, N = F.col("total_pos"), F.col("total_neg")
    body = pts.select(F.col("score").cast("double").alias("threshold"),
                      F.when(N > 0, F.col("cum_neg") / N).alias("fpr"),
                      F.when(P > 0, F.col("cum_pos") / P).alias("tpr"))
    head = pop.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return head.unionByName(body)


def roc_auc(pop: DataFrame) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties counting one half."""
    pts = score_points(pop)
    term = F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)
    agg = pts.agg(F.sum(term).alias("_s"), F.max("total_pos").alias("_p"), F.max("total_neg").alias("_n"))
    return agg.select(F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                             F.col("_s") / (F.col("_p").cast("double") * F.col("_n"))).alias("roc_auc"))


def pr_curve(pop: DataFrame) -> DataFrame:
    pts = score_points(pop)
    P = F.col("total_pos")
    n = F.col("total_pos") + F.col("total_neg")
    return pts.select(F.col("score").cast("double").alias("threshold"),
                      (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                      F.when(P > 0, F.col("cum_pos") / P).alias("recall"),
                      (P / n).alias("base_rate"))


def average_precision(pop: DataFrame) -> DataFrame:
    """Sum over thresholds of the recall step times the precision, no interpolation."""
    pts = score_points(pop)
    term = F.try_divide("pos", "total_pos") * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    agg = pts.agg(F.sum(term).alias("_s"), F.max("total_pos").alias("_p"), F.max("total_neg").alias("_n"))
    return agg.select(F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_s")).alias("pr_auc"))


def ranked_positives(pop: DataFrame) -> DataFrame:
    """Each row's rank by score descending (ties by session id) and positives at or above it."""
    return global_running_sums(pop, [F.col("score").desc(), F.col("session_id").asc()],
                               {"rank": F.lit(1).cast("long"), "tp": F.col("truth").cast("long")})


def _budget_table(spark: SparkSession, budgets) -> DataFrame:
    schema = T.StructType([T.StructField("budget_dec", T.DecimalType(10, 4))])
    return spark.createDataFrame([(Decimal(b),) for b in budgets], schema)


def budget_metrics(pop: DataFrame, budgets=PRECISION_BUDGETS, with_fpr: bool = False) -> DataFrame:
    """Precision and recall in the top ``k = max(1, ceil(n * f))`` rows, for exact decimal budgets ``f``."""
    spark = pop.sparkSession
    totals = pop.agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("truth"), F.lit(0)).alias("_pos"))
    b = attach_one_row(_budget_table(spark, budgets), totals)
    b = b.withColumn("k", F.greatest(F.lit(1).cast("long"),
                                     F.ceil(F.col("_n").cast("decimal(20,0)") * F.col("budget_dec")).cast("long")))
    # At most a few dozen budgets: the table is broadcast to the ranked rows.
    ranked = ranked_positives(pop).select(F.col("cum_rank").alias("k"), F.col("cum_tp").alias("tp"))
    hit = ranked.join(F.broadcast(b.select("k").distinct()), "k", "left_semi")
    out = b.join(hit, "k", "left").withColumn("tp", F.coalesce("tp", F.lit(0)).cast("long"))
    cols = [F.col("budget_dec").cast("double").alias("budget"), "k", "tp",
            (F.col("tp") / F.col("k")).cast("double").alias("precision"),
            (F.col("tp") / F.greatest(F.col("_pos"), F.lit(1))).cast("double").alias("recall")]
    if with_fpr:
        cols.append(((F.col("k") - F.col("tp")) / F.greatest(F.col("_n") - F.col("_pos"), F.lit(1)))
                    .cast("double").alias("fpr"))
    return out.select(*cols)


def score_distribution(pop: DataFrame, n_bins: int = 50) -> DataFrame:
    """Per true class, a density histogram of scores over the class's own range."""
    stats = pop.groupBy(F.col("truth").alias("is_attack")).agg(
        F.min("score").alias("_lo"), F.max("score").alias("_hi"), F.count(F.lit(1)).alias("_size"))
    same = F.col("_hi") == F.col("_lo")
    stats = stats.select("is_attack", "_size",
                         F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
                         F.when(same, F.col("_lo") + 0.5).otherwise(F.col("_hi")).alias("hi"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / n_bins)
    # Two classes at most, so the class statistics are a tiny broadcast side.
    binned = pop.select(F.col("truth").alias("is_attack"), "score").join(F.broadcast(stats), "is_attack")
    binned = binned.select("is_attack", F.least(F.floor((F.col("score") - F.col("lo")) / F.col("width")),
                                                F.lit(n_bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("is_attack", "bin").agg(F.count(F.lit(1)).alias("n_rows"))
    grid = stats.select("is_attack", "_size", "lo", "width",
                        F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    return grid.join(counts, ["is_attack", "bin"], "left").select(
        "is_attack", "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        (F.coalesce("n_rows", F.lit(0)) / (F.col("_size") * F.col("width"))).alias("density"),
    )


# ---------------------------------------------------------------------------
# Attack types

def type_population(log: DataFrame, labels: DataFrame, alerts: DataFrame) -> DataFrame:
    """True attacks in the log that were alerted with a predicted type."""
    lab = labels.filter(F.col("label") != F.lit(vocab.NORMAL_LABEL)).select("session_id", F.col("label").alias("t"))
    al = alerts.filter(F.col("predicted_type").isNotNull()).select("session_id", F.col("predicted_type").alias("p"))
    return log.select("session_id").join(lab, "session_id").join(al, "session_id").select("session_id", "t", "p")


def multiclass_confusion(pairs: DataFrame) -> DataFrame:
    """Dense matrix over the sorted union of true and predicted classes.

    ``pairs`` has columns ``t`` (true) and ``p`` (predicted).  The class list is
    the set of distinct labels, so the grid is classes squared, not data sized.
    """
    counts = pairs.groupBy("t", "p").agg(F.count(F.lit(1)).alias("n_rows"))
    classes = counts.select(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("t", "p")))))
                            .alias("c"))
    grid = classes.select(F.explode("c").alias("true_type"), "c").select(
        "true_type", F.explode("c").alias("predicted_type"))
    return grid.join(counts.withColumnRenamed("t", "true_type").withColumnRenamed("p", "predicted_type"),
                     ["true_type", "predicted_type"], "left").select(
        "true_type", "predicted_type", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def classification_report(matrix: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    One aggregation gives each class its row sum, column sum and diagonal; the
    summary rows come from a window over those few class rows (one per class),
    so the matrix is computed once.
    """
    parts = matrix.select(F.explode(F.array(
        F.struct(F.col("true_type").alias("class"), F.col("n_rows").alias("support"), F.lit(0).cast("long")
                 .alias("_col"), F.when(F.col("true_type") == F.col("predicted_type"), F.col("n_rows"))
                 .otherwise(F.lit(0)).cast("long").alias("_d")),
        F.struct(F.col("predicted_type").alias("class"), F.lit(0).cast("long").alias("support"),
                 F.col("n_rows").cast("long").alias("_col"), F.lit(0).cast("long").alias("_d")),
    )).alias("e")).select("e.*")
    per = parts.groupBy("class").agg(F.sum("support").cast("long").alias("support"), F.sum("_col").alias("_col"),
                                     F.sum("_d").alias("_d"))
    precision = _div(F.col("_d"), F.col("_col"))
    recall = _div(F.col("_d"), F.col("support"))
    per = per.select("class", "support", "_d", precision.alias("precision"), recall.alias("recall"))
    per = per.withColumn("f1", _div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    # At most one row per class: a single-partition window over them is bounded.
    w = Window.partitionBy(F.lit(0))
    n = F.sum("support").over(w)
    acc = _div(F.sum("_d").over(w), n)
    rows = per.select(
        "class", "precision", "recall", "f1", "support",
        (F.row_number().over(w.orderBy("class")) == 1).alias("_first"),
        acc.alias("_acc"), n.alias("_n"),
        F.avg("precision").over(w).alias("_mp"), F.avg("recall").over(w).alias("_mr"), F.avg("f1").over(w).alias("_mf"),
        _div(F.sum(F.col("precision") * F.col("support")).over(w), n).alias("_wp"),
        _div(F.sum(F.col("recall") * F.col("support")).over(w), n).alias("_wr"),
        _div(F.sum(F.col("f1") * F.col("support")).over(w), n).alias("_wf"))

    def entry(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        sup.cast("long").alias("support"))

    summary = [entry("accuracy", F.col("_acc"), F.col("_acc"), F.col("_acc"), F.col("_n")),
               entry("macro avg", F.col("_mp"), F.col("_mr"), F.col("_mf"), F.col("_n")),
               entry("weighted avg", F.col("_wp"), F.col("_wr"), F.col("_wf"), F.col("_n"))]
    own = entry(None, F.col("precision"), F.col("recall"), F.col("f1"), F.col("support")).withField(
        "class", F.col("class"))
    out = rows.select(F.explode(F.when(F.col("_first"), F.array(own, *summary)).otherwise(F.array(own))).alias("e"))
    # With no classes at all the summary rows still appear, all zero.
    zero = F.lit(0.0)
    empty = per.agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") == 0).select(F.explode(F.array(
        entry("accuracy", zero, zero, zero, F.lit(0)), entry("macro avg", zero, zero, zero, F.lit(0)),
        entry("weighted avg", zero, zero, zero, F.lit(0)))).alias("e"))
    return out.select("e.*").unionByName(empty.select("e.*"))
