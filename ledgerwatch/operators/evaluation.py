"""Classifier evaluation: confusion counts, per-class report, ROC and precision-recall curves.

All functions take rows with ``label`` (0/1), ``prediction`` (0/1) and, for the curves,
``score``; optional ``group_cols`` evaluate many models or batches in one pass.
Curves are built from per-score counts and distributed running sums, so no
step puts all scores of a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import ratio
from ledgerwatch.functions.ranking import grouped_prefix_sums


def confusion_counts(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    lab, pred = F.col("label"), F.col("prediction")
    return rows.groupBy(*group_cols).agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"), F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"), F.count_if((lab == 1) & (pred == 0)).alias("fn"))


def with_quality(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and error rates from tp/fp/tn/fn; a zero denominator gives 0."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    out = counts.withColumns({
        "accuracy": ratio(tp + tn, tp + fp + tn + fn),
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
    })
    return out.withColumns({
        "f1": ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        "false_positive_rate": ratio(fp, fp + tn),
        "false_negative_rate": ratio(fn, fn + tp),
    })


def classifier_metrics(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return with_quality(confusion_counts(rows, group_cols))


def classification_report(rows: DataFrame) -> DataFrame:
    c = confusion_counts(rows)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    c = c.select(
        ratio(tp, tp + fp).alias("p1"), ratio(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        ratio(tn, tn + fn).alias("p0"), ratio(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"))
    c = c.withColumns({"f1_1": ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
                       "f1_0": ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
                       "n": F.col("s0") + F.col("s1")})

    def wavg(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def entry(name, p, r, f, support):
        return F.struct(F.lit(name).alias("label_class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        support.cast("long").alias("support"))

    rows_ = F.array(
        entry("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        entry("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        entry("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
              (F.col("f1_0") + F.col("f1_1")) / 2, F.col("n")),
        entry("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f1_0", "f1_1"), F.col("n")),
    )
    return c.select(F.inline(rows_))


def confusion_matrix(rows: DataFrame) -> DataFrame:
    """All four (label, prediction) cells with counts and shares of the label's rows."""
    cells = rows.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    grid = rows.sparkSession.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    j = grid.join(cells, ["label", "prediction"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    per_label = j.groupBy("label").agg(F.sum("n").alias("_lab"))
    return j.join(per_label, "label").select("label", "prediction", "n",
                                             ratio(F.col("n"), F.col("_lab")).alias("row_share"))


def score_points(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, distinct score): positives and negatives at that score and at or above it.

    Also carries the group's positive and negative totals ``P`` and ``N``.
    """
    per = rows.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("label") == 1).cast("double").alias("pos"),
        F.count_if(F.col("label") == 0).cast("double").alias("neg"))
    cum = grouped_prefix_sums(per, list(group_cols), [F.col("score").desc()], ["pos", "neg"])
    tot = per.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if group_cols:
        return cum.join(F.broadcast(tot), list(group_cols))
    return cum.crossJoin(F.broadcast(tot))


def roc_auc_by_group(points: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the ROC points (ties count one half); NULL with one class."""
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    term = F.when(ok, (F.col("neg") / F.col("N")) * ((F.col("cum_pos") + F.col("cum_pos") - F.col("pos")) / F.col("P")) / 2)
    return points.groupBy(*group_cols).agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0), F.sum(term)).alias("auc"))


def average_precision_by_group(points: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    term = F.when(F.col("P") > 0, (F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))))
    return points.groupBy(*group_cols).agg(F.when(F.first("P") > 0, F.sum(term)).alias("average_precision"))


def roc_curve_auc(rows: DataFrame) -> DataFrame:
    pts = score_points(rows)
    auc = roc_auc_by_group(pts)
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return pts.crossJoin(F.broadcast(auc)).select(
        F.col("score").alias("threshold"),
        F.when(both, F.col("cum_neg") / F.col("N")).alias("fpr"),
        F.when(both, F.col("cum_pos") / F.col("P")).alias("tpr"), "auc")


def pr_curve_ap(rows: DataFrame) -> DataFrame:
    pts = score_points(rows)
    ap = average_precision_by_group(pts)
    return pts.crossJoin(F.broadcast(ap)).select(
        F.col("score").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("recall"), "average_precision")


def min_max_or_flag(df: DataFrame, score: str, flag_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Scale ``score`` to [0, 1] per group, or use the flag itself when the score is constant."""
    st = df.groupBy(*group_cols).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    j = df.join(F.broadcast(st), list(group_cols))
    scaled = F.when(F.col("_hi") > F.col("_lo"), (F.col(score) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))) \
        .otherwise(F.col(flag_col).cast("double"))
    return j.withColumn(score, scaled).drop("_lo", "_hi")


def evaluate_detectors(joined: DataFrame) -> DataFrame:
    """Compare rule, model, network and fused detectors on labelled rows.

    ``joined`` carries label, the four flags and the curve scores aml_score,
    ml_risk_score and final_risk_score. The detectors are stacked into one long
    table so one grouped pass evaluates all four.
    """
    long = joined.selectExpr(
        "label",
        "stack(4, 'rule', rule_based_flag, CAST(aml_score AS DOUBLE), "
        "'ml', ml_flag, CAST(ml_risk_score AS DOUBLE), "
        "'network', network_flag, CAST(NULL AS DOUBLE), "
        "'combined', high_risk_flag, CAST(final_risk_score AS DOUBLE)) AS (detector, prediction, score)")
    metrics = classifier_metrics(long, ["detector"])
    curved = min_max_or_flag(long.where("detector <> 'network'"), "score", "prediction", ["detector"])
    pts = score_points(curved, ["detector"])
    auc = roc_auc_by_group(pts, ["detector"])
    ap = average_precision_by_group(pts, ["detector"])
    return metrics.join(auc, "detector", "left").join(ap, "detector", "left").select(
        "detector", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "auc", "average_precision")


def auc_with_default(rows: DataFrame, group_cols: Sequence[str], one_class: float | None = None) -> DataFrame:
    """ROC AUC per group; a group holding one class gets ``one_class``."""
    auc = roc_auc_by_group(score_points(rows, group_cols), group_cols)
    if one_class is None:
        return auc
    return auc.withColumn("auc", F.coalesce(F.col("auc"), F.lit(one_class)))
