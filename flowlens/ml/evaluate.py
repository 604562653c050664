"""Classifier evaluation: confusion counts, class-1 metrics, ROC points and exact AUC.

ROC points need, for every distinct score t, the positives and negatives scoring
at least t. Those running sums are computed without a global sort: distinct
scores are grouped into quantile buckets, summed inside each bucket with a
window, and offset by the totals of the higher buckets (a table of at most a
thousand rows).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROC_BUCKETS = 1024


@dataclass
class Confusion:
    tp: int
    fp: int
    tn: int
    fn: int

    @property
    def rows(self) -> int:
        return self.tp + self.fp + self.tn + self.fn

    @property
    def accuracy(self) -> float:
        return (self.tp + self.tn) / self.rows if self.rows else 0.0

    @property
    def precision(self) -> float:
        d = self.tp + self.fp
        return self.tp / d if d else 0.0

    @property
    def recall(self) -> float:
        d = self.tp + self.fn
        return self.tp / d if d else 0.0

    @property
    def f1(self) -> float:
        d = 2 * self.tp + self.fp + self.fn
        return 2 * self.tp / d if d else 0.0


def confusion(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> Confusion:
    """Counts of the 2x2 confusion matrix (actual class 1 is positive), one aggregate."""
    y, p = F.col(label_col), F.col(prediction_col)
    row = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y != 1) & (p != 1)).alias("tn"), F.count_if((y == 1) & (p != 1)).alias("fn"),
    ).first()
    return Confusion(*(int(row[k] or 0) for k in ("tp", "fp", "tn", "fn")))


def confusion_matrix(scored: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """Rows actual class, columns predicted class (0 and 1); empty cells are 0."""
    return (scored.groupBy(F.col(label_col).alias("actual"))
            .pivot(prediction_col, [0, 1]).count().na.fill(0)
            .withColumnRenamed("0", "predicted_0").withColumnRenamed("1", "predicted_1"))


def roc_points(scored: DataFrame, label_col: str = "label", score_col: str = "probability",
               buckets: int = ROC_BUCKETS, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct score t: tp and fp = positives and negatives scoring >= t,
    with pos and neg, the rows scoring exactly t. With ``by``, for each group of these columns."""
    per_score = scored.groupBy(*by, F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col(label_col) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label_col) != 1).cast("long").alias("neg"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = per_score.agg(F.percentile_approx("threshold", probs, 10000).alias("q")).first()["q"]
    splits = [float("-inf")] + sorted(set(float(x) for x in (cuts or [0.0]))) + [float("inf")]
    splits = [s for i, s in enumerate(splits) if i == 0 or s > splits[i - 1]]
    bucketed = Bucketizer(splits=splits, inputCol="threshold", outputCol="_bucket",
                          handleInvalid="keep").transform(per_score)
    totals = bucketed.groupBy(*by, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = Window.partitionBy(*by).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket",
        F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_on"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (bucketed.join(offsets if by else F.broadcast(offsets), [*by, "_bucket"])
            .select(*by, "threshold", "pos", "neg",
                    (F.col("_op") + F.sum("pos").over(inside)).cast("long").alias("tp"),
                    (F.col("_on") + F.sum("neg").over(inside)).cast("long").alias("fp")))


def roc_curve(scored: DataFrame, label_col: str = "label", score_col: str = "probability") -> DataFrame:
    """ROC and precision points per distinct score, plus threshold 1.0 when absent."""
    points = roc_points(scored, label_col, score_col)
    totals = scored.agg(F.count_if(F.col(label_col) == 1).alias("P"),
                        F.count_if(F.col(label_col) != 1).alias("N")).first()
    pos_total, neg_total = int(totals["P"] or 0), int(totals["N"] or 0)
    at_one = scored.agg(
        F.count_if((F.col(score_col) >= 1.0) & (F.col(label_col) == 1)).cast("long").alias("tp"),
        F.count_if((F.col(score_col) >= 1.0) & (F.col(label_col) != 1)).cast("long").alias("fp"),
    ).select(F.lit(1.0).alias("threshold"), "tp", "fp")
    base = points.select("threshold", "tp", "fp")
    extra = at_one.join(base.select("threshold"), "threshold", "left_anti")
    both = base.unionByName(extra)
    return both.select(
        "threshold", "tp", "fp",
        (F.col("tp") / F.lit(pos_total) if pos_total else F.lit(0.0)).alias("tpr"),
        (F.col("fp") / F.lit(neg_total) if neg_total else F.lit(0.0)).alias("fpr"),
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
        .otherwise(F.lit(0.0)).alias("precision"))


def roc_auc(scored: DataFrame, label_col: str = "label", score_col: str = "probability",
            one_class_value: float = 0.0) -> float:
    """Exact area under the ROC curve, tied scores counting half.

    Equals the trapezoid area over the ROC points. Returns ``one_class_value``
    when only one class is present.
    """
    points = roc_points(scored, label_col, score_col)
    row = points.agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)).alias("S")).first()
    pos_total, neg_total = int(row["P"] or 0), int(row["N"] or 0)
    if pos_total == 0 or neg_total == 0:
        return one_class_value
    return float(row["S"]) / (pos_total * neg_total)


def quality_by(scored: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``: records, judged ones (label not NULL), confusion counts, class-1 metrics and exact AUC.

    Metrics with a zero denominator are 0, and so is the AUC unless both classes occur.
    """
    y, p = F.col("label"), F.col("prediction")
    ratio = lambda n, d: F.when(d > 0, n / d).otherwise(F.lit(0.0))
    counts = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("records"), F.count("label").alias("judged"), F.count_if(y == 1).alias("attacks"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y != 1) & (p != 1)).alias("tn"), F.count_if((y == 1) & (p != 1)).alias("fn"))
    pos, neg = F.sum("pos").cast("double"), F.sum("neg").cast("double")
    above = F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0))
    areas = roc_points(scored.where(y.isNotNull()), by=(by,)).groupBy(by).agg(ratio(above, pos * neg).alias("auc"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.join(areas, by, "left").select(
        *counts.columns, ratio(tp + tn, F.col("judged")).alias("accuracy"), ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"), F.coalesce("auc", F.lit(0.0)).alias("auc"))
