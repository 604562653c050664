"""Detector preparation, training and evaluation against brute-force references.

All inputs are small frames built here, with odd rows (ties, constant features,
a single class, a third label value).
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from flowlens.ml.evaluate import confusion, roc_auc, roc_curve
from flowlens.ml.prepare import (assign_folds, balanced_weights, fit_scaler, largest_remainder_quotas,
                                 random_split, stratified_split, weight_column)
from flowlens.ml.train import fit_logistic
from flowlens.plans.models import forest


def test_largest_remainder_matches_published_split_sizes():
    quotas = largest_remainder_quotas({0: 37000, 1: 45332}, math.ceil(0.2 * 82332))
    assert quotas == {0: 7400, 1: 9067}


def test_largest_remainder_ties_go_to_smaller_class():
    assert largest_remainder_quotas({0: 1, 1: 1}, 1) == {0: 1, 1: 0}


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_stratified_split_is_exact_and_partition_independent(spark, partitions):
    rows = [(i, 0 if i % 3 else 1) for i in range(1, 1001)] + [(5000, 2)]
    df = spark.createDataFrame(rows, "id long, label int").repartition(partitions)
    split = stratified_split(df, "id", "label", 0.2, seed=42)
    held = {r["id"] for r in split.where(F.col("part") == "validation").collect()}
    counts = {r["label"]: r["n"] for r in split.where(F.col("part") == "validation")
              .groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert len(held) == math.ceil(0.2 * 1001)
    n0, n1 = sum(1 for i, lab in rows if lab == 0), sum(1 for i, lab in rows if lab == 1)
    assert counts[0] + counts[1] + counts.get(2, 0) == 201
    assert abs(counts[0] - 0.2 * n0) < 1 and abs(counts[1] - 0.2 * n1) < 1
    reference = spark.createDataFrame(rows, "id long, label int").coalesce(1)
    again = stratified_split(reference, "id", "label", 0.2, seed=42)
    assert held == {r["id"] for r in again.where(F.col("part") == "validation").collect()}


def test_random_split_exact_size(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(997)], "row_id long, label int")
    split = random_split(df, "row_id", 0.3, seed=42)
    assert split.where(F.col("part") == "test").count() == math.ceil(0.3 * 997)
    assert split.count() == 997


def test_folds_are_balanced_per_class(spark):
    df = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(503)], "id long, label int")
    folds = assign_folds(df, "id", "label", k=5, seed=42)
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        per = [r["count"] for r in sizes if r["label"] == label]
        assert len(per) == 5 and max(per) - min(per) <= 1


def test_scaler_uses_population_deviation_and_unit_scale_for_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = fit_scaler(df, ["a", "b"])
    assert stats.means == [2.0, 5.0]
    assert stats.scales[0] == pytest.approx(math.sqrt(2 / 3))
    assert stats.scales[1] == 1.0


def test_balanced_weights():
    w = balanced_weights({0: 1, 1: 3})
    assert w[0] == pytest.approx(2.0) and w[1] == pytest.approx(2 / 3)


def test_metrics_on_worked_example(spark):
    rows = [(1, 0.9), (1, 0.6), (1, 0.5), (0, 0.6), (0, 0.2)]
    df = spark.createDataFrame(rows, "label int, probability double").withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))
    conf = confusion(df)
    assert (conf.tp, conf.fn, conf.fp, conf.tn) == (2, 1, 1, 1)
    assert conf.accuracy == pytest.approx(0.6)
    assert conf.precision == pytest.approx(2 / 3) and conf.recall == pytest.approx(2 / 3)
    assert conf.f1 == pytest.approx(2 / 3)
    assert roc_auc(df) == pytest.approx(0.75)


def test_auc_single_class_guard(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.7)], "label int, probability double")
    assert roc_auc(df, one_class_value=0.0) == 0.0


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y != 1]
    total = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg)
    return total / (len(pos) * len(neg))


def test_auc_and_roc_match_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = [(int(rng.random() < 0.4), round(rng.random(), 2)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "label int, probability double")
    assert roc_auc(df) == pytest.approx(_brute_auc(rows), rel=1e-12)
    points = sorted(roc_curve(df).collect(), key=lambda r: -r["threshold"])
    fpr = [0.0] + [r["fpr"] for r in points]
    tpr = [0.0] + [r["tpr"] for r in points]
    area = sum((fpr[i] - fpr[i - 1]) * (tpr[i] + tpr[i - 1]) / 2 for i in range(1, len(fpr)))
    assert area == pytest.approx(_brute_auc(rows), rel=1e-9)
    assert all(a["tpr"] >= b["tpr"] for a, b in zip(points[1:], points[:-1]))
    p = sum(1 for y, _ in rows if y == 1)
    t = 0.5
    assert [r["tp"] for r in points if r["threshold"] == t][0] == sum(
        1 for y, s in rows if y == 1 and s >= t)
    assert p > 0


def _newton_logistic(x, y, w, c):
    """Minimise c * sum w_i log-loss_i + 1/2 |beta|^2 (intercept unpenalised)."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    penalty = np.eye(d + 1)
    penalty[d, d] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = c * xa.T @ (w * (p - y)) + penalty @ beta
        hess = c * (xa.T * (w * p * (1 - p))) @ xa + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_weighted_logistic_regression_matches_newton_solution(spark):
    rng = np.random.default_rng(3)
    n = 400
    x = rng.normal(size=(n, 3))
    x[:, 2] = 0.0
    y = (x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=0.8, size=n) > 0.3).astype(float)
    counts = {0: int((y == 0).sum()), 1: int((y == 1).sum())}
    weights = balanced_weights(counts)
    w = np.array([weights[int(v)] for v in y])
    rows = [(float(a), float(b), float(cc), int(lab)) for (a, b, cc), lab in zip(x, y)]
    df = spark.createDataFrame(rows, "f0 double, f1 double, f2 double, label int").withColumn(
        "_w", weight_column("label", weights))
    model = fit_logistic(df, ["f0", "f1", "f2"], "label", "_w", c=1.0, tol=1e-12)
    expected = _newton_logistic(x, y, w, 1.0)
    assert model.coefficients == pytest.approx(list(expected[:3]), abs=1e-4)
    assert model.intercept == pytest.approx(expected[3], abs=1e-4)
    assert model.coefficients[2] == pytest.approx(0.0, abs=1e-9)


def test_forest_remembers_where_rows_are(spark):
    """It grows the same trees as one that sends all rows down from the top at each level."""
    rows = spark.range(0, 400, 1, 2).select(F.array((F.col("id") * 7 % 31).cast("double"), (F.col("id") % 13).cast("double")).alias("x"),
                                            (F.col("id") % 5 % 2).cast("double").alias("_y"))
    rows = rows.select(array_to_vector("x").alias("_x"), "_y")
    ours = forest(5, 4)
    assert ours.getCacheNodeIds()
    trees = [model.toDebugString.split("\n", 1)[1] for model in (ours.fit(rows), ours.copy({ours.cacheNodeIds: False}).fit(rows))]
    assert trees[0] == trees[1] and "If" in trees[0]
