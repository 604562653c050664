"""Analysts' verdicts on live records: judging the detector's live scores, and retraining it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.ml.evaluate import confusion, quality_by, roc_auc
from flowlens.ml.prepare import sanitize_features, standardize, stratified_split
from flowlens.ml.runs import latest_run, load_detector, new_run_id, publish_detector, record_run, save_detector
from flowlens.operators.live import first_delivery, latest_verdicts
from flowlens.plans.training import (actual_class, fit_detector, materialized_warehouse_rows, score_live_flows,
                                     split_training_rows, train_attack_classifier_job)
from flowlens.schemas import DETECTOR_FEATURES
from flowlens.session import run_folder
from flowlens.sources.tables import read_live_flows, read_verdicts


def daily_score_quality(scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The quality of live scores per UTC day of stime, measured on the records that analysts have judged."""
    judged = scores.join(latest_verdicts(verdicts), "record_id", "left")
    return quality_by(judged.select(F.to_date("stime").alias("day"), "label", "probability", "prediction"), "day")


def evaluate_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live feed and measure the scores against the verdicts."""
    return daily_score_quality(score_live_flows(spark, data_dir), read_verdicts(spark, data_dir))


def retrain_and_publish_job(spark: SparkSession, flows: DataFrame, live: DataFrame, verdicts: DataFrame, model_root: str,
                            runs_path: str, published_dir: str, seed: int = 42) -> DataFrame:
    """Retrain the detector with judged live records and publish it if it beats the current one.

    The current detector is the last one in the run records. A fifth of the judged records is kept for
    comparing both. The challenger learns from the rest and from the training rows in ``flows``.
    Returns one row per model; the current detector stays when both have the same AUC.
    """
    current = latest_run(spark, runs_path, "attack_detection")
    records = first_delivery(live, DETECTOR_FEATURES).join(latest_verdicts(verdicts), "record_id")
    judged = stratified_split(sanitize_features(records, DETECTOR_FEATURES, keep=["record_id", "label"]),
                              "record_id", "label", 0.2, seed, held_out="evaluation").drop("record_id")
    known = split_training_rows(flows, 0.2, seed).where(F.col("part") == "train").withColumn("label", actual_class())
    rows = judged.unionByName(known.drop("id")).persist(StorageLevel.MEMORY_AND_DISK)
    model, scaler, scored = fit_detector(rows)
    train_rows = rows.where(F.col("part") == "train").count()

    old_model, old_scaler = load_detector(spark, current["model_path"])
    held = F.col("part") == "evaluation"
    old_scored = standardize(rows.where(held), old_scaler, keep=["label"]).withColumns(
        {"probability": old_model.probability(), "prediction": old_model.prediction()})
    results = {name: (confusion(x), roc_auc(x, one_class_value=0.0))
               for name, x in (("current", old_scored), ("challenger", scored.where(held)))}
    rows.unpersist()

    run_id = new_run_id()
    model_dir = save_detector(spark, model, scaler, f"{model_root}/{run_id}")
    found, auc = results["challenger"]
    record_run(spark, runs_path, run_id, "attack_detection_retraining", "logistic_regression_balanced",
               {"features": ",".join(DETECTOR_FEATURES), "seed": seed, "train_samples": train_rows, "eval_samples": found.rows},
               {"eval_accuracy": found.accuracy, "eval_f1": found.f1, "eval_auc": auc}, model_dir)
    winner = "challenger" if auc > results["current"][1] else "current"
    publish_detector(spark, model_dir if winner == "challenger" else current["model_path"], published_dir)
    sizes = {"current": int(current["params"]["train_samples"]), "challenger": train_rows}
    return spark.createDataFrame(
        [(name, sizes[name], c.rows, c.accuracy, c.precision, c.recall, c.f1, area, name == winner)
         for name, (c, area) in results.items()],
        "model string, train_rows bigint, eval_rows bigint, accuracy double, precision double, recall double, "
        "f1 double, auc double, published boolean")


def retrain_and_publish_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the detector, then retrain it with the verdicts and publish the better one."""
    flows = materialized_warehouse_rows(spark, data_dir)
    root = run_folder(spark, "retraining")
    train_attack_classifier_job(spark, flows, f"{root}/models", f"{root}/runs")
    return retrain_and_publish_job(spark, flows, read_live_flows(spark, data_dir), read_verdicts(spark, data_dir),
                                   f"{root}/models", f"{root}/runs", f"{root}/published")
