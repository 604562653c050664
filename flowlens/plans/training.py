"""Training, evaluating and applying the logistic-regression attack detector.

``train_attack_classifier_job`` is the production trainer: it reads the
warehouse's train split, holds out a stratified 20%, standardises with
training-part statistics, fits a class-balanced L2 logistic regression, scores
the hold-out, saves model and scaler under the run id and appends a run record.
Only counts, statistics and coefficients reach the Spark driver.

Rows whose label is neither 0 nor 1 are a class of their own in the split and count
as normal traffic from there on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.features import normalized_sensor
from flowlens.ml.evaluate import Confusion, confusion, roc_auc, roc_curve
from flowlens.ml.prepare import (ScalerStats, assign_folds, balanced_weights, class_counts,
                                 fit_scaler, sanitize_features, standardize, stratified_split,
                                 weight_column)
from flowlens.ml.runs import load_detector, new_run_id, record_run, save_detector
from flowlens.ml.train import LinearModel, fit_logistic
from flowlens.operators.live import first_delivery
from flowlens.operators.quality import require_rows
from flowlens.plans.warehouse import warehouse_rows
from flowlens.schemas import DETECTOR_FEATURES
from flowlens.session import run_folder
from flowlens.sources.tables import read_live_flows


def actual_class(label: str = "label"):
    """1 for attacks; any other label counts as normal traffic."""
    return F.coalesce((F.col(label) == 1).cast("int"), F.lit(0))


def content_key(rows: DataFrame, but: tuple[str, ...]):
    """A hash of a row's content. Splits go by it, so they don't depend on how rows are
    partitioned or numbered; rows with equal content are interchangeable."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns if c not in but])


@dataclass
class DetectorRun:
    """Outcome of one training run."""

    run_id: str
    model_dir: str
    model: LinearModel
    scaler: ScalerStats
    counts: dict
    metrics: dict
    validation: Confusion
    scored: DataFrame

    def summary_row(self) -> tuple:
        c, m = self.counts, self.metrics
        return (self.run_id, c["total_samples"], c["attack_samples"], c["normal_samples"],
                c["train_samples"], c["val_samples"], m["train_accuracy"], m["val_accuracy"],
                m["val_precision"], m["val_recall"], m["val_f1"], m["val_auc"])


RUN_SUMMARY_SCHEMA = (
    "run_id string, total_samples bigint, attack_samples bigint, normal_samples bigint, "
    "train_samples bigint, val_samples bigint, train_accuracy double, val_accuracy double, "
    "val_precision double, val_recall double, val_f1 double, val_auc double")


def split_training_rows(flows: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Train-split warehouse rows with sanitised features and a stratified ``part``."""
    return stratified_split(training_rows(flows), "content", "label", fraction, seed).drop("content")


def training_rows(flows: DataFrame) -> DataFrame:
    """Train-split warehouse rows: id, label, a content hash and the sanitised features."""
    rows = flows.where(F.col("dataset_split") == "train")
    keyed = rows.withColumn("content", content_key(rows, ("id", "loaded_at")))
    return sanitize_features(keyed, DETECTOR_FEATURES, keep=["id", "label", "content"])


def fit_detector(split: DataFrame, c: float = 1.0, max_iter: int = 1000,
                 train_part: str = "train") -> tuple[LinearModel, ScalerStats, DataFrame]:
    """Fit scaler and balanced model on all ``train_part`` rows; labels other than 1 count as 0.

    Returns the model, the scaler and every input row scaled, with probability
    and prediction.
    """
    usable = split.withColumn("label", actual_class())
    training = usable.where(F.col("part") == train_part)
    scaler = fit_scaler(training, DETECTOR_FEATURES)
    keep = [c_ for c_ in split.columns if c_ not in DETECTOR_FEATURES]
    scaled = standardize(usable, scaler, keep=keep)
    weights = balanced_weights(class_counts(training, "label"))
    model = fit_logistic(scaled.where(F.col("part") == train_part)
                         .withColumn("_weight", weight_column("label", weights)),
                         DETECTOR_FEATURES, "label", "_weight", c=c, max_iter=max_iter)
    scored = (scaled.withColumn("probability", model.probability())
              .withColumn("prediction", model.prediction()))
    return model, scaler, scored


def train_attack_classifier_job(spark: SparkSession, flows: DataFrame, model_root: str,
                                runs_path: str, c: float = 1.0, seed: int = 42,
                                max_iter: int = 1000) -> DetectorRun:
    """Train, evaluate, save and record the detector from warehouse flow rows.

    Fails when the train split has no rows. The model and scaler are saved under
    ``model_root/<run_id>`` and one record is appended to ``runs_path``.
    """
    total = require_rows(flows.where(F.col("dataset_split") == "train"), "train-split rows")
    split = split_training_rows(flows, 0.2, seed).persist(StorageLevel.MEMORY_AND_DISK)
    labels = class_counts(split.select(actual_class().alias("label")), "label")
    parts = {r["part"]: int(r["n"]) for r in split.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    model, scaler, scored = fit_detector(split, c=c, max_iter=max_iter)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    train_conf = confusion(scored.where(F.col("part") == "train"))
    validation = scored.where(F.col("part") == "validation")
    val_conf = confusion(validation)
    metrics = {
        "train_accuracy": train_conf.accuracy, "val_accuracy": val_conf.accuracy,
        "val_precision": val_conf.precision, "val_recall": val_conf.recall, "val_f1": val_conf.f1,
        "val_auc": roc_auc(validation, one_class_value=float("nan")),
    }
    counts = {"total_samples": total, "attack_samples": labels.get(1, 0),
              "normal_samples": labels.get(0, 0), "train_samples": parts.get("train", 0),
              "val_samples": parts.get("validation", 0)}
    run_id = new_run_id()
    model_dir = save_detector(spark, model, scaler, f"{model_root}/{run_id}")
    record_run(spark, runs_path, run_id, "attack_detection", "logistic_regression_balanced",
               {"model_type": "LogisticRegression", "features": ",".join(DETECTOR_FEATURES),
                "dataset_source": "warehouse_flows", "train_test_split": "dataset_split=train",
                "C": c, "class_weight": "balanced", "seed": seed, **counts},
               {**metrics, "val_tp": val_conf.tp, "val_fp": val_conf.fp, "val_tn": val_conf.tn,
                "val_fn": val_conf.fn}, model_dir)
    scored.unpersist()
    split.unpersist()
    return DetectorRun(run_id, model_dir, model, scaler, counts, metrics, val_conf, scored)


def materialized_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows of ``data_dir``, written once to the checkpoint folder so that
    their surrogate ids stay fixed for every later pass."""
    return warehouse_rows(spark, data_dir).checkpoint(eager=True)


def _train(spark: SparkSession, data_dir: str) -> DetectorRun:
    root = run_folder(spark, "detector")
    return train_attack_classifier_job(spark, materialized_warehouse_rows(spark, data_dir),
                                       f"{root}/models", f"{root}/runs")


def train_attack_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the run id, sample counts and the detector's metrics."""
    run = _train(spark, data_dir)
    return spark.createDataFrame([run.summary_row()], RUN_SUMMARY_SCHEMA)


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's weight per standardised feature, then the intercept."""
    run = _train(spark, data_dir)
    rows = [(i, f, w) for i, (f, w) in enumerate(zip(run.model.features, run.model.coefficients))]
    rows.append((len(rows), "intercept", run.model.intercept))
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision points of the detector on its validation rows."""
    run = _train(spark, data_dir)
    return roc_curve(run.scored.where(F.col("part") == "validation"))


def stratified_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, label and part of every train-split warehouse row (seed 42, 20% held out)."""
    return split_training_rows(materialized_warehouse_rows(spark, data_dir)).select("id", "label", "part")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split row's features z-scored with the training part's statistics."""
    split = split_training_rows(materialized_warehouse_rows(spark, data_dir))
    scaler = fit_scaler(split.where(F.col("part") == "train"), DETECTOR_FEATURES)
    return standardize(split, scaler, keep=["id", "part"])


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and balancing weight n / (k x rows) per label of the training part."""
    split = split_training_rows(materialized_warehouse_rows(spark, data_dir))
    counts = (split.where(F.col("part") == "train").groupBy(actual_class().alias("label"))
              .agg(F.count(F.lit(1)).alias("rows")))
    everything = Window.partitionBy()
    return (counts.withColumn("_n", F.sum("rows").over(everything))
            .withColumn("_k", F.count(F.lit(1)).over(everything))
            .select("label", "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight")))


def scored_test_split(spark: SparkSession, run: DetectorRun, flows: DataFrame) -> DataFrame:
    """All test-split rows scored with the saved model and scaler of ``run``."""
    model, scaler = load_detector(spark, run.model_dir)
    rows = sanitize_features(flows.where(F.col("dataset_split") == "test").withColumn("label", actual_class()),
                             DETECTOR_FEATURES, keep=["id", "label"])
    scaled = standardize(rows, scaler, keep=["id", "label"])
    return (scaled.withColumn("probability", model.probability())
            .withColumn("prediction", model.prediction()))


def score_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, class-1 metrics, AUC and confusion counts on the test split."""
    flows = materialized_warehouse_rows(spark, data_dir)
    root = run_folder(spark, "detector")
    run = train_attack_classifier_job(spark, flows, f"{root}/models", f"{root}/runs")
    scored = scored_test_split(spark, run, flows).persist(StorageLevel.MEMORY_AND_DISK)
    conf = confusion(scored)
    auc = roc_auc(scored, one_class_value=float("nan"))
    scored.unpersist()
    return spark.createDataFrame(
        [(conf.rows, conf.tp, conf.fp, conf.tn, conf.fn, conf.accuracy, conf.precision,
          conf.recall, conf.f1, auc)],
        "test_rows bigint, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, "
        "precision double, recall double, f1 double, auc double")


def score_live(spark: SparkSession, live: DataFrame, model_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score each live record once (its earliest delivery) with a saved detector.

    ``keep`` names further columns of ``live``, other than features, to return as they are.
    """
    model, scaler = load_detector(spark, model_dir)
    kept = ["record_id", "sensor_id", "stime", *keep]
    records = first_delivery(live, [*kept, *DETECTOR_FEATURES])
    rows = sanitize_features(records, DETECTOR_FEATURES, keep=kept)
    scaled = standardize(rows, scaler, keep=kept)
    return scaled.select(*kept,
                         model.probability().alias("probability"),
                         model.prediction().alias("prediction"))


def score_live_flows_job(spark: SparkSession, live: DataFrame, model_dir: str, out_path: str) -> DataFrame:
    """Write live scores partitioned by day of stime (replacing the previous scores)."""
    scores = score_live(spark, live, model_dir)
    (scores.withColumn("day", F.to_date("stime")).write.mode("overwrite")
     .partitionBy("day").parquet(out_path))
    return spark.read.parquet(out_path).select("record_id", "sensor_id", "stime", "probability",
                                               "prediction")


def score_live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _train(spark, data_dir)
    out = run_folder(spark, "live-scores") + "/scores"
    return score_live_flows_job(spark, read_live_flows(spark, data_dir), run.model_dir, out)


def cross_validate_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Stratified k-fold metrics of the balanced detector on the train split."""
    flows = materialized_warehouse_rows(spark, data_dir)
    folded = assign_folds(training_rows(flows), "content", "label", k=k, seed=42).persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    for fold in range(1, k + 1):
        split = folded.withColumn("part", F.when(F.col("fold") == fold, "held").otherwise("train"))
        _, _, scored = fit_detector(split)
        held = scored.where(F.col("part") == "held").persist(StorageLevel.MEMORY_AND_DISK)
        conf = confusion(held)
        n_rows = folded.where(F.col("fold") == fold).count()
        out.append((fold, n_rows, conf.accuracy, conf.precision, conf.recall, conf.f1,
                    roc_auc(held, one_class_value=float("nan"))))
        held.unpersist()
    folded.unpersist()
    return spark.createDataFrame(out, "fold int, rows bigint, accuracy double, precision double, "
                                      "recall double, f1 double, auc double")


def tune_regularization(spark: SparkSession, data_dir: str,
                        grid: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Validation AUC and F1 per regularisation strength C; best marks the top AUC."""
    split = split_training_rows(materialized_warehouse_rows(spark, data_dir)).persist(
        StorageLevel.MEMORY_AND_DISK)
    results = []
    for c in grid:
        _, _, scored = fit_detector(split, c=c)
        val = scored.where(F.col("part") == "validation").persist(StorageLevel.MEMORY_AND_DISK)
        results.append((c, roc_auc(val, one_class_value=float("nan")), confusion(val).f1))
        val.unpersist()
    split.unpersist()
    best = sorted(results, key=lambda r: (-(r[1] if r[1] == r[1] else -1.0), r[0]))[0][0]
    return spark.createDataFrame([(c, auc, f1, c == best) for c, auc, f1 in results],
                                 "c double, val_auc double, val_f1 double, best boolean")


def sensor_scores(spark: SparkSession, live: DataFrame, model_dir: str) -> DataFrame:
    """Live scores with the sensor id normalised (edge spaces removed, lower-cased)."""
    return score_live(spark, live, model_dir).withColumn("sensor_id", normalized_sensor(F.col("sensor_id")))
