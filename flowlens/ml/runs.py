"""Model storage and the append-only record of training runs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from flowlens.ml.prepare import SCALER_SCHEMA, ScalerStats, scaler_from_frame
from flowlens.ml.train import LinearModel, load_linear_model
from flowlens.schemas import TRAINING_RUN_SCHEMA


RELEASE_SCHEMA = "published_at timestamp, model_dir string"


def new_run_id() -> str:
    return uuid.uuid4().hex


def save_detector(spark: SparkSession, model: LinearModel, scaler: ScalerStats | None,
                  model_dir: str) -> str:
    """Store the fitted model (MLlib format) and its scaler statistics (Parquet)."""
    model.model.write().overwrite().save(f"{model_dir}/model")
    if scaler is not None:
        (spark.createDataFrame(scaler.to_rows(), SCALER_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{model_dir}/scaler"))
    return model_dir


def load_detector(spark: SparkSession, model_dir: str) -> tuple[LinearModel, ScalerStats]:
    """Read back a saved model and scaler for scoring."""
    scaler = scaler_from_frame(spark.read.parquet(f"{model_dir}/scaler"))
    return load_linear_model(f"{model_dir}/model", scaler.features), scaler


def record_run(spark: SparkSession, runs_path: str, run_id: str, experiment: str, run_name: str,
               params: dict, metrics: dict, model_path: str | None) -> None:
    """Append one run (parameters as text, metrics as numbers) to the runs table."""
    row = (run_id, experiment, run_name, dt.datetime.now(dt.timezone.utc),
           {k: str(v) for k, v in params.items()},
           {k: float(v) for k, v in metrics.items() if v is not None}, model_path)
    spark.createDataFrame([row], TRAINING_RUN_SCHEMA).coalesce(1).write.mode("append").parquet(runs_path)


def latest_run(spark: SparkSession, runs_path: str, experiment: str) -> Row:
    """The record of the last run of ``experiment`` that saved a model."""
    runs = spark.read.schema(TRAINING_RUN_SCHEMA).parquet(runs_path)
    saved = runs.where((F.col("experiment") == experiment) & F.col("model_path").isNotNull())
    run = saved.orderBy(F.desc("created_at"), "run_id").first()
    if run is None:
        raise LookupError(f"no saved model of {experiment} in {runs_path}")
    return run


def publish_detector(spark: SparkSession, model_dir: str, published_dir: str) -> str:
    """Copy a saved detector to ``published_dir`` and make it the one that scoring uses.

    The copy is complete before the list of releases names it, so a stop midway leaves
    the previous release in force.
    """
    model, scaler = load_detector(spark, model_dir)
    copy = save_detector(spark, model, scaler, f"{published_dir}/{new_run_id()}")
    release = spark.createDataFrame([(dt.datetime.now(dt.timezone.utc), copy)], RELEASE_SCHEMA)
    release.coalesce(1).write.mode("append").parquet(f"{published_dir}/releases")
    return copy


def published_detector(spark: SparkSession, published_dir: str) -> str:
    """Where the detector published last is stored."""
    releases = spark.read.schema(RELEASE_SCHEMA).parquet(f"{published_dir}/releases")
    return releases.agg(F.max_by("model_dir", "published_at")).first()[0]
