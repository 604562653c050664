"""Isotonic calibration: the rising step function that comes closest to observed attack shares."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEP_COLUMNS = ["from_probability", "to_probability", "rows", "attacks"]
CALIBRATION_SCHEMA = "step int, from_probability double, to_probability double, rows long, attacks long, calibrated double"


def pooled(blocks: Iterable[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
    """Merge neighbouring blocks (from, to, rows, attacks) until their attack shares rise strictly."""
    steps: list[tuple[float, float, int, int]] = []
    for block in blocks:
        while steps and steps[-1][3] * block[2] >= block[3] * steps[-1][2]:
            low, _, rows, attacks = steps.pop()
            block = (low, block[1], rows + block[2], attacks + block[3])
        steps.append(block)
    return steps


def fit_calibration(scored: DataFrame) -> DataFrame:
    """The steps of ``scored`` (probability, label 0 or 1), lowest first.

    Each task pools its own range of probabilities, which never parts what belongs together. Only the
    blocks that are left, far fewer than rows, reach the Spark driver and are pooled across ranges.
    """
    shares = scored.groupBy("probability").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("attacks"))

    def pool(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in zip(frame["probability"], frame["probability"], frame["rows"], frame["attacks"], strict=True))
        yield pd.DataFrame(pooled(rows), columns=STEP_COLUMNS)

    blocks = shares.repartitionByRange("probability").sortWithinPartitions("probability").mapInPandas(
        pool, "from_probability double, to_probability double, rows long, attacks long")
    steps = pooled(sorted(map(tuple, blocks.collect())))
    return scored.sparkSession.createDataFrame([(k, *step, step[3] / step[2]) for k, step in enumerate(steps, 1)], CALIBRATION_SCHEMA)


def with_step(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``step``: the last one that begins at or below the row's probability, else the first."""
    begins = sorted(row[0] for row in calibration.select("from_probability").collect())
    if len(begins) < 2:
        return scored.withColumn("step", F.lit(1))
    cut = Bucketizer(splits=[float("-inf"), *begins[1:], float("inf")], inputCol="probability", outputCol="_step")
    return cut.transform(scored).withColumn("step", (F.col("_step") + 1).cast("int")).drop("_step")


def save_calibration(calibration: DataFrame, model_dir: str) -> None:
    """Store the steps beside the detector in ``model_dir``."""
    calibration.coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/calibration")


def calibrated(spark: SparkSession, scored: DataFrame, model_dir: str) -> DataFrame:
    """Add ``calibrated``, the attack probability by the calibration stored in ``model_dir``."""
    steps = spark.read.schema(CALIBRATION_SCHEMA).parquet(f"{model_dir}/calibration")
    return with_step(scored, steps).join(steps.select("step", "calibrated"), "step").drop("step")
