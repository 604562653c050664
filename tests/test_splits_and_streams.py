"""Splits that hold whatever the partitioning, complete test scores, and streams over files and folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.plans import etl, models, streams, training
from flowlens.plans.warehouse import warehouse_rows
from flowlens.sources.tables import read_flows_csv
from flowlens.schemas import LIVE_FLOW_SCHEMA


def _held_out(spark, folder, partitions: int) -> list:
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = warehouse_rows(spark, folder)
        split = training.split_training_rows(rows.checkpoint())
        return sorted(map(str, split.where("part = 'validation'").drop("id", "part").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_stratified_split_ignores_partitioning(spark, sf0001):
    assert _held_out(spark, sf0001, 3) == _held_out(spark, sf0001, 17)


def test_every_test_row_is_scored(spark, sf0001):
    row = training.score_test_split(spark, sf0001).first()
    flows = warehouse_rows(spark, sf0001).where("dataset_split = 'test'")
    assert row["test_rows"] == flows.count() == row["tp"] + row["fp"] + row["tn"] + row["fn"]
    assert row["tp"] + row["fn"] == flows.where("label = 1").count()


def test_random_split_holds_out_thirty_percent(spark, sf0001):
    parts = {r["part"]: r["count"] for r in models.random_split_rows(spark, sf0001).groupBy("part").count().collect()}
    assert parts["test"] == -(-3 * sum(parts.values()) // 10)


def test_streams_read_a_file_and_a_folder_alike(spark, sf0001, scratch_dir):
    live = spark.read.schema(LIVE_FLOW_SCHEMA).parquet(os.path.join(sf0001, "live_flows.parquet"))
    live.repartition(3).write.parquet(f"{scratch_dir}/live_flows.parquet")
    count = lambda folder: streams.stream_ingest_live_flows(spark, folder).count()
    assert count(sf0001) == count(scratch_dir) == live.select("record_id").distinct().count()


def test_alert_counts_include_records_without_a_sensor(spark, sf0001, scratch_dir):
    live = spark.read.schema(LIVE_FLOW_SCHEMA).parquet(os.path.join(sf0001, "live_flows.parquet"))
    live.withColumn("sensor_id", F.when(F.col("record_id") % 3 > 0, F.col("sensor_id"))).write.parquet(f"{scratch_dir}/live_flows.parquet")
    for name in ("train_flows", "test_flows"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(f"{scratch_dir}/{name}.parquet")
    counted = streams.stream_alert_counts(spark, scratch_dir).agg(F.sum("flows")).first()[0]
    assert counted == live.select("record_id").distinct().count()


def test_quarantine_returns_every_cleaned_row(spark, sf001):
    rows = etl.quarantine_and_curate_flows(spark, sf001)
    assert rows.count() == etl._curated(spark, sf001).count()
    assert rows.where("quarantined").count() == rows.where("size(reasons) > 0").count() > 0


def test_csv_keeps_large_whole_numbers(spark, scratch_dir):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.IntegerType())])
    spark.createDataFrame([(str(2**53 + 1), "1.0")], "id string, label string").write.option("header", True).csv(scratch_dir)
    row = read_flows_csv(spark, scratch_dir, schema).first()
    assert (row["id"], row["label"]) == (2**53 + 1, 1)
