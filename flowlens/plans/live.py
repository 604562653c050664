"""Batch reports over the live sensor feed (``live_flows``) and the sensor register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import live as ops
from flowlens.operators.connections import connection_counts
from flowlens.sources.tables import read_live_flows, read_sensors


def live_traffic_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.live_traffic_by_site(read_live_flows(spark, data_dir), read_sensors(spark, data_dir))


def unregistered_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unregistered_sensor_report(read_live_flows(spark, data_dir),
                                          read_sensors(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.redelivery_report(read_live_flows(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.arrival_delay_quantiles(read_live_flows(spark, data_dir))


def source_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.source_fan_out(read_live_flows(spark, data_dir))


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_hosts(read_live_flows(spark, data_dir))


def connection_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return connection_counts(read_live_flows(spark, data_dir))
