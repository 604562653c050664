"""Data profiling, leakage and drift reports over the flow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import profile
from flowlens.operators.live import first_delivery
from flowlens.plans.etl import _curated
from flowlens.schemas import DRIFT_FEATURES, SIGNATURE_COLUMNS
from flowlens.sources.tables import read_labelled_flows, read_live_flows


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, NaN, infinities, approximate distinct count and extremes of
    every column of the three raw flow tables."""
    train, test = read_labelled_flows(spark, data_dir)
    live = read_live_flows(spark, data_dir)
    return (profile.profile_table(train, "train_flows")
            .unionByName(profile.profile_table(test, "test_flows"))
            .unionByName(profile.profile_table(live, "live_flows")))


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow signatures found in both labelled files, with a label-conflict flag."""
    train, test = read_labelled_flows(spark, data_dir)
    return profile.train_test_overlap(train, test, SIGNATURE_COLUMNS)


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of dur, sbytes, dbytes per attack type."""
    return profile.feature_quantiles(_curated(spark, data_dir), "attack_type",
                                     ["dur", "sbytes", "dbytes"])


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of traffic features, training flows against the
    live feed (one delivery per record)."""
    train, _ = read_labelled_flows(spark, data_dir)
    baseline = train.dropDuplicates()
    current = first_delivery(read_live_flows(spark, data_dir), DRIFT_FEATURES)
    return profile.population_stability(baseline, current, DRIFT_FEATURES)
