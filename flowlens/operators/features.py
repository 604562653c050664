"""Feature derivation: one narrow projection adding the nine traffic features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import features as fx

DERIVED_FEATURES = [
    "duration_category", "total_bytes", "byte_ratio", "log_sbytes", "log_dbytes", "log_dur",
    "is_tcp", "is_udp", "is_established", "attack_type", "is_attack", "traffic_volume",
]


def engineer_features(df: DataFrame) -> DataFrame:
    """Append the derived features to every row, in a single select.

    ``attack_type`` needs ``attack_cat``; ``is_attack`` is derived whenever
    ``label`` exists.
    """
    cols = set(df.columns)
    total = fx.total_bytes(F.col("sbytes"), F.col("dbytes"))
    derived = [
        fx.duration_category(F.col("dur")).alias("duration_category"),
        total.alias("total_bytes"),
        fx.byte_ratio(F.col("sbytes"), F.col("dbytes")).alias("byte_ratio"),
        fx.log_plus_one(F.col("sbytes")).alias("log_sbytes"),
        fx.log_plus_one(F.col("dbytes")).alias("log_dbytes"),
        fx.log_plus_one(F.col("dur")).alias("log_dur"),
        fx.flag_equals(F.col("proto"), "tcp").alias("is_tcp"),
        fx.flag_equals(F.col("proto"), "udp").alias("is_udp"),
        fx.is_established(F.col("state")).alias("is_established"),
    ]
    if "attack_cat" in cols:
        derived.append(fx.attack_type(F.col("attack_cat")).alias("attack_type"))
    if "label" in cols:
        derived.append(fx.is_attack(F.col("label")).alias("is_attack"))
    derived.append(fx.traffic_volume(total).alias("traffic_volume"))
    return df.select("*", *derived)
