"""Schemas and column lists of the flow tables.

Raw flow tables arrive as Parquet or CSV exports; the curated lake, the warehouse
tables and the feature table have fixed layouts that downstream jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the labelled flow exports (train and test files), in file order.
LABELLED_FLOW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("stime", T.TimestampType()),
        T.StructField("ltime", T.TimestampType()),
        T.StructField("srcip", T.StringType()),
        T.StructField("sport", T.IntegerType()),
        T.StructField("dstip", T.StringType()),
        T.StructField("dsport", T.IntegerType()),
        T.StructField("proto", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("dur", T.DoubleType()),
        T.StructField("sbytes", T.LongType()),
        T.StructField("dbytes", T.LongType()),
        T.StructField("sttl", T.IntegerType()),
        T.StructField("dttl", T.IntegerType()),
        T.StructField("sloss", T.IntegerType()),
        T.StructField("dloss", T.IntegerType()),
        T.StructField("service", T.StringType()),
        T.StructField("sload", T.DoubleType()),
        T.StructField("dload", T.DoubleType()),
        T.StructField("spkts", T.IntegerType()),
        T.StructField("dpkts", T.IntegerType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("attack_cat", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("smean", T.IntegerType()),
        T.StructField("dmean", T.IntegerType()),
        T.StructField("trans_depth", T.IntegerType()),
        T.StructField("ct_srv_src", T.IntegerType()),
    ]
)

# Columns of the live sensor feed, in file order.
LIVE_FLOW_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("stime", T.TimestampType()),
        T.StructField("ltime", T.TimestampType()),
        T.StructField("srcip", T.StringType()),
        T.StructField("sport", T.IntegerType()),
        T.StructField("dstip", T.StringType()),
        T.StructField("dsport", T.IntegerType()),
        T.StructField("proto", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("dur", T.DoubleType()),
        T.StructField("sbytes", T.LongType()),
        T.StructField("dbytes", T.LongType()),
        T.StructField("spkts", T.IntegerType()),
        T.StructField("dpkts", T.IntegerType()),
        T.StructField("sttl", T.IntegerType()),
        T.StructField("dttl", T.IntegerType()),
        T.StructField("sloss", T.IntegerType()),
        T.StructField("dloss", T.IntegerType()),
        T.StructField("sload", T.DoubleType()),
        T.StructField("dload", T.DoubleType()),
        T.StructField("rate", T.DoubleType()),
    ]
)

SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)

# Columns kept in the curated lake, in this order; absent ones are skipped.
CURATED_COLUMNS = [
    "dataset_split", "load_timestamp",
    "srcip", "sport", "dstip", "dsport", "proto", "state",
    "dur", "sbytes", "dbytes", "sttl", "dttl",
    "sloss", "dloss", "service", "sload", "dload",
    "duration_category", "total_bytes", "byte_ratio",
    "log_sbytes", "log_dbytes", "log_dur",
    "is_tcp", "is_udp", "is_established",
    "traffic_volume",
    "label", "attack_cat", "attack_type", "is_attack",
]

# The lake is partitioned by split, then by traffic volume class.
CURATED_PARTITIONS = ["dataset_split", "traffic_volume"]

# Typed warehouse flow table: the curated flows plus packet counts, a surrogate
# id and the load time.
WAREHOUSE_FLOW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("dataset_split", T.StringType()),
        T.StructField("traffic_volume", T.StringType()),
        T.StructField("srcip", T.StringType()),
        T.StructField("sport", T.IntegerType()),
        T.StructField("dstip", T.StringType()),
        T.StructField("dsport", T.IntegerType()),
        T.StructField("proto", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("dur", T.DoubleType()),
        T.StructField("sbytes", T.LongType()),
        T.StructField("dbytes", T.LongType()),
        T.StructField("sttl", T.IntegerType()),
        T.StructField("dttl", T.IntegerType()),
        T.StructField("sloss", T.IntegerType()),
        T.StructField("dloss", T.IntegerType()),
        T.StructField("service", T.StringType()),
        T.StructField("sload", T.DoubleType()),
        T.StructField("dload", T.DoubleType()),
        T.StructField("spkts", T.IntegerType()),
        T.StructField("dpkts", T.IntegerType()),
        T.StructField("attack_cat", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ATTACK_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("dataset_split", T.StringType()),
        T.StructField("attack_cat", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("flow_count", T.LongType()),
        T.StructField("avg_duration", T.DoubleType()),
        T.StructField("total_bytes", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Numeric columns of the local feature table, all cast to double.
FEATURE_TABLE_NUMERIC = [
    "dur", "spkts", "dpkts", "sbytes", "dbytes", "rate", "sload", "dload", "sttl", "dttl",
]
FEATURE_TABLE_COLUMNS = FEATURE_TABLE_NUMERIC + ["label", "attack_cat", "row_id"]

# The detector's eleven features, in model order.
DETECTOR_FEATURES = [
    "dur", "sbytes", "dbytes", "sttl", "dttl", "sloss", "dloss", "sload", "dload", "spkts", "dpkts",
]

# The baseline model's five features, in model order.
BASELINE_FEATURES = ["dur", "spkts", "dpkts", "sbytes", "dbytes"]

# Traffic features compared between training flows and the live feed.
DRIFT_FEATURES = ["dur", "sbytes", "dbytes", "spkts", "dpkts", "sload", "dload", "rate"]

# A training flow's signature when looking for the same flow in both files.
SIGNATURE_COLUMNS = [
    "proto", "service", "state", "dur", "sbytes", "dbytes", "spkts", "dpkts",
    "sttl", "dttl", "sloss", "dloss", "sload", "dload", "rate",
]

FLOW_VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("decided_by", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("attack_cat", T.StringType()),
    ]
)

TRAINING_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("model_path", T.StringType()),
    ]
)

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def numeric_columns(schema: T.StructType) -> list[str]:
    """Names of the integer and floating-point columns (decimals excluded)."""
    return [f.name for f in schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
