"""Readers for the flow tables: Parquet exports, CSV exports and the sensor register.

A data folder holds one Parquet file or folder per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from flowlens.operators.clean import normalize_columns
from flowlens.schemas import FLOW_VERDICT_SCHEMA, LABELLED_FLOW_SCHEMA, LIVE_FLOW_SCHEMA, SENSOR_SCHEMA
from flowlens.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Fail with FileNotFoundError unless every path exists.

    Resolves each path through the data source (no rows are read), so it works for
    any Hadoop file system the session can reach.
    """
    for path in paths:
        try:
            spark.read.format("binaryFile").load(path)
        except AnalysisException as err:
            raise FileNotFoundError(f"missing input: {path}") from err


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types.

    Absent columns become NULL; extra columns are kept after the declared ones so
    that exact-repeat detection still sees them.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    declared = {f.name for f in schema.fields}
    extras = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extras)


def read_flow_table(spark: SparkSession, path: str,
                    schema: T.StructType = LABELLED_FLOW_SCHEMA) -> DataFrame:
    """Read a labelled flow export stored as Parquet, conformed to ``schema``.

    Like all readers of flow tables, this sets the session's time zone to UTC.
    """
    use_utc(spark)
    return _conform(normalize_columns(spark.read.parquet(path)), schema)


def read_labelled_flows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The train and test flow exports of a data folder."""
    return (read_flow_table(spark, table_path(data_dir, "train_flows")),
            read_flow_table(spark, table_path(data_dir, "test_flows")))


def read_live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return _conform(spark.read.parquet(table_path(data_dir, "live_flows")), LIVE_FLOW_SCHEMA)


def read_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(spark.read.parquet(table_path(data_dir, "sensors")), SENSOR_SCHEMA)


def read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysts' verdicts on live records."""
    use_utc(spark)
    return _conform(spark.read.parquet(table_path(data_dir, "flow_verdicts")), FLOW_VERDICT_SCHEMA)


def read_exports(spark: SparkSession, train_path: str, test_path: str,
                 source_format: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Both labelled flow exports, stored as ``parquet`` or ``csv``; fails when one is missing."""
    require_paths(spark, train_path, test_path)
    read = read_flows_csv if source_format == "csv" else read_flow_table
    return read(spark, train_path), read(spark, test_path)


def read_flows_csv(spark: SparkSession, path: str,
                   schema: T.StructType = LABELLED_FLOW_SCHEMA) -> DataFrame:
    """Read a header CSV flow export with declared column types.

    Header names are normalised (trimmed, lower-cased, spaces to underscores) and
    bound by name, so files whose columns are reordered or partly missing still
    line up. Every field is read as text and parsed leniently: text that is not a
    number becomes NULL. Columns the schema does not declare are kept as text.
    Quoted text may hold commas, line breaks and doubled quotes; an empty field is NULL.
    As line breaks in text rule out cutting a file, a large export should have many files.
    """
    use_utc(spark)
    raw = normalize_columns(
        spark.read.option("header", True).option("inferSchema", False)
        .option("mode", "PERMISSIVE").option("multiLine", True).option("escape", '"').csv(path)
    )
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.nullif(F.col(field.name), F.lit("")).alias(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            cols.append(F.expr(f"try_cast(`{field.name}` AS TIMESTAMP)").alias(field.name))
        elif isinstance(field.dataType, (T.IntegerType, T.LongType)):
            cols.append(F.expr(
                f"coalesce(try_cast(`{field.name}` AS {field.dataType.simpleString()}), "
                f"try_cast(try_cast(`{field.name}` AS DOUBLE) AS {field.dataType.simpleString()}))"
            ).alias(field.name))
        else:
            cols.append(F.expr(
                f"try_cast(`{field.name}` AS {field.dataType.simpleString()})").alias(field.name))
    declared = {f.name for f in schema.fields}
    extras = [F.col(c) for c in raw.columns if c not in declared]
    return raw.select(*cols, *extras)
