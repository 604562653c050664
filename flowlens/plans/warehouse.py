"""Warehouse load and the analyst queries over warehouse rows.

``load_flow_warehouse_job`` reads the curated lake, fits it to the typed flow
table (surrogate id, load time), replaces the table's rows and rebuilds the
attack summary table from what was loaded. The ``(spark, data_dir)`` functions
build what they need from the flow exports in ``data_dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.features import finite_or_zero
from flowlens.operators import reports
from flowlens.operators.clean import add_row_id, cast_numbers, filter_flows, union_by_name
from flowlens.operators.quality import require_rows
from flowlens.operators.warehouse import conform_to_warehouse as conform_rows
from flowlens.operators.warehouse import summary_rows
from flowlens.plans.etl import curate_flows_job, curated_rows
from flowlens.schemas import DETECTOR_FEATURES, FEATURE_TABLE_NUMERIC
from flowlens.session import run_folder
from flowlens.sources.lake import read_curated, read_feature_table, write_feature_table
from flowlens.sources.tables import read_exports, read_labelled_flows, require_paths, table_path
from flowlens.sources.warehouse import (ensure_database, refresh_flow_table,
                                        refresh_summary_table, replace_table)

FLOW_TABLE = "warehouse_flows"
SUMMARY_TABLE = "attack_summary"


@dataclass
class Warehouse:
    """Where the warehouse tables live: a catalog database and its folder."""

    database: str
    location: str

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def ensure(self, spark: SparkSession) -> None:
        ensure_database(spark, self.database, self.location)


def load_flow_warehouse_job(spark: SparkSession, lake_path: str, warehouse: Warehouse) -> int:
    """Load the curated lake into the warehouse flow table and rebuild the summary.

    Creates the typed table when missing and replaces its rows, so a rerun leaves
    the same rows. Surrogate ids are assigned on the lake scan itself (no shuffle
    in between), so a recomputed task reproduces its ids. Returns the number of
    rows loaded.
    """
    require_paths(spark, lake_path)
    warehouse.ensure(spark)
    rows = conform_rows(read_curated(spark, lake_path))
    loaded = refresh_flow_table(rows, warehouse.table(FLOW_TABLE), warehouse.path(FLOW_TABLE))
    refresh_attack_summary_job(spark, warehouse)
    return loaded


def refresh_attack_summary_job(spark: SparkSession, warehouse: Warehouse) -> int:
    """Empty and refill the summary table from the loaded flow table."""
    flows = spark.table(warehouse.table(FLOW_TABLE))
    return refresh_summary_table(summary_rows(flows), warehouse.table(SUMMARY_TABLE),
                                 warehouse.path(SUMMARY_TABLE))


def build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Curate the exports in ``data_dir`` (gate aside) and load a fresh warehouse."""
    root = run_folder(spark, "warehouse")
    lake = f"{root}/lake"
    curate_flows_job(spark, table_path(data_dir, "train_flows"), table_path(data_dir, "test_flows"),
                     lake, enforce_gate=False)
    warehouse = Warehouse(database="flowlens_" + root.rsplit("-", 1)[-1], location=f"{root}/tables")
    load_flow_warehouse_job(spark, lake, warehouse)
    return warehouse


def load_flow_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse flow table after a load (and summary rebuild)."""
    warehouse = build_warehouse(spark, data_dir)
    return spark.table(warehouse.table(FLOW_TABLE))


def refresh_attack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attack summary table as rebuilt after a warehouse load."""
    warehouse = build_warehouse(spark, data_dir)
    return spark.table(warehouse.table(SUMMARY_TABLE))


def warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a warehouse load of ``data_dir`` holds, computed without writing."""
    train, test = read_labelled_flows(spark, data_dir)
    return conform_rows(curated_rows(train, test))


def conform_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows fitted to the warehouse schema (id and load time added)."""
    return warehouse_rows(spark, data_dir)


def attacks_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attacks_by_category(warehouse_rows(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = filter_flows(warehouse_rows(spark, data_dir), dataset_split="train")
    return reports.class_balance(rows)


def top_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_attack_types(warehouse_rows(spark, data_dir))


def training_rows_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train-split warehouse rows; fail when there are none."""
    train_rows = require_rows(
        filter_flows(warehouse_rows(spark, data_dir), dataset_split="train"),
        "train-split warehouse rows")
    return spark.createDataFrame([(train_rows, True)], "train_rows bigint, ready boolean")


def constant_feature_report(rows: DataFrame, features=DETECTOR_FEATURES) -> DataFrame:
    """Distinct values per detector feature (NULL, NaN, infinity read as 0)."""
    stack = ", ".join(f"'{f}', `{f}`" for f in features)
    long_form = rows.select(*[finite_or_zero(F.col(f)).alias(f) for f in features]).select(
        F.expr(f"stack({len(features)}, {stack}) AS (feature, value)"))
    return (long_form.groupBy("feature").agg(F.countDistinct("value").alias("distinct_values"))
            .withColumn("constant", F.col("distinct_values") == 1))


def constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = filter_flows(warehouse_rows(spark, data_dir), dataset_split="train")
    return constant_feature_report(rows)


def feature_table_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both exports unioned by name, ten numeric features as double, label as int,
    NULL and NaN as 0, attack_cat kept, and a unique row id.

    Each export is cast by itself, as one may hold text where the other holds numbers.
    """
    cast = [cast_numbers(rows, FEATURE_TABLE_NUMERIC, ["label"], keep=["attack_cat"]) for rows in (train, test)]
    return add_row_id(union_by_name(cast))


def build_feature_table_job(spark: SparkSession, train_path: str, test_path: str,
                            out_path: str, source_format: str = "parquet") -> DataFrame:
    """Write the local feature table (replacing it) and return it as written.

    Row ids are assigned on the scans (no shuffle), then fixed by the write.
    """
    rows = feature_table_rows(*read_exports(spark, train_path, test_path, source_format))
    write_feature_table(rows, out_path)
    return read_feature_table(spark, out_path)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "features") + "/feature_table"
    return build_feature_table_job(spark, table_path(data_dir, "train_flows"),
                                   table_path(data_dir, "test_flows"), out)


def publish_feature_table(spark: SparkSession, feature_table: DataFrame, warehouse: Warehouse,
                          name: str = "curated_events") -> DataFrame:
    """Replace the warehouse table ``name`` with the feature table."""
    warehouse.ensure(spark)
    replace_table(feature_table, warehouse.table(name), warehouse.path(name))
    return spark.table(warehouse.table(name))
