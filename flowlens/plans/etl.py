"""The daily flow ETL and the reports over its rows.

``curate_flows_job`` is the production job: read both labelled exports, tag the
split, drop exact repeats, fill missing values, derive features, gate on quality
and publish the partitioned lake. The functions taking ``(spark, data_dir)``
run one step or report over the exports found in ``data_dir``
(``train_flows.parquet`` and ``test_flows.parquet``) and return a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import reports
from flowlens.operators.clean import clean_flows as clean_rows
from flowlens.operators.clean import normalize_columns, select_existing, tag_split, union_splits
from flowlens.operators.features import engineer_features
from flowlens.operators.incidents import attack_incidents as incidents
from flowlens.operators.quality import mark_quarantine, quality_gate
from flowlens.operators.quality import quality_report as quality_rows
from flowlens.schemas import CURATED_COLUMNS
from flowlens.session import run_folder
from flowlens.sources.lake import audit_lake, read_curated, write_curated
from flowlens.sources.tables import read_exports, read_labelled_flows, require_paths, table_path


def curated_rows(train: DataFrame, test: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Cleaned, featured flow rows with the curated columns (before any gate)."""
    return select_existing(engineer_features(clean_rows(train, test, load_time)), CURATED_COLUMNS)


@dataclass
class CurateResult:
    """What a curation run reports: totals, rule outcomes and the written lake."""

    lake_path: str
    records: int
    attacks: int
    attack_rate_pct: float | None
    checks: dict[str, int] = field(default_factory=dict)
    attack_types: DataFrame | None = None


def curate_flows_job(spark: SparkSession, train_path: str, test_path: str, lake_path: str,
                     source_format: str = "parquet", enforce_gate: bool = True,
                     load_time: Column | None = None) -> CurateResult:
    """Run the daily ETL from the two exports to the partitioned lake.

    Both inputs must exist before anything is read. The quality gate runs before
    the write; when a rule fails, QualityGateError reports passed and failed
    check counts and nothing is written. The lake is replaced as a whole.
    ``enforce_gate=False`` publishes without the gate (for audits and reloads of
    known-dirty exports).
    """
    train, test = read_exports(spark, train_path, test_path, source_format)
    curated = curated_rows(train, test, load_time)
    if enforce_gate:  # read twice: by the gate and by the write
        curated = curated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checks = quality_gate(curated) if enforce_gate else {}
        write_curated(curated, lake_path)
    finally:
        curated.unpersist()
    lake = read_curated(spark, lake_path)
    summary = reports.attack_rate(lake).first()
    return CurateResult(lake_path, int(summary["records"]), int(summary["attacks"]),
                        summary["attack_rate_pct"], checks,
                        reports.attack_type_distribution(lake))


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = read_labelled_flows(spark, data_dir)
    return curated_rows(train, test)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = read_labelled_flows(spark, data_dir)
    return clean_rows(train, test)


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports tagged, merged, exact repeats dropped, missing values filled."""
    return _cleaned(spark, data_dir)


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, distinct rows and removed exact repeats per export.

    One shuffle on the whole row: each distinct row becomes one group holding its
    copy count, then the groups are counted per split.
    """
    train, test = read_labelled_flows(spark, data_dir)
    merged = normalize_columns(union_splits(tag_split(train, "train"), tag_split(test, "test")))
    copies = merged.groupBy(*merged.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (copies.groupBy("dataset_split")
            .agg(F.sum("copies").cast("long").alias("rows_in"),
                 F.count(F.lit(1)).alias("rows_out"))
            .withColumn("removed", F.col("rows_in") - F.col("rows_out")))


def derive_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine derived features of every cleaned row, keyed by split and id."""
    featured = engineer_features(_cleaned(spark, data_dir))
    return featured.select(
        "dataset_split", "id", "duration_category", "total_bytes", "byte_ratio", "log_sbytes",
        "log_dbytes", "log_dur", "is_tcp", "is_udp", "is_established", "attack_type",
        "is_attack", "traffic_volume")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per quality rule over the cleaned, featured rows."""
    return quality_rows(engineer_features(_cleaned(spark, data_dir)))


def curate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gated ETL into a fresh lake and return the published rows.

    Raises QualityGateError when the exports break a quality rule; nothing is
    written then.
    """
    lake = run_folder(spark, "curated") + "/lake"
    curate_flows_job(spark, table_path(data_dir, "train_flows"),
                     table_path(data_dir, "test_flows"), lake)
    return read_curated(spark, lake).select(*CURATED_COLUMNS)


def import_flow_csv_job(spark: SparkSession, train_path: str, test_path: str, out_dir: str) -> DataFrame:
    """Import both exports from CSV into typed tables and return their rows, tagged with their split.

    The tables are ``train_flows`` and ``test_flows`` of the data folder ``out_dir``, from which every
    job and report can run. Columns are matched by header name; repeated rows stay.
    """
    for name, rows in zip(("train_flows", "test_flows"), read_exports(spark, train_path, test_path, "csv"), strict=True):
        rows.write.parquet(table_path(out_dir, name))
    train, test = read_labelled_flows(spark, out_dir)
    rows = union_splits(tag_split(train, "train"), tag_split(test, "test"))
    return rows.select("dataset_split", *train.columns)


def audit_curated_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake (gate aside) and report files, bytes and rows per partition.

    Fails when an input or the written lake is missing.
    """
    train_path, test_path = table_path(data_dir, "train_flows"), table_path(data_dir, "test_flows")
    lake = run_folder(spark, "audit") + "/lake"
    curate_flows_job(spark, train_path, test_path, lake, enforce_gate=False)
    require_paths(spark, train_path, test_path, lake)
    return audit_lake(spark, lake)


@dataclass
class QuarantineResult:
    lake_path: str
    quarantine_path: str
    rule_counts: dict[str, int]


def quarantine_and_curate_job(spark: SparkSession, train_path: str, test_path: str,
                              lake_path: str, quarantine_path: str,
                              source_format: str = "parquet") -> QuarantineResult:
    """Curate without stopping on bad rows.

    Rows breaking a rule (label not 0 or 1, negative duration, negative byte
    count; checked after filling) go to ``quarantine_path`` with their reasons;
    the rest are published to the lake exactly as the gated job would.
    """
    train, test = read_exports(spark, train_path, test_path, source_format)
    marked = mark_quarantine(curated_rows(train, test)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_curated(marked.where(~F.col("quarantined")).select(*CURATED_COLUMNS), lake_path)
        (marked.where(F.col("quarantined")).drop("quarantined")
         .write.mode("overwrite").partitionBy("dataset_split").parquet(quarantine_path))
        counts = (marked.select(F.explode("reasons").alias("rule")).groupBy("rule").count().collect())
    finally:
        marked.unpersist()
    return QuarantineResult(lake_path, quarantine_path, {r["rule"]: int(r["count"]) for r in counts})


def quarantine_and_curate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the good rows, quarantine the bad ones, and return every row with its flag and reasons."""
    work = run_folder(spark, "quarantine")
    result = quarantine_and_curate_job(spark, table_path(data_dir, "train_flows"), table_path(data_dir, "test_flows"),
                                       f"{work}/lake", f"{work}/quarantine")
    good = read_curated(spark, result.lake_path).withColumns({
        "quarantined": F.lit(False), "reasons": F.array().cast("array<string>")})
    bad = spark.read.schema(good.drop("quarantined").schema).parquet(result.quarantine_path).withColumn("quarantined", F.lit(True))
    return good.unionByName(bad, allowMissingColumns=True).select("dataset_split", "srcip", "dstip", "proto", "dur", "sbytes", "dbytes",
                         "label", "quarantined", "reasons")


def attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack flows of both exports, grouped into incidents per source address."""
    return incidents(engineer_features(_cleaned(spark, data_dir)))


def flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flow_counts(_curated(spark, data_dir))


def attack_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attack_rate(_curated(spark, data_dir))


def attack_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attack_type_distribution(_curated(spark, data_dir))


def attack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attack_summary(_curated(spark, data_dir))


def split_class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.split_class_table(_curated(spark, data_dir))


def protocol_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.protocol_distribution(_curated(spark, data_dir))


def traffic_volume_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_volume_analysis(_curated(spark, data_dir))


def service_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_distribution(_curated(spark, data_dir))


def duration_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_category_distribution(_curated(spark, data_dir))


def category_protocol_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_protocol_pivot(_curated(spark, data_dir))


def top_attacked_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_attacked_ports(_curated(spark, data_dir))


def attacks_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attacks_by_hour(_cleaned(spark, data_dir))


def traffic_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_weekday(_cleaned(spark, data_dir))


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_sources(_cleaned(spark, data_dir))


def feature_statistics_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feature_statistics_by_label(_cleaned(spark, data_dir))


def label_category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_category_mismatch(_cleaned(spark, data_dir))
