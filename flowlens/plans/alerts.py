"""Tables for analysts, built from the detector's live scores: open alerts and the traffic dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.alerts import open_alert_incidents, traffic_cube
from flowlens.plans.etl import clean_flows
from flowlens.plans.training import materialized_warehouse_rows, score_live, train_attack_classifier_job
from flowlens.plans.warehouse import Warehouse
from flowlens.session import run_folder, written
from flowlens.sources.tables import read_live_flows, read_sensors, read_verdicts
from flowlens.sources.warehouse import replace_table

ALERT_TABLE = "open_alerts"
DASHBOARD_TABLE = "traffic_dashboard"


def publish_open_alerts_job(spark: SparkSession, live: DataFrame, verdicts: DataFrame, sensors: DataFrame, attacks: DataFrame,
                            model_dir: str, warehouse: Warehouse) -> DataFrame:
    """Score the live feed with a saved detector and replace the table of open alerts."""
    scored = written(score_live(spark, live, model_dir, keep=("srcip", "dstip")), "scores")
    warehouse.ensure(spark)
    replace_table(open_alert_incidents(scored, verdicts, sensors, attacks), warehouse.table(ALERT_TABLE), warehouse.path(ALERT_TABLE))
    return spark.table(warehouse.table(ALERT_TABLE)).orderBy(F.desc("alerts"), "srcip", "started_at")


def publish_dashboard_job(spark: SparkSession, live: DataFrame, sensors: DataFrame, model_dir: str, warehouse: Warehouse) -> DataFrame:
    """Score the live feed with a saved detector and replace the dashboard's table."""
    live = live.withColumn("flow_bytes", F.col("sbytes") + F.col("dbytes"))
    scored = score_live(spark, live, model_dir, keep=("srcip", "proto", "service", "flow_bytes"))
    warehouse.ensure(spark)
    replace_table(traffic_cube(scored, sensors), warehouse.table(DASHBOARD_TABLE), warehouse.path(DASHBOARD_TABLE))
    return spark.table(warehouse.table(DASHBOARD_TABLE))


def _trained(spark: SparkSession, data_dir: str) -> tuple[str, Warehouse]:
    """A newly trained detector's folder, and a warehouse for this run."""
    root = run_folder(spark, "alerts")
    run = train_attack_classifier_job(spark, materialized_warehouse_rows(spark, data_dir), f"{root}/models", f"{root}/runs")
    return run.model_dir, Warehouse("flowlens_" + root.rsplit("-", 1)[-1], f"{root}/tables")


def triage_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unjudged live alerts as incidents per source, with sites, targets and the source's earlier attacks."""
    attacks = clean_flows(spark, data_dir).where("label = 1")
    return publish_open_alerts_job(spark, read_live_flows(spark, data_dir), read_verdicts(spark, data_dir), read_sensors(spark, data_dir),
                                   attacks, *_trained(spark, data_dir))


def publish_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly live traffic and alerts by site, protocol and service, with all subtotals."""
    return publish_dashboard_job(spark, read_live_flows(spark, data_dir), read_sensors(spark, data_dir), *_trained(spark, data_dir))
