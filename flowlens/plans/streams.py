"""Streaming and incremental jobs over the live feed, run over a data folder.

Each function replays ``live_flows.parquet`` of ``data_dir`` through the
streaming job (Trigger.AvailableNow: every file available now, then stop) into a
fresh work folder and returns the job's final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.ml.prepare import ScalerStats, sanitize_features
from flowlens.ml.runs import load_detector
from flowlens.ml.train import LinearModel
from flowlens.operators.merge import merge_latest, merged_rows
from flowlens.plans.training import _train
from flowlens.schemas import DETECTOR_FEATURES, LIVE_FLOW_SCHEMA
from flowlens.session import run_folder
from flowlens.sources.tables import read_live_flows
from flowlens.streaming import live as streams

#: The feed's file or folder. As a pattern it may be either; a plain path would have to be a folder.
FEED = "live_flows.parque[t]"


def stream_ingest_live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated live records (earliest delivery), sensor id normalised, with day."""
    work = run_folder(spark, "ingest")
    query = streams.start_ingest(spark, f"{data_dir}/{FEED}", f"{work}/live_flows", f"{work}/checkpoint")
    query.awaitTermination()
    return streams.ingested_table(spark, f"{work}/live_flows")


def stream_traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per five-minute window and protocol, records up to an hour late.

    The feed is ingested (one row per record), and the ingested table is streamed
    through the window monitor, which emits windows once final. When the replayed
    feed ends, the windows it leaves open are final too (no later delivery can
    arrive); they are computed by the same transformation over the ingested
    records and added.
    """
    work = run_folder(spark, "traffic")
    records = f"{work}/live_flows"
    streams.start_ingest(spark, f"{data_dir}/{FEED}", records, f"{work}/ingest-checkpoint").awaitTermination()
    streams.start_traffic_monitor(spark, records, f"{work}/windows",
                                  f"{work}/monitor-checkpoint").awaitTermination()
    emitted = spark.read.parquet(f"{work}/windows").select("window_start", "proto", "flows", "bytes")
    everything = streams.traffic_windows(streams.ingested_table(spark, records))
    still_open = everything.join(emitted.select("window_start", "proto"),
                                 (everything["window_start"] == emitted["window_start"])
                                 & everything["proto"].eqNullSafe(emitted["proto"]), "left_anti")
    return emitted.unionByName(still_open)


def stream_port_scan_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources touching at least 100 distinct host-port pairs within a minute."""
    work = run_folder(spark, "port-scan")
    query = streams.start_port_scan_detector(spark, f"{data_dir}/{FEED}", work, f"{work}/checkpoint")
    query.awaitTermination()
    return streams.latest_results(spark, f"{work}/alerts", ["window_start", "srcip"]).select(
        "window_start", "srcip", "pairs", "flows")


def record_scorer(model: LinearModel, scaler: ScalerStats):
    """A function adding probability and prediction to live records, as the batch
    scorer computes them (features sanitised, then standardised)."""
    def score(records: DataFrame) -> DataFrame:
        keep = [c for c in records.columns if c not in DETECTOR_FEATURES]
        clean = sanitize_features(records, DETECTOR_FEATURES, keep=keep)
        scaled = clean.select(*keep, *[((F.col(f) - F.lit(m)) / F.lit(s)).alias(f) for f, m, s in
                                       zip(scaler.features, scaler.means, scaler.scales)])
        return scaled.select(*keep, model.probability().alias("probability"),
                             model.prediction().alias("prediction"))
    return score


def stream_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and predicted attacks per five-minute window and normalised sensor."""
    run = _train(spark, data_dir)
    model, scaler = load_detector(spark, run.model_dir)
    work = run_folder(spark, "alerts")
    query = streams.start_alert_counter(spark, f"{data_dir}/{FEED}", work, f"{work}/checkpoint",
                                        record_scorer(model, scaler))
    query.awaitTermination()
    return streams.latest_results(spark, f"{work}/alerts", ["window_start", "sensor_id"]).select(
        "window_start", "sensor_id", "flows", "alerts")


def merge_live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed day by day (by received_at) into a table keyed by record id,
    keeping each record's latest delivery."""
    table = run_folder(spark, "merge") + "/live_flows"
    live = read_live_flows(spark, data_dir)
    days = sorted(r["d"] for r in live.select(F.to_date("received_at").alias("d")).distinct().collect())
    for day in days:
        since = F.lit(day).cast("timestamp")
        merge_latest(live.where((F.col("received_at") >= since) & (F.col("received_at") < since + F.expr("interval 1 day"))), table)
    merged = merged_rows(spark, table)
    return (live if merged is None else merged).select(*[f.name for f in LIVE_FLOW_SCHEMA.fields])
