"""End-to-end jobs on small frames built here: the gated ETL, the warehouse load,
the CSV reader, the feature boundaries, merges and the streaming ingest."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flowlens.operators.features import engineer_features
from flowlens.operators.merge import merge_latest, merged_rows
from flowlens.operators.quality import QualityGateError
from flowlens.plans.etl import curate_flows_job
from flowlens.plans.warehouse import Warehouse, load_flow_warehouse_job
from flowlens.schemas import LABELLED_FLOW_SCHEMA, LIVE_FLOW_SCHEMA
from flowlens.sources.tables import read_flow_table, read_flows_csv
from flowlens.streaming import live as streams

# Flow records, addresses and sensor ids below are made up for the tests.
T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def flow(i, dur=1.5, sbytes=100, dbytes=50, label=0, cat="Normal", proto="tcp", state="FIN"):
    return (i, T0, T0, "10.0.0.1", 1000, "10.0.0.2", 80, proto, state, dur, sbytes, dbytes, 62, 252,
            0, 0, "http", 1.0, 2.0, 3, 4, 5.0, cat, label, 10, 20, 0, 1)


def write_flows(spark, rows, path):
    spark.createDataFrame(rows, LABELLED_FLOW_SCHEMA).coalesce(1).write.parquet(path)


def test_gate_blocks_dirty_exports_and_writes_nothing(spark, scratch_dir):
    write_flows(spark, [flow(1), flow(2, label=2), flow(3, dur=-1.0)], f"{scratch_dir}/train")
    write_flows(spark, [flow(1, sbytes=-1, dbytes=-1)], f"{scratch_dir}/test")
    with pytest.raises(QualityGateError) as err:
        curate_flows_job(spark, f"{scratch_dir}/train", f"{scratch_dir}/test", f"{scratch_dir}/lake")
    assert err.value.failed == 3 and err.value.passed == 2
    assert not os.path.exists(f"{scratch_dir}/lake".replace("file:", ""))


def test_missing_input_fails_before_reading(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        curate_flows_job(spark, f"{scratch_dir}/nope", f"{scratch_dir}/nope2", f"{scratch_dir}/lake")


def test_warehouse_load_is_idempotent(spark, scratch_dir):
    write_flows(spark, [flow(1), flow(2, label=1, cat="Exploits")], f"{scratch_dir}/train")
    write_flows(spark, [flow(3)], f"{scratch_dir}/test")
    lake = f"{scratch_dir}/lake"
    curate_flows_job(spark, f"{scratch_dir}/train", f"{scratch_dir}/test", lake)
    wh = Warehouse("flowlens_test_" + os.path.basename(scratch_dir).replace("-", "_"),
                   f"{scratch_dir}/tables")
    assert load_flow_warehouse_job(spark, lake, wh) == 3
    assert load_flow_warehouse_job(spark, lake, wh) == 3
    table = spark.table(wh.table("warehouse_flows"))
    assert table.count() == 3 and table.select("id").distinct().count() == 3
    assert table.where(F.col("spkts").isNull()).count() == 3
    summary = spark.table(wh.table("attack_summary"))
    assert summary.agg(F.sum("flow_count")).first()[0] == 3


def test_csv_reader_normalises_headers_and_parses_leniently(spark, scratch_dir):
    path = f"{scratch_dir}/flows.csv".replace("file:", "")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("id, Attack Cat ,label,dur,sbytes,proto\n")
        fh.write("1,Exploits,1.0,abc,10,tcp\n")
        fh.write("2, ,,2.5,,udp\n")
    df = read_flows_csv(spark, path)
    rows = {r["id"]: r for r in df.collect()}
    assert rows[1]["attack_cat"] == "Exploits" and rows[1]["label"] == 1 and rows[1]["dur"] is None
    assert rows[2]["attack_cat"] == " " and rows[2]["label"] is None and rows[2]["sbytes"] is None
    assert df.schema["sbytes"].dataType.simpleString() == "bigint"


def test_feature_boundaries(spark):
    cases = [(-1.0, 600, 400, "tcp", "FIN", " ", 1), (0.999, 1, 0, "TCP", "fin", "  ", 0),
             (1.0, None, 1, "udp", "CON", " Fuzzers ", 2), (9.999, 10, -1, None, None, "Normal", None),
             (10.0, 999, 0, "arp", "INT", None, 0), (999.999, 99999, 0, "tcp", "FIN", "x", 1),
             (1000.0, 100000, 0, "tcp", "FIN", "x", 1), (float("nan"), 2147483647, 1, "tcp", "FIN", "x", 1)]
    df = spark.createDataFrame(cases, "dur double, sbytes long, dbytes long, proto string, "
                                      "state string, attack_cat string, label int")
    out = engineer_features(df).collect()
    assert [r["duration_category"] for r in out] == [
        "very_short", "very_short", "short", "short", "medium", "long", "very_long", "very_long"]
    assert out[0]["total_bytes"] == 1000 and out[2]["total_bytes"] is None
    assert out[7]["total_bytes"] == 2147483648
    assert out[0]["byte_ratio"] == 1.5 and out[3]["byte_ratio"] == 0.0 and out[2]["byte_ratio"] is None
    assert out[0]["log_dur"] is None and out[4]["log_dbytes"] == 0.0 and out[3]["log_dbytes"] is None
    assert [(r["is_tcp"], r["is_udp"]) for r in out[:4]] == [(1, 0), (0, 0), (0, 1), (0, 0)]
    assert [r["is_established"] for r in out[:5]] == [1, 0, 1, 0, 0]
    assert [r["attack_type"] for r in out[:5]] == ["normal", "", "Fuzzers", "Normal", None]
    assert [r["is_attack"] for r in out[:5]] == [1, 0, 0, 0, 0]
    assert [r["traffic_volume"] for r in out] == [
        "medium", "low", "high", "low", "low", "medium", "high", "high"]


def live_row(record_id, received_min, proto="tcp", sensor="snr-01", stime_min=0):
    return (record_id, sensor, T0 + dt.timedelta(minutes=received_min),
            T0 + dt.timedelta(minutes=stime_min), T0 + dt.timedelta(minutes=stime_min),
            "10.0.0.1", 1, "10.0.0.2", 80, proto, "FIN", "-", 0.1, 10, 20, 1, 1, 62, 29, 0, 0,
            1.0, 1.0, 1.0)


def test_merge_keeps_latest_delivery_whatever_the_batches(spark, scratch_dir):
    rows = [live_row(1, 1), live_row(2, 2), live_row(1, 5, proto="udp"), live_row(3, 6),
            live_row(2, 9, proto="sctp"), live_row(3, 6)]
    df = spark.createDataFrame(rows, LIVE_FLOW_SCHEMA)
    expected = {1: "udp", 2: "sctp", 3: "tcp"}
    for cut in ([rows], [rows[:2], rows[2:4], rows[4:]], [[r] for r in rows]):
        table = f"{scratch_dir}/merged-{len(cut)}"
        for part in cut:
            merge_latest(spark.createDataFrame(part, LIVE_FLOW_SCHEMA), table)
        merge_latest(spark.createDataFrame(cut[-1], LIVE_FLOW_SCHEMA), table)
        got = {r["record_id"]: r["proto"] for r in merged_rows(spark, table).collect()}
        assert got == expected
    assert df.count() == 6


def test_failed_merge_leaves_the_table_as_before(spark, scratch_dir):
    table = f"{scratch_dir}/merged"
    merge_latest(spark.createDataFrame([live_row(1, 1), live_row(2, 2)], LIVE_FLOW_SCHEMA), table)
    before = sorted(merged_rows(spark, table).collect())
    late = live_row(3, 60 * 24)
    broken = spark.createDataFrame([live_row(1, 5, proto="udp"), late], LIVE_FLOW_SCHEMA).withColumn(
        "proto", F.when(F.col("record_id") == 3, F.raise_error(F.lit("made up for the test")).cast("string")).otherwise(F.col("proto")))
    with pytest.raises(Exception, match="made up for the test"):
        merge_latest(broken, table)
    assert sorted(merged_rows(spark, table).collect()) == before


def test_replay_after_a_stop_before_the_log_counts_dropped_deliveries(spark, scratch_dir):
    table = f"{scratch_dir}/ingested"
    batch = spark.createDataFrame([live_row(1, 1), live_row(1, 3), live_row(2, 2)], LIVE_FLOW_SCHEMA)
    streams.IngestBatch(table, f"{scratch_dir}/lost_log")(batch, 0)
    streams.IngestBatch(table, f"{table}_progress")(batch, 0)
    assert streams.dropped_deliveries(spark, table).select("rows_in", "rows_written", "dropped").collect() == [(3, 2, 1)]


def test_days_are_utc_in_any_session(spark, scratch_dir):
    write_flows(spark, [flow(1)], f"{scratch_dir}/train_flows.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = read_flow_table(spark, f"{scratch_dir}/train_flows.parquet")
        assert rows.select(F.hour("stime")).first()[0] == T0.hour
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ingest_stream_survives_restarts_without_loss_or_repeats(spark, scratch_dir):
    feed = f"{scratch_dir}/feed"
    batches = [[live_row(1, 1), live_row(2, 2)], [live_row(1, 3), live_row(3, 4)],
               [live_row(2, 8), live_row(4, 9), live_row(4, 9)]]
    table, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, LIVE_FLOW_SCHEMA).coalesce(1).write.parquet(f"{feed}/part={i}")
        query = streams.start_ingest(spark, feed, table, ckpt, glob="*.parquet")
        query.awaitTermination()
    # A replayed micro-batch (as after a failure between write and commit) adds nothing.
    streams.IngestBatch(table, f"{table}_progress")(
        spark.createDataFrame(batches[1], LIVE_FLOW_SCHEMA), 1)
    out = streams.ingested_table(spark, table).collect()
    assert sorted(r["record_id"] for r in out) == [1, 2, 3, 4]
    first = {r["record_id"]: r["received_at"] for r in out}
    assert first[1] == T0 + dt.timedelta(minutes=1) and first[2] == T0 + dt.timedelta(minutes=2)
    dropped = streams.dropped_deliveries(spark, table).agg(F.sum("dropped")).first()[0]
    assert dropped == 3


def test_traffic_monitor_emits_only_final_windows(spark, scratch_dir):
    feed, table = f"{scratch_dir}/feed", f"{scratch_dir}/records"
    rows = [live_row(1, 1, stime_min=0), live_row(2, 2, stime_min=1),
            live_row(3, 200, stime_min=0),            # arrives after its window's deadline
            live_row(4, 600, stime_min=590)]          # pushes the watermark past the first window
    for i, r in enumerate(rows):
        spark.createDataFrame([r], LIVE_FLOW_SCHEMA).coalesce(1).write.parquet(f"{feed}/part={i}")
    streams.start_ingest(spark, feed, table, f"{scratch_dir}/c1", glob="*.parquet",
                         max_files_per_trigger=1).awaitTermination()
    streams.start_traffic_monitor(spark, table, f"{scratch_dir}/out", f"{scratch_dir}/c2").awaitTermination()
    emitted = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert [(r["window_start"], r["flows"]) for r in emitted] == [(T0, 2)]
