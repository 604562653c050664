"""Incidents, connection counts, live quality and retraining against plain Python over small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowlens.ml.evaluate import quality_by
from flowlens.ml.runs import latest_run, published_detector
from flowlens.operators.connections import AGREE_IN, connection_counts
from flowlens.operators.incidents import attack_incidents
from flowlens.operators.live import latest_verdicts
from flowlens.plans.etl import import_flow_csv_job
from flowlens.plans.training import materialized_warehouse_rows, train_attack_classifier_job
from flowlens.plans.verdicts import retrain_and_publish_job
from flowlens.sources.tables import read_live_flows, read_verdicts

# Addresses, sensors, flows and verdicts below are made up for the tests.
T0 = dt.datetime(2026, 3, 2, 10, 30)


def test_incidents_end_after_more_than_an_hour(spark):
    at = lambda minutes, micros=0: T0 + dt.timedelta(minutes=minutes, microseconds=micros)
    rows = [(" a ", "x", at(0), 1, "Worms", 1), ("a", "y ", at(60), 2, "DoS", 1), ("a", "unknown", at(120), 3, "DoS", 1),
            ("a", "x", at(180, 1), 4, "", 1), ("a", "x", at(150), 9, "DoS", 0), ("b", "unknown", at(5), 5, "DoS", 1),
            ("unknown", "x", at(1), 6, "DoS", 1)]
    flows = spark.createDataFrame(rows, "srcip string, dstip string, stime timestamp, sbytes long, attack_type string, label int")
    got = attack_incidents(flows.withColumn("dbytes", F.lit(1).cast("long"))).orderBy("srcip", "started_at").collect()
    assert [tuple(r) for r in got] == [
        ("a", at(0), at(120), 3, 9, 2, ["DoS", "Worms"]), ("a", at(180, 1), at(180, 1), 1, 5, 1, [""]),
        ("b", at(5), at(5), 1, 6, 0, ["DoS"])]


def test_connection_counts_use_more_tasks_for_longer_feeds(spark):
    live = spark.range(8000).selectExpr(
        "id AS record_id", "timestamp_seconds(id) AS received_at", "'snr-01' AS sensor_id", "timestamp_seconds(id) AS stime",
        "timestamp_seconds(id) AS ltime", "'10.0.0.1' AS srcip", "'10.0.0.2' AS dstip", "1 AS sport", "2 AS dsport", "'dns' AS service")
    counted = connection_counts(live, 100)
    assert counted.rdd.getNumPartitions() >= 20 and counted.count() == 8000


@pytest.mark.parametrize("stretch", [100, 137, 50_000])
def test_connection_counts_equal_a_plain_count(spark, stretch):
    draw = random.Random(3)
    rows = [(k, draw.choice([" SNR-1", "snr-1", None]), T0, T0 + dt.timedelta(seconds=draw.randrange(900)),
             None if draw.random() < 0.2 else T0 + dt.timedelta(seconds=draw.randrange(900)), draw.choice(["a", " a", "b", None]),
             draw.choice(["x", "y ", None]), draw.choice([1, 2, None]), draw.choice([80, None]), draw.choice(["dns", "-", None]))
            for k in range(700)]
    live = spark.createDataFrame(rows + rows[:9], "record_id long, sensor_id string, received_at timestamp, stime timestamp, "
                                 "ltime timestamp, srcip string, dstip string, sport int, dsport int, service string")
    clean = lambda x: x and x.strip().lower()
    expected = {}
    for sensor in ("snr-1", None):
        own = sorted((r[4] or r[3], r[0], {"srcip": clean(r[5]), "dstip": clean(r[6]), "sport": r[7], "dsport": r[8], "service": r[9]})
                     for r in rows if clean(r[1]) == sensor)
        for k, (_, record, values) in enumerate(own):
            recent = [x for _, _, x in own[max(0, k - 99):k + 1]]
            expected[record] = (sensor, *(sum(all(x[c] == values[c] for c in cs) for x in recent) for cs in AGREE_IN.values()))
    got = connection_counts(live, stretch).collect()
    assert len(got) == len(rows) and {r[0]: tuple(r[1:]) for r in got} == expected


def test_latest_verdict_counts_even_if_it_withdraws(spark):
    rows = [(1, 1, 0), (1, 2, 1), (2, 1, 1), (2, 3, None), (3, 1, 2), (3, 1, 2)]
    verdicts = spark.createDataFrame(rows, "record_id long, decided_at int, label int")
    assert {tuple(r) for r in latest_verdicts(verdicts).collect()} == {(1, 1), (3, 0)}


def test_quality_per_day_equals_pair_counts(spark):
    draw = random.Random(5)
    rows = [(day, draw.choice([0, 1, None]) if day < 3 else 0, draw.randrange(8) / 8) for day in range(4) for _ in range(60)] + [(9, None, 0.5)]
    scored = spark.createDataFrame(rows, "day int, label int, probability double").withColumn(
        "prediction", (F.col("probability") >= 0.5).cast("int"))
    for r in quality_by(scored, "day").collect():
        pos = [p for d, y, p in rows if d == r["day"] and y == 1]
        neg = [p for d, y, p in rows if d == r["day"] and y == 0]
        area = sum((a > b) + (a == b) / 2 for a in pos for b in neg) / (len(pos) * len(neg)) if pos and neg else 0.0
        assert r["auc"] == pytest.approx(area)
        assert (r["judged"], r["attacks"], r["tp"]) == (len(pos) + len(neg), len(pos), sum(p >= 0.5 for p in pos))
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["judged"]


def test_retraining_publishes_the_better_detector(spark, sf0001, scratch_dir):
    flows = materialized_warehouse_rows(spark, sf0001)
    runs, published = f"{scratch_dir}/runs", f"{scratch_dir}/published"
    first = train_attack_classifier_job(spark, flows, f"{scratch_dir}/models", runs)
    assert latest_run(spark, runs, "attack_detection")["run_id"] == first.run_id
    live, verdicts = read_live_flows(spark, sf0001), read_verdicts(spark, sf0001)
    rows = {r["model"]: r for r in retrain_and_publish_job(spark, flows, live, verdicts, f"{scratch_dir}/models", runs, published).collect()}
    judged = latest_verdicts(verdicts).join(live, "record_id", "left_semi").count()
    old, new = rows["current"], rows["challenger"]
    assert old["eval_rows"] == new["eval_rows"] == -(-judged // 5)
    assert new["train_rows"] == old["train_rows"] + judged - old["eval_rows"]
    assert new["published"] == (new["auc"] > old["auc"]) and old["published"] != new["published"]
    assert published_detector(spark, published).startswith(published)


def test_csv_import_keeps_every_value(spark, scratch_dir):
    odd = ' a "quoted", \\text\\\nwith a line break '
    lines = ['" ID ",Attack_Cat,dur,sbytes,stime,proto', f'9007199254740993,"{odd.replace(chr(34), chr(34) * 2)}",0.1234567890123456,,2026-03-02 01:02:03.000004,""',
             "2, ,NaN,-1,2026-03-02 01:02:03,tcp", "2, ,Infinity,-1,2026-03-02 01:02:03,tcp"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch_dir}/export")
    got = import_flow_csv_job(spark, f"{scratch_dir}/export", f"{scratch_dir}/export", f"{scratch_dir}/tables")
    first, *others = got.where("dataset_split = 'test'").orderBy(F.desc("id"), "dur").collect()
    assert (first["id"], first["attack_cat"], first["dur"], first["sbytes"], first["proto"]) == (
        9007199254740993, odd, 0.1234567890123456, None, None)
    assert first["stime"] == dt.datetime(2026, 3, 2, 1, 2, 3, 4)
    assert [(r["attack_cat"], str(r["dur"])) for r in others] == [(" ", "inf"), (" ", "nan")]
