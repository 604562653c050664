"""The feature table, the baseline detector, live scores and missing training rows, over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from flowlens.ml.prepare import ScalerStats, random_split
from flowlens.ml.runs import save_detector
from flowlens.ml.train import fit_logistic
from flowlens.plans.models import train_baseline_job
from flowlens.plans.training import content_key, score_live, train_attack_classifier_job
from flowlens.plans.warehouse import Warehouse, build_feature_table_job, feature_table_rows, publish_feature_table
from flowlens.schemas import BASELINE_FEATURES, DETECTOR_FEATURES, FEATURE_TABLE_COLUMNS, FEATURE_TABLE_NUMERIC, LIVE_FLOW_SCHEMA
from tests.test_jobs import flow, write_flows


def test_feature_table_casts_leniently_and_unites_by_name(spark):
    train = spark.createDataFrame([("abc", "7", "1.0", "Worms"), ("NaN", None, "x", None)], "dur string, sbytes string, label string, attack_cat string")
    test = spark.createDataFrame([(0, 2.5)], "label int, dur double")
    rows = feature_table_rows(train, test).collect()
    assert list(rows[0].asDict()) == FEATURE_TABLE_COLUMNS and len({r["row_id"] for r in rows}) == 3
    assert sorted((r["dur"], r["sbytes"], r["label"], r["attack_cat"] or "") for r in rows) == [(0.0, 0.0, 0, ""), (0.0, 7.0, 1, "Worms"), (2.5, 0.0, 0, "")]
    assert all(r[c] == 0.0 for r in rows for c in FEATURE_TABLE_NUMERIC if c not in ("dur", "sbytes"))


def test_feature_table_and_its_published_copy_are_replaced(spark, scratch_dir):
    write_flows(spark, [flow(1), flow(1), flow(2, dur=float("nan"), sbytes=None, label=1, cat=None)], f"{scratch_dir}/train")
    write_flows(spark, [flow(3, dur=4.0)], f"{scratch_dir}/test")
    warehouse = Warehouse("flowlens_test_" + os.path.basename(scratch_dir).replace("-", "_"), f"{scratch_dir}/tables")
    for _ in range(2):
        table = build_feature_table_job(spark, f"{scratch_dir}/train", f"{scratch_dir}/test", f"{scratch_dir}/features")
        published = publish_feature_table(spark, table, warehouse)
        for rows in (table.collect(), published.collect()):
            assert sorted((r["dur"], r["sbytes"], r["label"]) for r in rows) == [(0.0, 0.0, 1), (1.5, 100.0, 0), (1.5, 100.0, 0), (4.0, 100.0, 0)]
            assert len({r["row_id"] for r in rows}) == 4
    publish_feature_table(spark, table.where("label = 1"), warehouse)
    assert spark.table(warehouse.table("curated_events")).count() == 1


def test_baseline_reports_split_sizes_and_ranking_quality(spark, scratch_dir):
    """Only sbytes varies and attacks tend to have more, so scores rank rows by it."""
    rows = [(i, 1.0, 2.0, 3.0, float(i % 50), 5.0, int(i % 50 + i % 7 * 6 > 42)) for i in range(200)]
    events = spark.createDataFrame(rows, "row_id long, dur double, spkts double, dpkts double, sbytes double, dbytes double, label int")
    _, train_rows, test_rows, auc = train_baseline_job(spark, events, f"{scratch_dir}/runs")
    assert (train_rows, test_rows) == (140, 60)
    held = random_split(events.withColumn("content", content_key(events, ("row_id",))), "content", 0.3, 42).where("part = 'test'").collect()
    attacks, normal = ([r["sbytes"] for r in held if r["label"] == label] for label in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in attacks for b in normal)
    assert auc == pytest.approx(wins / (len(attacks) * len(normal))) and 0.5 < auc < 1


def test_live_scores_match_a_plain_calculation(spark, scratch_dir):
    known = spark.createDataFrame([tuple(float((i * k) % 11) for k in range(1, 12)) + (i % 2,) for i in range(40)], [*DETECTOR_FEATURES, "label"])
    model = fit_logistic(known, DETECTOR_FEATURES)
    scaler = ScalerStats(list(DETECTOR_FEATURES), [float(k) for k in range(11)], [1.0 + k for k in range(11)])
    start = dt.datetime(2026, 3, 2, 10)
    values = {1: {"dur": 2.5, "sbytes": 40, "dbytes": None, "sload": float("nan")}, 2: {"dur": float("inf"), "sttl": 9}}
    first = [{"record_id": r, "received_at": start, "stime": start, **v} for r, v in values.items()]
    later = [{**first[0], "received_at": start + dt.timedelta(hours=1), "dur": 99.0}]
    live = spark.createDataFrame([tuple(r.get(c) for c in LIVE_FLOW_SCHEMA.names) for r in later + first], LIVE_FLOW_SCHEMA)
    got = {r["record_id"]: r for r in score_live(spark, live, save_detector(spark, model, scaler, f"{scratch_dir}/model")).collect()}
    assert set(got) == {1, 2}
    for record, found in values.items():
        read = [found.get(f) if found.get(f) is not None and math.isfinite(found[f]) else 0.0 for f in DETECTOR_FEATURES]
        margin = model.intercept + sum(w * (x - k) / (1 + k) for k, (x, w) in enumerate(zip(read, model.coefficients)))
        assert got[record]["probability"] == pytest.approx(1 / (1 + math.exp(-margin)))
        assert got[record]["prediction"] == int(margin > 0)


def test_training_without_training_rows_fails(spark, scratch_dir):
    flows = spark.range(3).select("id", F.lit("test").alias("dataset_split"), F.lit(1).alias("label"), *[F.lit(1.0).alias(f) for f in BASELINE_FEATURES])
    with pytest.raises(ValueError, match="train-split rows"):
        train_attack_classifier_job(spark, flows, f"{scratch_dir}/models", f"{scratch_dir}/runs")
