"""Warehouse, live-feed, leakage, drift and streaming results against reference SQL."""

from __future__ import annotations

import pytest

from flowlens.plans import (live, live_sql, profiling, profiling_sql, streams, streams_sql,
                            warehouse, warehouse_sql)
from tests.oracle import assert_same_rows

CASES = [
    (warehouse.attacks_by_category, warehouse_sql.ATTACKS_PER_CATEGORY_SQL),
    (warehouse.class_balance, warehouse_sql.TRAIN_LABEL_COUNTS_SQL),
    (warehouse.top_attack_types, warehouse_sql.TOP_FIVE_ATTACK_CATEGORIES_SQL),
    (warehouse.training_rows_ready, warehouse_sql.TRAIN_ROWS_READY_SQL),
    (warehouse.constant_features, warehouse_sql.DISTINCT_FEATURE_VALUES_SQL),
    (live.live_traffic_by_site, live_sql.SITE_DAY_TRAFFIC_SQL),
    (live.unregistered_sensor_report, live_sql.UNREGISTERED_SENSOR_RECORDS_SQL),
    (live.redelivery_report, live_sql.REDELIVERY_PER_SENSOR_SQL),
    (live.source_fan_out, live_sql.SOURCE_FAN_OUT_SQL),
    (profiling.train_test_overlap, profiling_sql.SHARED_SIGNATURES_SQL),
    (profiling.feature_drift_report, profiling_sql.FEATURE_PSI_SQL),
    (streams.stream_ingest_live_flows, streams_sql.FIRST_DELIVERIES_SQL),
    (streams.merge_live_flows, streams_sql.LATEST_DELIVERIES_SQL),
    (streams.stream_traffic_per_minute, streams_sql.TRAFFIC_WINDOWS_SQL),
    (streams.stream_port_scan_windows, streams_sql.PORT_SCAN_WINDOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001, rel=1e-9)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir, rel=1e-9)
