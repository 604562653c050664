"""ETL reports against their reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from flowlens.plans import etl, etl_sql
from tests.oracle import assert_same_rows

CASES = [
    (etl.dedup_report, etl_sql.DEDUP_COUNTS_SQL),
    (etl.derive_flow_features, etl_sql.DERIVED_FEATURES_SQL),
    (etl.quality_report, etl_sql.QUALITY_VIOLATIONS_SQL),
    (etl.quarantine_and_curate_flows, etl_sql.QUARANTINE_FLAGS_SQL),
    (etl.flow_counts, etl_sql.FLOWS_PER_SPLIT_SQL),
    (etl.attack_rate, etl_sql.ATTACK_RATE_SQL),
    (etl.attack_type_distribution, etl_sql.ATTACK_TYPE_COUNTS_SQL),
    (etl.attack_summary, etl_sql.ATTACK_SUMMARY_SQL),
    (etl.split_class_table, etl_sql.SPLIT_CLASS_COUNTS_SQL),
    (etl.protocol_distribution, etl_sql.PROTOCOL_COUNTS_SQL),
    (etl.traffic_volume_analysis, etl_sql.VOLUME_CLASS_COUNTS_SQL),
    (etl.service_distribution, etl_sql.SERVICE_COUNTS_SQL),
    (etl.duration_category_distribution, etl_sql.DURATION_CLASS_COUNTS_SQL),
    (etl.category_protocol_pivot, etl_sql.CATEGORY_PROTOCOL_COUNTS_SQL),
    (etl.top_attacked_ports, etl_sql.TOP_PORTS_PER_ATTACK_TYPE_SQL),
    (etl.attacks_by_hour, etl_sql.FLOWS_PER_HOUR_SQL),
    (etl.traffic_by_weekday, etl_sql.WEEKDAY_HOUR_COUNTS_SQL),
    (etl.top_sources, etl_sql.TOP_SOURCES_SQL),
    (etl.feature_statistics_by_label, etl_sql.FEATURE_STATS_BY_LABEL_SQL),
    (etl.label_category_mismatch, etl_sql.LABEL_CATEGORY_MISMATCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001, rel=1e-9) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir, rel=1e-9)
