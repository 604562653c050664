"""Approximate reports against exact DuckDB answers, within their stated error."""

from __future__ import annotations

import bisect

import pytest

from flowlens.plans import live, profiling
from tests.oracle import duckdb_rows

FIRST = """
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at) AS rn FROM live_flows)
  WHERE rn = 1)
"""


def test_approx_distinct_hosts_within_five_percent(spark, sf001):
    _, exact = duckdb_rows("""
        SELECT CAST(stime AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT record_id),
               count(DISTINCT trim(srcip, ' ')), count(DISTINCT trim(dstip, ' '))
        FROM live_flows GROUP BY 1""", sf001)
    got = {r["day"]: r for r in live.approx_distinct_hosts(spark, sf001).collect()}
    assert len(got) == len(exact)
    for day, flows, sources, destinations in exact:
        row = got[day]
        assert row["flows"] == flows
        assert row["sources"] == pytest.approx(sources, rel=0.05)
        assert row["destinations"] == pytest.approx(destinations, rel=0.05)


def _rank_ok(sorted_values, value, q, tolerance=0.01):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_arrival_delay_quantiles_rank_within_one_percent(spark, sf001):
    _, rows = duckdb_rows(FIRST + """
        SELECT lower(trim(sensor_id, ' ')) AS s,
               (epoch_us(received_at) - epoch_us(ltime)) / 1e6 AS delay
        FROM firsts WHERE ltime IS NOT NULL""", sf001)
    delays = {}
    for s, d in rows:
        delays.setdefault(s, []).append(d)
    report = live.arrival_delay_quantiles(spark, sf001).collect()
    assert len(report) == len(delays)
    for r in report:
        values = sorted(delays[r["sensor_id"]])
        assert r["records"] == len(values)
        assert r["late_10m"] == sum(1 for v in values if v > 600)
        assert r["late_1h"] == sum(1 for v in values if v > 3600)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q), (r["sensor_id"], col)


def test_feature_quantiles_rank_within_one_percent(spark, sf001):
    from flowlens.plans.etl_sql import CURATED_ROWS_CTE

    _, rows = duckdb_rows(CURATED_ROWS_CTE + """
        SELECT attack_type, dur, CAST(sbytes AS DOUBLE), CAST(dbytes AS DOUBLE) FROM curated""", sf001)
    values = {}
    for t, dur, sb, db in rows:
        for f, v in (("dur", dur), ("sbytes", sb), ("dbytes", db)):
            values.setdefault((t, f), []).append(v)
    report = profiling.feature_quantiles(spark, sf001).collect()
    assert len(report) == len(values)
    for r in report:
        vs = sorted(values[(r["attack_type"], r["feature"])])
        assert r["rows"] == len(vs)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            assert _rank_ok(vs, r[col], q), (r["attack_type"], r["feature"], col)


def test_column_profile_counts_exact_and_distinct_within_five_percent(spark, sf001):
    report = {(r["table_name"], r["column_name"]): r for r in profiling.column_profile(spark, sf001).collect()}
    for table in ("train_flows", "test_flows", "live_flows"):
        cols, _ = duckdb_rows(f"SELECT * FROM {table} LIMIT 0", sf001)
        for c in cols:
            _, ((rows, nulls, distinct),) = duckdb_rows(
                f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM {table}", sf001)
            r = report[(table, c)]
            assert (r["rows"], r["nulls"]) == (rows, nulls), (table, c)
            assert r["approx_distinct"] == pytest.approx(distinct, rel=0.05, abs=1), (table, c)
    dur = report[("train_flows", "dur")]
    _, ((nans, infs, lo, hi),) = duckdb_rows(
        "SELECT count(*) FILTER (WHERE isnan(dur)), count(*) FILTER (WHERE isinf(dur)), "
        "min(dur) FILTER (WHERE NOT isnan(dur)), max(dur) FILTER (WHERE NOT isnan(dur)) "
        "FROM train_flows", sf001)
    assert (dur["nans"], dur["infinities"]) == (nans, infs)
    assert float(dur["min_value"]) == lo and float(dur["max_value"]) == hi
    assert report[("train_flows", "id")]["min_value"].isdigit()
    assert report[("live_flows", "received_at")]["max_value"].endswith("Z")
