"""Reference SQL for the leakage and drift reports (DuckDB dialect)."""

SHARED_SIGNATURES_SQL = """
WITH tagged AS (
  SELECT proto, service, state, dur, sbytes, dbytes, spkts, dpkts, sttl, dttl, sloss, dloss,
         sload, dload, rate, coalesce(CAST(label AS VARCHAR), 'null') AS lab, true AS in_train
  FROM train_flows
  UNION ALL
  SELECT proto, service, state, dur, sbytes, dbytes, spkts, dpkts, sttl, dttl, sloss, dloss,
         sload, dload, rate, coalesce(CAST(label AS VARCHAR), 'null'), false
  FROM test_flows
),
grouped AS (
  SELECT proto, service, state, dur, sbytes, dbytes, spkts, dpkts, sttl, dttl, sloss, dloss,
         sload, dload, rate,
         count(*) FILTER (WHERE in_train) AS train_rows,
         count(*) FILTER (WHERE NOT in_train) AS test_rows,
         list_sort(list_distinct(list(lab) FILTER (WHERE in_train))) AS train_labels,
         list_sort(list_distinct(list(lab) FILTER (WHERE NOT in_train))) AS test_labels
  FROM tagged GROUP BY ALL
)
SELECT proto, service, state, dur, sbytes, dbytes, spkts, dpkts, sttl, dttl, sloss, dloss, sload,
       dload, rate, train_rows, test_rows, train_labels <> test_labels AS label_conflict
FROM grouped WHERE train_rows > 0 AND test_rows > 0
"""

FEATURE_PSI_SQL = """
WITH base AS (SELECT DISTINCT * FROM train_flows),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at) AS rn FROM live_flows)
  WHERE rn = 1
),
base_long AS (
  SELECT f.feature, f.v FROM base, LATERAL (VALUES
    ('dur', dur), ('sbytes', CAST(sbytes AS DOUBLE)), ('dbytes', CAST(dbytes AS DOUBLE)),
    ('spkts', CAST(spkts AS DOUBLE)), ('dpkts', CAST(dpkts AS DOUBLE)), ('sload', sload),
    ('dload', dload), ('rate', rate)) AS f(feature, v)
),
cur_long AS (
  SELECT f.feature, f.v FROM cur, LATERAL (VALUES
    ('dur', dur), ('sbytes', CAST(sbytes AS DOUBLE)), ('dbytes', CAST(dbytes AS DOUBLE)),
    ('spkts', CAST(spkts AS DOUBLE)), ('dpkts', CAST(dpkts AS DOUBLE)), ('sload', sload),
    ('dload', dload), ('rate', rate)) AS f(feature, v)
),
base_bins AS (
  SELECT feature, CASE WHEN v < 0 THEN -1 ELSE CAST(floor(log10(1 + v)) AS INTEGER) END AS bin,
         count(*) AS n
  FROM base_long WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v) GROUP BY 1, 2
),
cur_bins AS (
  SELECT feature, CASE WHEN v < 0 THEN -1 ELSE CAST(floor(log10(1 + v)) AS INTEGER) END AS bin,
         count(*) AS n
  FROM cur_long WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v) GROUP BY 1, 2
),
joined AS (
  SELECT coalesce(b.feature, c.feature) AS feature, coalesce(b.n, 0) AS b_n, coalesce(c.n, 0) AS c_n
  FROM base_bins b FULL OUTER JOIN cur_bins c ON b.feature = c.feature AND b.bin = c.bin
),
totals AS (
  SELECT *, sum(b_n) OVER (PARTITION BY feature) AS b_tot, sum(c_n) OVER (PARTITION BY feature) AS c_tot
  FROM joined
),
shares AS (
  SELECT feature, b_tot, c_tot, greatest(b_n / b_tot, 0.0001) AS b_s, greatest(c_n / c_tot, 0.0001) AS c_s
  FROM totals
)
SELECT feature, CAST(max(b_tot) AS BIGINT) AS baseline_rows, CAST(max(c_tot) AS BIGINT) AS current_rows,
       CAST(count(*) AS INTEGER) AS bins, sum((c_s - b_s) * ln(c_s / b_s)) AS psi
FROM shares GROUP BY feature
"""
