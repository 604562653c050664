"""Reference SQL for the ETL reports, written for DuckDB over the raw tables.

Each constant is a complete query over views named ``train_flows`` and
``test_flows`` that states what the matching Spark report returns. The tests run
both and compare. The shared prefix rebuilds the cleaned and curated rows.
"""

# Cleaned rows: split-tagged union, exact repeats dropped, numeric NULL/NaN as 0,
# text NULL as 'unknown'.
CLEANED_ROWS_CTE = """
WITH merged AS (
  SELECT 'train' AS dataset_split, * FROM train_flows
  UNION ALL
  SELECT 'test' AS dataset_split, * FROM test_flows
),
deduped AS (SELECT DISTINCT * FROM merged),
cleaned AS (
  SELECT dataset_split, id, stime, ltime,
    coalesce(srcip, 'unknown') AS srcip, coalesce(sport, 0) AS sport,
    coalesce(dstip, 'unknown') AS dstip, coalesce(dsport, 0) AS dsport,
    coalesce(proto, 'unknown') AS proto, coalesce(state, 'unknown') AS state,
    coalesce(CASE WHEN isnan(dur) THEN NULL ELSE dur END, 0) AS dur,
    coalesce(sbytes, 0) AS sbytes, coalesce(dbytes, 0) AS dbytes,
    coalesce(sttl, 0) AS sttl, coalesce(dttl, 0) AS dttl,
    coalesce(sloss, 0) AS sloss, coalesce(dloss, 0) AS dloss,
    coalesce(service, 'unknown') AS service,
    coalesce(CASE WHEN isnan(sload) THEN NULL ELSE sload END, 0) AS sload,
    coalesce(CASE WHEN isnan(dload) THEN NULL ELSE dload END, 0) AS dload,
    coalesce(spkts, 0) AS spkts, coalesce(dpkts, 0) AS dpkts,
    coalesce(CASE WHEN isnan(rate) THEN NULL ELSE rate END, 0) AS rate,
    coalesce(attack_cat, 'unknown') AS attack_cat, coalesce(label, 0) AS label,
    coalesce(smean, 0) AS smean, coalesce(dmean, 0) AS dmean,
    coalesce(trans_depth, 0) AS trans_depth, coalesce(ct_srv_src, 0) AS ct_srv_src
  FROM deduped
)"""

# Curated rows: cleaned rows plus the derived features.
CURATED_ROWS_CTE = CLEANED_ROWS_CTE + """,
curated AS (
  SELECT *,
    CASE WHEN dur < 1 THEN 'very_short' WHEN dur < 10 THEN 'short'
         WHEN dur < 100 THEN 'medium' WHEN dur < 1000 THEN 'long' ELSE 'very_long' END
      AS duration_category,
    sbytes + dbytes AS total_bytes,
    CASE WHEN dbytes > 0 THEN CAST(sbytes AS DOUBLE) / dbytes ELSE 0.0 END AS byte_ratio,
    CASE WHEN sbytes > -1 THEN ln(1 + CAST(sbytes AS DOUBLE)) END AS log_sbytes,
    CASE WHEN dbytes > -1 THEN ln(1 + CAST(dbytes AS DOUBLE)) END AS log_dbytes,
    CASE WHEN dur > -1 THEN ln(1 + dur) END AS log_dur,
    CASE WHEN proto = 'tcp' THEN 1 ELSE 0 END AS is_tcp,
    CASE WHEN proto = 'udp' THEN 1 ELSE 0 END AS is_udp,
    CASE WHEN state IN ('FIN', 'CON') THEN 1 ELSE 0 END AS is_established,
    CASE WHEN attack_cat = ' ' THEN 'normal' ELSE trim(attack_cat, ' ') END AS attack_type,
    CASE WHEN label = 1 THEN 1 ELSE 0 END AS is_attack,
    CASE WHEN sbytes + dbytes < 1000 THEN 'low' WHEN sbytes + dbytes < 100000 THEN 'medium'
         ELSE 'high' END AS traffic_volume
  FROM cleaned
)"""

DEDUP_COUNTS_SQL = """
WITH merged AS (
  SELECT 'train' AS dataset_split, * FROM train_flows
  UNION ALL
  SELECT 'test' AS dataset_split, * FROM test_flows
),
rows_in AS (SELECT dataset_split, count(*) AS rows_in FROM merged GROUP BY dataset_split),
rows_out AS (
  SELECT dataset_split, count(*) AS rows_out FROM (SELECT DISTINCT * FROM merged)
  GROUP BY dataset_split
)
SELECT dataset_split, rows_in, rows_out, rows_in - rows_out AS removed
FROM rows_in JOIN rows_out USING (dataset_split)
"""

DERIVED_FEATURES_SQL = CURATED_ROWS_CTE + """
SELECT dataset_split, id, duration_category, total_bytes, byte_ratio, log_sbytes, log_dbytes,
       log_dur, is_tcp, is_udp, is_established, attack_type, is_attack, traffic_volume
FROM curated
"""

QUALITY_VIOLATIONS_SQL = CURATED_ROWS_CTE + """,
counts AS (
  SELECT count(*) FILTER (WHERE label IS NULL) AS null_labels,
         count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (0, 1)) AS label_domain,
         count(*) FILTER (WHERE dur < 0) AS negative_duration,
         count(*) FILTER (WHERE sbytes < 0 OR dbytes < 0) AS negative_bytes,
         count(*) FILTER (WHERE dataset_split IS NULL OR dataset_split NOT IN ('train', 'test'))
           AS split_domain
  FROM curated
)
SELECT 'null_labels' AS "check", null_labels AS violations, null_labels = 0 AS passed FROM counts
UNION ALL SELECT 'label_domain', label_domain, label_domain = 0 FROM counts
UNION ALL SELECT 'negative_duration', negative_duration, negative_duration = 0 FROM counts
UNION ALL SELECT 'negative_bytes', negative_bytes, negative_bytes = 0 FROM counts
UNION ALL SELECT 'split_domain', split_domain, split_domain = 0 FROM counts
"""

QUARANTINE_FLAGS_SQL = CURATED_ROWS_CTE + """,
marked AS (
  SELECT dataset_split, srcip, dstip, proto, dur, sbytes, dbytes, label,
    list_filter([CASE WHEN sbytes < 0 OR dbytes < 0 THEN 'bytes' END,
                 CASE WHEN dur < 0 THEN 'duration' END,
                 CASE WHEN label IS NULL OR label NOT IN (0, 1) THEN 'label' END],
                lambda x: x IS NOT NULL) AS reasons
  FROM curated
)
SELECT dataset_split, srcip, dstip, proto, dur, sbytes, dbytes, label,
       len(reasons) > 0 AS quarantined, reasons
FROM marked
"""

FLOWS_PER_SPLIT_SQL = CURATED_ROWS_CTE + """
SELECT dataset_split, count(*) AS flows FROM curated GROUP BY dataset_split
UNION ALL
SELECT NULL, count(*) FROM curated
"""

ATTACK_RATE_SQL = CURATED_ROWS_CTE + """
SELECT count(*) AS records, count(*) FILTER (WHERE is_attack = 1) AS attacks,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE round(100.0 * count(*) FILTER (WHERE is_attack = 1) / count(*), 2) END
         AS attack_rate_pct
FROM curated
"""

ATTACK_TYPE_COUNTS_SQL = CURATED_ROWS_CTE + """
SELECT attack_type, count(*) AS count FROM curated GROUP BY attack_type
ORDER BY count DESC, attack_type ASC
"""

ATTACK_SUMMARY_SQL = CURATED_ROWS_CTE + """
SELECT dataset_split, attack_cat, label, count(*) AS flow_count, avg(dur) AS avg_duration,
       CAST(sum(sbytes + dbytes) AS BIGINT) AS total_bytes
FROM curated GROUP BY dataset_split, attack_cat, label
ORDER BY flow_count DESC, dataset_split, attack_cat, label
"""

SPLIT_CLASS_COUNTS_SQL = CURATED_ROWS_CTE + """
SELECT dataset_split, count(*) FILTER (WHERE label = 0) AS normal,
       count(*) FILTER (WHERE label = 1) AS attack, count(*) AS total
FROM curated GROUP BY dataset_split
"""

PROTOCOL_COUNTS_SQL = CURATED_ROWS_CTE + """
SELECT proto, count(*) AS flows, count(*) FILTER (WHERE is_attack = 1) AS attacks,
       round(100.0 * count(*) FILTER (WHERE is_attack = 1) / count(*), 2) AS attack_pct
FROM curated GROUP BY proto
"""

VOLUME_CLASS_COUNTS_SQL = CURATED_ROWS_CTE + """
SELECT traffic_volume, count(*) AS flows, count(*) FILTER (WHERE is_attack = 1) AS attacks,
       CAST(sum(total_bytes) AS BIGINT) AS total_bytes, avg(dur) AS avg_duration
FROM curated GROUP BY traffic_volume
"""

SERVICE_COUNTS_SQL = CURATED_ROWS_CTE + """
SELECT dataset_split, service, count(*) AS flows, count(*) FILTER (WHERE is_attack = 1) AS attacks
FROM curated GROUP BY dataset_split, service
"""

DURATION_CLASS_COUNTS_SQL = CURATED_ROWS_CTE + """
SELECT duration_category, count(*) AS flows, count(*) FILTER (WHERE is_attack = 1) AS attacks,
       CAST(count(*) FILTER (WHERE is_attack = 1) AS DOUBLE) / count(*) AS attack_share
FROM curated GROUP BY duration_category
"""

CATEGORY_PROTOCOL_COUNTS_SQL = CURATED_ROWS_CTE + """
SELECT attack_type, count(*) FILTER (WHERE proto = 'tcp') AS tcp,
       count(*) FILTER (WHERE proto = 'udp') AS udp,
       count(*) FILTER (WHERE proto IS DISTINCT FROM 'tcp' AND proto IS DISTINCT FROM 'udp') AS other,
       count(*) AS total
FROM curated GROUP BY attack_type
"""

TOP_PORTS_PER_ATTACK_TYPE_SQL = CURATED_ROWS_CTE + """,
counts AS (
  SELECT attack_type, dsport, count(*) AS flows FROM curated WHERE is_attack = 1
  GROUP BY attack_type, dsport
),
ranked AS (
  SELECT attack_type, CAST(row_number() OVER (PARTITION BY attack_type
           ORDER BY flows DESC, dsport ASC NULLS FIRST) AS INTEGER) AS rank, dsport, flows
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""

FLOWS_PER_HOUR_SQL = CLEANED_ROWS_CTE + """
SELECT dataset_split, date_trunc('hour', stime) AS hour_start, count(*) AS flows,
       count(*) FILTER (WHERE label = 1) AS attacks, CAST(sum(sbytes + dbytes) AS BIGINT) AS bytes
FROM cleaned GROUP BY ALL
"""

WEEKDAY_HOUR_COUNTS_SQL = CLEANED_ROWS_CTE + """
SELECT CAST(dayofweek(stime AT TIME ZONE 'UTC') + 1 AS INTEGER) AS weekday,
       CAST(hour(stime AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       count(*) AS flows, count(*) FILTER (WHERE label = 1) AS attacks,
       count(DISTINCT CAST(stime AT TIME ZONE 'UTC' AS DATE)) AS days
FROM cleaned GROUP BY 1, 2
"""

TOP_SOURCES_SQL = CLEANED_ROWS_CTE + """,
agg AS (
  SELECT trim(srcip, ' ') AS srcip, count(*) AS flows, count(*) FILTER (WHERE label = 1) AS attacks,
         count(DISTINCT CASE WHEN trim(dstip, ' ') <> 'unknown' THEN trim(dstip, ' ') END)
           AS distinct_destinations
  FROM cleaned WHERE trim(srcip, ' ') <> 'unknown' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY flows DESC, srcip ASC) AS INTEGER) AS rank, srcip, flows,
       attacks, distinct_destinations
FROM agg ORDER BY flows DESC, srcip ASC LIMIT 20
"""

FEATURE_STATS_BY_LABEL_SQL = CLEANED_ROWS_CTE + """,
long_form AS (
  SELECT dataset_split, label, f.feature,
         CASE WHEN isnan(f.v) OR isinf(f.v) THEN 0.0 ELSE f.v END AS v
  FROM cleaned, LATERAL (VALUES
    ('dur', CAST(dur AS DOUBLE)), ('sbytes', CAST(sbytes AS DOUBLE)),
    ('dbytes', CAST(dbytes AS DOUBLE)), ('sttl', CAST(sttl AS DOUBLE)),
    ('dttl', CAST(dttl AS DOUBLE)), ('sloss', CAST(sloss AS DOUBLE)),
    ('dloss', CAST(dloss AS DOUBLE)), ('sload', sload), ('dload', dload),
    ('spkts', CAST(spkts AS DOUBLE)), ('dpkts', CAST(dpkts AS DOUBLE))) AS f(feature, v)
)
SELECT dataset_split, label, feature, count(*) AS rows, avg(v) AS mean, stddev_pop(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM long_form GROUP BY ALL
"""

LABEL_CATEGORY_MISMATCH_SQL = CLEANED_ROWS_CTE + """,
kinds AS (
  SELECT dataset_split,
    CASE WHEN label IS NULL OR label NOT IN (0, 1) THEN 'invalid_label'
         WHEN label = 1 AND trim(attack_cat, ' ') IN ('Normal', '', 'unknown')
           THEN 'attack_without_category'
         WHEN label = 0 AND trim(attack_cat, ' ') NOT IN ('Normal', '', 'unknown')
           THEN 'normal_with_category' END AS kind
  FROM cleaned
)
SELECT dataset_split, kind, count(*) AS rows FROM kinds WHERE kind IS NOT NULL GROUP BY ALL
"""
