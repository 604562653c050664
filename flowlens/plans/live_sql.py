"""Reference SQL for the live-feed reports (DuckDB dialect, views ``live_flows``
and ``sensors``)."""

# The earliest delivery of every record.
FIRST_DELIVERY_CTE = """
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at) AS rn
    FROM live_flows)
  WHERE rn = 1
)"""

SITE_DAY_TRAFFIC_SQL = FIRST_DELIVERY_CTE + """
SELECT s.site, CAST(f.stime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS flows,
       CAST(sum(f.sbytes + f.dbytes) AS BIGINT) AS bytes, count(DISTINCT trim(f.srcip, ' ')) AS sources
FROM firsts f LEFT JOIN sensors s ON lower(trim(f.sensor_id, ' ')) = s.sensor_id
GROUP BY 1, 2
"""

UNREGISTERED_SENSOR_RECORDS_SQL = FIRST_DELIVERY_CTE + """,
joined AS (
  SELECT lower(trim(f.sensor_id, ' ')) AS sensor_id, f.stime,
    CASE WHEN f.sensor_id IS NULL THEN 'missing'
         WHEN s.sensor_id IS NULL THEN 'unknown'
         WHEN s.retired_at IS NOT NULL AND f.stime >= s.retired_at THEN 'retired' END AS reason
  FROM firsts f LEFT JOIN sensors s ON lower(trim(f.sensor_id, ' ')) = s.sensor_id
)
SELECT sensor_id, reason, count(*) AS records, min(stime) AS first_seen, max(stime) AS last_seen
FROM joined WHERE reason IS NOT NULL GROUP BY sensor_id, reason
"""

REDELIVERY_PER_SENSOR_SQL = """
WITH per_record AS (
  SELECT lower(trim(sensor_id, ' ')) AS sensor_id, record_id, count(*) AS deliveries,
         (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS gap
  FROM live_flows GROUP BY 1, 2
),
identical AS (
  SELECT lower(trim(sensor_id, ' ')) AS sensor_id, copies - 1 AS extra
  FROM (SELECT *, count(*) AS copies FROM live_flows GROUP BY ALL)
),
extras AS (SELECT sensor_id, CAST(sum(extra) AS BIGINT) AS exact_copies FROM identical GROUP BY 1),
stats AS (
  SELECT sensor_id, CAST(sum(deliveries) AS BIGINT) AS deliveries, count(*) AS records,
         count(*) FILTER (WHERE deliveries > 1) AS repeated, coalesce(max(gap), 0.0) AS max_gap_seconds
  FROM per_record GROUP BY 1
)
SELECT s.sensor_id, s.deliveries, s.records, s.repeated, e.exact_copies, s.max_gap_seconds
FROM stats s JOIN extras e ON s.sensor_id IS NOT DISTINCT FROM e.sensor_id
"""

SOURCE_FAN_OUT_SQL = FIRST_DELIVERY_CTE + """
SELECT trim(srcip, ' ') AS srcip, count(*) AS flows, count(DISTINCT trim(dstip, ' ')) AS distinct_hosts,
       count(DISTINCT dsport) AS distinct_ports, min(stime) AS first_seen, max(stime) AS last_seen
FROM firsts WHERE srcip IS NOT NULL GROUP BY 1
"""
