"""Reference SQL for the final tables of the streaming and merge jobs (DuckDB dialect)."""

from flowlens.plans.live_sql import FIRST_DELIVERY_CTE

FIRST_DELIVERIES_SQL = FIRST_DELIVERY_CTE + """
SELECT record_id, lower(trim(sensor_id, ' ')) AS sensor_id, received_at, stime, ltime, srcip, sport,
       dstip, dsport, proto, state, service, dur, sbytes, dbytes, spkts, dpkts, sttl, dttl, sloss,
       dloss, sload, dload, rate, CAST(stime AT TIME ZONE 'UTC' AS DATE) AS day
FROM firsts
"""

LATEST_DELIVERIES_SQL = """
SELECT record_id, sensor_id, received_at, stime, ltime, srcip, sport, dstip, dsport, proto, state,
       service, dur, sbytes, dbytes, spkts, dpkts, sttl, dttl, sloss, dloss, sload, dload, rate
FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) AS rn
  FROM live_flows)
WHERE rn = 1
"""

TRAFFIC_WINDOWS_SQL = FIRST_DELIVERY_CTE + """,
windowed AS (SELECT *, to_timestamp(floor(epoch(stime) / 300) * 300) AS window_start FROM firsts)
SELECT window_start, proto, count(*) AS flows, CAST(sum(sbytes + dbytes) AS BIGINT) AS bytes
FROM windowed WHERE received_at <= window_start + INTERVAL 65 MINUTE
GROUP BY window_start, proto
"""

PORT_SCAN_WINDOWS_SQL = FIRST_DELIVERY_CTE + """
SELECT to_timestamp(floor(epoch(stime) / 60) * 60) AS window_start, trim(srcip, ' ') AS srcip,
       count(DISTINCT (dstip, dsport)) AS pairs, count(*) AS flows
FROM firsts WHERE srcip IS NOT NULL AND dstip IS NOT NULL AND dsport IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT (dstip, dsport)) >= 100
"""
