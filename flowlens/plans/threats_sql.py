"""Reference SQL (DuckDB) for threat reports over the flow tables."""

_RECORDS = """
WITH records AS (
  SELECT * FROM live_flows QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at) = 1
)"""

OPEN_CONNECTIONS_SQL = _RECORDS + """,
connections AS (
  SELECT unnest(list_distinct([trim(srcip), trim(dstip)])) AS host, stime AS a, CASE WHEN ltime > stime THEN ltime ELSE stime END AS b
  FROM records),
starts AS (
  SELECT x.host, x.a, (SELECT count(*) FROM connections y WHERE y.host = x.host AND y.a <= x.a AND y.b >= x.a) AS n
  FROM (SELECT DISTINCT host, a FROM connections WHERE host IS NOT NULL) x),
busy AS (
  SELECT host, b, greatest(a, coalesce(max(b) OVER (PARTITION BY host ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a)) AS a
  FROM connections WHERE host IS NOT NULL)
SELECT host, connections, peak, peak_at, open_seconds
FROM (SELECT host, max(n) AS peak, arg_min(a, (-n, a)) AS peak_at FROM starts GROUP BY host)
JOIN (SELECT host, count(*) AS connections, sum(CASE WHEN b > a THEN epoch_us(b) - epoch_us(a) ELSE 0 END) / 1e6 AS open_seconds FROM busy GROUP BY host) USING (host)
"""

ATTACKS_BEFORE_SQL = _RECORDS + """,
attacks AS (
  SELECT trim(srcip) AS source, stime AS began, CASE WHEN attack_cat = ' ' THEN 'normal' ELSE trim(coalesce(attack_cat, 'unknown')) END AS kind
  FROM (SELECT DISTINCT * FROM (SELECT 1 AS split, * FROM train_flows UNION ALL BY NAME SELECT 2 AS split, * FROM test_flows))
  WHERE label = 1 AND trim(srcip) <> 'unknown')
SELECT record_id, trim(any_value(srcip)) AS srcip, any_value(stime) AS stime, count(began) AS earlier_attacks, max(began) AS last_attack_at,
       arg_min(kind, (-epoch_us(began), kind)) AS last_attack_type
FROM records LEFT JOIN attacks ON source = trim(srcip) AND began < stime
GROUP BY record_id
"""

REGULAR_CONTACTS_SQL = """
WITH contacts AS (
  SELECT DISTINCT trim(srcip) AS srcip, trim(dstip) AS dstip, stime FROM live_flows WHERE srcip IS NOT NULL AND dstip IS NOT NULL),
gaps AS (
  SELECT *, (epoch_us(stime) - epoch_us(lag(stime) OVER (PARTITION BY srcip, dstip ORDER BY stime))) / 1e6 AS gap FROM contacts),
pairs AS (
  SELECT srcip, dstip, count(*) AS contacts, min(stime) AS first_at, max(stime) AS last_at, median(gap) AS median_gap
  FROM gaps GROUP BY ALL HAVING count(*) >= 3)
SELECT srcip, dstip, any_value(contacts) AS contacts, any_value(first_at) AS first_at, any_value(last_at) AS last_at,
       any_value(median_gap) AS median_gap, median(abs(gap - median_gap)) / any_value(median_gap) AS irregularity
FROM gaps JOIN pairs USING (srcip, dstip) GROUP BY srcip, dstip
"""
