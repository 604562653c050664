"""Reference SQL for the analyst queries over warehouse rows (DuckDB dialect).

Warehouse rows are the curated rows; the analyst queries only read columns that
the load copies unchanged.
"""

from flowlens.plans.etl_sql import CURATED_ROWS_CTE

ATTACKS_PER_CATEGORY_SQL = CURATED_ROWS_CTE + """
SELECT attack_cat, count(*) AS total FROM curated WHERE label = 1 GROUP BY attack_cat
ORDER BY total DESC, attack_cat ASC
"""

TRAIN_LABEL_COUNTS_SQL = CURATED_ROWS_CTE + """
SELECT label, count(*) AS rows FROM curated WHERE dataset_split = 'train' GROUP BY label
"""

TOP_FIVE_ATTACK_CATEGORIES_SQL = CURATED_ROWS_CTE + """,
counts AS (
  SELECT trim(attack_cat, ' ') AS attack_cat, count(*) AS count FROM curated WHERE label = 1
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, attack_cat ASC) AS INTEGER) AS rank,
       attack_cat, count, round(100.0 * count / (SELECT sum(count) FROM counts), 1) AS pct_of_attacks
FROM counts ORDER BY count DESC, attack_cat ASC LIMIT 5
"""

TRAIN_ROWS_READY_SQL = CURATED_ROWS_CTE + """
SELECT count(*) AS train_rows, count(*) > 0 AS ready FROM curated WHERE dataset_split = 'train'
"""

DISTINCT_FEATURE_VALUES_SQL = CURATED_ROWS_CTE + """,
train AS (SELECT * FROM curated WHERE dataset_split = 'train'),
long_form AS (
  SELECT f.feature, CASE WHEN f.v IS NULL OR isnan(f.v) OR isinf(f.v) THEN 0.0 ELSE f.v END AS v
  FROM train, LATERAL (VALUES
    ('dur', CAST(dur AS DOUBLE)), ('sbytes', CAST(sbytes AS DOUBLE)),
    ('dbytes', CAST(dbytes AS DOUBLE)), ('sttl', CAST(sttl AS DOUBLE)),
    ('dttl', CAST(dttl AS DOUBLE)), ('sloss', CAST(sloss AS DOUBLE)),
    ('dloss', CAST(dloss AS DOUBLE)), ('sload', sload), ('dload', dload),
    ('spkts', CAST(NULL AS DOUBLE)), ('dpkts', CAST(NULL AS DOUBLE))) AS f(feature, v)
)
SELECT feature, count(DISTINCT v) AS distinct_values, count(DISTINCT v) = 1 AS constant
FROM long_form GROUP BY feature
"""
