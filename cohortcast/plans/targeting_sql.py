"""Reference SQL (DuckDB dialect) for the targeting jobs that train no model, over the
raw tables registered as views under their own names."""

from cohortcast.plans.hygiene_sql import CLEAN_CTES
from cohortcast.plans.listening_sql import CREDIT_CTE

TOP_ARTIST_BASELINE_CTR_SQL = f"""
WITH {CLEAN_CTES}, {CREDIT_CTE},
utop AS (SELECT user_id, artist_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id) AS rn FROM credit) WHERE rn = 1),
r AS (SELECT DISTINCT na.notification_id, utop.user_id FROM na JOIN utop ON na.artist_id = utop.artist_id),
k AS (SELECT DISTINCT notification_id, user_id FROM nc)
SELECT r.notification_id, count(*)::BIGINT AS sent, count(k.user_id)::BIGINT AS clicked,
       count(k.user_id) / count(*) * 100 AS ctr_pct
FROM r LEFT JOIN k ON r.notification_id = k.notification_id AND r.user_id = k.user_id
GROUP BY ALL
"""

RELEASE_TARGETING_RUN_SQL = f"""
WITH {CLEAN_CTES}, {CREDIT_CTE},
utop AS (SELECT user_id, artist_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id) AS rn FROM credit) WHERE rn = 1),
size AS (SELECT artist_id, count(*) AS n FROM credit GROUP BY ALL),
met AS (SELECT a.artist_id, b.artist_id AS other, count(*) AS shared
         FROM credit a JOIN credit b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY ALL),
alike AS (SELECT artist_id, other FROM (
  SELECT met.*, row_number() OVER (PARTITION BY met.artist_id ORDER BY shared / (s.n + o.n - shared) DESC, other) AS rn
  FROM met JOIN size s ON s.artist_id = met.artist_id JOIN size o ON o.artist_id = met.other) WHERE rn <= 5),
r AS (SELECT notification_id, artist_id, max(own) AS own FROM (
  SELECT notification_id, artist_id, 1 AS own FROM na
  UNION ALL SELECT notification_id, other, 0 FROM na JOIN alike USING (artist_id)) GROUP BY ALL)
SELECT r.notification_id, count(*)::BIGINT AS sent, sum(own)::BIGINT AS fans, count(k.user_id)::BIGINT AS clicked,
       100 * count(k.user_id) / count(*) AS ctr_pct
FROM r JOIN utop USING (artist_id)
LEFT JOIN (SELECT DISTINCT * FROM nc) k ON k.notification_id = r.notification_id AND k.user_id = utop.user_id
GROUP BY ALL
"""

ORACLES = {
    "top_artist_baseline_ctr": TOP_ARTIST_BASELINE_CTR_SQL,
    "release_targeting_run": RELEASE_TARGETING_RUN_SQL,
}
