"""Reference SQL (DuckDB dialect) for the reports on sent and clicked
notifications, over the raw tables registered as views under their own names."""

from cohortcast.plans.hygiene_sql import CLEAN_CTES, LOG_DAY

SENDS_CTE = f"""
sends AS (SELECT notification_id, user_id, min({LOG_DAY.format(c='day')}) AS sent_day FROM notification_deliveries
          WHERE notification_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL HAVING sent_day IS NOT NULL)
"""

NOTIFICATION_FATIGUE_SQL = f"""
WITH {CLEAN_CTES}, {SENDS_CTE},
each AS (SELECT s.notification_id, s.user_id, count(e.notification_id)::BIGINT AS earlier_sends
         FROM sends s LEFT JOIN sends e ON e.user_id = s.user_id AND s.sent_day - e.sent_day BETWEEN 1 AND 7 GROUP BY ALL)
SELECT earlier_sends, count(*)::BIGINT AS sends, count(k.user_id)::BIGINT AS clicked, 100 * count(k.user_id) / count(*) AS ctr_pct
FROM each LEFT JOIN (SELECT DISTINCT * FROM nc) k USING (notification_id, user_id) GROUP BY ALL
"""

NOTIFICATION_CONVERSIONS_SQL = f"""
WITH {CLEAN_CTES},
k AS (SELECT notification_id, user_id, min({LOG_DAY.format(c='date')}) AS click_day FROM notification_clicks
      WHERE notification_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL HAVING click_day IS NOT NULL),
p AS (SELECT DISTINCT na.notification_id, user_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day
      FROM plays JOIN sa USING (song_id) JOIN na USING (artist_id) WHERE ts IS NOT NULL AND user_id IS NOT NULL),
u AS (SELECT k.notification_id, k.user_id, coalesce(bool_or(day - click_day BETWEEN 0 AND 6), false) AS listened,
             coalesce(bool_or(day < click_day), false) AS before
      FROM k LEFT JOIN p USING (notification_id, user_id) GROUP BY ALL)
SELECT notification_id, count(*)::BIGINT AS clickers, count(*) FILTER (listened)::BIGINT AS listened,
       count(*) FILTER (listened AND NOT before)::BIGINT AS new_listeners, 100 * count(*) FILTER (listened) / count(*) AS listened_pct
FROM u GROUP BY ALL
"""

ORACLES = {
    "notification_fatigue": NOTIFICATION_FATIGUE_SQL,
    "notification_conversions": NOTIFICATION_CONVERSIONS_SQL,
}
