"""Reference SQL (DuckDB dialect) for the final results of the streaming
jobs once the whole table has arrived, over the raw tables registered as
views under their own names."""

from cohortcast.plans.hygiene_sql import LOG_DAY
from cohortcast.plans.listening_sql import PLAY_COUNTS_SQL
from cohortcast.plans.sends_sql import SENDS_CTE

ON_TIME = f"""
SELECT * FROM plays
WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND ts IS NOT NULL
  AND NOT coalesce(({LOG_DAY.format(c='date')}) - CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) > 1, false)
"""

STREAM_HOURLY_SONG_PLAYS_SQL = f"""
SELECT song_id, to_timestamp(ts - (ts % 3600 + 3600) % 3600) AS hour_start, count(*)::BIGINT AS plays
FROM ({ON_TIME}) GROUP BY ALL
"""

STREAM_DAILY_ACTIVE_LISTENERS_SQL = f"""
SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT user_id)::BIGINT AS listeners, count(*)::BIGINT AS plays
FROM ({ON_TIME}) GROUP BY ALL
"""

STREAM_FIRST_CLICKS_SQL = f"""
SELECT notification_id, user_id, count(*)::BIGINT AS clicks, min({LOG_DAY.format(c='date')}) AS first_day
FROM notification_clicks WHERE notification_id IS NOT NULL GROUP BY ALL
"""

CLICK_INGEST_STREAM_SQL = """
SELECT notification_id, user_id, date FROM notification_clicks
WHERE notification_id IS NOT NULL AND user_id IS NOT NULL
"""

STREAM_CLICK_ATTRIBUTION_SQL = f"""
WITH {SENDS_CTE},
k AS (SELECT notification_id, user_id, {LOG_DAY.format(c='date')} AS day FROM notification_clicks)
SELECT s.notification_id, s.user_id, s.sent_day, min(k.day) AS click_day
FROM sends s LEFT JOIN k ON k.notification_id = s.notification_id AND k.user_id = s.user_id AND k.day - s.sent_day BETWEEN 0 AND 3
GROUP BY ALL
"""

ORACLES = {
    "stream_play_counts": PLAY_COUNTS_SQL,
    "stream_hourly_song_plays": STREAM_HOURLY_SONG_PLAYS_SQL,
    "stream_daily_active_listeners": STREAM_DAILY_ACTIVE_LISTENERS_SQL,
    "stream_first_clicks": STREAM_FIRST_CLICKS_SQL,
    "click_ingest_stream": CLICK_INGEST_STREAM_SQL,
    "stream_click_attribution": STREAM_CLICK_ATTRIBUTION_SQL,
}
