"""Reference SQL (DuckDB dialect) stating what the listening reports return,
over the raw tables registered as views under their own names. Credits are
counted over raw joined rows (one per play and link row)."""

from cohortcast.plans.hygiene_sql import CLEAN_CTES

CREDIT_CTE = """
credit AS (SELECT cp.user_id, sa.artist_id, count(*)::BIGINT AS plays
           FROM cp JOIN sa ON cp.song_id = sa.song_id GROUP BY ALL)
"""

PLAY_COUNTS_SQL = f"""
WITH {CLEAN_CTES}
SELECT user_id, song_id, count(*)::BIGINT AS plays FROM cp GROUP BY ALL
"""

USER_INDEX_SQL = f"""
WITH {CLEAN_CTES}
SELECT user_id, plays, (row_number() OVER (ORDER BY plays DESC, user_id) - 1)::INT AS user_index
FROM (SELECT user_id, count(*)::BIGINT AS plays FROM cp GROUP BY ALL)
"""

SONG_INDEX_SQL = f"""
WITH {CLEAN_CTES}
SELECT song_id, plays, (row_number() OVER (ORDER BY plays DESC, song_id) - 1)::INT AS song_index
FROM (SELECT song_id, count(*)::BIGINT AS plays FROM cp GROUP BY ALL)
"""

USER_PLAY_PROFILE_SQL = f"""
WITH {CLEAN_CTES},
p AS (SELECT user_id, count(*)::BIGINT AS plays, count(DISTINCT song_id)::BIGINT AS songs,
             min(ts) AS first_ts, max(ts) AS last_ts
      FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL),
a AS (SELECT cp.user_id, count(DISTINCT sa.artist_id)::BIGINT AS artists
      FROM cp JOIN sa ON cp.song_id = sa.song_id GROUP BY ALL)
SELECT p.user_id, p.plays, p.songs, coalesce(a.artists, 0)::BIGINT AS artists, p.first_ts, p.last_ts
FROM p LEFT JOIN a ON p.user_id = a.user_id
"""

USER_TOP_ARTIST_SQL = f"""
WITH {CLEAN_CTES}, {CREDIT_CTE}
SELECT user_id, artist_id, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id) AS rn FROM credit)
WHERE rn = 1
"""

ARTIST_LISTENER_REACH_SQL = f"""
WITH {CLEAN_CTES}
SELECT sa.artist_id, count(DISTINCT cp.user_id)::BIGINT AS listeners, count(*)::BIGINT AS plays
FROM cp JOIN sa ON cp.song_id = sa.song_id GROUP BY ALL
"""

TOP_SONGS_SQL = f"""
WITH {CLEAN_CTES}
SELECT (row_number() OVER (ORDER BY plays DESC, song_id))::INT AS rank, song_id, plays, listeners
FROM (SELECT song_id, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners
      FROM cp GROUP BY ALL)
ORDER BY plays DESC, song_id LIMIT 20
"""

DAILY_ACTIVE_LISTENERS_SQL = """
SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT user_id)::BIGINT AS listeners, count(*)::BIGINT AS plays
FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""

HOURLY_SONG_PLAYS_SQL = """
SELECT song_id, to_timestamp(ts - (ts % 3600 + 3600) % 3600) AS hour_start, count(*)::BIGINT AS plays
FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""

NOTIFICATION_ARTIST_COVERAGE_SQL = f"""
WITH {CLEAN_CTES},
n AS (SELECT artist_id, count(DISTINCT notification_id)::BIGINT AS notifications FROM na GROUP BY ALL),
s AS (SELECT artist_id, count(DISTINCT song_id)::BIGINT AS songs FROM sa GROUP BY ALL),
r AS (SELECT sa.artist_id, count(*)::BIGINT AS plays, count(DISTINCT cp.user_id)::BIGINT AS listeners
      FROM cp JOIN sa ON cp.song_id = sa.song_id GROUP BY ALL)
SELECT n.artist_id, n.notifications, coalesce(s.songs, 0)::BIGINT AS songs,
       coalesce(r.plays, 0)::BIGINT AS plays, coalesce(r.listeners, 0)::BIGINT AS listeners
FROM n LEFT JOIN s ON n.artist_id = s.artist_id LEFT JOIN r ON n.artist_id = r.artist_id
"""

ORACLES = {
    "play_counts": PLAY_COUNTS_SQL,
    "user_index": USER_INDEX_SQL,
    "song_index": SONG_INDEX_SQL,
    "user_play_profile": USER_PLAY_PROFILE_SQL,
    "user_top_artist": USER_TOP_ARTIST_SQL,
    "artist_listener_reach": ARTIST_LISTENER_REACH_SQL,
    "top_songs": TOP_SONGS_SQL,
    "daily_active_listeners": DAILY_ACTIVE_LISTENERS_SQL,
    "hourly_song_plays": HOURLY_SONG_PLAYS_SQL,
    "notification_artist_coverage": NOTIFICATION_ARTIST_COVERAGE_SQL,
}
