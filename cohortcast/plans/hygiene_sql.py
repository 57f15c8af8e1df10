"""Reference SQL (DuckDB dialect) stating what the cleaning and quality jobs
return, over the raw tables registered as views under their own names.

The statements are written independently of the Spark code: ids are read
through a decimal cast instead of pattern matching, and every count is a
plain count over raw rows.
"""

# Artist text read as a whole 64-bit number, else null.
ARTIST_ID = """CASE
  WHEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38, 10)) IS NOT NULL
   AND TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38, 10))
       = floor(TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38, 10)))
  THEN TRY_CAST(TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38, 10)) AS BIGINT)
END"""

# yyyymmdd text read as a date, else null.
LOG_DAY = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN TRY_STRPTIME({c}, '%Y%m%d')::DATE END"

# Cleaned tables as common table expressions.
CLEAN_CTES = f"""
cp AS (SELECT user_id, song_id FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL),
sa AS (SELECT song_id, artist_id FROM (
         SELECT song_id, {ARTIST_ID.format(c='artist_id')} AS artist_id FROM song_artists)
       WHERE song_id IS NOT NULL AND artist_id IS NOT NULL),
na AS (SELECT notification_id, artist_id FROM (
         SELECT notification_id, {ARTIST_ID.format(c='artist_id')} AS artist_id FROM notification_artists)
       WHERE notification_id IS NOT NULL AND artist_id IS NOT NULL),
nc AS (SELECT notification_id, user_id FROM notification_clicks
       WHERE notification_id IS NOT NULL AND user_id IS NOT NULL)
"""

CLEAN_PLAYS_SQL = f"WITH {CLEAN_CTES} SELECT user_id, song_id FROM cp"
CLEAN_SONG_ARTISTS_SQL = f"WITH {CLEAN_CTES} SELECT song_id, artist_id FROM sa"
CLEAN_NOTIFICATION_ARTISTS_SQL = f"WITH {CLEAN_CTES} SELECT notification_id, artist_id FROM na"
CLEAN_NOTIFICATION_CLICKS_SQL = f"WITH {CLEAN_CTES} SELECT notification_id, user_id FROM nc"

ARTIST_ID_PARSE_SQL = f"""
SELECT raw_text, {ARTIST_ID.format(c='raw_text')} AS artist_id FROM (
  SELECT artist_id AS raw_text FROM song_artists WHERE artist_id IS NOT NULL
  UNION
  SELECT artist_id FROM notification_artists WHERE artist_id IS NOT NULL)
"""

QUARANTINED_ROWS_SQL = f"""
SELECT 'plays' AS table_name, user_id AS key_text, song_id AS value_text, 'missing' AS reason
FROM plays WHERE user_id IS NULL OR song_id IS NULL
UNION ALL
SELECT 'song_artists', song_id, artist_id,
       CASE WHEN song_id IS NULL OR artist_id IS NULL THEN 'missing' ELSE 'invalid' END
FROM song_artists WHERE song_id IS NULL OR {ARTIST_ID.format(c='artist_id')} IS NULL
UNION ALL
SELECT 'notification_artists', CAST(notification_id AS VARCHAR), artist_id,
       CASE WHEN notification_id IS NULL OR artist_id IS NULL THEN 'missing' ELSE 'invalid' END
FROM notification_artists WHERE notification_id IS NULL OR {ARTIST_ID.format(c='artist_id')} IS NULL
UNION ALL
SELECT 'notification_clicks', CAST(notification_id AS VARCHAR), user_id, 'missing'
FROM notification_clicks WHERE notification_id IS NULL OR user_id IS NULL
"""


def _profile(table: str, column: str, rule: str | None) -> str:
    if rule == "artist":
        invalid = f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({ARTIST_ID.format(c=column)}) IS NULL)"
    elif rule == "date":
        invalid = f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({LOG_DAY.format(c=column)}) IS NULL)"
    else:
        invalid = "0"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*)::BIGINT AS rows, "
            f"(count(*) - count({column}))::BIGINT AS null_values, ({invalid})::BIGINT AS invalid_values, "
            f"count(DISTINCT {column})::BIGINT AS distinct_values FROM {table}")


INPUT_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _profile("plays", "user_id", None), _profile("plays", "ts", None),
    _profile("plays", "song_id", None), _profile("plays", "date", "date"),
    _profile("song_artists", "song_id", None), _profile("song_artists", "artist_id", "artist"),
    _profile("notification_artists", "notification_id", None),
    _profile("notification_artists", "artist_id", "artist"),
    _profile("notification_clicks", "notification_id", None),
    _profile("notification_clicks", "user_id", None), _profile("notification_clicks", "date", "date"),
])

LATE_PLAYS_SQL = f"""
SELECT log_day, (log_day - event_day)::INT AS lateness_days, count(*)::BIGINT AS plays
FROM (SELECT {LOG_DAY.format(c='date')} AS log_day,
             CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS event_day
      FROM plays WHERE ts IS NOT NULL)
WHERE log_day > event_day
GROUP BY ALL
"""

DUPLICATE_PLAY_ROWS_SQL = """
SELECT user_id, ts, song_id, date, count(*)::BIGINT AS copies
FROM plays GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_SONG_PLAYS_SQL = f"""
WITH {CLEAN_CTES}
SELECT song_id, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners
FROM cp WHERE song_id NOT IN (SELECT song_id FROM sa)
GROUP BY ALL
"""

UNKNOWN_CLICK_USERS_SQL = f"""
WITH {CLEAN_CTES},
known AS (SELECT DISTINCT user_id FROM cp),
forms AS (SELECT DISTINCT lower(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g')) AS form FROM known)
SELECT notification_id, count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS users,
       count(*) FILTER (WHERE lower(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g')) IN (SELECT form FROM forms))::BIGINT
         AS near_matches
FROM nc WHERE user_id NOT IN (SELECT user_id FROM known)
GROUP BY ALL
"""

ORACLES = {
}

RAW_INPUT_INGEST_SQL = """
SELECT 'plays' AS table_name, count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE user_id IS NOT NULL AND song_id IS NOT NULL)::BIGINT AS rows_kept,
       count(*) FILTER (WHERE user_id IS NULL OR song_id IS NULL)::BIGINT AS rows_rejected FROM plays
UNION ALL
SELECT 'song_artists', count(*), count(*) FILTER (WHERE song_id IS NOT NULL AND a IS NOT NULL),
       count(*) FILTER (WHERE song_id IS NULL OR a IS NULL)
FROM (SELECT song_id, """ + ARTIST_ID.format(c="artist_id") + """ AS a FROM song_artists)
UNION ALL
SELECT 'notification_artists', count(*), count(*) FILTER (WHERE notification_id IS NOT NULL AND a IS NOT NULL),
       count(*) FILTER (WHERE notification_id IS NULL OR a IS NULL)
FROM (SELECT notification_id, """ + ARTIST_ID.format(c="artist_id") + """ AS a FROM notification_artists)
UNION ALL
SELECT 'notification_clicks', count(*),
       count(*) FILTER (WHERE notification_id IS NOT NULL AND user_id IS NOT NULL),
       count(*) FILTER (WHERE notification_id IS NULL OR user_id IS NULL) FROM notification_clicks
"""

PLAY_INGEST_INCREMENTAL_SQL = """
SELECT user_id, ts, song_id, date FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL
"""
