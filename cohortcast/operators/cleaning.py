"""Cleaning of the raw exports into typed tables, and the matching quarantine.

Cleaning never deduplicates: repeated plays are the listening signal, and
repeated links and clicks carry weight in the play-weighted rate. Every rule
is a filter or projection, so Spark pushes the null tests into the Parquet
scan and reads only the columns a cleaned table keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortcast.functions.dates import parse_log_day
from cohortcast.functions.ids import parse_id


def _notification_id(raw: DataFrame) -> Column:
    """The notification id of a raw table; CSV exports give it as text."""
    column = F.col("notification_id")
    return parse_id(column) if isinstance(raw.schema["notification_id"].dataType, StringType) else column


def clean_plays(plays: DataFrame) -> DataFrame:
    """Play rows with a user and a song: (user_id, song_id), repeats kept.

    Ids are kept as they are (no trimming or case folding); nulls in ts or
    date do not drop a row.
    """
    return (plays
            .where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
            .select("user_id", "song_id"))


def clean_plays_with_time(plays: DataFrame) -> DataFrame:
    """Like `clean_plays` but keeping `ts` and `date` for time-aware reports."""
    return plays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())


def clean_song_artists(song_artists: DataFrame) -> DataFrame:
    """Typed song-artist links (song_id, artist_id bigint); invalid artist text dropped."""
    return (song_artists
            .select("song_id", parse_id("artist_id").alias("artist_id"))
            .where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()))


def clean_notification_artists(notification_artists: DataFrame) -> DataFrame:
    """Typed notification-artist links (notification_id, artist_id bigint)."""
    return (notification_artists
            .select(_notification_id(notification_artists).alias("notification_id"), parse_id("artist_id").alias("artist_id"))
            .where(F.col("notification_id").isNotNull() & F.col("artist_id").isNotNull()))


def clean_notification_clicks(notification_clicks: DataFrame) -> DataFrame:
    """Clicks naming a notification and a user: (notification_id, user_id), repeats kept."""
    return (notification_clicks
            .select(_notification_id(notification_clicks).alias("notification_id"), "user_id")
            .where(F.col("notification_id").isNotNull() & F.col("user_id").isNotNull()))


def clean_dated_clicks(notification_clicks: DataFrame) -> DataFrame:
    """Cleaned clicks with their day: (notification_id, user_id, day), day null unless a valid yyyymmdd."""
    return (notification_clicks
            .select(_notification_id(notification_clicks).alias("notification_id"), "user_id", parse_log_day("date").alias("day"))
            .where(F.col("notification_id").isNotNull() & F.col("user_id").isNotNull()))


def _reason(key: Column, value: Column, ids: list[Column]) -> Column:
    """`ids` are null where an id text can't be read."""
    reason = F.when(key.isNull() | value.isNull(), F.lit("missing"))
    for read in ids:
        reason = reason.when(read.isNull(), F.lit("invalid"))
    return reason


def quarantine(table_name: str, raw: DataFrame) -> DataFrame:
    """Rows of one raw table that its cleaning rejects, with the reason.

    Columns: table_name, key_text, value_text (the two cleaned fields as
    text, null when null) and reason ('missing' or 'invalid').
    """
    fields = {
        "plays": ("user_id", "song_id", False),
        "song_artists": ("song_id", "artist_id", True),
        "notification_artists": ("notification_id", "artist_id", True),
        "notification_clicks": ("notification_id", "user_id", False),
    }
    key_name, value_name, value_is_artist = fields[table_name]
    key, value = F.col(key_name), F.col(value_name)
    ids = [parse_id(value)] if value_is_artist else []
    if key_name == "notification_id":
        ids.append(_notification_id(raw))
    return (raw
            .select(F.lit(table_name).alias("table_name"),
                    key.cast("string").alias("key_text"),
                    value.cast("string").alias("value_text"),
                    _reason(key, value, ids).alias("reason"))
            .where(F.col("reason").isNotNull()))


CLEANERS = {
    "plays": clean_plays,
    "song_artists": clean_song_artists,
    "notification_artists": clean_notification_artists,
    "notification_clicks": clean_notification_clicks,
}
