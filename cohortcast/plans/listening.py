"""Listening reports over a folder of raw exports: counts, indexes, profiles,
reach, activity over time, and their bounded-memory estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.dates import utc_day
from cohortcast.operators import approx, cleaning, indexing, listening
from cohortcast.operators.joins import fits_broadcast, lookup_join
from cohortcast.operators.targeting import notification_artist_coverage as coverage
from cohortcast.plans.context import Listening
from cohortcast.sources.raw import read_inputs


def play_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays per (user_id, song_id): the implicit rating."""
    return Listening.from_folder(spark, source_dir).counts


def similar_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five artists that share the most listeners with each artist."""
    return listening.similar_artists(Listening.from_folder(spark, source_dir).credits)


def user_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users numbered densely from 0, most plays first, ties by user_id."""
    return indexing.user_index(Listening.from_folder(spark, source_dir).counts)


def song_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs numbered densely from 0, most plays first, ties by song_id."""
    return indexing.song_index(Listening.from_folder(spark, source_dir).counts)


def user_play_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener: plays, songs, credited artists, first and last play time."""
    lis = Listening.from_folder(spark, source_dir)
    timed = cleaning.clean_plays_with_time(lis.raw.plays)
    return listening.user_play_profile(timed, lis.counts, lis.credits)


def user_top_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listener's own favourite artist by credited plays."""
    return Listening.from_folder(spark, source_dir).user_top_artist


def artist_listener_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per artist: distinct credited listeners and credits."""
    return Listening.from_folder(spark, source_dir).reach


def top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most played songs with their listeners."""
    return listening.top_songs(Listening.from_folder(spark, source_dir).counts, 20)


def daily_active_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct listeners and plays per UTC event day."""
    return listening.daily_active_listeners(read_inputs(spark, source_dir).plays)


def hourly_song_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays per song and UTC event hour over the whole log."""
    return listening.hourly_song_plays(read_inputs(spark, source_dir).plays)


def notification_artist_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue and listening behind every artist featured in notifications."""
    lis = Listening.from_folder(spark, source_dir)
    return coverage(lis.notification_links, lis.song_links, lis.reach)


def approx_daily_active_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of distinct listeners per UTC event day."""
    timed = listening.timed_plays(read_inputs(spark, source_dir).plays).withColumn("day", utc_day("ts"))
    return approx.approx_distinct_by(timed, "day", "user_id", "listeners_estimate")


def approx_artist_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of distinct credited listeners per artist.

    Plays meet the song links directly, broadcast while they fit and otherwise
    with hit songs split off, and only per-artist sketches are shuffled: no
    user-sized aggregation at all.
    """
    lis = Listening.from_folder(spark, source_dir)
    links = lis.song_links.select("song_id", "artist_id").distinct()
    credited = lookup_join(lis.plays, links, "song_id", fits_broadcast(links))
    return approx.approx_distinct_by(credited, "artist_id", "user_id", "listeners_estimate")


def approx_plays_per_user_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank-bounded quantiles 0.5, 0.9 and 0.99 of plays per user."""
    lis = Listening.from_folder(spark, source_dir)
    per_user = lis.plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    return approx.approx_quantiles(per_user, "plays", [0.5, 0.9, 0.99])


def approx_hot_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs holding at least 1 % of all cleaned plays, with their play counts."""
    plays = Listening.from_folder(spark, source_dir).plays
    return approx.hot_items(plays, "song_id", share=0.01).withColumnRenamed("count", "plays_estimate")
