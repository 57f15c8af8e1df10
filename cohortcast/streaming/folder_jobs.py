"""The streaming jobs run over a folder of exports: the folder's table is
read as a file stream and each run gets fresh output and checkpoint folders
inside the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.sources.raw import read_stream, table_glob
from cohortcast.sources.sinks import scratch_folder
from cohortcast.streaming import jobs


def _plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_stream(spark, table_glob(source_dir, "plays"), "plays")


def _clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_stream(spark, table_glob(source_dir, "notification_clicks"), "notification_clicks")


def stream_play_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-song play counts kept current over the streamed play log."""
    return jobs.stream_play_counts(_plays(spark, source_dir), scratch_folder(spark, "stream_play_counts"))


def stream_first_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks per notification and user with the first click day, over the streamed click log."""
    return jobs.stream_first_clicks(_clicks(spark, source_dir), scratch_folder(spark, "stream_first_clicks"))


def stream_hourly_song_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays per song and event hour over the streamed play log, too-late rows dropped."""
    return jobs.stream_hourly_song_plays(_plays(spark, source_dir),
                                         scratch_folder(spark, "stream_hourly_song_plays"))


def stream_daily_active_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct listeners and plays per event day over the streamed play log."""
    return jobs.stream_daily_active_listeners(_plays(spark, source_dir),
                                              scratch_folder(spark, "stream_daily_active_listeners"))


def click_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned click table ingested from the streamed click log."""
    return jobs.click_ingest_stream(_clicks(spark, source_dir), scratch_folder(spark, "click_ingest_stream"))


def stream_click_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """First click within three days on each notification sent, from the streamed delivery and click logs."""
    deliveries = read_stream(spark, table_glob(source_dir, "notification_deliveries"), "notification_deliveries")
    return jobs.stream_click_attribution(deliveries, _clicks(spark, source_dir), scratch_folder(spark, "stream_click_attribution"))
