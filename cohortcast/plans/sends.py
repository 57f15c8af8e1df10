"""Reports on sent and clicked notifications over a folder of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators import cleaning, sends
from cohortcast.plans.context import Listening
from cohortcast.sources.raw import read_deliveries


def notification_fatigue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click rate by how many other notifications the user was sent in the seven days before."""
    return sends.notification_fatigue(read_deliveries(spark, source_dir), Listening.from_folder(spark, source_dir).clicks)


def notification_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clickers who play a featured artist within a week, and those who never had before."""
    lis = Listening.from_folder(spark, source_dir)
    return sends.notification_conversions(lis.raw.plays, lis.song_links, lis.notification_links,
                                          cleaning.clean_dated_clicks(lis.raw.notification_clicks))
