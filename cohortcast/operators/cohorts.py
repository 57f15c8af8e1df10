"""Cohort statistics: who is in which cohort, what the cohort plays, which
artist it will be notified about.

Every function takes the cohort table (user_id, cohort_id) as an argument,
whether it was learned by `cohortcast.operators.training` or supplied by
the caller. Tables keyed by cohort hold one row per cohort; when the caller
knows the number of cohorts is bounded (k centres) it passes `small=True`
and they are broadcast. Otherwise joins of user-sized tables to them split
hot cohorts off (`lookup_join`). Tables keyed by user stay shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.joins import broadcast_when, lookup_join
from cohortcast.operators.listening import top_by_plays


def cohort_play_counts(counts: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Play counts of cohort members: (user_id, cohort_id, song_id, plays)."""
    return counts.join(cohorts, "user_id").select("user_id", "cohort_id", "song_id", "plays")


def cohort_credits(credits: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Artist credits of cohort members: (user_id, cohort_id, artist_id, plays)."""
    return credits.join(cohorts, "user_id").select("user_id", "cohort_id", "artist_id", "plays")


def artist_popularity(artist_plays: DataFrame) -> DataFrame:
    """Credited plays, not listeners, per (cohort_id, artist_id)."""
    return artist_plays.groupBy("cohort_id", "artist_id").agg(F.sum("plays").alias("plays"))


def cohort_top_artist(popularity: DataFrame) -> DataFrame:
    """Each cohort's most played artist (ties to the lowest id): (cohort_id, artist_id, plays)."""
    return top_by_plays(popularity, "cohort_id")


def assign_artists(cohorts: DataFrame, top_artists: DataFrame, small: bool = False) -> DataFrame:
    """Every member of a cohort with a top artist gets that artist: (user_id, cohort_id, artist_id).

    Members who never played the artist get it too; users of cohorts
    without a top artist are absent.
    """
    top = top_artists.select("cohort_id", "artist_id")
    return lookup_join(cohorts, top, "cohort_id", small).select("user_id", "cohort_id", "artist_id")


def merge_cohorts(top_artists: DataFrame, small: bool = False) -> DataFrame:
    """Cohorts sharing a top artist merge into the smallest cohort id among them.

    Columns: cohort_id, artist_id, merged_cohort_id.
    """
    merged = top_artists.groupBy("artist_id").agg(F.min("cohort_id").alias("merged_cohort_id"))
    return (top_artists.select("cohort_id", "artist_id")
            .join(broadcast_when(merged, small), "artist_id")
            .select("cohort_id", "artist_id", "merged_cohort_id"))


def cohort_profile(cohorts: DataFrame, counts: DataFrame, artist_plays: DataFrame,
                   top_artists: DataFrame) -> DataFrame:
    """Per cohort: users, plays, credits, top_artist_id and top_share (top credits / credits)."""
    members = cohorts.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("users"))
    plays = (counts.join(cohorts, "user_id").groupBy("cohort_id")
             .agg(F.sum("plays").alias("plays")))
    credits = artist_plays.groupBy("cohort_id").agg(F.sum("plays").alias("credits"))
    top = top_artists.select("cohort_id", F.col("artist_id").alias("top_artist_id"),
                             F.col("plays").alias("top_plays"))
    credits_col = F.coalesce(F.col("credits"), F.lit(0)).cast("bigint")
    return (members.join(plays, "cohort_id", "left").join(credits, "cohort_id", "left")
            .join(top, "cohort_id", "left")
            .select("cohort_id", "users",
                    F.coalesce(F.col("plays"), F.lit(0)).cast("bigint").alias("plays"),
                    credits_col.alias("credits"), "top_artist_id",
                    F.when(credits_col > 0, F.col("top_plays") / credits_col).alias("top_share")))


def artist_cohort_share(top_artists: DataFrame, cohorts: DataFrame, plays: DataFrame) -> DataFrame:
    """How much of the targeting each top artist takes: (artist_id, cohorts, listeners, share).

    listeners are the members of the artist's cohorts, whether or not they
    played it; share is their part of all users in `plays`.
    """
    members = cohorts.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("members"))
    everyone = plays.agg(F.count_distinct("user_id")).first()[0]
    return (top_artists.select("cohort_id", "artist_id").join(members, "cohort_id")
            .groupBy("artist_id").agg(F.count(F.lit(1)).alias("cohorts"), F.sum("members").alias("listeners"))
            .select("artist_id", "cohorts", "listeners", (F.col("listeners") / F.lit(everyone)).alias("share")))
