"""Routing notifications to cohorts and building their audiences.

A notification features one to three artists; it is routed to every cohort
whose top artist it features. Two audiences follow from a routing:

* the listener audience: members of a routed cohort who played the
  cohort's artist, weighted by links x credited plays (the play-weighted
  rate counts these);
* the cohort audience: every member of a routed cohort, once (the per-user
  rate counts these).

Routing tables hold at most (notification link rows x cohorts) rows. They
are derived from the whole credit pipeline, so counting them would run it
twice; instead the caller passes `small=True` when that product is known to
be small (the number of cohorts is bounded by k), and they are broadcast.
Without it, joins of user-sized tables to them split hot cohorts off
(`lookup_join`). The user-sized side is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators import evaluation as ev
from cohortcast.operators.joins import broadcast_if_small, broadcast_when, lookup_join


def route_notifications(clean_links: DataFrame, top_artists: DataFrame, small: bool = False) -> DataFrame:
    """One row per (cleaned link row, cohort whose top artist it is).

    Columns notification_id, artist_id, cohort_id; a repeated link row
    repeats its rows.
    """
    top = broadcast_when(top_artists.select("artist_id", "cohort_id"), small)
    return clean_links.join(top, "artist_id").select("notification_id", "artist_id", "cohort_id")


def _routes_with_links(targets: DataFrame) -> DataFrame:
    return targets.groupBy("notification_id", "artist_id", "cohort_id").agg(F.count(F.lit(1)).alias("links"))


def listener_audience(targets: DataFrame, artist_plays: DataFrame, small: bool = False) -> DataFrame:
    """Play-weighted recipients: routed cohort members who played the cohort's artist.

    Columns notification_id, user_id, cohort_id, artist_id, weight with
    weight = links(n, a) x credits(u, a).
    """
    return (lookup_join(artist_plays, _routes_with_links(targets), ["cohort_id", "artist_id"], small)
            .select("notification_id", "user_id", "cohort_id", "artist_id",
                    (F.col("links") * F.col("plays")).alias("weight")))


def cohort_audience(targets: DataFrame, cohorts: DataFrame, small: bool = False) -> DataFrame:
    """Every member of each routed cohort, once: (notification_id, user_id, cohort_id, artist_id)."""
    routes = targets.select("notification_id", "artist_id", "cohort_id").distinct()
    return (lookup_join(cohorts, routes, "cohort_id", small)
            .select("notification_id", "user_id", "cohort_id", "artist_id"))


def audience_members(audience: DataFrame, notification_ids: DataFrame, bounded: bool = False) -> DataFrame:
    """Distinct (notification_id, user_id, artist_id) of chosen notifications.

    `notification_ids` is a table with a `notification_id` column; it is used
    as a semi-join, so the filter stays distributed however many are chosen.
    It is broadcast when `bounded` (a top-n report) or after a row-count check.
    """
    ids = notification_ids.select("notification_id").distinct()
    chosen = F.broadcast(ids) if bounded else broadcast_if_small(ids)
    return (audience.join(chosen, "notification_id", "left_semi")
            .select("notification_id", "user_id", "artist_id").distinct())


def audience_sizes(clean_links: DataFrame, targets: DataFrame, cohorts: DataFrame, artist_plays: DataFrame,
                   popularity: DataFrame, small: bool = False) -> DataFrame:
    """Per linked notification: cohorts, cohort_users, listener_users, listener_weight (0 if none).

    Computed per routed cohort, never by listing recipients: a cohort
    routed to a notification adds its members to cohort_users, its members
    who credited its artist to listener_users, and links x the cohort's
    credits of its artist to listener_weight.
    """
    ids = clean_links.select("notification_id").distinct()
    routes = targets.select("notification_id", "artist_id", "cohort_id").distinct()
    listeners = artist_plays.groupBy("cohort_id", "artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    per_route = (routes.join(broadcast_when(ev.cohort_sizes(cohorts), small), "cohort_id")
                 .join(broadcast_when(listeners, small), ["cohort_id", "artist_id"], "left"))
    sizes = per_route.groupBy("notification_id").agg(
        F.count_distinct("cohort_id").alias("cohorts"), F.sum("members").alias("cohort_users"),
        F.sum(F.coalesce(F.col("listeners"), F.lit(0))).alias("listener_users"))
    weight = ev.weighted_sent(targets, popularity, small).withColumnRenamed("sent", "listener_weight")
    zero = F.lit(0)
    return (ids.join(sizes, "notification_id", "left").join(weight, "notification_id", "left")
            .select("notification_id",
                    *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                      for c in ("cohorts", "cohort_users", "listener_users", "listener_weight")]))


def notifications_without_audience(clean_links: DataFrame, top_artists: DataFrame,
                                   clean_clicks: DataFrame, small: bool = False) -> DataFrame:
    """Linked notifications none of whose artists tops a cohort: (notification_id, artists, clicks)."""
    routed = clean_links.join(broadcast_when(top_artists.select("artist_id").distinct(), small),
                              "artist_id", "left_semi") \
        .select("notification_id").distinct()
    lonely = (clean_links.join(routed, "notification_id", "left_anti")
              .groupBy("notification_id").agg(F.count_distinct("artist_id").alias("artists")))
    clicks = clean_clicks.groupBy("notification_id").agg(F.count(F.lit(1)).alias("clicks"))
    return (lonely.join(clicks, "notification_id", "left")
            .select("notification_id", "artists", F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks")))


def notification_artist_coverage(clean_links: DataFrame, clean_song_links: DataFrame,
                                 reach: DataFrame) -> DataFrame:
    """Per notified artist: notifications, catalogue songs, credited plays and listeners."""
    notified = clean_links.groupBy("artist_id").agg(F.count_distinct("notification_id").alias("notifications"))
    songs = clean_song_links.groupBy("artist_id").agg(F.count_distinct("song_id").alias("songs"))
    zero = F.lit(0)
    return (notified.join(songs, "artist_id", "left").join(reach, "artist_id", "left")
            .select("artist_id", "notifications",
                    *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("songs", "plays", "listeners")]))


def release_reach(clean_links: DataFrame, similar: DataFrame) -> DataFrame:
    """Favourite artists whose fans a notification concerns: (notification_id, artist_id, own).

    These are the artists it features (own is true) and the ones listed as
    similar to them. similar: (artist_id, similar_artist_id).
    """
    links = clean_links.select("notification_id", "artist_id").distinct()
    alike = (links.join(similar.select("artist_id", "similar_artist_id"), "artist_id")
             .select("notification_id", F.col("similar_artist_id").alias("artist_id"), F.lit(False).alias("own")))
    return (links.withColumn("own", F.lit(True)).unionByName(alike)
            .groupBy("notification_id", "artist_id").agg(F.max("own").alias("own")))


def release_rate(reach: DataFrame, favourites: DataFrame, clean_clicks: DataFrame) -> DataFrame:
    """Click rate of release notifications among the fans they concern, from the sizes of the fan groups.

    favourites: each user's favourite artist (user_id, artist_id). Only
    clickers are looked up one by one. Returns (notification_id, sent, fans,
    clicked, ctr_pct) for notifications that reach somebody; fans are those of
    its own artists.
    """
    groups = favourites.groupBy("artist_id").agg(F.count(F.lit(1)).alias("members"))
    sent = (reach.join(groups, "artist_id").groupBy("notification_id")
            .agg(F.sum("members").alias("sent"), F.sum(F.when(F.col("own"), F.col("members")).otherwise(0)).alias("fans")))
    clickers = clean_clicks.select("notification_id", "user_id").distinct()
    clicked = (favourites.join(broadcast_if_small(clickers), "user_id")
               .join(broadcast_if_small(reach), ["notification_id", "artist_id"], "left_semi")
               .groupBy("notification_id").agg(F.count(F.lit(1)).alias("clicked")))
    return (sent.join(clicked, "notification_id", "left").withColumn("clicked", F.coalesce("clicked", F.lit(0)).cast("long"))
            .select("notification_id", "sent", "fans", "clicked", ev.ctr_pct().alias("ctr_pct")))
