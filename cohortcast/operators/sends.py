"""What happens after a notification was sent: fatigue, new listeners, and
who of those it reached would have been targeted.

Unlike `cohortcast.operators.evaluation`, which scores what a targeting would
send, these reports start from the log of deliveries or from the clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.dates import parse_log_day, utc_day
from cohortcast.operators.evaluation import ctr_pct, routed_cohorts
from cohortcast.operators.joins import broadcast_if_small, broadcast_when, fits_broadcast, lookup_join
from cohortcast.operators.listening import timed_plays


def first_sends(deliveries: DataFrame) -> DataFrame:
    """First valid day each user was sent each notification: (notification_id, user_id, sent_day).

    Deliveries without a user or a valid yyyymmdd day are left out.
    """
    return (deliveries.select("notification_id", "user_id", parse_log_day("day").alias("day"))
            .where("notification_id is not null and user_id is not null and day is not null")
            .groupBy("notification_id", "user_id").agg(F.min("day").alias("sent_day")))


def notification_fatigue(deliveries: DataFrame, clean_clicks: DataFrame, days: int = 7) -> DataFrame:
    """Click rate by the number of notifications the user was sent in the `days` days before.

    Sends of the same day don't count as earlier ones. Sends are first
    summed per user and day, so a window holds one row for each day of a
    user, however many notifications that user gets.
    Returns (earlier_sends, sends, clicked, ctr_pct).
    """
    clickers = clean_clicks.select("notification_id", "user_id").distinct().withColumn("clicked_it", F.lit(1))
    daily = (first_sends(deliveries).join(broadcast_if_small(clickers), ["notification_id", "user_id"], "left")
             .groupBy("user_id", "sent_day").agg(F.count(F.lit(1)).alias("sends"), F.count("clicked_it").alias("clicked")))
    week_before = Window.partitionBy("user_id").orderBy(F.unix_date("sent_day")).rangeBetween(-days, -1)
    return (daily.withColumn("earlier_sends", F.coalesce(F.sum("sends").over(week_before), F.lit(0)))
            .groupBy("earlier_sends").agg(F.sum("sends").alias("sends"), F.sum("clicked").alias("clicked"))
            .withColumn("ctr_pct", ctr_pct(sent="sends")))


def notification_conversions(plays: DataFrame, song_links: DataFrame, notification_links: DataFrame,
                             dated_clicks: DataFrame, days: int = 7) -> DataFrame:
    """How many clickers of a notification then play its artists, and how many for the first time.

    plays: raw rows; dated_clicks: (notification_id, user_id, day), rows
    without a day left out. Plays count from the first click's day on, for
    `days` days. Only plays by clickers of songs by featured artists are
    looked at, and each user's plays of an artist become one list of days
    before they meet the clicks.
    Returns (notification_id, clickers, listened, new_listeners, listened_pct).
    """
    clicks = (dated_clicks.where("day is not null").groupBy("notification_id", "user_id")
              .agg(F.min("day").alias("click_day")))
    featured = notification_links.select("notification_id", "artist_id").distinct()
    songs = (song_links.select("song_id", "artist_id").distinct()
             .join(broadcast_if_small(featured.select("artist_id").distinct()), "artist_id", "left_semi"))
    played = (timed_plays(plays).join(broadcast_if_small(clicks.select("user_id").distinct()), "user_id", "left_semi")
              .select("user_id", "song_id", utc_day("ts").alias("day")).distinct())
    days_played = (lookup_join(played, songs, "song_id", fits_broadcast(songs))
                   .groupBy("user_id", "artist_id").agg(F.collect_set("day").alias("days")))
    since = F.col("click_day")
    per_user = (clicks.join(broadcast_if_small(featured), "notification_id", "left")
                .join(days_played, ["user_id", "artist_id"], "left").groupBy("notification_id", "user_id")
                .agg(F.max(F.exists("days", lambda day: (day >= since) & (day < F.date_add(since, days)))).alias("listened"),
                     F.max(F.exists("days", lambda day: day < since)).alias("before")))
    listened = F.coalesce("listened", F.lit(False))
    return (per_user.groupBy("notification_id")
            .agg(F.count(F.lit(1)).alias("clickers"), F.count_if(listened).alias("listened"),
                 F.count_if(listened & ~F.coalesce("before", F.lit(False))).alias("new_listeners"))
            .withColumn("listened_pct", ctr_pct("listened", "clickers")))


def delivered_rate(deliveries: DataFrame, clean_clicks: DataFrame, cohorts: DataFrame, targets: DataFrame,
                   small: bool = False) -> DataFrame:
    """Click rate among those who really got a notification, and among those of them the cohorts would have chosen.

    Receivers are checked against their own cohort's routing, so no audience
    is listed. Returns (notification_id, delivered, clicked, ctr_pct,
    targeted, targeted_clicked, targeted_ctr_pct).
    """
    receivers = deliveries.where("notification_id is not null and user_id is not null").select("notification_id", "user_id").distinct()
    clickers = clean_clicks.select("notification_id", "user_id").distinct().withColumn("clicked_it", F.lit(True))
    routes = routed_cohorts(targets).withColumn("routed", F.lit(True))
    flagged = (receivers.join(broadcast_if_small(clickers), ["notification_id", "user_id"], "left")
               .join(cohorts.select("user_id", "cohort_id"), "user_id", "left")
               .join(broadcast_when(routes, small), ["notification_id", "cohort_id"], "left"))
    return (flagged.groupBy("notification_id")
            .agg(F.count(F.lit(1)).alias("delivered"), F.count("clicked_it").alias("clicked"), F.count("routed").alias("targeted"),
                 F.count_if(F.col("clicked_it") & F.col("routed")).alias("targeted_clicked"))
            .select("notification_id", "delivered", "clicked", ctr_pct(sent="delivered").alias("ctr_pct"), "targeted",
                    "targeted_clicked", ctr_pct("targeted_clicked", "targeted").alias("targeted_ctr_pct")))
