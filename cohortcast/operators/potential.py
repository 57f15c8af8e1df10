"""What a targeting gains and what it misses, counted per cohort.

Nothing here lists an audience: those who weren't sent a notification are
counted by subtraction, and artists without a click are never paired with
cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators import evaluation as ev
from cohortcast.operators.joins import broadcast_if_small, broadcast_when


def notification_lift(cohorts: DataFrame, targets: DataFrame, clean_plays: DataFrame, clean_clicks: DataFrame,
                      small: bool = False) -> DataFrame:
    """Click rate of recipients against that of active users who weren't recipients.

    Active users have a play and a click on any notification. Returns
    (notification_id, sent, active_sent, clicked, ctr_pct, others,
    others_clicked, others_ctr_pct, lift); lift compares active recipients
    with the others and is null when a divisor is 0.
    """
    clickers = clean_clicks.select("notification_id", "user_id").distinct()
    active = clean_plays.join(broadcast_if_small(clickers.select("user_id").distinct()), "user_id", "left_semi") \
        .select("user_id").distinct()
    everybody = active.count()
    routes = ev.routed_cohorts(targets)
    placed = active.join(cohorts, "user_id", "left").select("user_id", "cohort_id")
    per_cohort = placed.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("active"))
    sent = (ev.per_user_cells(cohorts, targets, clean_clicks, small)
            .join(broadcast_when(per_cohort, small), "cohort_id", "left").groupBy("notification_id")
            .agg(F.sum("sent").alias("sent"), F.sum(F.coalesce("active", F.lit(0))).alias("active_sent"),
                 F.sum("clicked").alias("clicked")))
    others = (placed.join(broadcast_if_small(clickers), "user_id")
              .join(broadcast_when(routes, small), ["notification_id", "cohort_id"], "left_anti")
              .groupBy("notification_id").agg(F.count(F.lit(1)).alias("others_clicked")))
    counted = (sent.join(others, "notification_id", "left").withColumn("others", F.lit(everybody) - F.col("active_sent"))
               .withColumn("others_clicked", F.coalesce("others_clicked", F.lit(0))))
    own = F.try_divide(F.col("clicked").cast("double"), F.col("active_sent"))
    return counted.select("notification_id", "sent", "active_sent", "clicked", ev.ctr_pct().alias("ctr_pct"), "others",
                          "others_clicked", ev.ctr_pct("others_clicked", "others").alias("others_ctr_pct"),
                          F.try_divide(own, F.try_divide(F.col("others_clicked").cast("double"), F.col("others"))).alias("lift"))


def cohort_best_artist(cohorts: DataFrame, top_artists: DataFrame, clean_links: DataFrame, clean_clicks: DataFrame,
                       small: bool = False) -> DataFrame:
    """The featured artist whose notifications each cohort clicks most, beside its most played one.

    An artist's rate in a cohort is the mean click rate of the artist's
    notifications had every member got each. Only pairs with a click are
    counted; all others have rate 0, and a cohort without any click gets the
    lowest artist id. Returns (cohort_id, artist_id, ctr_pct, top_artist_id,
    top_ctr_pct), top_ctr_pct null if no notification features that artist.
    No rows without links.
    """
    links = clean_links.select("notification_id", "artist_id").distinct()
    featured = links.groupBy("artist_id").agg(F.count(F.lit(1)).alias("notifications"))
    lowest = featured.agg(F.min("artist_id")).first()[0]
    sizes = ev.cohort_sizes(cohorts)
    # Members who clicked, per notification and cohort, before artists come in.
    clicked = (cohorts.join(broadcast_if_small(clean_clicks.select("notification_id", "user_id").distinct()), "user_id")
               .groupBy("notification_id", "cohort_id").agg(F.count(F.lit(1)).alias("clickers")))
    rates = (clicked.join(broadcast_if_small(links), "notification_id")
             .groupBy("cohort_id", "artist_id").agg(F.sum("clickers").alias("clicks"))
             .join(broadcast_if_small(featured), "artist_id").join(broadcast_when(sizes, small), "cohort_id")
             .select("cohort_id", "artist_id", (100 * F.col("clicks") / (F.col("members") * F.col("notifications"))).alias("rate")))
    best = rates.groupBy("cohort_id").agg(
        F.max(F.struct("rate", F.bitwise_not("artist_id").alias("low"))).alias("best"))
    top = (top_artists.select("cohort_id", F.col("artist_id").alias("top_artist_id"))
           .join(featured.select(F.col("artist_id").alias("top_artist_id"), F.lit(0.0).alias("unclicked")), "top_artist_id", "left")
           .join(rates.withColumnsRenamed({"artist_id": "top_artist_id", "rate": "top_rate"}), ["cohort_id", "top_artist_id"], "left"))
    return (sizes.join(best, "cohort_id", "left").join(top, "cohort_id", "left").where(F.lit(lowest is not None))
            .select("cohort_id", F.coalesce(F.bitwise_not("best.low"), F.lit(lowest).cast("long")).alias("artist_id"),
                    F.coalesce("best.rate", F.lit(0.0)).alias("ctr_pct"), "top_artist_id",
                    F.coalesce("top_rate", "unclicked").alias("top_ctr_pct")))
