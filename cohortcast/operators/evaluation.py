"""Click-through rates of an audience against the recorded clicks.

There is no log of deliveries, so "sent" always means "the targeting would
have sent". Two rates are offered:

* play-weighted: sent and clicked are weighted by links x credited plays
  and by repeated clicks; it can exceed 100 %;
* per user: distinct clickers over distinct recipients, a true rate in
  0..100 %.

Rates of a cohort routing are computed from the clicks and from tables
with one row per cohort: sends from cohort sizes (per user) or cohort
popularity (play-weighted), clicks by joining each clicker to their cohort
and the routing. No (notification, recipient) pair is ever listed, so a
notification routed to cohorts of millions costs a handful of rows, and
only the clicks meet user-sized data. `ctr_per_user` also scores an
explicit recipient list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.joins import broadcast_if_small, broadcast_when, fits_broadcast


def click_counts(clean_clicks: DataFrame) -> DataFrame:
    """Cleaned clicks per (notification_id, user_id): column clicks."""
    return clean_clicks.groupBy("notification_id", "user_id").agg(F.count(F.lit(1)).alias("clicks"))


def clicker_counts(clean_clicks: DataFrame) -> DataFrame:
    """Users who clicked each notification, repeats once: (notification_id, clickers)."""
    return (clean_clicks.select("notification_id", "user_id").distinct()
            .groupBy("notification_id").agg(F.count(F.lit(1)).alias("clickers")))


def clicked_counts(matched: DataFrame) -> DataFrame:
    """Play-weighted clicks per notification: (notification_id, clicked)."""
    return matched.groupBy("notification_id").agg(F.sum("matched").alias("clicked"))


def ctr_pct(clicked: str = "clicked", sent: str = "sent"):
    """100 x clicked / sent as a double, null when sent is 0."""
    return F.try_divide(F.col(clicked).cast("double"), F.col(sent).cast("double")) * F.lit(100.0)


def ctr_per_user(recipients: DataFrame, clean_clicks: DataFrame,
                 by: tuple[str, ...] = ("notification_id",)) -> DataFrame:
    """Distinct clickers over distinct recipients, grouped by `by`.

    `recipients` has one row per (notification_id, user_id) plus the `by`
    columns. Repeated clicks count once; clicks by non-recipients are ignored.
    Columns: *by, sent, clicked, ctr_pct (0 when nobody clicked).
    """
    clickers = (clean_clicks.select("notification_id", "user_id").distinct()
                .withColumn("clicked_it", F.lit(True)))
    flagged = recipients.join(clickers, ["notification_id", "user_id"], "left")
    return (flagged.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("sent"),
                 F.count_if(F.coalesce(F.col("clicked_it"), F.lit(False))).alias("clicked"))
            .select(*by, "sent", "clicked", ctr_pct().alias("ctr_pct")))


def top_notifications(ctr: DataFrame, n: int = 5, rate_col: str = "ctr_pct") -> DataFrame:
    """The `n` notifications with the highest rate, ties to the lower notification_id."""
    return ctr.where(F.col(rate_col).isNotNull()).orderBy(F.desc(rate_col), F.asc("notification_id")).limit(n)


def mean_rate(top: DataFrame, rate_col: str = "ctr_pct") -> DataFrame:
    """One row: notifications (int) and the unweighted mean of their rate (null if none)."""
    return top.agg(F.count(F.lit(1)).cast("int").alias("notifications"),
                   F.avg(rate_col).alias("mean_ctr_pct"))


def adjusted_rand_index(first: DataFrame, second: DataFrame, id_col: str = "user_id",
                        label_col: str = "cohort_id") -> DataFrame:
    """Agreement of two groupings of the same ids (Hubert and Arabie's adjusted Rand index).

    Only ids present in both count. The contingency table (one row per pair
    of labels, at most groups x groups rows) is one aggregate over the joined
    assignments; label totals come from windows over that small table, using
    sum_i C(a_i, 2) = sum over cells of n_ij (a_i - 1) / 2. Returns one row:
    ids, groups_first, groups_second, ari (null below two ids or when both
    groupings are trivial).
    """
    pairs = (first.select(id_col, F.col(label_col).alias("a"))
             .join(second.select(id_col, F.col(label_col).alias("b")), id_col))
    cells = (pairs.groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("n"))
             .withColumn("row_total", F.sum("n").over(Window.partitionBy("a")))
             .withColumn("col_total", F.sum("n").over(Window.partitionBy("b"))))
    half = F.lit(0.5)
    sums = cells.agg(
        F.sum(F.col("n") * (F.col("n") - 1) * half).alias("index"),
        F.sum(F.col("n") * (F.col("row_total") - 1) * half).alias("sum_a"),
        F.sum(F.col("n") * (F.col("col_total") - 1) * half).alias("sum_b"),
        F.sum("n").alias("ids"),
        F.count_distinct("a").alias("groups_first"),
        F.count_distinct("b").alias("groups_second"))
    pairs_total = F.col("ids") * (F.col("ids") - 1) * half
    expected = F.col("sum_a") * F.col("sum_b") / pairs_total
    maximum = (F.col("sum_a") + F.col("sum_b")) * half
    ari = F.when((F.col("ids") >= 2) & (maximum != expected),
                 (F.col("index") - expected) / (maximum - expected))
    return sums.select(F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("ids"),
                       F.col("groups_first").cast("bigint").alias("groups_first"),
                       F.col("groups_second").cast("bigint").alias("groups_second"),
                       ari.alias("ari"))


# Click-side evaluation: the rates of a routing computed from the clicks and
# from tables with one row per cohort, without listing recipients. A
# notification routed to a cohort of millions costs one row, not millions.

def routed_cohorts(targets: DataFrame) -> DataFrame:
    """Distinct (notification_id, cohort_id) pairs of a routing."""
    return targets.select("notification_id", "cohort_id").distinct()


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Members per cohort: (cohort_id, members)."""
    return cohorts.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("members"))


def per_user_cells(cohorts: DataFrame, targets: DataFrame, clean_clicks: DataFrame,
                   small: bool = False) -> DataFrame:
    """Per-user counts per (notification_id, cohort_id) routed: sent and clicked.

    sent is the cohort's size: each member is a recipient once. clicked
    counts members with at least one click on the notification: distinct
    clickers are joined to their cohort and kept when that cohort is routed
    to the notification. With `small` (a proven bound on cohorts) the
    routing table is broadcast; the distinct clickers are broadcast after a
    row-count check, so the user-sized cohort table is only streamed.
    """
    routes = routed_cohorts(targets)
    sent = routes.join(broadcast_when(cohort_sizes(cohorts), small), "cohort_id")
    clickers = broadcast_if_small(clean_clicks.select("notification_id", "user_id").distinct())
    clicked = (cohorts.join(clickers, "user_id")
               .join(broadcast_when(routes, small), ["notification_id", "cohort_id"], "left_semi")
               .groupBy("notification_id", "cohort_id").agg(F.count(F.lit(1)).alias("clicked")))
    return (sent.join(clicked, ["notification_id", "cohort_id"], "left")
            .select("notification_id", "cohort_id", F.col("members").alias("sent"),
                    F.coalesce(F.col("clicked"), F.lit(0)).cast("bigint").alias("clicked")))


def rate_from_cells(cells: DataFrame, by: tuple[str, ...] = ("notification_id",)) -> DataFrame:
    """Sum per-user cells over `by`: *by, sent, clicked, ctr_pct."""
    return (cells.groupBy(*by).agg(F.sum("sent").alias("sent"), F.sum("clicked").alias("clicked"))
            .select(*by, F.col("sent").cast("bigint").alias("sent"), F.col("clicked").cast("bigint").alias("clicked"),
                    ctr_pct().alias("ctr_pct")))


def weighted_sent(targets: DataFrame, popularity: DataFrame, small: bool = False) -> DataFrame:
    """Play-weighted sends per notification from cohort popularity: (notification_id, sent).

    A routed cohort's members send, together, links(n, a) x the cohort's
    credited plays of its artist a.
    """
    routes = targets.groupBy("notification_id", "artist_id", "cohort_id").agg(F.count(F.lit(1)).alias("links"))
    return (routes.join(broadcast_when(popularity, small), ["cohort_id", "artist_id"])
            .groupBy("notification_id").agg(F.sum(F.col("links") * F.col("plays")).alias("sent")))


def weighted_matches(targets: DataFrame, cohorts: DataFrame, artist_plays: DataFrame,
                     clean_clicks: DataFrame, small: bool = False) -> DataFrame:
    """Clicking recipients of the play-weighted audience, found from the clicks.

    Columns notification_id, user_id, weight (links x credits of the
    cohort's artist), clicks, matched = weight x clicks; one row per
    recipient with at least one click. Clicks per (notification, user) are
    broadcast after a row-count check; a routed click is still one row per
    click pair (a cohort has one artist), so it stays broadcast for the join
    with the user-sized credits. Of these only the ones for a routed cohort's
    own artist are kept, at most one for each user.
    """
    routes = targets.groupBy("notification_id", "artist_id", "cohort_id").agg(F.count(F.lit(1)).alias("links"))
    per_pair = click_counts(clean_clicks)
    clicks_small = fits_broadcast(per_pair)
    routed_clicks = (cohorts.join(broadcast_when(per_pair, clicks_small), "user_id")
                     .join(broadcast_when(routes, small), ["notification_id", "cohort_id"]))
    credits = (artist_plays.join(broadcast_when(routes.select("cohort_id", "artist_id").distinct(), small),
                                 ["cohort_id", "artist_id"], "left_semi")
               .select("user_id", "artist_id", F.col("plays").alias("credits")))
    return (credits.join(broadcast_when(routed_clicks, clicks_small), ["user_id", "artist_id"])
            .select("notification_id", "user_id", (F.col("links") * F.col("credits")).alias("weight"), "clicks")
            .withColumn("matched", F.col("weight") * F.col("clicks")))


def play_weighted_rate(sent: DataFrame, matched: DataFrame) -> DataFrame:
    """(notification_id, sent, clicked, ctr_pct) for notifications both sent and clicked."""
    return (sent.join(clicked_counts(matched), "notification_id")
            .where((F.col("sent") > 0) & (F.col("clicked") > 0))
            .select("notification_id", "sent", "clicked", ctr_pct().alias("ctr_pct")))


def both_rates(per_user: DataFrame, sent_weighted: DataFrame, matched: DataFrame) -> DataFrame:
    """Per notification with recipients: play-weighted and per-user counts and rates."""
    weighted = (sent_weighted.withColumnRenamed("sent", "sent_w")
                .join(clicked_counts(matched).withColumnRenamed("clicked", "clicked_w"), "notification_id", "left"))
    zero = F.lit(0)
    sw = F.coalesce(F.col("sent_w"), zero).cast("bigint")
    cw = F.coalesce(F.col("clicked_w"), zero).cast("bigint")
    return (per_user.join(weighted, "notification_id", "left")
            .select("notification_id", sw.alias("sent_weighted"), cw.alias("clicked_weighted"),
                    F.when((sw > 0) & (cw > 0), cw.cast("double") / sw.cast("double") * F.lit(100.0))
                    .alias("ctr_weighted_pct"),
                    F.col("sent").alias("sent_users"), F.col("clicked").alias("clicked_users"),
                    F.col("ctr_pct").alias("ctr_per_user_pct")))


def recall_by_cohort(clean_clicks: DataFrame, cohorts: DataFrame, targets: DataFrame,
                     small: bool = False) -> DataFrame:
    """Per clicked notification: clickers, those whose cohort is routed to it, recall_pct."""
    clickers = clean_clicks.select("notification_id", "user_id").distinct()
    totals = clickers.groupBy("notification_id").agg(F.count(F.lit(1)).alias("clickers"))
    reached = (cohorts.join(broadcast_if_small(clickers), "user_id")
               .join(broadcast_when(routed_cohorts(targets), small), ["notification_id", "cohort_id"], "left_semi")
               .groupBy("notification_id").agg(F.count(F.lit(1)).alias("reached")))
    return (totals.join(reached, "notification_id", "left")
            .select("notification_id", "clickers", F.coalesce(F.col("reached"), F.lit(0)).cast("bigint").alias("reached"))
            .withColumn("recall_pct", ctr_pct("reached", "clickers")))
