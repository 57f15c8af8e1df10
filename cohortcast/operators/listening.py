"""Listening statistics over the cleaned play log.

Plays are pre-aggregated to one row per (user, song) before any join: the
play log is the largest table, and the count per pair is all that artist
credit, taste learning and reach need. Joins to song metadata use a checked
broadcast of the (small) link table, so the hit song never funnels into one
shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.dates import utc_day, utc_hour_start
from cohortcast.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, skew_split_join


def play_counts(clean_plays: DataFrame) -> DataFrame:
    """Plays per (user_id, song_id): the implicit rating. Columns user_id, song_id, plays."""
    return clean_plays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays"))


def link_multiplicity(clean_links: DataFrame) -> DataFrame:
    """Song links collapsed to (song_id, artist_id, link_rows); repeats count."""
    return clean_links.groupBy("song_id", "artist_id").agg(F.count(F.lit(1)).alias("link_rows"))


def credit_artists(counts: DataFrame, clean_links: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Credits per (user_id, artist_id) from play counts and cleaned song links.

    Each play of a song credits each of its link rows once: duets credit
    every artist in full, repeated link rows credit repeatedly, songs
    without links credit nobody.

    The pre-aggregated counts meet a broadcast link table when it fits
    `max_broadcast_rows`; above that, a skew-aware shuffle join splits hot
    songs off and joins them on their own, so the hit song never lands in
    one shuffle partition.

    A listener's credits end up in one partition, so that their favourite
    artist and their cohort are found without another shuffle.
    """
    links = link_multiplicity(clean_links)
    if fits_broadcast(links, max_broadcast_rows):
        joined = counts.join(F.broadcast(links), "song_id")
    else:
        joined = skew_split_join(counts, links, "song_id", max_broadcast_rows=max_broadcast_rows)
    return (joined
            .select("user_id", "artist_id", (F.col("plays") * F.col("link_rows")).alias("plays"))
            .repartition("user_id")
            .groupBy("user_id", "artist_id")
            .agg(F.sum("plays").alias("plays")))


def top_by_plays(df: DataFrame, group_col: str, item_col: str = "artist_id", plays_col: str = "plays") -> DataFrame:
    """Per group, the item with the largest plays; ties go to the lowest item.

    A max over a struct is an ordinary partial aggregate, so a huge group is
    combined map-side instead of being sorted in one task.
    """
    best = df.groupBy(group_col).agg(
        F.max(F.struct(F.col(plays_col).alias("p"), F.bitwise_not(F.col(item_col)).alias("i"))).alias("best"))
    return best.select(group_col,
                       F.bitwise_not(F.col("best.i")).alias(item_col),
                       F.col("best.p").alias(plays_col))


def user_top_artist(credits: DataFrame) -> DataFrame:
    """Each listener's own favourite artist: (user_id, artist_id, plays)."""
    return top_by_plays(credits, "user_id")


def artist_listener_reach(credits: DataFrame) -> DataFrame:
    """Per artist: distinct credited listeners and credits (artist_id, listeners, plays)."""
    return credits.groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners"),
                                           F.sum("plays").alias("plays"))


def song_stats(counts: DataFrame) -> DataFrame:
    """Per song: plays and distinct listeners, from play counts."""
    return counts.groupBy("song_id").agg(F.sum("plays").alias("plays"),
                                         F.count(F.lit(1)).alias("listeners"))


def top_songs(counts: DataFrame, n: int = 20) -> DataFrame:
    """The `n` most played songs with their listeners, ties by song_id; ranked 1..n."""
    top = song_stats(counts).orderBy(F.desc("plays"), F.asc("song_id")).limit(n)
    # At most n rows reach this window.
    w = Window.orderBy(F.desc("plays"), F.asc("song_id"))
    return top.select(F.row_number().over(w).alias("rank"), "song_id", "plays", "listeners")


def user_play_profile(clean_plays_with_time: DataFrame, counts: DataFrame, credits: DataFrame) -> DataFrame:
    """Per listener: plays, distinct songs, distinct credited artists, first and last ts."""
    base = clean_plays_with_time.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    songs = counts.groupBy("user_id").agg(F.count(F.lit(1)).alias("songs"))
    artists = credits.groupBy("user_id").agg(F.count(F.lit(1)).alias("artists"))
    return (base.join(songs, "user_id").join(artists, "user_id", "left")
            .select("user_id", "plays", "songs", F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists"),
                    "first_ts", "last_ts"))


def timed_plays(plays: DataFrame) -> DataFrame:
    """Rows with a user, a song and an event time: the input of time reports."""
    return plays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull() & F.col("ts").isNotNull())


def daily_active_listeners(plays: DataFrame) -> DataFrame:
    """Per UTC event day: distinct listeners and plays (day, listeners, plays)."""
    return (timed_plays(plays).groupBy(utc_day("ts").alias("day"))
            .agg(F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays")))


def hourly_song_plays(plays: DataFrame) -> DataFrame:
    """Plays per song and UTC event hour (song_id, hour_start, plays), late rows included."""
    return (timed_plays(plays).groupBy("song_id", utc_hour_start("ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("plays")))


def similar_artists(credits: DataFrame, most: int = 5) -> DataFrame:
    """Artists with the most listeners in common: (artist_id, rank, similar_artist_id, shared_listeners, similarity).

    credits: (user_id, artist_id, ...). similarity is the share of those who
    listen to both among those who listen to either; ties go to the lower id.
    Each listener's artists are gathered first, and pairs are counted before
    they are shuffled, so the work follows the catalogue, not the hits. A
    pair is counted once, with the lower id first, and then turned around.
    """
    listeners = credits.select("user_id", "artist_id").distinct()
    sizes = listeners.groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    counted = (listeners.groupBy("user_id").agg(F.sort_array(F.collect_list("artist_id")).alias("artists"))
               .select(F.posexplode("artists").alias("place", "low"), "artists")
               .select("low", F.explode(F.slice("artists", F.col("place") + 2, F.size("artists"))).alias("high"))
               .groupBy("low", "high").agg(F.count(F.lit(1)).alias("shared_listeners")))
    both_ways = F.array(F.struct(F.col("low").alias("artist_id"), F.col("high").alias("similar_artist_id")),
                        F.struct(F.col("high").alias("artist_id"), F.col("low").alias("similar_artist_id")))
    pairs = counted.select(F.inline(both_ways), "shared_listeners")
    other = sizes.select(F.col("artist_id").alias("similar_artist_id"), F.col("listeners").alias("others"))
    best = Window.partitionBy("artist_id").orderBy(F.desc("similarity"), "similar_artist_id")
    return (pairs.join(sizes, "artist_id").join(other, "similar_artist_id")
            .withColumn("similarity", F.col("shared_listeners") / (F.col("listeners") + F.col("others") - F.col("shared_listeners")))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("artist_id", "rank", "similar_artist_id", "shared_listeners", "similarity"))
