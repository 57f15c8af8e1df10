"""Structured Streaming jobs over the play log and the click log.

Each job takes a streaming DataFrame of raw rows, an output folder and a
checkpoint folder (both in the shared file system), runs until the
available input is consumed, and returns the current result as a batch
DataFrame. State lives in Spark's state store and is checkpointed, so a
restart resumes without losing or double-counting rows; outputs are written
idempotently per micro-batch (see `cohortcast.streaming.sinks`).

Event-time jobs write an hour's or a day's count once, when it is final. A row
whose log day lies more than one day after its event day is dropped as too
late, so an event day can't change any more once the next log day is closed.
The watermark follows the log day alone: a device clock that is wrong affects
no row but its own. The result adds what is still open in the checkpointed
state, and the rows without a log day, which count whenever they arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.dates import log_day_is_valid, parse_log_day, utc_day, utc_hour_start
from cohortcast.operators import evaluation as ev
from cohortcast.operators.cleaning import clean_notification_artists
from cohortcast.operators.cohorts import assign_artists
from cohortcast.operators.joins import broadcast_if_small, broadcast_when
from cohortcast.operators.listening import link_multiplicity
from cohortcast.streaming.sinks import (fixed_table, latest_values, open_window_state, read_snapshots, run_closed_windows,
                                        run_to_end, start_snapshots)

# How far behind the newest log day another one may arrive. Rows of final hours
# that come later are left out and reported in a warning: raise it if log files can be later.
STATE_WATERMARK = "3 days"


def _paths(out_dir: str) -> tuple[str, str]:
    return os.path.join(out_dir, "snapshots"), os.path.join(out_dir, "checkpoint")


def on_time(plays: DataFrame) -> DataFrame:
    """Rows with a user, song and ts that are not too late.

    Too late: a valid yyyymmdd log day more than one day after the UTC
    event day. Null or malformed log days count as on time.
    """
    log_day = parse_log_day("date")
    late = log_day.isNotNull() & (F.datediff(log_day, utc_day("ts")) > 1)
    return (plays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull() & F.col("ts").isNotNull())
            .where(~late))


def stream_play_counts(play_stream: DataFrame, out_dir: str) -> DataFrame:
    """Running plays per (user_id, song_id) of a streamed play log."""
    snaps, ckpt = _paths(out_dir)
    counts = (play_stream.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
              .groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays")))
    run_to_end(start_snapshots(counts, snaps, ckpt))
    spark = play_stream.sparkSession
    return latest_values(read_snapshots(spark, snaps, "user_id string, song_id string, plays bigint"),
                         ["user_id", "song_id"], ["plays"])


def stream_artist_popularity(play_stream: DataFrame, cohorts: DataFrame, clean_links: DataFrame,
                             out_dir: str) -> DataFrame:
    """Running credited plays per (cohort_id, artist_id) against fixed cohorts and song links.

    Cohorts and links are written to the output folder when the stream first
    starts and read from there ever after. The links are broadcast while they
    fit, so that a hit song's plays aren't shuffled to one task.
    """
    snaps, ckpt = _paths(out_dir)
    cohorts = fixed_table(cohorts, os.path.join(out_dir, "fixed", "cohorts"))
    links = broadcast_if_small(fixed_table(link_multiplicity(clean_links), os.path.join(out_dir, "fixed", "links")))
    credits = (play_stream.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
               .join(cohorts, "user_id").join(links, "song_id")
               .groupBy("cohort_id", "artist_id").agg(F.sum("link_rows").alias("plays")))
    run_to_end(start_snapshots(credits, snaps, ckpt))
    spark = play_stream.sparkSession
    return latest_values(read_snapshots(spark, snaps, "cohort_id int, artist_id bigint, plays bigint"),
                         ["cohort_id", "artist_id"], ["plays"])


def stream_ctr_per_user(click_stream: DataFrame, cohorts: DataFrame, targets: DataFrame, out_dir: str,
                        small: bool = False) -> DataFrame:
    """Per-user rate of a fixed routing as clicks stream in.

    The cohort table and the routing are written to the output folder when the
    stream first starts and read from there ever after.
    The stream keeps each (notification, user) clicker it has counted in its
    de-duplication state, so repeated clicks, also across restarts, count
    once; a clicker counts when their cohort is routed to the notification.
    sent comes from the cohort sizes. Returns (notification_id, sent,
    clicked, ctr_pct) for every notification with recipients.
    """
    snaps, ckpt = _paths(out_dir)
    cohorts = fixed_table(cohorts, os.path.join(out_dir, "fixed", "cohorts"))
    routes = fixed_table(ev.routed_cohorts(targets), os.path.join(out_dir, "fixed", "routes"))
    clicked = (click_stream.where(F.col("notification_id").isNotNull() & F.col("user_id").isNotNull())
               .select("notification_id", "user_id").dropDuplicates(["notification_id", "user_id"])
               .join(cohorts, "user_id")
               .join(broadcast_when(routes, small), ["notification_id", "cohort_id"], "left_semi")
               .groupBy("notification_id").agg(F.count(F.lit(1)).alias("clicked")))
    run_to_end(start_snapshots(clicked, snaps, ckpt))
    spark = click_stream.sparkSession
    current = latest_values(read_snapshots(spark, snaps, "notification_id bigint, clicked bigint"),
                            ["notification_id"], ["clicked"])
    sent = (routes.join(broadcast_when(ev.cohort_sizes(cohorts), small), "cohort_id")
            .groupBy("notification_id").agg(F.sum("members").alias("sent")))
    clicks = F.coalesce(F.col("clicked"), F.lit(0)).cast("bigint")
    return (sent.join(current, "notification_id", "left")
            .select("notification_id", F.col("sent").cast("bigint").alias("sent"), clicks.alias("clicked"),
                    (clicks.cast("double") / F.col("sent").cast("double") * F.lit(100.0)).alias("ctr_pct")))


def stream_first_clicks(click_stream: DataFrame, out_dir: str) -> DataFrame:
    """Repeated clicks collapsed per (notification_id, user_id): clicks and first valid click day."""
    snaps, ckpt = _paths(out_dir)
    firsts = (click_stream.where(F.col("notification_id").isNotNull())
              .groupBy("notification_id", "user_id")
              .agg(F.count(F.lit(1)).alias("clicks"), F.min(parse_log_day("date")).alias("first_day")))
    run_to_end(start_snapshots(firsts, snaps, ckpt))
    spark = click_stream.sparkSession
    return latest_values(
        read_snapshots(spark, snaps, "notification_id bigint, user_id string, clicks bigint, first_day date"),
        ["notification_id", "user_id"], ["clicks", "first_day"])


def _day_start(day: Column) -> Column:
    """Midnight UTC of a date, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day) * 86400)


def _split_by_log_day(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """On-time rows with a valid log day, and those without one.

    Rows with a log day carry `last_log`, the last log day that may still
    bring plays of their event day. Two watermarks are set and the lower one
    holds: a row's `last_log` is never before its log day, so the newest log
    day decides, not a clock that runs ahead. Rows without a log day are
    kept apart.
    """
    timed = on_time(plays)
    valid = log_day_is_valid("date")
    dated = (timed.where(valid).withColumn("log_time", _day_start(parse_log_day("date")))
             .withWatermark("log_time", STATE_WATERMARK)
             .select("user_id", "song_id", "ts", _day_start(F.date_add(utc_day("ts"), 1)).alias("last_log"))
             .withWatermark("last_log", "0 seconds"))
    return dated, timed.where(~valid)


def stream_hourly_song_plays(play_stream: DataFrame, out_dir: str) -> DataFrame:
    """Plays per song and UTC event hour; too-late rows dropped.

    `<out_dir>/closed` gets the count of rows with a log day once for each
    song and hour, when it is final; its state is dropped then. Rows without a log
    day keep running counts in a second, small stream. The returned table adds
    both, and the hours that are still open.
    """
    dated, undated = _split_by_log_day(play_stream)
    ckpt = os.path.join(out_dir, "checkpoint")
    hourly = (dated.groupBy("song_id", utc_hour_start("ts").alias("hour_start"), F.window("last_log", "1 day"))
              .agg(F.count(F.lit(1)).alias("plays")).select("song_id", "hour_start", "plays"))
    run_closed_windows(hourly, os.path.join(out_dir, "closed"), ckpt)
    undated_counts = (undated.groupBy("song_id", utc_hour_start("ts").alias("hour_start"))
                      .agg(F.count(F.lit(1)).alias("plays")))
    snaps, undated_ckpt = _paths(os.path.join(out_dir, "undated"))
    run_to_end(start_snapshots(undated_counts, snaps, undated_ckpt))
    spark = play_stream.sparkSession
    schema = "song_id string, hour_start timestamp, plays bigint"
    parts = (read_snapshots(spark, os.path.join(out_dir, "closed"), schema).drop("epoch")
             .unionByName(open_window_state(spark, ckpt, schema))
             .unionByName(latest_values(read_snapshots(spark, snaps, schema), ["song_id", "hour_start"], ["plays"])))
    return parts.groupBy("song_id", "hour_start").agg(F.sum("plays").alias("plays"))


def _listeners_per_day(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("listeners"), F.sum("plays").alias("plays"))


def stream_daily_active_listeners(play_stream: DataFrame, out_dir: str) -> DataFrame:
    """Distinct listeners and plays per UTC event day; too-late rows dropped.

    `<out_dir>/days` gets one row for each event day when the result of its
    rows with a log day is final. All listeners of a day become final in one batch;
    `<out_dir>/closed` keeps them, because rows without a log day, counted in a
    second stream, may name the same listeners. The returned table counts each once.
    """
    dated, undated = _split_by_log_day(play_stream)
    ckpt = os.path.join(out_dir, "checkpoint")
    per_listener = (dated.groupBy("user_id", utc_day("ts").alias("day"), F.window("last_log", "1 day"))
                    .agg(F.count(F.lit(1)).alias("plays")).select("user_id", "day", "plays"))
    run_closed_windows(per_listener, os.path.join(out_dir, "closed"), ckpt,
                       summary=(_listeners_per_day, os.path.join(out_dir, "days")))
    undated_counts = undated.groupBy("user_id", utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("plays"))
    snaps, undated_ckpt = _paths(os.path.join(out_dir, "undated"))
    run_to_end(start_snapshots(undated_counts, snaps, undated_ckpt))
    spark = play_stream.sparkSession
    schema = "user_id string, day date, plays bigint"
    pairs = (read_snapshots(spark, os.path.join(out_dir, "closed"), schema).drop("epoch")
             .unionByName(open_window_state(spark, ckpt, schema))
             .unionByName(latest_values(read_snapshots(spark, snaps, schema), ["user_id", "day"], ["plays"])))
    return _listeners_per_day(pairs.groupBy("day", "user_id").agg(F.sum("plays").alias("plays")))


def click_ingest_stream(click_stream: DataFrame, out_dir: str) -> DataFrame:
    """Append streamed clicks to a cleaned table, rejecting rows with a missing id to a quarantine.

    Each micro-batch writes its kept and rejected rows to folders named by
    its batch id, so a restart that replays a batch rewrites the same files.
    Returns the cleaned table (notification_id, user_id, date).
    """
    clean_dir = os.path.join(out_dir, "clean")
    quarantine_dir = os.path.join(out_dir, "quarantine")
    ckpt = os.path.join(out_dir, "checkpoint")
    ok = F.col("notification_id").isNotNull() & F.col("user_id").isNotNull()

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.where(ok).write.mode("overwrite").parquet(os.path.join(clean_dir, f"epoch={epoch_id}"))
        (batch.where(~ok).withColumn("reason", F.lit("missing"))
         .write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"epoch={epoch_id}")))

    query = (click_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
    run_to_end(query)
    spark = click_stream.sparkSession
    return (read_snapshots(spark, clean_dir, "notification_id bigint, user_id string, date string")
            .select("notification_id", "user_id", "date"))


def stream_click_attribution(delivery_stream: DataFrame, click_stream: DataFrame, out_dir: str, days: int = 3) -> DataFrame:
    """First click on each sent notification within `days` days, from a stream of deliveries and one of clicks.

    Both streams feed one state for each (notification, user): the earliest
    delivery day and the days of the clicks. A click may thus arrive before
    its delivery, and a delivery logged late may still move the days that
    count; repeated rows change nothing. The state holds a few days for each
    pair and stays as long as its rows may still change.

    Returns (notification_id, user_id, sent_day, click_day), click_day null
    without such a click. Rows without a user or a valid day are ignored.
    """
    snaps, ckpt = _paths(out_dir)
    no_day = F.lit(None).cast("date")
    sent = delivery_stream.select("notification_id", "user_id", parse_log_day("day").alias("sent"), no_day.alias("clicked"))
    clicked = click_stream.select("notification_id", "user_id", no_day.alias("sent"), parse_log_day("date").alias("clicked"))
    usable = "notification_id is not null and user_id is not null and coalesce(sent, clicked) is not null"
    pairs = (sent.unionByName(clicked).where(usable).groupBy("notification_id", "user_id")
             .agg(F.min("sent").alias("sent_day"), F.collect_set("clicked").alias("click_days")).where("sent_day is not null"))
    in_time = F.filter("click_days", lambda day: (day >= F.col("sent_day")) & (day <= F.date_add("sent_day", days)))
    run_to_end(start_snapshots(pairs.select("notification_id", "user_id", "sent_day", F.array_min(in_time).alias("click_day")),
                               snaps, ckpt))
    written = read_snapshots(delivery_stream.sparkSession, snaps,
                             "notification_id bigint, user_id string, sent_day date, click_day date")
    return latest_values(written, ["notification_id", "user_id"], ["sent_day", "click_day"])


def stream_release_audience(link_stream: DataFrame, cohorts: DataFrame, top_artists: DataFrame, out_dir: str) -> DataFrame:
    """Users to notify as links of notifications to artists arrive: (notification_id, user_id, artist_id).

    A link reaches all members of the cohorts whose top artist it names.
    Their table is written when the stream first starts and read ever after.
    The stream remembers the (notification, artist) pairs it has seen, not the
    users: a cohort has one artist, so nobody gets a notification twice.
    Each batch appends its recipients to a folder of its own, which a replay
    after a restart rewrites.
    """
    out, ckpt = _paths(out_dir)
    members = fixed_table(assign_artists(cohorts, top_artists).select("user_id", "artist_id"), os.path.join(out_dir, "fixed", "members"))
    new_links = clean_notification_artists(link_stream).dropDuplicates(["notification_id", "artist_id"])

    def write_batch(links: DataFrame, epoch_id: int) -> None:
        reached = members.join(broadcast_if_small(links), "artist_id").select("notification_id", "user_id", "artist_id")
        reached.write.mode("overwrite").parquet(os.path.join(out, f"epoch={epoch_id}"))

    run_to_end(new_links.writeStream.foreachBatch(write_batch).option("checkpointLocation", ckpt)
               .trigger(availableNow=True).start())
    schema = "notification_id bigint, user_id string, artist_id bigint"
    return read_snapshots(link_stream.sparkSession, out, schema).select("notification_id", "user_id", "artist_id")
