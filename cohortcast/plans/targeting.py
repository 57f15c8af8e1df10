"""Whole targeting jobs: train cohorts, pick their artists, route
notifications, score click-through rates and export the results.

Outputs land in an output folder given by the caller; every write uses
overwrite mode, so a rerun into the same folder replaces its outputs. Each
job returns a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.functions.dates import parse_log_day, utc_day
from cohortcast.operators import evaluation as ev, targeting as tg, training, vectors
from cohortcast.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from cohortcast.operators.listening import similar_artists
from cohortcast.operators.training import ClusterSettings, TasteSettings
from cohortcast.plans.context import Listening, Targeting
from cohortcast.plans.training import train_and_write_cohorts
from cohortcast.sources.raw import RawInputs, read_inputs
from cohortcast.sources.sinks import job_folder, stage, write_csv, write_parquet

AUDIENCE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("artist_id", T.LongType()),
    T.StructField("notification_id", T.LongType()),
])


def export_assignments(assignments: DataFrame, out_dir: str, single_csv: bool = True) -> DataFrame:
    """Write (user_id, cohort_id, artist_id) as Parquet and as CSV with header; return the Parquet copy.

    The Parquet copy is written in parallel and the CSV is made from it,
    so the assignment joins run once.
    """
    spark = assignments.sparkSession
    written = stage(assignments.select("user_id", "cohort_id", "artist_id"), os.path.join(out_dir, "parquet"))
    write_csv(written, os.path.join(out_dir, "csv"), single_file=single_csv)
    return spark.read.parquet(os.path.join(out_dir, "parquet"))


def export_audiences(audience: DataFrame, notification_ids: DataFrame, out_dir: str,
                     bounded: bool = False) -> DataFrame:
    """Write each chosen notification's distinct (user_id, artist_id) to its own folder.

    Parquet goes to `<out_dir>/parquet/notification_id=<id>/`, CSV with a
    header to `<out_dir>/csv/notification_id=<id>/`. Overwrite mode makes a
    rerun, or a restart after a stop, leave the same files. Returns the
    exported rows (notification_id, user_id, artist_id) read back from Parquet.
    `bounded` says the id table is known to be small (a top-n report).
    """
    spark = audience.sparkSession
    members = tg.audience_members(audience, notification_ids, bounded)
    pq = os.path.join(out_dir, "parquet")
    write_parquet(members, pq, partition_by=["notification_id"])
    staged = spark.read.schema(AUDIENCE_SCHEMA).parquet(pq)
    write_csv(staged, os.path.join(out_dir, "csv"), partition_by=["notification_id"])
    return staged.select("notification_id", "user_id", "artist_id")


def evaluate_and_write(targeting: Targeting, out_dir: str, top_n: int = 5) -> DataFrame:
    """Both rates per notification; the best `top_n` play-weighted ones go to one CSV."""
    spark = targeting.cohorts.sparkSession
    result = stage(targeting.evaluation, os.path.join(out_dir, "evaluation"))
    best = ev.top_notifications(result, top_n, "ctr_weighted_pct").select(
        "notification_id", F.col("ctr_weighted_pct").alias("ctr_pct"))
    write_csv(best, os.path.join(out_dir, "top_ctr_csv"), single_file=True)
    return spark.read.parquet(os.path.join(out_dir, "evaluation"))


def _listening_with_staged_counts(raw: RawInputs, out_dir: str) -> Listening:
    lis = Listening(raw)
    counts = stage(lis.counts, os.path.join(out_dir, "play_counts"))
    return Listening(raw, counts=counts)


def run_targeting(raw: RawInputs, out_dir: str, top_n: int = 5,
                  taste: TasteSettings = TasteSettings(),
                  clusters: ClusterSettings = ClusterSettings()) -> DataFrame:
    """The whole targeting job, scored with the play-weighted rate.

    Writes: cohorts; assignments (Parquet and one CSV); the top `top_n`
    rates (Parquet and one CSV); the audience of each top notification
    (Parquet and CSV, one folder per notification). Returns the top rates
    (notification_id, ctr_pct).
    """
    lis = _listening_with_staged_counts(raw, out_dir)
    cohorts = train_and_write_cohorts(lis.counts, out_dir, taste, clusters)
    t = lis.with_cohorts(cohorts, clusters.k)
    t.artist_plays.persist()
    try:
        export_assignments(t.assignments, os.path.join(out_dir, "assignments"))
        top = stage(t.top_play_weighted(top_n), os.path.join(out_dir, "top_ctr"))
        write_csv(top, os.path.join(out_dir, "top_ctr_csv"), single_file=True)
        export_audiences(t.listener_audience_of(top, bounded=True), top, os.path.join(out_dir, "audiences"),
                         bounded=True)
    finally:
        t.artist_plays.unpersist()
    return top


def run_targeting_per_user(raw: RawInputs, out_dir: str, top_n: int = 5,
                           taste: TasteSettings = TasteSettings(),
                           clusters: ClusterSettings = ClusterSettings()) -> DataFrame:
    """The whole targeting job with merged cohorts, every member targeted and the per-user rate.

    Writes cohorts, merged cohorts with their artist, the top `top_n`
    per-user rates and their mean. Returns the top rates
    (notification_id, sent, clicked, ctr_pct).
    """
    spark = raw.plays.sparkSession
    lis = _listening_with_staged_counts(raw, out_dir)
    cohorts = train_and_write_cohorts(lis.counts, out_dir, taste, clusters)
    t = lis.with_cohorts(cohorts, clusters.k)
    # The merged cohorts and the rates both start from it.
    t.top_artists = stage(t.top_artists, os.path.join(out_dir, "top_artists"))
    stage(t.merged, os.path.join(out_dir, "merged_cohorts"))
    top = stage(t.top_per_user(top_n), os.path.join(out_dir, "top_ctr_per_user"))
    write_csv(top, os.path.join(out_dir, "top_ctr_per_user_csv"), single_file=True)
    mean = ev.mean_rate(top)
    write_parquet(mean, os.path.join(out_dir, "mean_top_ctr"))
    write_csv(mean, os.path.join(out_dir, "mean_top_ctr_csv"), single_file=True)
    return spark.read.parquet(os.path.join(out_dir, "top_ctr_per_user"))


def run_chosen_targeting(raw: RawInputs, out_dir: str, notification_ids: list[int] | None = None, top_n: int = 5,
                         taste: TasteSettings = TasteSettings(),
                         clusters: ClusterSettings = ClusterSettings()) -> DataFrame:
    """The whole targeting job for notifications that the caller chooses, with the per-user rate.

    notification_ids: by default the `top_n` notifications with the most
    clickers, ties to the lower id. Writes the cohorts, the report, the mean
    rate of the listed notifications that have one, and for each the users it
    reaches and their artist (Parquet and CSV, one folder per notification; a
    notification that reaches nobody has none).

    Returns one row per listed id: notification_id, clickers (users with a
    click on it), sent, clicked and ctr_pct (0, 0 and null if it reaches nobody).
    """
    spark = raw.plays.sparkSession
    lis = _listening_with_staged_counts(raw, out_dir)
    clickers = ev.clicker_counts(lis.clicks)
    if notification_ids is None:
        listed = clickers.orderBy(F.desc("clickers"), "notification_id").limit(top_n).select("notification_id")
    else:
        listed = spark.createDataFrame([(i,) for i in sorted(set(notification_ids))], "notification_id long")
    listed = stage(listed, os.path.join(out_dir, "listed"))
    t = lis.with_cohorts(train_and_write_cohorts(lis.counts, out_dir, taste, clusters), clusters.k).only(listed)
    # The audiences and the rates both start from it.
    t.top_artists = stage(t.top_artists, os.path.join(out_dir, "top_artists"))
    export_audiences(t.cohort_audience, listed, os.path.join(out_dir, "audiences"), bounded=True)
    report = listed.join(ev.clicker_counts(t.listening.clicks), "notification_id", "left").join(
        t.ctr_per_user, "notification_id", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("clickers", "sent", "clicked")]
    report = stage(report.select("notification_id", *counts, "ctr_pct"), os.path.join(out_dir, "report"))
    mean = stage(ev.mean_rate(report.where("ctr_pct is not null")), os.path.join(out_dir, "mean_ctr"))
    write_csv(mean, os.path.join(out_dir, "mean_ctr_csv"), single_file=True)
    return report


def run_release_targeting(raw: RawInputs, out_dir: str) -> DataFrame:
    """Find an audience for every release among the fans of its artists and of similar ones, and score it on the clicks.

    Works for artists that top no cohort. Writes the audience
    (notification_id, user_id, artist_id: the user's favourite) and the
    report, which it returns (see `release_rate`).
    """
    lis = Listening(raw)
    lis.credits = stage(lis.credits, os.path.join(out_dir, "credits"))
    favourites = stage(lis.user_top_artist.select("user_id", "artist_id"), os.path.join(out_dir, "favourites"))
    reach = stage(tg.release_reach(lis.notification_links, similar_artists(lis.credits)), os.path.join(out_dir, "reach"))
    # One artist may be the favourite of a third of all users.
    audience = lookup_join(favourites, reach, "artist_id", fits_broadcast(reach))
    write_parquet(audience.select("notification_id", "user_id", "artist_id"), os.path.join(out_dir, "audience"))
    return stage(tg.release_rate(reach, favourites, lis.clicks), os.path.join(out_dir, "report"))


def run_time_split(raw: RawInputs, out_dir: str, cutoff: str = "2026-03-16",
                   taste: TasteSettings = TasteSettings(),
                   clusters: ClusterSettings = ClusterSettings()) -> DataFrame:
    """Train on plays before `cutoff` (UTC day of ts), score per-user rate on clicks from it on.

    Writes the cohort table trained before the cutoff. Clicks count when
    their date is a valid yyyymmdd day on or after the cutoff.
    """
    day = F.to_date(F.lit(cutoff))
    train_plays = raw.plays.where(F.col("ts").isNotNull() & (utc_day("ts") < day))
    test_clicks = raw.notification_clicks.where(parse_log_day("date") >= day)
    train_raw = RawInputs(plays=train_plays, song_artists=raw.song_artists,
                          notification_artists=raw.notification_artists, notification_clicks=test_clicks)
    lis = _listening_with_staged_counts(train_raw, out_dir)
    cohorts = train_and_write_cohorts(lis.counts, out_dir, taste, clusters)
    return lis.with_cohorts(cohorts, clusters.k).ctr_per_user


def run_k_sweep(raw: RawInputs, out_dir: str, ks: tuple[int, ...] = (10, 30, 100, 300), top_n: int = 5,
                taste: TasteSettings = TasteSettings(),
                clusters: ClusterSettings = ClusterSettings()) -> DataFrame:
    """Mean per-user rate of the best `top_n` notifications for several cohort counts.

    Taste vectors are learned and standardised once; only the clustering
    is repeated per k. Returns (k, cohorts, notifications, mean_ctr_pct).
    """
    spark = raw.plays.sparkSession
    lis = _listening_with_staged_counts(raw, out_dir)
    factors = training.user_factors(lis.counts, taste)
    scaled = stage(vectors.standardize(factors.select(
        "user_id", "user_index", F.col("features").cast("array<double>").alias("v")), "v")
        .select("user_id", "user_index", "scaled"), os.path.join(out_dir, "scaled_factors"))
    # By user, as they meet the cohorts of every k.
    lis.credits = credits = lis.credits.repartition("user_id").persist()
    rows = []
    try:
        for k in ks:
            settings = ClusterSettings(k=k, seed=clusters.seed, max_iter=clusters.max_iter, tol=clusters.tol,
                                       rows_per_partition=clusters.rows_per_partition)
            assigned = training.cluster_vectors(scaled, "user_index", "scaled", settings)
            cohorts = stage(assigned.join(scaled.select("user_index", "user_id"), "user_index")
                            .select("user_id", "cohort_id"), os.path.join(out_dir, f"cohorts_k{k}"))
            t = lis.with_cohorts(cohorts, k)
            t.top_artists = stage(t.top_artists, os.path.join(out_dir, f"top_artists_k{k}"))
            mean = ev.mean_rate(t.top_per_user(top_n)).first()
            used = cohorts.select("cohort_id").distinct().count()
            rows.append((k, used, mean["notifications"], mean["mean_ctr_pct"]))
    finally:
        credits.unpersist()
    schema = "k int, cohorts bigint, notifications int, mean_ctr_pct double"
    # One row per tried k: a handful of numbers.
    return stage(spark.createDataFrame(rows, schema), os.path.join(out_dir, "sweep"))


def baseline_recipients(lis: Listening) -> DataFrame:
    """Each notification reaches, once, every user whose own top artist it features."""
    links = broadcast_if_small(lis.notification_links.select("notification_id", "artist_id").distinct())
    return lis.user_top_artist.join(links, "artist_id").select("notification_id", "user_id")


def targeting_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole targeting job on the folder's tables, play-weighted; outputs in the job folder."""
    return run_targeting(read_inputs(spark, source_dir), job_folder(spark, "targeting_run", source_dir))


def targeting_run_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole targeting job on the folder's tables, per-user rate; outputs in the job folder."""
    return run_targeting_per_user(read_inputs(spark, source_dir), job_folder(spark, "targeting_run_per_user", source_dir))


def release_targeting_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audiences of all releases among fans of their and similar artists; outputs in the job folder."""
    return run_release_targeting(read_inputs(spark, source_dir), job_folder(spark, "release_targeting_run", source_dir))


def time_split_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohorts trained before 2026-03-16, scored on clicks from that day on."""
    return run_time_split(read_inputs(spark, source_dir), job_folder(spark, "time_split_evaluation", source_dir))


def cohort_k_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean top-five per-user rate for k in 10, 30, 100 and 300."""
    return run_k_sweep(read_inputs(spark, source_dir), job_folder(spark, "cohort_k_sweep", source_dir))


def top_artist_baseline_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-free baseline: users grouped by their own top artist, per-user rate."""
    lis = Listening.from_folder(spark, source_dir)
    return ev.ctr_per_user(baseline_recipients(lis), lis.clicks)

