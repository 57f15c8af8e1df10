"""Incremental and streaming jobs survive stops: no batch lost, none applied twice."""

import os

from pyspark.sql import functions as F
from cohortcast.operators import cleaning, listening
from cohortcast.sources.raw import read_stream, read_table, table_path
from cohortcast.streaming import jobs
from cohortcast.streaming.sinks import latest_values
from compare import rows_of


def raw_plays(spark, root):
    return read_table(spark, table_path(f"{root}/sf0.001", "plays"), "plays")


def split_into_files(df, folder, parts):
    """Write `df` as `parts` files (by a row hash), returning the file folders in order."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def test_newest_values_are_found_without_sorting(spark):
    rows = [("a", 1, 5, 0), ("a", 2, None, 1), ("b", 7, 7, 0)]
    newest = latest_values(spark.createDataFrame(rows, "k string, x long, y long, epoch int"), ["k"], ["x", "y"])
    assert {tuple(r) for r in newest.collect()} == {("a", 2, None), ("b", 7, 7)}
    assert "SortAggregate" not in newest._jdf.queryExecution().toString()


def stage_files(files, visible):
    """Link the first `visible` part folders' files into one watched folder."""
    watched = os.path.join(os.path.dirname(files[0]), "watched")
    os.makedirs(watched, exist_ok=True)
    for i, folder in enumerate(files[:visible]):
        for name in os.listdir(folder):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(watched, f"{i}-{name}")):
                os.link(os.path.join(folder, name), os.path.join(watched, f"{i}-{name}"))
    return watched


def test_stream_play_counts_restart(spark, data_root, scratch):
    plays = raw_plays(spark, data_root)
    files = split_into_files(plays, os.path.join(scratch, "src"), 3)
    out = os.path.join(scratch, "out")
    watched = stage_files(files, 2)
    jobs.stream_play_counts(read_stream(spark, watched, "plays", max_files_per_trigger=1), out)
    stage_files(files, 3)
    final = jobs.stream_play_counts(read_stream(spark, watched, "plays", max_files_per_trigger=1), out)
    want = listening.play_counts(cleaning.clean_plays(plays))
    assert rows_of(final.collect()) == rows_of(want.collect())


def test_click_ingest_restart_keeps_rows_once(spark, data_root, scratch):
    clicks = read_table(spark, table_path(f"{data_root}/odd", "notification_clicks"), "notification_clicks")
    files = split_into_files(clicks, os.path.join(scratch, "src"), 3)
    out = os.path.join(scratch, "out")
    watched = stage_files(files, 1)
    jobs.click_ingest_stream(read_stream(spark, watched, "notification_clicks", 1), out)
    stage_files(files, 3)
    final = jobs.click_ingest_stream(read_stream(spark, watched, "notification_clicks", 1), out)
    want = clicks.where(F.col("notification_id").isNotNull() & F.col("user_id").isNotNull())
    assert rows_of(final.collect()) == rows_of(want.collect())
    rejected = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert rejected == clicks.count() - want.count()


def test_days_are_written_once_when_they_are_final(spark, scratch):
    # Made-up plays: 2026-03-02 00:00 UTC is 1772409600. The second row of u1 is logged a day late.
    start, day = 1772409600, 86400
    files = [[("u1", start, "s1", "20260302"), ("u2", start, "s1", "20260302"), ("u3", start, "s1", None)],
             [("u1", start + 5, "s2", "20260303"), ("u1", start + day, "s1", "20260303")],
             [("u1", start + 6 * day, "s1", "20260308")], [("u2", start + 20 * day, "s1", "20260322")]]
    written = []
    for number, rows in enumerate(files):
        _play_files(spark, os.path.join(scratch, "in", str(number)), [rows])
        stream = read_stream(spark, os.path.join(scratch, "in", "*", "*"), "plays", max_files_per_trigger=1)
        total = jobs.stream_daily_active_listeners(stream, os.path.join(scratch, "out"))
        days = spark.read.parquet(os.path.join(scratch, "out", "days"))
        written.append(sorted((str(r.day), r.listeners, r.plays) for r in days.collect()))
    first, second, last = ("2026-03-02", 2, 3), ("2026-03-03", 1, 1), ("2026-03-08", 1, 1)
    assert written == [[], [], [first], [first, second, last]] or written == [[], [], [first, second], [first, second, last]]
    assert sorted((str(r.day), r.listeners, r.plays) for r in total.collect()) == [
        ("2026-03-02", 3, 4), second, last, ("2026-03-22", 1, 1)]


def _play_files(spark, folder, days):
    """One file of plays per log day, in the order they are logged."""
    for number, rows in enumerate(days):
        spark.createDataFrame(rows, "user_id string, ts long, song_id string, date string").coalesce(1).write.parquet(
            os.path.join(folder, f"day={number}"))


def test_a_wrong_device_clock_loses_no_other_play(spark, scratch):
    # Made-up plays: 2026-03-02 00:00 UTC is 1772409600; u9's clock runs a year ahead.
    start, day, year = 1772409600, 86400, 365 * 86400
    days = [[("u1", start, "s1", "20260302"), ("u9", start + year, "s1", "20260302")],
            [("u1", start + day, "s1", "20260303"), ("u2", start + 60, "s1", "20260303"), ("u3", start, "s1", None)],
            [("u2", start + 7 * day, "s1", "20260309")],
            [("u1", start + 7 * day + 5, "s1", "20260309"), ("u1", start, "s1", "20260309")]]
    watched = os.path.join(scratch, "in")
    hourly, daily = os.path.join(scratch, "hourly"), os.path.join(scratch, "daily")
    pattern = os.path.join(watched, "*")
    for number, rows in enumerate(days):
        _play_files(spark, os.path.join(watched, str(number)), [rows])
        stream = lambda: read_stream(spark, os.path.join(pattern, "*"), "plays", max_files_per_trigger=1)
        songs = jobs.stream_hourly_song_plays(stream(), hourly)
        listeners = jobs.stream_daily_active_listeners(stream(), daily)
    plays = {(r.hour_start.timestamp() - start) / 3600: r.plays for r in songs.select("hour_start", "plays").collect()}
    # The last row is too late: logged a week after it was played.
    assert sorted(plays.values()) == [1, 1, 2, 3] and sum(plays.values()) == 7
    assert sorted((str(r.day), r.listeners, r.plays) for r in listeners.collect()) == [
        ("2026-03-02", 3, 3), ("2026-03-03", 1, 1), ("2026-03-09", 2, 2), ("2027-03-02", 1, 1)]


def test_cohorts_of_a_stream_stay_as_they_were_at_its_start(spark, scratch):
    watched, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    links = spark.createDataFrame([("s1", 7)], "song_id string, artist_id long")
    for number, cohort in enumerate([1, 2]):
        _play_files(spark, os.path.join(watched, str(number)), [[("u1", 0, "s1", "20260302")]])
        cohorts = spark.createDataFrame([("u1", cohort)], "user_id string, cohort_id int")
        final = jobs.stream_artist_popularity(read_stream(spark, os.path.join(watched, "*", "*"), "plays"), cohorts, links, out)
    assert [tuple(r) for r in final.collect()] == [(1, 7, 2)]
