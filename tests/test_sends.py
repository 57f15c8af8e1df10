"""Reports on sent and clicked notifications, on small rows worked out by hand."""

import itertools
import os
from datetime import date

import pytest

from cohortcast.operators import potential, sends, targeting
from cohortcast.sources.raw import read_stream
from cohortcast.streaming import jobs

DELIVERIES = "notification_id long, user_id string, day string"
CLICKS = "notification_id long, user_id string, date string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def pairs(spark, *given):
    return spark.createDataFrame(list(given), "notification_id long, user_id string")


def test_fatigue(spark):
    # u1: 1 on the 1st (again on the 5th), 2 and 3 on the 8th, 4 on the 9th; u2: 1 on the 1st.
    log = [(1, "u1", "20260301"), (1, "u1", "20260305"), (2, "u1", "20260308"), (3, "u1", "20260308"), (4, "u1", "20260309"),
           (1, "u2", "20260301"), (5, None, "20260301"), (5, "u2", None), (5, "u2", "20260230"), (1, "u2", "20260301")]
    clicks = pairs(spark, (4, "u1"), (4, "u1"), (1, "u2"), (9, "u2"))
    got = rows(sends.notification_fatigue(spark.createDataFrame(log, DELIVERIES), clicks))
    # Notification 1 is seven days before the 8th, but eight before the 9th.
    assert got == [(0, 2, 1, 50.0), (1, 2, 0, 0.0), (2, 1, 1, 100.0)]


def test_conversions(spark):
    start, day = 1772323200, 86400  # 2026-03-01 00:00 UTC
    plays = [("new", start + 9 * day, "s1", None), ("fan", start, "s1", None), ("fan", start + 8 * day - 1, "s2", None),
             ("late", start + 8 * day, "s1", None), ("late", None, "s1", None), ("other", start + 2 * day, "s9", None), ("new", start, None, None)]
    raw = spark.createDataFrame(plays, "user_id string, ts long, song_id string, date string")
    songs = spark.createDataFrame([("s1", 10), ("s1", 10), ("s2", 20), ("s9", 90)], "song_id string, artist_id long")
    links = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (2, 90)], "notification_id long, artist_id long")
    march = [date(2026, 3, i) for i in range(1, 31)]
    clicks = [(1, "new", march[9]), (1, "new", march[20]), (1, "fan", march[1]), (1, "late", march[1]), (1, "other", march[1]),
              (2, "silent", march[1]), (3, "fan", march[1]), (4, "fan", None)]
    got = rows(sends.notification_conversions(raw, songs, links, spark.createDataFrame(clicks, "notification_id long, user_id string, day date")))
    # new listens first on the day of the click; fan had before; late comes a day too late.
    assert got == [(1, 4, 2, 1, 50.0), (2, 1, 0, 0, 0.0), (3, 1, 0, 0, 0.0)]


@pytest.fixture()
def cohorts(spark):
    return spark.createDataFrame([("a", 0), ("b", 0), ("c", 0), ("d", 1)], "user_id string, cohort_id int")


def routed(spark, *routes):
    return spark.createDataFrame(list(routes), "notification_id long, artist_id long, cohort_id int")


def test_delivered_rate(spark, cohorts):
    log = [(1, "a", None), (1, "a", "20260301"), (1, "d", "x"), (1, "stranger", None), (1, None, None), (2, "d", None)]
    got = rows(sends.delivered_rate(spark.createDataFrame(log, DELIVERIES), pairs(spark, (1, "a"), (1, "a"), (1, "stranger"), (1, "b")),
                                    cohorts, routed(spark, (1, 10, 0), (1, 11, 0))))
    assert got == [(1, 3, 2, pytest.approx(200 / 3), 1, 1, 100.0), (2, 1, 0, 0.0, 0, 0, None)]


@pytest.mark.parametrize("small", [False, True])
def test_lift(spark, cohorts, small):
    plays = spark.createDataFrame([(user, "s") for user in "abdefg"], "user_id string, song_id string")
    # Active: a, b, d, e, f. c never played, g never clicked.
    clicks = pairs(spark, (1, "a"), (1, "a"), (1, "d"), (9, "b"), (9, "e"), (9, "f"), (1, "c"), (2, "a"))
    got = rows(potential.notification_lift(cohorts, routed(spark, (1, 10, 0), (2, 10, 1)), plays, clicks, small))
    assert got == [(1, 3, 2, 2, pytest.approx(200 / 3), 3, 1, pytest.approx(100 / 3), pytest.approx(3.0)), (2, 1, 1, 0, 0.0, 4, 1, 25.0, 0.0)]


@pytest.mark.parametrize("small", [False, True])
def test_best_artist(spark, cohorts, small):
    top = spark.createDataFrame([(0, 30, 5), (1, 99, 5)], "cohort_id int, artist_id long, plays long")
    links = spark.createDataFrame([(1, 20), (1, 20), (2, 20), (1, 30), (3, 10), (4, 5)], "notification_id long, artist_id long")
    clicks = pairs(spark, (1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "stranger"))
    # Cohort 0: artist 20 has 2 clicks over 3 x 2 pairs, 30 and 10 have 1 over 3 x 1. Nobody of cohort 1 clicked.
    assert rows(potential.cohort_best_artist(cohorts, top, links, clicks, small)) == [
        (0, 10, pytest.approx(100 / 3), 30, pytest.approx(100 / 3)), (1, 5, 0.0, 99, None)]
    assert rows(potential.cohort_best_artist(cohorts, top, links.limit(0), clicks, small)) == []


def add_file(spark, folder, number, schema, given):
    spark.createDataFrame(given, schema).coalesce(1).write.parquet(os.path.join(folder, str(number)))


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_click_attribution_in_any_order(spark, scratch, order):
    sent = [[(1, "u1", "20260305"), (2, "u1", "20260301")], [(1, "u1", "20260303"), (1, "u1", "20260303"), (3, None, "20260301")],
            [(1, "u2", "20260301"), (1, "u3", "2026-03-01")]]
    clicked = [[(1, "u1", "20260302"), (1, "u1", "20260308")], [(1, "u2", "20260304"), (1, "u2", "20260301"), (None, "u1", "20260301")],
               [(2, "u1", "20260305"), (1, "u1", "20260306"), (1, "u9", "20260301"), (1, "u3", None)]]
    for i, step in enumerate(order):
        # One stream runs forwards, the other backwards, with a restart after each file.
        add_file(spark, os.path.join(scratch, "sent"), i, DELIVERIES, sent[step])
        add_file(spark, os.path.join(scratch, "clicked"), i, CLICKS, clicked[2 - step])
        found = jobs.stream_click_attribution(
            read_stream(spark, os.path.join(scratch, "sent", "*"), "notification_deliveries", 1),
            read_stream(spark, os.path.join(scratch, "clicked", "*"), "notification_clicks", 1), os.path.join(scratch, "out"))
    march = [date(2026, 3, i) for i in range(1, 9)]
    assert rows(found) == sorted([(1, "u1", march[2], march[5]), (1, "u2", march[0], march[0]), (2, "u1", march[0], None)], key=repr)


def test_release_audience_notifies_once(spark, scratch, cohorts):
    links = "notification_id long, artist_id string"
    top = [(0, 10, 5), (1, 20, 5)]
    for number, given in enumerate([[(1, "10"), (1, "10.0"), (1, "x")], [(1, " 10"), (2, "20")], [(1, "20"), (3, "30")]]):
        add_file(spark, os.path.join(scratch, "in"), number, links, given)
        stream = read_stream(spark, os.path.join(scratch, "in", "*"), "notification_artists", 1)
        found = jobs.stream_release_audience(stream, cohorts, spark.createDataFrame(top, "cohort_id int, artist_id long, plays long"),
                                             os.path.join(scratch, "out"))
        # Cohorts stay as they were at the first start.
        top = [(0, 30, 5), (1, 30, 5)]
    assert rows(found) == [(1, "a", 10), (1, "b", 10), (1, "c", 10), (1, "d", 20), (2, "d", 20)]


def test_release_audience_takes_in_fans_of_similar_artists(spark):
    links = spark.createDataFrame([(1, 10), (1, 10), (2, 30), (3, 77)], "notification_id long, artist_id long")
    similar = spark.createDataFrame([(10, 20), (10, 30), (30, 10)], "artist_id long, similar_artist_id long")
    fans = spark.createDataFrame([("a", 10), ("b", 10), ("c", 20), ("d", 40)], "user_id string, artist_id long")
    reach = targeting.release_reach(links, similar)
    assert rows(reach) == [(1, 10, True), (1, 20, False), (1, 30, False), (2, 10, False), (2, 30, True), (3, 77, True)]
    clicks = pairs(spark, (1, "c"), (1, "c"), (1, "d"), (2, "a"))
    assert rows(targeting.release_rate(reach, fans, clicks)) == [(1, 3, 2, 1, pytest.approx(100 / 3)), (2, 2, 0, 1, 50.0)]
