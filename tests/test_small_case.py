"""The targeting rules worked through a small case with every edge."""

import re

import pytest

from cohortcast.operators import evaluation as ev, targeting as tg
from cohortcast.operators.listening import similar_artists
from cohortcast.plans.context import Listening
from cohortcast.sources.raw import RawInputs, read_table
from small_case import COHORTS, write_exports


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    paths = write_exports(str(tmp_path_factory.mktemp("exports")))
    raw = RawInputs(**{n: read_table(spark, p, n, fmt="csv") for n, p in paths.items()})
    lis = Listening(raw)
    return lis.with_cohorts(spark.createDataFrame(COHORTS, "user_id string, cohort_id int"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning_counts(case):
    lis = case.listening
    assert lis.plays.count() == 12
    assert lis.song_links.count() == 5
    assert lis.notification_links.count() == 6
    assert lis.clicks.count() == 7


def test_popularity_and_top_artists(case):
    assert rows(case.popularity, "cohort_id", "artist_id", "plays") == [
        (0, 10, 5), (0, 20, 1), (0, 30, 1), (1, 10, 2), (1, 20, 2), (2, 30, 2), (4, 40, 1)]
    # Cohort 1 ties between 10 and 20: the lowest id wins. Cohort 3 has no credit.
    assert rows(case.top_artists, "cohort_id", "artist_id") == [(0, 10), (1, 10), (2, 30), (4, 40)]
    assert rows(case.assignments, "user_id") == [(u,) for u in ["u1", "u2", "u3", "u4", "u5", "u6", "u8"]]
    assert rows(case.merged, "cohort_id", "merged_cohort_id") == [(0, 0), (1, 0), (2, 2), (4, 4)]


def test_audiences(case):
    listeners = rows(case.listener_audience.where("notification_id = 100"), "user_id", "weight")
    assert listeners == [("u1", 3), ("u2", 2), ("u4", 1), ("u5", 1)]
    members = rows(case.cohort_audience.where("notification_id = 100"), "user_id")
    assert members == [("u1",), ("u2",), ("u3",), ("u4",), ("u5",)]
    pairs = set(rows(case.listener_audience, "notification_id", "user_id"))
    assert pairs <= set(rows(case.cohort_audience, "notification_id", "user_id"))


def test_play_weighted_rate(case):
    got = rows(case.ctr_play_weighted, "notification_id", "clicked", "sent")
    # A repeated click gives 200 %; 400 was never clicked and 500 never sent.
    assert got == [(100, 3, 7), (200, 4, 2), (300, 1, 9)]


def test_per_user_rate(case):
    got = rows(case.ctr_per_user, "notification_id", "clicked", "sent")
    assert got == [(100, 2, 5), (200, 1, 1), (300, 1, 6), (400, 0, 1)]
    assert all(0 <= r["ctr_pct"] <= 100 for r in case.ctr_per_user.collect())


def test_per_user_rate_ignores_repeated_clicks(case):
    doubled = case.listening.clicks.unionByName(case.listening.clicks)
    assert rows(ev.ctr_per_user(case.cohort_audience, doubled), "notification_id", "clicked", "sent") == \
        rows(case.ctr_per_user, "notification_id", "clicked", "sent")


def test_merging_keeps_per_user_totals(case):
    merged = case.cohort_audience.join(case.merged.select("cohort_id", "merged_cohort_id"), "cohort_id")
    by_merged = ev.ctr_per_user(merged, case.listening.clicks, by=("notification_id", "merged_cohort_id"))
    totals = by_merged.groupBy("notification_id").sum("sent", "clicked")
    assert rows(totals, "notification_id", "sum(clicked)", "sum(sent)") == \
        rows(case.ctr_per_user, "notification_id", "clicked", "sent")


def test_top_and_mean(case):
    top = ev.top_notifications(case.ctr_per_user, 5)
    assert [r["notification_id"] for r in top.collect()] == [200, 100, 300, 400]
    mean = ev.mean_rate(top).first()
    assert mean["notifications"] == 4
    assert mean["mean_ctr_pct"] == pytest.approx((100 + 40 + 100 / 6 + 0) / 4)


def test_rate_examples(spark):
    # A cohort of 100 users of whom 10 click gives 10 %; four users with two clickers give 50 %.
    audience = spark.createDataFrame([(1, f"user{i}") for i in range(100)] + [(2, x) for x in "ABCD"],
                                     "notification_id long, user_id string")
    clicks = spark.createDataFrame([(1, f"user{i}") for i in range(10)] + [(2, "A"), (2, "C")],
                                   "notification_id long, user_id string")
    got = {r["notification_id"]: r["ctr_pct"] for r in ev.ctr_per_user(audience, clicks).collect()}
    assert got == {1: 10.0, 2: 50.0}


def test_notifications_without_audience(case):
    lonely = tg.notifications_without_audience(case.listening.notification_links, case.top_artists,
                                               case.listening.clicks)
    assert rows(lonely, "notification_id", "artists", "clicks") == [(500, 1, 1)]


def test_bounded_and_unbounded_cohorts_agree(case, spark):
    bounded = case.listening.with_cohorts(case.cohorts, max_cohorts=5)
    assert bounded.routes_small and not case.routes_small
    for attr in ("ctr_per_user", "ctr_play_weighted", "assignments", "listener_audience"):
        assert sorted(map(tuple, getattr(bounded, attr).collect())) == sorted(map(tuple, getattr(case, attr).collect()))


def brute_ari(a, b):
    from collections import Counter
    from math import comb
    n = len(a)
    cells = Counter(zip(a, b))
    index = sum(comb(v, 2) for v in cells.values())
    sa = sum(comb(v, 2) for v in Counter(a).values())
    sb = sum(comb(v, 2) for v in Counter(b).values())
    expected = sa * sb / comb(n, 2)
    return (index - expected) / ((sa + sb) / 2 - expected)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_adjusted_rand_index_matches_brute_force(spark, seed):
    import random
    rng = random.Random(seed)
    ids = [f"user{i}" for i in range(200)]
    a = [rng.randrange(5) for _ in ids]
    b = [x if rng.random() < 0.6 else rng.randrange(7) for x in a]
    first = spark.createDataFrame(list(zip(ids, a)), "user_id string, cohort_id int")
    # The second grouping misses ten ids: only shared ids count.
    second = spark.createDataFrame(list(zip(ids, b))[10:], "user_id string, cohort_id int")
    got = ev.adjusted_rand_index(first, second).first()
    assert got["ids"] == 190
    assert got["ari"] == pytest.approx(brute_ari(a[10:], b[10:]))


def test_adjusted_rand_index_of_identical_groupings(spark):
    g = spark.createDataFrame([(f"u{i}", i % 4) for i in range(40)], "user_id string, cohort_id int")
    relabelled = g.selectExpr("user_id", "cohort_id + 10 as cohort_id")
    assert ev.adjusted_rand_index(g, relabelled).first()["ari"] == pytest.approx(1.0)


def test_artists_that_take_the_targeting(case):
    assert rows(case.artist_share, "artist_id", "cohorts", "listeners", "share") == [
        (10, 2, 5, 0.625), (30, 1, 1, 0.125), (40, 1, 1, 0.125)]


def test_artists_with_shared_listeners(case):
    # u2, u4 and u5 listen to both 10 and 20; u1 only to 10.
    similar = similar_artists(case.listening.credits)
    assert rows(similar, "artist_id", "rank", "similar_artist_id", "shared_listeners", "similarity") == [
        (10, 1, 20, 3, 0.75), (20, 1, 10, 3, 0.75)]


def test_favourites_take_one_shuffle_by_listener(case):
    lis = Listening(case.listening.raw)
    plan = lis.user_top_artist._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_clicks_meet_only_credits_of_routed_artists(case):
    t = case.listening.with_cohorts(case.cohorts, 5)
    plan = t.matched._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[cohort_id#\w+, artist_id#\w+\], \[cohort_id#\w+, artist_id#\w+\], LeftSemi", plan)
    assert sorted(map(tuple, t.matched.collect())) == sorted(map(tuple, case.matched.collect()))
