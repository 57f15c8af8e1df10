"""Estimates stay within their stated bounds of the exact values."""

import bisect

from pyspark.sql import functions as F

from cohortcast.plans import listening


def test_daily_listeners_within_five_percent(spark, sf001):
    exact = {r["day"]: r["listeners"] for r in listening.daily_active_listeners(spark, sf001).collect()}
    est = {r["day"]: r["listeners_estimate"] for r in listening.approx_daily_active_listeners(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_artist_reach_within_five_percent(spark, sf001):
    exact = {r["artist_id"]: r["listeners"] for r in listening.artist_listener_reach(spark, sf001).collect()}
    est = {r["artist_id"]: r["listeners_estimate"] for r in listening.approx_artist_reach(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_quantile_ranks(spark, sf001):
    counts = sorted(r["plays"] for r in listening.play_counts(spark, sf001)
                    .groupBy("user_id").agg(F.sum("plays").alias("plays")).collect())
    n = len(counts)
    for r in listening.approx_plays_per_user_quantiles(spark, sf001).collect():
        lo, hi = bisect.bisect_left(counts, r["plays"]) + 1, bisect.bisect_right(counts, r["plays"])
        target = r["quantile"] * n
        assert lo <= target + 0.01 * n and hi >= target - 0.01 * n, r


def test_hot_songs(spark, sf001):
    stats = listening.play_counts(spark, sf001).groupBy("song_id").agg(F.sum("plays").alias("c")).collect()
    total = sum(r["c"] for r in stats)
    exact = {r["song_id"]: r["c"] for r in stats}
    got = {r["song_id"]: r["plays_estimate"] for r in listening.approx_hot_songs(spark, sf001).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[s] >= 0.009 * total for s in got)
    assert all(abs(got[s] - exact[s]) <= 0.01 * exact[s] for s in got)
