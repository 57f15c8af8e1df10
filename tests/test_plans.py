"""Physical plans: filters and columns reach the scan, no Python evaluation,
no cartesian products, and no single-partition window over user-sized data."""

import contextlib
import io

import pytest
from cohortcast.plans import listening, targeting, views
from cohortcast.plans.context import Listening


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def assert_clean_plan(df):
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


@pytest.mark.parametrize("fn", [listening.play_counts, listening.user_top_artist, listening.user_play_profile,
                                listening.artist_listener_reach, listening.hourly_song_plays,
                                targeting.top_artist_baseline_ctr
                                ])
def test_no_python_or_cartesian_nodes(spark, sf001, fn):
    assert_clean_plan(fn(spark, sf001))


def test_targeting_plan(spark, sf001):
    lis = Listening.from_folder(spark, sf001)
    cohorts = lis.user_top_artist.selectExpr("user_id", "cast(pmod(artist_id, 7) as int) as cohort_id")
    t = lis.with_cohorts(cohorts, max_cohorts=7)
    for df in (t.ctr_play_weighted, t.ctr_per_user, t.listener_audience, t.profile):
        assert_clean_plan(df)
    # With a proven bound on cohorts, the routing table is broadcast to the user-sized side.
    assert t.routes_small
    assert "BroadcastHashJoin" in plan_text(t.cohort_audience)
    # The user-keyed favourite-artist step is an aggregate, not a window.
    assert "Window" not in plan_text(lis.user_top_artist)


def test_sql_report_leaves_the_sessions_own_views_alone(spark, sf001):
    lis = Listening.from_folder(spark, sf001)
    t = lis.with_cohorts(lis.user_top_artist.selectExpr("user_id", "cast(pmod(artist_id, 7) as int) as cohort_id"), max_cohorts=7)
    spark.range(3).createOrReplaceTempView("plays")
    try:
        report = [tuple(row) for row in views.top_ctr_sql(t).collect()]
        assert spark.table("plays").count() == 3
    finally:
        spark.catalog.dropTempView("plays")
    rates = [(row.notification_id, row.ctr_pct) for row in t.ctr_play_weighted.collect()]
    assert report == sorted(rates, key=lambda r: (-r[1], r[0]))[:5]
