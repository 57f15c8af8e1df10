"""Every library query with a reference statement returns exactly its rows."""

import pytest

from cohortcast.plans import hygiene_sql, listening, listening_sql, sends, sends_sql, targeting, targeting_sql
from cohortcast.plans import vectors, vectors_sql
from cohortcast.streaming import folder_jobs, jobs_sql
from compare import assert_same

QUERIES = {
    **{name: getattr(listening, name) for name in listening_sql.ORACLES if hasattr(listening, name)},
    **{name: getattr(sends, name) for name in sends_sql.ORACLES},
    "top_artist_baseline_ctr": targeting.top_artist_baseline_ctr,
    "release_targeting_run": targeting.release_targeting_run,
    "vector_column_stats": vectors.vector_column_stats,
    "standardize_vectors": vectors.standardize_vectors,
    **{name: getattr(folder_jobs, name) for name in jobs_sql.ORACLES},
}
SQL = {**hygiene_sql.ORACLES, **listening_sql.ORACLES, **targeting_sql.ORACLES, **vectors_sql.ORACLES,
       **jobs_sql.ORACLES, **sends_sql.ORACLES}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", [ "user_index",
                                   "notification_artist_coverage", "notification_fatigue",
                                  "notification_conversions", "stream_click_attribution"])
def test_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(QUERIES[name](spark, odd), odd, SQL[name])


def test_every_reference_has_a_query():
    assert set(SQL) == set(QUERIES)
