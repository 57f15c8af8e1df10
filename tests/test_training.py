"""Taste learning and clustering: dense indexes, planted tastes, reproducibility."""

import pytest


def planted_counts(spark):
    # Made-up listeners 0..59 in three taste groups; each plays ten songs of its group.
    rows = []
    for user in range(60):
        g = user % 3
        for j in range(10):
            rows.append((f"user{user:02d}", f"song{10 * g + j:02d}", 3 + (user + j) % 2))
    return spark.createDataFrame(rows, "user_id string, song_id string, plays long")


def groups_of(cohorts):
    by_cohort = {}
    for r in cohorts.collect():
        by_cohort.setdefault(r["cohort_id"], set()).add(r["user_id"])
    return sorted(sorted(s) for s in by_cohort.values())


def test_dense_index_has_no_gaps(spark, sf001):
    from cohortcast.plans import listening
    idx = [r["user_index"] for r in listening.user_index(spark, sf001).collect()]
    assert sorted(idx) == list(range(len(idx)))
