"""A hit song holding a third of all plays, and the sinks' file layout."""

import os

from pyspark.sql import functions as F

from cohortcast.operators import listening
from cohortcast.sources.sinks import write_csv, write_parquet
from compare import rows_of


def skewed_counts(spark):
    # Made-up listeners: 'hit' is played by every user, other songs by few.
    rows = [(f"u{i}", "hit", 1 + i % 3) for i in range(3000)]
    rows += [(f"u{i}", f"s{i % 50}", 1) for i in range(3000)]
    return spark.createDataFrame(rows, "user_id string, song_id string, plays long")


def brute_credits(counts, links):
    per_song = {}
    for s, a in links:
        per_song.setdefault(s, []).append(a)
    out = {}
    for u, s, p in counts:
        for a in per_song.get(s, []):
            out[(u, a)] = out.get((u, a), 0) + p
    return sorted((u, a, p) for (u, a), p in out.items())


def test_hot_song_credits_with_and_without_broadcast(spark):
    counts = skewed_counts(spark)
    links_rows = [("hit", 7), ("hit", 7), ("hit", 8)] + [(f"s{i}", i % 5) for i in range(50)]
    links = spark.createDataFrame(links_rows, "song_id string, artist_id long")
    want = brute_credits([tuple(r) for r in counts.collect()], links_rows)
    broadcast = listening.credit_artists(counts, links)
    shuffled = listening.credit_artists(counts, links, max_broadcast_rows=1)
    assert sorted(tuple(r) for r in broadcast.select("user_id", "artist_id", "plays").collect()) == want
    assert sorted(tuple(r) for r in shuffled.select("user_id", "artist_id", "plays").collect()) == want


def test_favourite_of_a_huge_group(spark):
    counts = skewed_counts(spark)
    links = spark.createDataFrame([("hit", 7), ("hit", 8)] + [(f"s{i}", 7) for i in range(50)],
                                  "song_id string, artist_id long")
    top = listening.user_top_artist(listening.credit_artists(counts, links))
    # Every listener credits 7 at least as often as 8, so 7 always wins (ties to the lower id).
    assert {r["artist_id"] for r in top.collect()} == {7}


def test_sinks_round_trip_and_overwrite(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "notification_id long, user_id string")
    write_csv(df, os.path.join(scratch, "one"), single_file=True)
    write_csv(df, os.path.join(scratch, "one"), single_file=True)
    parts = [f for f in os.listdir(os.path.join(scratch, "one")) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(scratch, "one", parts[0])) as f:
        assert f.readline().strip() == "notification_id,user_id"
    write_parquet(df, os.path.join(scratch, "by_id"), partition_by=["notification_id"])
    write_parquet(df, os.path.join(scratch, "by_id"), partition_by=["notification_id"])
    folders = sorted(f for f in os.listdir(os.path.join(scratch, "by_id")) if f.startswith("notification_id="))
    assert folders == ["notification_id=1", "notification_id=2"]
    back = spark.read.parquet(os.path.join(scratch, "by_id")).select("notification_id", "user_id")
    assert rows_of(back.collect()) == rows_of(df.collect())
    assert back.where(F.col("notification_id") == 2).count() == 2


def test_skew_split_join_salts_when_hot_rows_are_many(spark):
    from cohortcast.operators.joins import skew_split_join
    counts = skewed_counts(spark)
    # Made-up links: the hit song has many link rows, so its side cannot be broadcast under a tiny bound.
    links_rows = [("hit", a) for a in range(20)] + [(f"s{i}", i % 5) for i in range(50)]
    links = spark.createDataFrame(links_rows, "song_id string, artist_id long")
    joined = skew_split_join(counts, links, "song_id", max_broadcast_rows=5, salt_buckets=8)
    plain = counts.join(links, "song_id")
    assert rows_of(joined.select(*plain.columns).collect()) == rows_of(plain.collect())
