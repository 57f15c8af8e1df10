"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("plays", "song_artists", "notification_artists", "notification_clicks", "notification_deliveries", "embeddings")


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, sf_dir: str, sql: str) -> None:
    cols, drows = duck_rows(sf_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    got, want = rows_of(tuple(r) for r in spark_df.collect()), rows_of(drows)
    assert len(got) == len(want)
    assert got == want
