"""The targeting tables as SQL views, and the headline report in Spark SQL.

Analysts can query every intermediate table of a targeting run by name;
Catalyst plans SQL and DataFrame code the same way, so the views cost
nothing until queried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortcast.plans.context import Targeting

# Keeps the views apart from a session's own, which may well have one named "plays".
VIEW_PREFIX = "targeting_"

# The five notifications with the best play-weighted rate, over the views
# registered by `register_views`.
TOP_CTR_SPARK_SQL = f"""
SELECT notification_id, ctr_pct
FROM {VIEW_PREFIX}ctr_play_weighted
ORDER BY ctr_pct DESC, notification_id
LIMIT 5
"""


def register_views(targeting: Targeting, prefix: str = VIEW_PREFIX) -> list[str]:
    """Register the tables of a targeting run as temporary views; return their names."""
    tables = {
        "plays": targeting.listening.plays,
        "play_counts": targeting.listening.counts,
        "song_links": targeting.listening.song_links,
        "notification_links": targeting.listening.notification_links,
        "clicks": targeting.listening.clicks,
        "cohorts": targeting.cohorts,
        "artist_plays": targeting.artist_plays,
        "popularity": targeting.popularity,
        "cohort_artists": targeting.top_artists,
        "assignments": targeting.assignments,
        "targets": targeting.targets,
        "listener_audience": targeting.listener_audience,
        "cohort_audience": targeting.cohort_audience,
        "ctr_play_weighted": targeting.ctr_play_weighted,
        "ctr_per_user": targeting.ctr_per_user,
    }
    names = []
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def top_ctr_sql(targeting: Targeting) -> DataFrame:
    """The headline report written in SQL over the registered views."""
    register_views(targeting)
    return targeting.cohorts.sparkSession.sql(TOP_CTR_SPARK_SQL)
