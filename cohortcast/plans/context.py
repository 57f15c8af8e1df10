"""Shared intermediate tables of one export folder.

`Listening` builds, lazily and once, the cleaned tables and the per-user
aggregates every report starts from. `Targeting` adds a cohort table and
derives everything targeting and evaluation need. Each property is a lazy
DataFrame; callers persist what they reuse across several actions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import cleaning, cohorts as coh, evaluation as ev, listening, targeting as tg
from cohortcast.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, broadcast_when
from cohortcast.sources.raw import RawInputs, read_inputs


class Listening:
    """Cleaned tables, play counts and artist credits of one set of raw inputs."""

    def __init__(self, raw: RawInputs, counts: DataFrame | None = None):
        self.raw = raw
        self._counts = counts

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "Listening":
        return cls(read_inputs(spark, source_dir))

    @cached_property
    def plays(self) -> DataFrame:
        return cleaning.clean_plays(self.raw.plays)

    @cached_property
    def song_links(self) -> DataFrame:
        return cleaning.clean_song_artists(self.raw.song_artists)

    @cached_property
    def notification_links(self) -> DataFrame:
        return cleaning.clean_notification_artists(self.raw.notification_artists)

    @cached_property
    def clicks(self) -> DataFrame:
        return cleaning.clean_notification_clicks(self.raw.notification_clicks)

    @cached_property
    def counts(self) -> DataFrame:
        if self._counts is not None:
            return self._counts
        # Laid out by listener, like the credits and cohorts that follow: one shuffle serves them all.
        return listening.play_counts(self.plays.repartition("user_id"))

    @cached_property
    def credits(self) -> DataFrame:
        return listening.credit_artists(self.counts, self.song_links)

    @cached_property
    def user_top_artist(self) -> DataFrame:
        return listening.user_top_artist(self.credits)

    @cached_property
    def reach(self) -> DataFrame:
        return listening.artist_listener_reach(self.credits)

    def with_cohorts(self, cohorts: DataFrame, max_cohorts: int | None = None) -> "Targeting":
        return Targeting(self, cohorts, max_cohorts)


class Targeting:
    """Everything targeting and evaluation derive from a cohort table (user_id, cohort_id).

    `max_cohorts`, when given, is a proven bound on the number of distinct
    cohort ids (k for a k-means clustering). It lets tables keyed by cohort,
    and routing tables, be broadcast without counting them.
    """

    def __init__(self, listening_: Listening, cohorts: DataFrame, max_cohorts: int | None = None):
        self.listening = listening_
        self.cohorts = cohorts
        self.max_cohorts = max_cohorts

    @cached_property
    def cohort_tables_small(self) -> bool:
        return self.max_cohorts is not None and self.max_cohorts <= DEFAULT_BROADCAST_ROWS

    @cached_property
    def routes_small(self) -> bool:
        if not self.cohort_tables_small:
            return False
        # Bounded count over the small base table of notification links.
        limit = DEFAULT_BROADCAST_ROWS // max(1, self.max_cohorts)
        return self.listening.notification_links.limit(limit + 1).count() <= limit

    @cached_property
    def cohort_plays(self) -> DataFrame:
        return coh.cohort_play_counts(self.listening.counts, self.cohorts)

    @cached_property
    def artist_plays(self) -> DataFrame:
        return coh.cohort_credits(self.listening.credits, self.cohorts)

    @cached_property
    def popularity(self) -> DataFrame:
        return coh.artist_popularity(self.artist_plays)

    @cached_property
    def top_artists(self) -> DataFrame:
        return coh.cohort_top_artist(self.popularity)

    @cached_property
    def assignments(self) -> DataFrame:
        return coh.assign_artists(self.cohorts, self.top_artists, self.cohort_tables_small)

    @cached_property
    def artist_share(self) -> DataFrame:
        return coh.artist_cohort_share(self.top_artists, self.cohorts, self.listening.plays)

    @cached_property
    def merged(self) -> DataFrame:
        return coh.merge_cohorts(self.top_artists, self.cohort_tables_small)

    @cached_property
    def profile(self) -> DataFrame:
        return coh.cohort_profile(self.cohorts, self.listening.counts, self.artist_plays, self.top_artists)

    @cached_property
    def targets(self) -> DataFrame:
        return tg.route_notifications(self.listening.notification_links, self.top_artists,
                                      self.cohort_tables_small)

    @cached_property
    def listener_audience(self) -> DataFrame:
        return tg.listener_audience(self.targets, self.artist_plays, self.routes_small)

    def listener_audience_of(self, notification_ids: DataFrame, bounded: bool = False) -> DataFrame:
        """The listener audience of chosen notifications only.

        The routing is cut to the chosen ids before any member is listed,
        so only their audiences are built. `bounded` says the id table is
        known to be small (a top-n report), so it is broadcast uncounted.
        """
        ids = notification_ids.select("notification_id").distinct()
        chosen = F.broadcast(ids) if bounded else broadcast_if_small(ids)
        routes = self.targets.join(chosen, "notification_id", "left_semi")
        return tg.listener_audience(routes, self.artist_plays, self.routes_small)

    @cached_property
    def cohort_audience(self) -> DataFrame:
        return tg.cohort_audience(self.targets, self.cohorts, self.routes_small)

    def only(self, notification_ids: DataFrame) -> "Targeting":
        """The same targeting for chosen notifications: links and clicks of all others are left out at once.

        Cohorts and their artists don't depend on notifications, so each
        chosen one keeps its audience and its rates.
        """
        lis = Listening(self.listening.raw, self.listening.counts)
        chosen = broadcast_if_small(notification_ids.select("notification_id").distinct())
        lis.notification_links = self.listening.notification_links.join(chosen, "notification_id", "left_semi")
        lis.clicks = self.listening.clicks.join(chosen, "notification_id", "left_semi")
        return Targeting(lis, self.cohorts, self.max_cohorts)

    # Rates are computed from the clicks and per-cohort tables; the audiences
    # above are listed only when asked for.

    @cached_property
    def matched(self) -> DataFrame:
        return ev.weighted_matches(self.targets, self.cohorts, self.artist_plays, self.listening.clicks,
                                   self.routes_small)

    @cached_property
    def sent_weighted(self) -> DataFrame:
        return ev.weighted_sent(self.targets, self.popularity, self.cohort_tables_small)

    @cached_property
    def ctr_play_weighted(self) -> DataFrame:
        return ev.play_weighted_rate(self.sent_weighted, self.matched)

    @cached_property
    def per_user_cells(self) -> DataFrame:
        return ev.per_user_cells(self.cohorts, self.targets, self.listening.clicks, self.routes_small)

    @cached_property
    def ctr_per_user(self) -> DataFrame:
        return ev.rate_from_cells(self.per_user_cells)

    @cached_property
    def ctr_by_cohort(self) -> DataFrame:
        return ev.rate_from_cells(self.per_user_cells, ("notification_id", "cohort_id"))

    @cached_property
    def ctr_by_merged_cohort(self) -> DataFrame:
        merged = self.merged.select("cohort_id", "merged_cohort_id")
        cells = self.per_user_cells.join(broadcast_when(merged, self.cohort_tables_small), "cohort_id")
        return ev.rate_from_cells(cells, ("notification_id", "merged_cohort_id"))

    @cached_property
    def evaluation(self) -> DataFrame:
        return ev.both_rates(self.ctr_per_user, self.sent_weighted, self.matched)

    @cached_property
    def recall(self) -> DataFrame:
        return ev.recall_by_cohort(self.listening.clicks, self.cohorts, self.targets, self.routes_small)

    def top_play_weighted(self, n: int = 5) -> DataFrame:
        return ev.top_notifications(self.ctr_play_weighted, n).select("notification_id", "ctr_pct")

    def top_per_user(self, n: int = 5) -> DataFrame:
        return ev.top_notifications(self.ctr_per_user, n)
