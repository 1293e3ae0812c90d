"""The viewership model: every derived dataset of one data folder, defined once.

``Viewership`` holds lazy DataFrame definitions. Each property builds its
plan from the stored tables through the operators, so every report composes
the same plans and Catalyst optimises the whole composition. The few
dimension-sized results joined into many reports (episode map, daily lookup,
show types, current shows) are computed once per model and written to the
shared checkpoint folder: later joins read them instead of recomputing the
feed, and their size check is a cheap count of stored rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audimart import session
from audimart.session import materialize
from audimart.operators import audience, dimensions, plays, rollups, schedule
from audimart.sources.tables import Tables

# Tables the stored dimension results are computed from.
DIMENSION_SOURCES = ["dim_episode", "dim_show", "dim_show_type", "schedule_feed"]


class Viewership:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.configure(spark)
        self.tables = Tables(spark, root)
        self._stored_fact: tuple | None = None

    _shared: dict = {}

    @classmethod
    def shared(cls, spark: SparkSession, root: str) -> "Viewership":
        """One model per session and data folder, so reports share its stored dimensions.

        The stored dimensions derive from the schedule feed and the mart's
        dimension tables only, so the key includes their current data files
        (a handful) with size and time of change: a changed feed or dimension gives a fresh model. Play
        events, and all that derives from them, are never kept: every query lists their files afresh.
        """
        key = (spark.sparkContext.applicationId, root, Tables(spark, root).file_state(DIMENSION_SOURCES))
        model = cls._shared.get(key)
        if model is None:
            model = cls._shared[key] = cls(spark, root)
        session.configure(spark)
        return model

    # -- play events --------------------------------------------------------

    @property
    def events(self) -> DataFrame:
        return self.tables.play_events()

    @property
    def valid_plays(self) -> DataFrame:
        return plays.valid_plays(self.events)

    # -- schedule feed ------------------------------------------------------

    @cached_property
    def feed(self) -> DataFrame:
        return self.tables.schedule_feed()

    @cached_property
    def day_broadcasts(self) -> DataFrame:
        return schedule.day_broadcasts(self.feed)

    @cached_property
    def daily_shows(self) -> DataFrame:
        return schedule.normalize_shows(self.day_broadcasts)

    @cached_property
    def daily_episodes(self) -> DataFrame:
        return schedule.normalize_episodes(self.day_broadcasts)

    @cached_property
    def show_lookup(self) -> DataFrame:
        return materialize(schedule.show_lookup(self.day_broadcasts), "show_lookup")

    @cached_property
    def episode_map(self) -> DataFrame:
        """One row per known broadcast; written once to the shared folder and reused."""
        return materialize(schedule.episode_map(self.feed, self.tables.dim_episode()), "episode_map")

    # -- dimensions ---------------------------------------------------------

    @cached_property
    def show_types(self) -> DataFrame:
        codes = self.feed.select(F.col("_embedded.show.type").alias("code"))
        return materialize(dimensions.extract_show_types(self.tables.dim_show_type(), codes), "show_types")

    @cached_property
    def accepted_shows(self) -> DataFrame:
        """Accepted daily show rows with the type resolved to its id."""
        accepted, _ = dimensions.conform(self.daily_shows, dimensions.show_reasons())
        return dimensions.resolve_show_type(accepted, self.show_types).withColumnRenamed("type", "type_text")

    @cached_property
    def accepted_episodes(self) -> DataFrame:
        accepted, _ = dimensions.conform(self.daily_episodes, dimensions.episode_reasons())
        return accepted

    @cached_property
    def merged_shows(self) -> DataFrame:
        return dimensions.merge_shows(self.tables.dim_show(), self.accepted_shows)

    @cached_property
    def merged_episodes(self) -> DataFrame:
        return dimensions.merge_episodes(self.tables.dim_episode(), self.accepted_episodes)

    @cached_property
    def current_shows(self) -> DataFrame:
        """Shows kept current; written once to the shared folder and reused."""
        return materialize(
            dimensions.upsert(self.tables.dim_show(), self.accepted_shows, dimensions.SHOW_COLUMNS), "current_shows"
        )

    # -- facts --------------------------------------------------------------

    @property
    def plays_with_show(self) -> DataFrame:
        return rollups.plays_with_show(self.valid_plays, self.episode_map)

    @property
    def daily_views_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return rollups.daily_views(self.valid_plays, self.episode_map)

    @property
    def daily_views(self) -> DataFrame:
        return self.daily_views_and_rejects[0]

    @property
    def stored_daily_views(self) -> DataFrame:
        """The daily fact in the shared folder, stored anew when play events have changed."""
        state = self.tables.file_state(["play_events"])
        if self._stored_fact is None or self._stored_fact[0] != state:
            self._stored_fact = state, materialize(self.daily_views, "daily-views")
        return self._stored_fact[1]

    @property
    def viewing(self) -> DataFrame:
        """The stored daily fact with the column names of plays: what reports of views and hours add up."""
        return self.stored_daily_views.select(
            F.col("viewdate").alias("view_date"), F.col("episode").alias("episode_id"), "show_id", "country", "views", F.col("view_time").alias("view_hours")
        )

    @property
    def weekly_detail(self) -> DataFrame:
        return audience.weekly_detail(self.plays_with_show)

    @property
    def user_show_weekly(self) -> DataFrame:
        return audience.user_show_weekly(self.weekly_detail)

    @property
    def viewer_profiles(self) -> DataFrame:
        return audience.viewer_profiles(self.weekly_detail, self.current_shows)

    @property
    def show_viewers(self) -> DataFrame:
        return audience.show_viewers(self.weekly_detail, self.current_shows)
