"""Roll-ups of valid plays: by hour of receipt, by viewer and show, and by day.

Views and hours add up across periods, so these are plain sums and counts
that Spark plans as partial (map-side) plus final aggregation. A re-sent event
still counts as a play. Hours are exact decimals, so totals do not depend on
how rows are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.operators.joins import join_dimension
from audimart.schemas import HOURS_SUM


def _measures() -> list:
    return [
        F.count(F.lit(1)).alias("views"),
        F.sum("view_hours").cast(HOURS_SUM).alias("view_time"),
    ]


def view_stats_hourly(plays: DataFrame) -> DataFrame:
    """Per receipt (dt, hour): views and hours by view date, episode and country."""
    return (
        plays.groupBy("dt", "hour", F.col("view_date").alias("date"), F.col("episode_id").alias("episode"), "country")
        .agg(*_measures())
    )


def viewer_stats_hourly(plays: DataFrame) -> DataFrame:
    """Per receipt (dt, hour): views and hours by view date, viewer, episode and country."""
    return plays.groupBy("dt", "hour", "view_date", "viewer_id", "episode_id", "country").agg(*_measures())


def plays_with_show(plays: DataFrame, episodes: DataFrame) -> DataFrame:
    """Each valid play with the show of its episode, null when the episode is unknown.

    ``episodes`` is the episode map (one row per broadcast id); the join keeps
    every play, so the row count equals the number of valid plays.
    """
    emap = episodes.select(F.col("id").alias("episode_id"), "show_id")
    return join_dimension(plays, emap, "episode_id", "left").select(
        "episode_id", "view_date", "country", "view_hours", "viewer_id", "dt", "hour", "show_id"
    )


def user_show_hourly(plays: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per receipt (dt, hour): views and hours by view date, viewer and show.

    The show comes from the lookup of the play's receipt date; an episode
    missing from it gives a null show, kept as its own group. The viewer's
    country is the alphabetically greatest among the group's plays.
    """
    day_map = lookup.select("dt", F.col("id").alias("episode_id"), "show")
    joined = join_dimension(plays, day_map, ["dt", "episode_id"], "left")
    group = ["dt", "hour", "date", "user", "show"]
    joined = joined.withColumnsRenamed({"view_date": "date", "viewer_id": "user"})
    # Summed per country first, so that only sums are sorted to find the greatest one, not plays.
    return joined.groupBy(*group, "country").agg(*_measures()).groupBy(*group).agg(
        F.sum("views").cast("long").alias("views"),
        F.sum("view_time").cast(HOURS_SUM).alias("view_time"),
        F.max("country").alias("country"),
    )


def known_views(per_day: DataFrame, episodes: DataFrame) -> DataFrame:
    """The daily fact from sums per (viewdate, episode, country): those of known episodes, with their show."""
    emap = episodes.select(F.col("id").alias("episode"), "show_id")
    return join_dimension(per_day, emap, "episode", "inner").select(
        "viewdate",
        "episode",
        "show_id",
        "country",
        "views",
        F.round("view_time", 0).cast("long").alias("hours_watched"),
        "view_time",
    )


def daily_views(plays: DataFrame, episodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The daily fact and its rejects.

    Returns ``(fact, rejects)``: the fact has one row per (viewdate, episode,
    country) of plays whose episode is in the episode map, with the show id,
    views, exact hours and hours rounded half up; rejects are the plays of
    unknown episodes. Plays are first rolled up per (date, episode, country),
    so the join to the map sees aggregated rows, not plays.
    """
    per_day = plays.groupBy(F.col("view_date").alias("viewdate"), F.col("episode_id").alias("episode"), "country").agg(
        *_measures()
    )
    known = episodes.select(F.col("id").alias("episode_id"))
    rejects = join_dimension(plays, known, "episode_id", "left_anti")
    return known_views(per_day, episodes), rejects
