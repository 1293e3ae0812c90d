"""Ready-to-run reports over a data folder: each takes ``(spark, root)``.

``root`` is the folder holding the stored tables (``<root>/<table>.parquet``).
Every function builds its plan from the whole tables and returns a DataFrame.
Some first write a small intermediate result (hours per show and week, say) to
the shared folder, so that later steps do not go over all plays again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audimart.functions.columns import week_start
from audimart.operators import dimensions, forecast, insights, overlap, plays, recommend, returning, rollups, schedule, segments, sketches, viewing
from audimart.plans.model import Viewership
from audimart.session import materialize


def _m(spark: SparkSession, root: str) -> Viewership:
    return Viewership.shared(spark, root)


# -- play events -------------------------------------------------------------


def scan_play_events(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).valid_plays


def play_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    return plays.play_rejects(_m(spark, root).events)


def play_event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return plays.quality_report(_m(spark, root).events)


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    return plays.late_event_report(_m(spark, root).events)


def viewer_country_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return plays.viewer_country_conflicts(_m(spark, root).valid_plays)


def daily_active_viewers(spark: SparkSession, root: str) -> DataFrame:
    return plays.daily_active_viewers(_m(spark, root).valid_plays)


def view_stats_hourly(spark: SparkSession, root: str) -> DataFrame:
    return rollups.view_stats_hourly(_m(spark, root).valid_plays)


def user_show_hourly(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return rollups.user_show_hourly(m.valid_plays, m.show_lookup)


def plays_with_show(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).plays_with_show


def daily_views(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).daily_views


# -- schedule feed -----------------------------------------------------------


def scan_schedule_json(spark: SparkSession, root: str) -> DataFrame:
    return schedule.flatten_feed(_m(spark, root).feed)


def episodes_per_day(spark: SparkSession, root: str) -> DataFrame:
    return schedule.episodes_per_day(_m(spark, root).feed)


def filter_airdate(spark: SparkSession, root: str) -> DataFrame:
    return schedule.filter_airdate(_m(spark, root).feed)


def dedup_episodes(spark: SparkSession, root: str) -> DataFrame:
    return schedule.dedup_episodes(_m(spark, root).feed)


def dedup_shows(spark: SparkSession, root: str) -> DataFrame:
    return schedule.dedup_shows(_m(spark, root).feed)


def show_lookup(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).show_lookup


def normalize_episodes(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).daily_episodes


def normalize_shows(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).daily_shows


# -- dimensions --------------------------------------------------------------


def conform_dimension(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return dimensions.conform_report(m.daily_shows, m.daily_episodes)


def extract_show_types(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).show_types


def resolve_show_type(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return dimensions.resolve_show_type(m.daily_shows, m.show_types).select("dt", "id", "show_type")


def merge_shows(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).merged_shows


def merge_episodes(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).merged_episodes


def upsert_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).current_shows


def show_history(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.show_history(_m(spark, root).feed)


def feed_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.feed_snapshot_diff(schedule.feed_broadcasts(_m(spark, root).feed))


# -- weekly audience ---------------------------------------------------------


def user_show_weekly(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).user_show_weekly


def viewer_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).viewer_profiles


def show_viewers(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).show_viewers


# -- questions ---------------------------------------------------------------


def genre_hours_by_country(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return insights.genre_hours_by_country(m.viewing, m.current_shows)


def genre_by_daypart(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return insights.genre_by_daypart(m.viewing, m.episode_map, m.current_shows)


def popularity_after_end(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return insights.popularity_after_end(m.viewing, m.current_shows)


def multilingual_favourites(spark: SparkSession, root: str) -> DataFrame:
    return insights.multilingual_favourites(_m(spark, root).show_viewers)


def small_loyal_shows(spark: SparkSession, root: str) -> DataFrame:
    return insights.small_loyal_shows(_m(spark, root).show_viewers)


def binge_rate(spark: SparkSession, root: str) -> DataFrame:
    return insights.binge_rate(_m(spark, root).plays_with_show)


def regional_hits(spark: SparkSession, root: str) -> DataFrame:
    return insights.regional_hits(_m(spark, root).stored_daily_views)


def cancellation_impact(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return insights.cancellation_impact(m.show_viewers, m.user_show_weekly, m.current_shows)


def engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.engagement_summary(_m(spark, root).viewer_profiles)


def show_period_reach(spark: SparkSession, root: str) -> DataFrame:
    return insights.show_period_reach(_m(spark, root).plays_with_show)


def unknown_episode_plays(spark: SparkSession, root: str) -> DataFrame:
    return insights.unknown_episode_plays(_m(spark, root).daily_views_and_rejects[1])


def catch_up_share(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return insights.catch_up_share(m.viewing, m.episode_map)


def show_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.show_weekly_trend(_weekly_hours(spark, root))


def _weekly_hours(spark: SparkSession, root: str) -> DataFrame:
    fact = _m(spark, root).stored_daily_views
    return fact.select("show_id", week_start("viewdate").alias("week_start"), "view_time")


def top_shows_by_country(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_shows_by_country(_m(spark, root).viewing)


def language_hours_by_country(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return insights.language_hours_by_country(m.viewing, m.current_shows)


def network_hours_by_country(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return insights.network_hours_by_country(m.plays_with_show, schedule.show_network(m.feed))


def show_retention(spark: SparkSession, root: str) -> DataFrame:
    return insights.show_retention(_m(spark, root).user_show_weekly)


def viewer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return insights.viewer_retention_cohorts(_m(spark, root).valid_plays)


# -- sketches, shared audiences, segments and forecasts ----------------------


def approx_show_reach(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_show_reach(_m(spark, root).plays_with_show)


def approx_daily_active_viewers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_daily_active_viewers(_m(spark, root).valid_plays)


def approx_viewer_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_viewer_hours_quantiles(_m(spark, root).plays_with_show)


def show_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    return overlap.show_audience_overlap(_m(spark, root).user_show_weekly)


def show_overlap_components(spark: SparkSession, root: str) -> DataFrame:
    return overlap.show_overlap_components(_m(spark, root).plays_with_show)


def catalog_reach_greedy(spark: SparkSession, root: str) -> DataFrame:
    return overlap.catalog_reach_greedy(_m(spark, root).plays_with_show)


def viewer_segments(spark: SparkSession, root: str) -> DataFrame:
    # Scaling, fitting and assigning all read the profiles.
    return segments.viewer_segments(materialize(_m(spark, root).viewer_profiles, "profiles"))


def show_hours_forecast(spark: SparkSession, root: str) -> DataFrame:
    hours = insights.stored_weekly_hours(_weekly_hours(spark, root))
    return forecast.show_hours_forecast(hours, insights.weeks_present(hours))


def recommend_shows(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommend_shows(_m(spark, root).plays_with_show)


def viewer_return_forecast(spark: SparkSession, root: str) -> DataFrame:
    return returning.viewer_return_forecast(_m(spark, root).valid_plays)


# -- viewing by attributes and moves between shows ----------------------------


def viewership_cube(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return viewing.viewership_cube(m.stored_daily_views, m.current_shows, m.show_types)


def viewing_by_show_version(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return viewing.viewing_by_show_version(m.viewing, materialize(dimensions.show_history(m.feed), "show-history"))


def episode_drop_off(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return viewing.episode_drop_off(m.plays_with_show, m.feed, m.tables.dim_episode())


def ended_show_successors(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return viewing.ended_show_successors(m.plays_with_show, m.current_shows)


def catalogue_cut_curve(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return viewing.catalogue_cut_curve(m.plays_with_show, m.current_shows)
