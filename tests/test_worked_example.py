"""A small week of viewing whose results were worked out by hand.

The shows, broadcasts and plays are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import Row

from audimart import schemas
from audimart.operators import audience, insights, rollups
from audimart.plans import reports
from audimart.plans.model import Viewership

MONDAY, TUESDAY = dt.date(2021, 12, 20), dt.date(2021, 12, 21)


def _show(number, name, kind, language, genres, ended=None):
    links = {"self": {"href": f"https://example.org/shows/{number}"}}
    return {"id": number, "name": name, "type": kind, "language": language, "genres": genres, "ended": ended, "_links": links}


HARBOR = _show(10, "Harbor Case", "Scripted", "English", ["Crime", "Drama"])
TOKYO = _show(20, 'Tokyo, "Late"', "Talk Show", "Japanese", ["Comedy"], "2021-12-20")
FIELD = _show(30, "Open Field", "Scripted", None, [])


def _broadcast(day, position, number, airtime, name, show):
    return {
        "dt": day,
        "feed_pos": position,
        "id": number,
        "name": name,
        "season": 1,
        "type": "regular",
        "airdate": str(day),
        "airtime": airtime,
        "airstamp": f"{day}T{airtime or '00:00'}:00+00:00",
        "_links": {"self": {"href": f"https://example.org/episodes/{number}"}},
        "_embedded": {"show": show},
    }


FEED = [
    _broadcast(MONDAY, 0, 101, "20:00", "Pilot", HARBOR),
    _broadcast(MONDAY, 1, 102, "21:00", "Second", HARBOR),
    _broadcast(MONDAY, 2, 201, "08:00", "Finale", TOKYO),
    _broadcast(MONDAY, 3, 101, "20:00", "Pilot again", HARBOR),
    _broadcast(MONDAY, 4, 301, "", "Special", FIELD),
    _broadcast(TUESDAY, 0, 103, "20:00", "Third", {**HARBOR, "ended": "2021-12-21"}),
]

# Hour of receipt, episode, country, hours watched, viewer.
PLAYS = [
    (10, 101, "US", "1.50", 1),
    (10, 102, "US", "4.25", 1),
    (10, 101, "US", "0.50", 2),
    (10, 201, "US", "2.00", 2),
    (10, 201, "JP", "3.00", 3),
    (10, 999, "JP", "1.00", 3),
    (11, 101, "US", "0.50", 1),
    (11, 301, "US", "0.25", 2),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    plays = [
        {"episode_id": e, "view_date": MONDAY, "country": c, "view_hours": h, "viewer_id": v, "dt": MONDAY, "hour": hour}
        for hour, e, c, h, v in PLAYS
    ]
    tables = {"play_events": plays, "schedule_feed": FEED}
    for name, schema in schemas.TABLE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_hourly_and_daily_roll_ups(spark, root):
    assert _rows(reports.view_stats_hourly(spark, root), "hour", "episode", "country", "views", "view_time") == {
        (10, 101, "US", 2, D("2.00")),
        (10, 102, "US", 1, D("4.25")),
        (10, 201, "JP", 1, D("3.00")),
        (10, 201, "US", 1, D("2.00")),
        (10, 999, "JP", 1, D("1.00")),
        (11, 101, "US", 1, D("0.50")),
        (11, 301, "US", 1, D("0.25")),
    }
    hour_ten = reports.user_show_hourly(spark, root).where("hour = 10")
    assert _rows(hour_ten, "user", "show", "views", "view_time", "country") == {
        (1, 10, 2, D("5.75"), "US"),
        (2, 10, 1, D("0.50"), "US"),
        (2, 20, 1, D("2.00"), "US"),
        (3, 20, 1, D("3.00"), "JP"),
        (3, None, 1, D("1.00"), "JP"),
    }
    assert _rows(reports.daily_views(spark, root), "episode", "show_id", "country", "views", "hours_watched", "view_time") == {
        (101, 10, "US", 3, 3, D("2.50")),
        (102, 10, "US", 1, 4, D("4.25")),
        (201, 20, "JP", 1, 3, D("3.00")),
        (201, 20, "US", 1, 2, D("2.00")),
        (301, 30, "US", 1, 0, D("0.25")),
    }
    assert _rows(reports.unknown_episode_plays(spark, root), "plays", "episodes", "hours") == {(1, 1, D("1.00"))}


def test_dimensions(spark, root):
    assert _rows(reports.show_lookup(spark, root).where("dt = '2021-12-20'"), "id", "show", "lang") == {
        (101, 10, "English"),
        (102, 10, "English"),
        (201, 20, "Japanese"),
        (301, 30, None),
    }
    assert _rows(reports.extract_show_types(spark, root), "id", "code") == {(1, "Scripted"), (2, "Talk Show")}
    assert _rows(reports.merge_episodes(spark, root), "id", "name") == {
        (101, "Pilot"),
        (102, "Second"),
        (201, "Finale"),
        (301, "Special"),
        (103, "Third"),
    }
    first = {(10, None, "Crime_Drama"), (20, MONDAY, "Comedy"), (30, None, "")}
    assert _rows(reports.merge_shows(spark, root), "id", "ended", "genres") == first
    newest = {(10, TUESDAY, "Crime_Drama"), (20, MONDAY, "Comedy"), (30, None, "")}
    assert _rows(reports.upsert_dimension(spark, root), "id", "ended", "genres") == newest


def test_weekly_audience(spark, root):
    model = Viewership.shared(spark, root)
    assert _rows(model.user_show_weekly, "week_start", "viewer_id", "show_id", "views", "view_time") == {
        (MONDAY, 1, 10, 3, D("6.25")),
        (MONDAY, 2, 10, 1, D("0.50")),
        (MONDAY, 2, 20, 1, D("2.00")),
        (MONDAY, 2, 30, 1, D("0.25")),
        (MONDAY, 3, 20, 1, D("3.00")),
    }
    assert _rows(model.viewer_profiles, "viewer_id", "country", "views", "hours", "n_shows", "n_languages") == {
        (1, "US", 3, D("6.25"), 1, 1),
        (2, "US", 3, D("2.75"), 3, 2),
        (3, "JP", 1, D("3.00"), 1, 1),
    }
    fact = audience.show_viewers(model.weekly_detail, model.current_shows, min_other_shows=2)
    columns = ["show_id", "country", "viewer_count", "mhpv", "vch", "vcl", "vcml", "mnsw", "vss", "vms"]
    assert _rows(fact, *columns) == {
        (10, "US", 2, D("3.4"), 1, 1, 1, D("1.0"), 1, 1),
        (20, "JP", 1, D("3.0"), 0, 0, 0, D("0.0"), 1, 0),
        (20, "US", 1, D("2.0"), 0, 0, 1, D("2.0"), 0, 1),
        (30, "US", 1, D("0.3"), 0, 1, 1, D("2.0"), 0, 1),
    }


def test_questions(spark, root):
    model = Viewership.shared(spark, root)
    assert _rows(reports.genre_hours_by_country(spark, root), "country", "genre", "hours", "rank") == {
        ("US", "Crime", D("6.75"), 1),
        ("US", "Drama", D("6.75"), 2),
        ("US", "Comedy", D("2.00"), 3),
        ("JP", "Comedy", D("3.00"), 1),
    }
    assert _rows(reports.genre_by_daypart(spark, root), "country", "genre", "daypart", "views", "hours") == {
        ("US", "Crime", "evening", 4, D("6.75")),
        ("US", "Drama", "evening", 4, D("6.75")),
        ("US", "Comedy", "morning", 1, D("2.00")),
        ("JP", "Comedy", "morning", 1, D("3.00")),
    }
    assert _rows(reports.popularity_after_end(spark, root), "show_id", "ended", "hours_before", "hours_after", "ratio") == {
        (10, TUESDAY, D("6.75"), D("0.00"), 0.0),
        (20, MONDAY, D("5.00"), D("0.00"), 0.0),
    }
    assert _rows(reports.multilingual_favourites(spark, root), "show_id", "multilingual_viewers", "rank") == {(10, 1, 1), (20, 1, 2), (30, 1, 3)}
    assert _rows(insights.binge_rate(model.plays_with_show, min_episodes=2), "show_id", "viewer_days", "binge_days", "binge_rate") == {
        (10, 2, 1, 0.5),
        (20, 2, 0, 0.0),
        (30, 1, 0, 0.0),
    }
    hits = insights.regional_hits(model.daily_views, k=1)
    assert _rows(hits, "show_id", "country", "country_rank", "global_rank", "country_hours") == {(20, "JP", 1, 2, D("3.00"))}
    assert _rows(reports.cancellation_impact(spark, root), "week_start", "show_id", "hours", "viewers", "sole_viewers") == {
        (MONDAY, 10, D("6.75"), 2, 1),
        (MONDAY, 20, D("5.00"), 2, 1),
        (MONDAY, 30, D("0.25"), 1, 0),
    }
    assert _rows(reports.engagement_summary(spark, root), "country", "active_viewers", "views_per_viewer", "hours_per_viewer", "shows_per_viewer") == {
        ("US", 2, 3.0, 4.5, 2.0),
        ("JP", 1, 1.0, 3.0, 1.0),
    }
    assert _rows(reports.catalog_reach_greedy(spark, root), "step", "show_id", "added", "covered") == {(1, 10, 2, 2), (2, 20, 1, 3)}


def test_small_loyal_shows(spark):
    # Reach 2, 4 and 6 with heavy shares of 1, 1/4 and 1/3: only the first is small and loyal.
    fact = spark.createDataFrame([Row(week_start=MONDAY, show_id=s, viewer_count=n, vch=h) for s, n, h in [(1, 2, 2), (2, 4, 1), (3, 6, 2)]])
    assert _rows(insights.small_loyal_shows(fact), "show_id", "reach", "heavy_share") == {(1, 2, 1.0)}


def test_episode_without_a_show_is_known_but_in_no_audience(spark):
    plays = spark.createDataFrame([(MONDAY, 401, "US", D("1.00"), 1)], "view_date date, episode_id long, country string, view_hours decimal(8,2), viewer_id long")
    fact, rejects = rollups.daily_views(plays, spark.createDataFrame([(401, None)], "id long, show_id long"))
    assert _rows(fact, "episode", "show_id", "views") == {(401, None, 1)}
    assert rejects.isEmpty()


def test_renamed_network_is_one_row(spark):
    plays = spark.createDataFrame([(1, "US", D("1.00"), 7), (2, "US", D("2.00"), 7)], "show_id long, country string, view_hours decimal(8,2), viewer_id long")
    networks = spark.createDataFrame([(1, 5, "Channel Five"), (2, 5, "Five")], "show_id long, network_id long, network_name string")
    got = _rows(insights.network_hours_by_country(plays, networks), "network_id", "network_name", "views", "hours", "viewers")
    assert got == {(5, "Five", 2, D("3.00"), 1)}
