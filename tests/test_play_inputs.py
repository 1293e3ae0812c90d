"""Play events from CSV files and from a landed stream feed the hourly jobs; changed files are noticed."""

from __future__ import annotations

import os

import pytest

from audimart.operators import insights, rollups
from audimart.plans import jobs
from audimart.sources.tables import Tables, read_play_csv
from tests.conftest import data_dir

HEADINGS = ["episode_id", "view_date", "country", "view_hours", "viewer_id"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_files_roll_up_like_the_stored_table(spark, scratch):
    root = data_dir("sf0.001")
    events = Tables(spark, root).play_events()
    events.select(*HEADINGS, "dt", "hour").write.partitionBy("dt", "hour").option("header", "true").csv(f"{scratch}/csv")
    want = _rows(jobs.hourly_view_stats_job(spark, root, f"{scratch}/a"))
    assert want and _rows(jobs.hourly_view_stats_job(spark, root, f"{scratch}/b", events=read_play_csv(spark, f"{scratch}/csv"))) == want

    day, hour = want[0][:2]
    one = read_play_csv(spark, f"{scratch}/csv/dt={day}/hour={hour}", day, hour)
    assert _rows(jobs.hourly_view_stats_job(spark, root, f"{scratch}/c", day, hour, events=one)) == [r for r in want if r[:2] == (day, hour)]


def test_csv_files_with_other_headings_fail(spark, scratch):
    spark.sql("select 1 as viewer_id, date'2026-03-02' as view_date, 'US' as country, '1.5' as view_hours, 2 as episode_id").write.option(
        "header", "true"
    ).csv(f"{scratch}/csv")
    with pytest.raises(Exception, match="header"):
        read_play_csv(spark, f"{scratch}/csv", "2026-03-02", 7).collect()


def test_known_episode_without_a_show_is_not_unknown(spark):
    plays = spark.sql(
        "select id as episode_id, date'2026-03-02' as view_date, 'US' as country, cast(1.5 as decimal(8,2)) as view_hours, 7L as viewer_id from range(3)"
    )
    episodes = spark.createDataFrame([(0, 10), (1, None)], "id long, show_id long")
    got = insights.unknown_episode_plays(rollups.daily_views(plays, episodes)[1]).collect()
    assert [(r.plays, r.episodes, str(r.hours)) for r in got] == [(1, 1, "1.50")]


def test_a_file_replaced_under_its_name_is_noticed(spark, scratch):
    root, name = data_dir("sf0.001"), "dim_show_type"
    with open(os.path.join(root, f"{name}.parquet"), "rb") as source:
        content = source.read()
    path = os.path.join(scratch, f"{name}.parquet")
    tables = Tables(spark, scratch)
    states = []
    for moment in (1_700_000_000, 1_700_000_060):
        with open(path, "wb") as target:
            target.write(content)
        os.utime(path, (moment, moment))
        states.append(tables.file_state([name, "dim_show"]))
    assert states[0][0] == states[1][0] == 1 and states[0] != states[1]
