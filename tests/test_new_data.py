"""What arrives, or is mended, after a first run shows in the next one."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from audimart.plans import jobs, reports
from tests.conftest import data_dir


def test_reports_see_plays_that_land_later(spark, scratch):
    root = data_dir("sf0.001")
    for name in ["schedule_feed", "dim_show", "dim_show_type", "dim_episode"]:
        shutil.copy(f"{root}/{name}.parquet", f"{scratch}/{name}.parquet")
    events = spark.read.parquet(f"{root}/play_events.parquet")
    days = [r.dt for r in events.select("dt").distinct().orderBy("dt").limit(2).collect()]
    seen = []
    for day in days:
        events.where(events.dt == day).coalesce(1).write.mode("append").parquet(f"{scratch}/play_events.parquet")
        seen.append({r.dt for r in reports.view_stats_hourly(spark, scratch).select("dt").distinct().collect()})
    assert seen == [set(days[:1]), set(days)]


def test_run_over_all_hours_empties_hours_without_plays(spark, scratch):
    root = data_dir("sf0.001")
    events = spark.read.parquet(f"{root}/play_events.parquet").where("day(dt) = 4")
    jobs.hourly_view_stats_job(spark, root, scratch, events=events)
    # One hour's plays turn out to be bad, and all rejects of the others are mended.
    hour = events.where("episode_id is not null").first().hour
    hours = F.when(F.col("hour") == hour, "n/a").otherwise("1.00")
    mended = events.withColumns({"view_hours": hours, "episode_id": F.coalesce("episode_id", F.lit(1)), "country": F.coalesce("country", F.lit("NA"))})
    stats = jobs.hourly_view_stats_job(spark, root, scratch, events=mended)
    assert {r.hour for r in stats.collect()} == {r.hour for r in events.collect()} - {hour}
    assert {r.hour for r in spark.read.parquet(f"{scratch}/quarantine/play_events").collect()} == {hour}
