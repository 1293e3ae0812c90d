"""Physical plans: no Python in the roll-ups, broadcast dimension joins, pruned partitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from audimart import schemas
from audimart.operators import audience, insights, plays
from audimart.plans import jobs, reports
from audimart.sources.tables import Tables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollups_run_without_python(spark):
    root = data_dir("sf0.001")
    for name in ["view_stats_hourly", "daily_views", "show_viewers", "viewer_profiles", "user_show_hourly"]:
        plan = _plan(getattr(reports, name)(spark, root))
        assert "EvalPython" not in plan and "MapInPandas" not in plan, name


def test_episode_map_is_broadcast(spark):
    plan = _plan(reports.plays_with_show(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _partitioned_copy(spark, scratch) -> str:
    """The sf0.001 tables with play events laid out in dt/hour folders, as they land."""
    root = os.path.join(scratch, "tables")
    src = data_dir("sf0.001")
    for name in ["schedule_feed", "dim_show", "dim_show_type", "dim_episode", "play_stream"]:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    events = spark.read.parquet(os.path.join(src, "play_events.parquet"))
    events.write.partitionBy("dt", "hour").parquet(os.path.join(root, "play_events.parquet"))
    return root


def test_hour_and_period_reads_prune_partitions(spark, scratch):
    root = _partitioned_copy(spark, scratch)
    one_hour = Tables(spark, root).play_events("2026-03-02", 6)
    plan = _plan(one_hour)
    assert "PartitionFilters: [isnotnull(dt" in plan and "hour" in plan.split("PartitionFilters:")[1].split("]")[0]
    # The hour read agrees with the whole table filtered to that hour.
    whole = Tables(spark, data_dir("sf0.001")).play_events().where("dt = DATE'2026-03-02' AND hour = 6")
    assert one_hour.count() == whole.count() > 0
    fact = jobs.period_mart(spark, root, "2026-03-20", "2026-03-22")
    # A period's mart reads the stored daily fact, no plays, and the period reaches its scan.
    scans = [line for line in _plan(fact).splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1 and "viewdate" in scans[0] and "2026-03-20" in scans[0].split("PushedFilters: [")[1]
    days = {str(r.viewdate) for r in fact.select("viewdate").distinct().collect()}
    assert days == {"2026-03-20", "2026-03-21", "2026-03-22"}


def test_groups_of_a_row_or_two_are_not_aggregated_where_they_are_read(spark):
    events = spark.createDataFrame([], schemas.PLAY_EVENTS)
    watched = events.withColumn("show_id", F.col("episode_id"))
    for report in (plays.quality_report(events), insights.binge_rate(watched)):
        steps = _plan(report).splitlines()
        first = max(k for k, line in enumerate(steps) if "HashAggregate" in line)
        assert any("Exchange" in line for line in steps[first:])


def test_weekly_viewing_is_dealt_by_viewer_once_for_profiles_and_audience(spark):
    watched = spark.createDataFrame([], "view_date date, viewer_id long, show_id long, country string, view_hours decimal(8,2)")
    detail = audience.weekly_detail(watched)
    shows = spark.createDataFrame([], "id long, language string")
    by_country, by_viewer = 1, 1
    assert _plan(audience.viewer_profiles(detail, shows)).count("Exchange hashpartitioning") == by_country + by_viewer
    # The fact is summed up by show after that.
    assert _plan(audience.show_viewers(detail, shows)).count("Exchange hashpartitioning") == by_country + by_viewer + 1


def test_weekly_sums_keep_null_texts_and_repeated_rows(spark):
    # Made-up viewing: a viewer without an id, a play without a country and one that comes twice.
    rows = spark.sql(
        "select date'2026-03-03' view_date, viewer_id, show_id, country, 1.50BD view_hours from values"
        " (7L, 1L, 'NL'), (7L, 1L, 'NL'), (7L, 1L, 'US'), (7L, 2L, null), (null, 1L, null), (null, 1L, 'BE'), (7L, null, 'NL') t(viewer_id, show_id, country)"
    )
    got = {(r.viewer_id, r.show_id, r.views, str(r.view_time), r.country) for r in audience.weekly_detail(rows).collect()}
    assert got == {(7, 1, 3, "4.50", "US"), (7, 2, 1, "1.50", None), (None, 1, 2, "3.00", "BE")}
