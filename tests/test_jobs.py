"""Entry-point jobs are safe to rerun and write what they report."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from audimart.plans import jobs, reports
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_hourly_job_replaces_its_hour_and_reruns_identically(spark, scratch):
    root = data_dir("sf0.001")
    first = _rows(jobs.hourly_view_stats_job(spark, root, scratch, day="2026-03-02", hour=6))
    again = _rows(jobs.hourly_view_stats_job(spark, root, scratch, day="2026-03-02", hour=6))
    want = _rows(reports.view_stats_hourly(spark, root).where("dt = DATE'2026-03-02' AND hour = 6"))
    assert first == again == want and want


def test_empty_hour_leaves_an_empty_partition(spark, scratch):
    root = data_dir("sf0.001")
    # 2026-01-01 lies before the landed period, so the hour has no plays.
    out = jobs.hourly_view_stats_job(spark, root, scratch, day="2026-01-01", hour=3)
    assert out.count() == 0
    assert os.path.isdir(os.path.join(scratch, "view_stats", "dt=2026-01-01", "hour=3"))


def test_user_show_hour_totals_equal_view_stats(spark, scratch):
    root = data_dir("sf0.001")
    a = jobs.hourly_user_show_job(spark, root, scratch, day="2026-03-03", hour=20)
    b = jobs.hourly_view_stats_job(spark, root, scratch, day="2026-03-03", hour=20)
    sums = [df.agg(F.sum("views"), F.sum("view_time")).first() for df in (a, b)]
    assert tuple(sums[0]) == tuple(sums[1])


def test_loading_twice_adds_nothing(spark, scratch):
    root = data_dir("sf0.001")
    first = {r.mart_table: r for r in jobs.load_dimensions_job(spark, root, scratch).collect()}
    assert first["shows"].rows_after == first["shows"].rows_before + first["shows"].rows_added
    second = {r.mart_table: r for r in jobs.load_dimensions_job(spark, root, scratch).collect()}
    assert all(r.rows_added == 0 for r in second.values())
    assert second["shows"].rows_before == first["shows"].rows_after
    merged = _rows(reports.merge_shows(spark, root))
    from audimart.sources.sinks import VersionedStore

    stored = VersionedStore(spark, os.path.join(scratch, "mart")).read("shows")
    assert _rows(stored.select(*[c for c in reports.merge_shows(spark, root).columns])) == merged


def test_daily_dimension_job_counts_what_it_writes(spark, scratch):
    root = data_dir("sf0.001")
    counts = {(r.output, r.dt): r.rows for r in jobs.daily_dimension_job(spark, root, scratch).collect()}
    lookup = spark.read.parquet(os.path.join(scratch, "show_lookup"))
    assert sum(v for (o, _), v in counts.items() if o == "show_lookup") == lookup.count()
    again = {(r.output, r.dt): r.rows for r in jobs.daily_dimension_job(spark, root, scratch).collect()}
    assert again == counts


def test_weekly_job_for_one_week_equals_the_fact(spark, scratch):
    root = data_dir("sf0.001")
    week = _rows(jobs.weekly_audience_job(spark, root, scratch, week="2026-03-09"))
    want = _rows(reports.show_viewers(spark, root).where("week_start = DATE'2026-03-09'"))
    assert week == want and want


def test_jdbc_round_trip_returns_the_merged_shows(spark):
    root = data_dir("sf0.001")
    back = _rows(jobs.mart_jdbc_query(spark, root))
    assert back == _rows(reports.merge_shows(spark, root))


def test_period_mart_exposes_only_used_dimension_rows(spark):
    root = data_dir("sf0.001")
    fact = jobs.period_mart(spark, root, "2026-03-09", "2026-03-15")
    assert fact.where("viewdate < DATE'2026-03-09' OR viewdate > DATE'2026-03-15'").count() == 0
    used = {r.episode for r in fact.select("episode").distinct().collect()}
    assert {r.id for r in spark.table("mart_episodes").collect()} <= used
    top = jobs.mart_first_row(spark, root).collect()
    assert len(top) == 1


def test_csv_snapshots_round_trip_and_load_as_all_days(spark, scratch):
    root = data_dir("sf0.01")
    pq_counts = _rows(jobs.daily_dimension_job(spark, root, os.path.join(scratch, "pq")))
    csv_counts = _rows(jobs.daily_dimension_job(spark, root, os.path.join(scratch, "csv"), fmt="csv"))
    assert csv_counts == pq_counts
    a = jobs.read_snapshots(spark, os.path.join(scratch, "pq"))
    b = jobs.read_snapshots(spark, os.path.join(scratch, "csv"), fmt="csv")
    for x, y in zip(a, b):
        assert _rows(x.select(*sorted(x.columns))) == _rows(y.select(*sorted(y.columns)))
    episodes = _rows(jobs.all_days_dimension_job(spark, root, os.path.join(scratch, "ad"), fmt="csv"))
    assert episodes == _rows(jobs.all_days_dimension_job(spark, root, os.path.join(scratch, "ad2")))
    shows, eps = jobs.read_snapshots(spark, os.path.join(scratch, "ad", "all_days"), fmt="csv", all_days=True)
    assert eps.count() == len(episodes) and shows.count() > 0


def test_hourly_csv_output_equals_parquet(spark, scratch):
    root = data_dir("sf0.001")
    a = _rows(jobs.hourly_view_stats_job(spark, root, os.path.join(scratch, "a"), day="2026-03-02", hour=6, fmt="csv"))
    b = _rows(jobs.hourly_view_stats_job(spark, root, os.path.join(scratch, "b"), day="2026-03-02", hour=6))
    assert a == b and a


def test_one_hour_user_show_job_equals_the_report_for_that_hour(spark, scratch):
    root = data_dir("sf0.01")
    got = _rows(jobs.hourly_user_show_job(spark, root, scratch, day="2026-03-16", hour=21))
    want = _rows(reports.user_show_hourly(spark, root).where("dt = DATE'2026-03-16' AND hour = 21"))
    assert got == want and want
