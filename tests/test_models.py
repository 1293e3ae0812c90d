"""Segments and forecasts on data built here, where the right answer is known."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from audimart.operators import forecast, segments


def test_segments_separate_clear_groups_and_are_numbered_by_hours(spark):
    rnd = random.Random(3)
    week = dt.date(2026, 3, 2)
    rows = []
    # Made-up profiles: light, medium and heavy viewers with clearly different habits.
    for i in range(300):
        group = i % 3
        views = [2, 20, 200][group] + rnd.randint(0, 1)
        hours = [1.0, 15.0, 120.0][group] + rnd.random()
        rows.append((week, i, "US", views, hours, [1, 4, 12][group], [1, 1, 3][group], group))
    df = spark.createDataFrame(
        rows, "week_start date, viewer_id long, country string, views long, hours double, n_shows long, n_languages long, truth int"
    )
    out = segments.viewer_segments(df.drop("truth"), k=3, seed=1)
    got = {r.viewer_id: r.segment for r in out.collect()}
    truth = {r[1]: r[7] for r in rows}
    assert all(got[v] == truth[v] for v in truth)


def test_trend_forecast_is_exact_on_linear_series(spark):
    weeks = [dt.date(2026, 3, 2) + dt.timedelta(days=7 * i) for i in range(4)]
    rows = []
    for show, (a, b) in {1: (10.0, 5.0), 2: (40.0, -10.0)}.items():
        for i, w in enumerate(weeks):
            rows.append((w, 1, show, 1, a + b * i))
    weekly = spark.createDataFrame(rows, "week_start date, viewer_id long, show_id long, views long, view_time double")
    out = {r.show_id: r for r in forecast.show_hours_forecast(weekly, weeks).collect()}
    assert abs(out[1].forecast_hours - 30.0) < 1e-9
    assert abs(out[2].forecast_hours - 0.0) < 1e-9
    assert out[1].forecast_week == dt.date(2026, 3, 30)


def test_backtest_scores_the_held_out_week(spark):
    weeks = [dt.date(2026, 3, 2) + dt.timedelta(days=7 * i) for i in range(5)]
    rows = []
    # Made-up shows whose hours grow steadily: the trend should beat repeating last week.
    for show in range(1, 6):
        for i, w in enumerate(weeks):
            rows.append((w, 1, show, 1, 5.0 * show + 3.0 * i))
    weekly = spark.createDataFrame(rows, "week_start date, viewer_id long, show_id long, views long, view_time double")
    r = forecast.backtest(weekly, weeks).first()
    assert r.shows == 5 and r.trend_mae < 1e-9 and abs(r.naive_mae - 3.0) < 1e-9


def test_backtest_runs_on_the_viewing_tables(spark):
    from audimart.operators.insights import weeks_present
    from audimart.plans import reports
    from tests.conftest import data_dir

    weekly = reports.user_show_weekly(spark, data_dir("sf0.01"))
    r = forecast.backtest(weekly, weeks_present(weekly)).first()
    assert r.shows > 0 and r.trend_mae >= 0 and r.naive_mae >= 0


def test_segment_training_holds_a_bounded_number_of_profiles_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(segments, "TASK_ROWS", 100)
    profiles = spark.range(0, 4000, 1, 2).selectExpr("date'2026-03-30' as week_start", "id as viewer_id")
    sizes = segments._spread(profiles).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 4000
    assert max(r["count"] for r in sizes) < 200
