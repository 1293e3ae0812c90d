"""Stored audiences give the reach that raw plays give, and follow new plays date by date and week by week."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from audimart.operators import reach
from audimart.plans import reports, upkeep
from audimart.plans.model import Viewership
from tests.conftest import data_dir

COLUMNS = ["episode_id", "view_date", "country", "view_hours", "viewer_id", "dt", "hour"]


def _files(folder: str) -> dict:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet") if "/stream/" not in str(p)}


def _brute_force_reach(seen: set, days=(1, 7, 28)) -> set:
    last = max(day for _, day, _ in seen)
    by_show, rows = {}, set()
    for show, day, viewer in seen:
        by_show.setdefault(show, {}).setdefault(day, set()).add(viewer)
    for show, audiences in by_show.items():
        day = min(audiences)
        while day <= last:
            counts = [len(set().union(*(audiences.get(day - timedelta(i), set()) for i in range(n)))) for n in days]
            if counts[-1]:
                rows.add((show, day, *counts))
            day += timedelta(1)
    return rows


def test_viewers_leave_and_return_after_gaps(spark):
    # Made-up viewing with ids at the ends of a block, below zero and very large.
    start = date(2026, 1, 5)
    seen = {(1, start + timedelta(d), v) for v, ds in {0: [0, 1, 28, 57], 63: [0, 7], 64: [6, 34], -1: [3], 2**62: [0, 27, 55]}.items() for d in ds}
    seen |= {(2, start + timedelta(90), 5), (3, start, 5)}
    rows = spark.createDataFrame([(*r, 1, None) for r in sorted(seen)], "show_id long, view_date date, viewer_id long, views long, view_time decimal(18,2)")
    audiences = reach.daily_audiences(rows.union(rows))
    assert set(map(tuple, reach.rolling_reach(audiences).collect())) == _brute_force_reach(seen)
    assert {r.show_id: r.viewers for r in reach.period_reach(audiences).collect()} == {1: 5, 2: 1, 3: 1}
    assert reach.rolling_reach(audiences.limit(0)).collect() == []


def test_stored_audiences_give_period_reach(spark):
    root = data_dir("sf0.01")
    plays = Viewership.shared(spark, root).plays_with_show.withColumns({"views": F.lit(1), "view_time": F.col("view_hours")})
    got = reach.period_reach(reach.daily_audiences(plays))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, reports.show_period_reach(spark, root).collect()))


def test_only_weeks_with_changes_are_written(spark, scratch):
    # Made-up viewing: a late play of the first week, then a show that gets another language.
    shows = spark.createDataFrame([(1, "English"), (2, None)], "id long, language string")
    schema = "view_date date, viewer_id long, show_id long, country string, views long, view_time decimal(18,2)"
    rows = spark.sql("select date'2026-03-03', 7L, 1L, 'NL', 1L, 1.50BD union all select date'2026-03-10', 7L, 1L, 'NL', 1L, 6BD")
    late = spark.sql("select date'2026-03-08', 7L, 2L, 'US', 1L, 0.25BD")
    rows, late = (df.toDF(*(f.split()[0] for f in schema.split(", "))) for df in (rows, late))
    upkeep.refresh_weekly_audience(rows, shows, scratch)
    second_week = _files(f"{scratch}/show_viewers/week_start=2026-03-09")
    got = {(str(r.week_start), r.show_id, r.country): r for r in upkeep.refresh_weekly_audience(rows.union(late), shows, scratch).collect()}
    assert set(got) == {("2026-03-02", 1, "US"), ("2026-03-02", 2, "US"), ("2026-03-09", 1, "NL")}
    assert second_week and _files(f"{scratch}/show_viewers/week_start=2026-03-09") == second_week
    named = spark.createDataFrame([(1, "English"), (2, "Dutch")], "id long, language string")
    got = upkeep.refresh_weekly_audience(rows.union(late), named, scratch).collect()
    assert sorted((str(r.week_start), r.vcml) for r in got) == [("2026-03-02", 1), ("2026-03-02", 1), ("2026-03-09", 0)]
    assert _files(f"{scratch}/show_viewers/week_start=2026-03-09") == second_week


def _counted(spark, rows):
    """``rows``, and a count of how many of them have been read."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count(views):
        read.add(1)
        return True

    return rows.where(count("views")), read


def _odd_viewing(spark):
    # Made-up viewing: a row that comes twice, and rows without a viewer, show, country or date.
    return spark.sql(
        "select date(day) view_date, viewer_id, show_id, country, 1L views, 1.50BD view_time from values"
        " ('2026-03-03', 7L, 1L, 'NL'), ('2026-03-03', 7L, 1L, 'NL'), ('2026-03-04', 7L, 2L, null), ('2026-03-04', null, 1L, 'US'),"
        " ('2026-03-10', 7L, null, 'NL'), ('2026-03-17', null, 1L, 'NL'), (null, 7L, 1L, 'NL') t(day, viewer_id, show_id, country)"
    )


def test_first_weeks_are_built_in_one_pass_over_viewing(spark, scratch):
    shows = spark.createDataFrame([(1, "English"), (2, None)], "id long, language string")
    rows, read = _counted(spark, _odd_viewing(spark).repartition(2))
    got = upkeep.refresh_weekly_audience(rows, shows, scratch).collect()
    assert read.value == 5  # Those with a date and a show.
    assert {(str(r.week_start), r.show_id, r.country, r.viewer_count) for r in got} == {
        ("2026-03-02", 1, "NL", 1), ("2026-03-02", 1, "US", 1), ("2026-03-02", 2, "NL", 1), ("2026-03-16", 1, "NL", 1)
    }
    before = _files(scratch)
    assert upkeep.refresh_weekly_audience(rows, shows, scratch).count() == len(got) and _files(scratch) == before


def test_first_audiences_are_built_in_one_pass_over_viewing(spark, scratch):
    rows, read = _counted(spark, _odd_viewing(spark).repartition(2))
    got = upkeep.refresh_audiences(rows, scratch).collect()
    assert read.value == 3  # Those with a date, a show and a viewer.
    assert {(str(r.view_date), r.show_id, r.block, r.viewers, r.views) for r in got} == {
        ("2026-03-03", 1, 0, 1 << 7, 2), ("2026-03-04", 2, 0, 1 << 7, 1)
    }
    before = _files(scratch)
    assert upkeep.refresh_audiences(rows, scratch).count() == len(got) and _files(scratch) == before
