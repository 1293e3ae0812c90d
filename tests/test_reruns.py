"""Reruns replace exactly what they cover; odd values and broken files are reported."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from audimart.functions.columns import parse_hours, tenths_half_up
from audimart.plans import jobs, reports
from audimart.sources.schedule_json import read_snapshots
from audimart.sources.sinks import fingerprint
from tests.conftest import data_dir


def test_two_hours_of_a_day_keep_both_sets_of_rejects(spark, scratch):
    root = data_dir("sf0.001")
    rejects = reports.play_event_rejects(spark, root).groupBy("dt", "hour").count().orderBy(F.desc("count"), "dt", "hour").collect()
    day = rejects[0].dt
    hours = {r.hour: r["count"] for r in rejects if r.dt == day}
    for hour in [*hours, *hours]:
        jobs.scan_play_events_job(spark, root, f"{scratch}/rejects", day, hour)
    stored = spark.read.parquet(f"{scratch}/rejects").groupBy("hour").count().collect()
    assert {r.hour: r["count"] for r in stored} == hours


def test_value_moved_between_columns_changes_the_fingerprint(spark):
    a = spark.createDataFrame([(1, dt.date(2026, 3, 2), None)], "id long, premiered date, ended date")
    b = spark.createDataFrame([(1, None, dt.date(2026, 3, 2))], "id long, premiered date, ended date")
    assert fingerprint(a) != fingerprint(b)


def test_trailing_newline_is_no_number_and_long_means_are_null(spark):
    row = spark.range(1).select(
        parse_hours(F.lit("1.50\n")).alias("newline"), tenths_half_up(F.lit(120050), F.lit(100)).alias("long"), tenths_half_up(F.lit(1), F.lit(4)).alias("half")
    )
    got = row.first()
    assert (got["newline"], got["long"], str(got["half"])) == (None, None, "0.3")


@pytest.mark.parametrize("content", ['[{"id": 1, "name": "cut', "<html>Service unavailable</html>"])
def test_broken_snapshot_is_named(spark, tmp_path, content):
    # Made-up snapshots: one cut short, one an error page.
    folder = tmp_path / "dt=2026-03-02"
    folder.mkdir()
    (folder / "schedule.json").write_text(content)
    with pytest.raises(Exception, match="schedule.json"):
        read_snapshots(spark, str(tmp_path)).collect()
