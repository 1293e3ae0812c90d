"""The stored daily fact follows the stream, and repeated runs leave everything as it is."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from audimart.operators.returning import viewer_return_forecast
from audimart.plans import jobs, upkeep
from audimart.plans.model import Viewership
from tests.conftest import data_dir


def _files(folder: str) -> dict:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_late_plays_change_their_own_dates_alone(spark, scratch):
    # Made-up stats: a play of an earlier date arrives, and an episode becomes known.
    episodes = spark.createDataFrame([(1, 10)], "id long, show_id long")
    schema = "date date, episode long, country string, views long, view_time decimal(18,2), dt date, hour int"

    def stats(*rows):
        typed = [f"date'{d}', {e}, '{c}', {v}, {h}, date'2026-03-05', {hour}" for d, e, c, v, h, hour in rows]
        return spark.sql(" union all ".join(f"select {r}" for r in typed)).toDF(*(f.split()[0] for f in schema.split(", "))).withColumns(
            {"episode": F.col("episode").cast("long"), "views": F.col("views").cast("long"), "view_time": F.col("view_time").cast("decimal(18,2)")}
        )

    first = [("2026-03-02", 1, "NA", 2, "1.25", 0), ("2026-03-03", 1, "US", 1, "0.50", 0), ("2026-03-04", 2, "US", 4, "2.00", 0)]
    upkeep.refresh_daily_views(spark, stats(*first), episodes, scratch)
    untouched = _files(f"{scratch}/daily_views/viewdate=2026-03-03")
    later = stats(*first, ("2026-03-02", 1, "NA", 1, "0.25", 7))
    both = spark.createDataFrame([(1, 10), (2, 20)], "id long, show_id long")
    got = upkeep.refresh_daily_views(spark, later, both, scratch).collect()
    assert {(str(r.viewdate), r.episode, r.show_id, r.views, r.hours_watched, str(r.view_time)) for r in got} == {
        ("2026-03-02", 1, 10, 3, 2, "1.50"), ("2026-03-03", 1, 10, 1, 1, "0.50"), ("2026-03-04", 2, 20, 4, 2, "2.00")
    }
    assert untouched and _files(f"{scratch}/daily_views/viewdate=2026-03-03") == untouched
    assert spark.read.parquet(f"{scratch}/rejects/daily_views").count() == 0


def test_plays_are_checked_once_and_stored_hours_stay(spark, scratch):
    checked = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def check(viewer):
        checked.add(1)
        return viewer > 0

    def plays(hours):
        rows = spark.range(1, 41).select(
            F.lit(7).cast("long").alias("episode_id"), F.lit("2026-03-02").cast("date").alias("view_date"), F.lit("NA").alias("country"),
            F.lit("0.50").cast("decimal(8,2)").alias("view_hours"), F.col("id").alias("viewer_id"),
            F.lit("2026-03-02").cast("date").alias("dt"), (F.col("id") % hours).cast("int").alias("hour"),
        )
        return rows.where(check("viewer_id"))

    upkeep.roll_up_hours(plays(2), f"{scratch}/stats", complete=True)
    assert checked.value == 40
    before = _files(f"{scratch}/stats")
    upkeep.roll_up_hours(plays(4), f"{scratch}/stats", complete=True)
    assert before.items() <= _files(f"{scratch}/stats").items()
    assert {(r.hour, r.views) for r in spark.read.parquet(f"{scratch}/stats").collect()} == {(0, 20), (1, 20), (2, 10), (3, 10)}


def test_loading_all_days_again_adds_nothing(spark, scratch):
    root = data_dir("sf0.001")
    first = {r.mart_table: r for r in jobs.load_all_days_job(spark, root, scratch).collect()}
    again = {r.mart_table: r for r in jobs.load_all_days_job(spark, root, scratch).collect()}
    assert set(first) == set(again) == {"show_types", "shows", "episodes"}
    for name, r in again.items():
        assert r.rows_added == 0 and r.rows_before == first[name].rows_after == first[name].rows_before + first[name].rows_added
        assert r.rejected == first[name].rejected


def test_forecast_ranks_viewers_and_learns_from_earlier_weeks_only(spark):
    plays = Viewership.shared(spark, data_dir("sf0.01")).valid_plays
    last = plays.agg(F.max(F.trunc("view_date", "week"))).first()[0]
    rows = viewer_return_forecast(plays).where(F.col("week_start") == F.lit(last)).toPandas()
    week_before = plays.where(F.trunc("view_date", "week") == F.date_sub(F.lit(last), 7)).groupBy("viewer_id").count().toPandas()
    rows = rows.merge(week_before, on="viewer_id", validate="one_to_one")
    assert len(rows) == len(week_before) and abs(rows.chance.mean() - rows.returned.mean()) < 0.1

    def ranked_right(scores) -> float:
        yes, no = scores[rows.returned.astype(bool)].to_numpy(), np.sort(scores[~rows.returned.astype(bool)].to_numpy())
        return (np.searchsorted(no, yes, "left") + np.searchsorted(no, yes, "right")).mean() / 2 / len(no)

    assert ranked_right(rows.chance) >= ranked_right(rows["count"])
    changed = plays.where((F.col("view_date") < F.lit(last)) | (F.col("viewer_id") % 3 == 0))
    other = viewer_return_forecast(changed).where(F.col("week_start") == F.lit(last)).toPandas().merge(rows, on="viewer_id")
    assert np.allclose(other.chance_x, other.chance_y) and len(other) == len(rows)
