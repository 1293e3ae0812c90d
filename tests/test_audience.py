"""Laws of the weekly audience fact."""

from __future__ import annotations

from pyspark.sql import functions as F

from audimart.plans import reports
from tests.conftest import data_dir


def test_show_viewers_laws(spark):
    root = data_dir("sf0.01")
    fact = reports.show_viewers(spark, root)
    assert fact.where("vch + vcl > viewer_count OR vss + vms > viewer_count").count() == 0
    reach = {(r.week_start, r.show_id): r.n for r in fact.groupBy("week_start", "show_id").agg(F.sum("viewer_count").alias("n")).collect()}
    weekly = reports.user_show_weekly(spark, root)
    exact = {
        (r.week_start, r.show_id): r.n
        for r in weekly.groupBy("week_start", "show_id").agg(F.countDistinct("viewer_id").alias("n")).collect()
    }
    assert reach == exact
    profiles = reports.viewer_profiles(spark, root)
    assert profiles.count() == weekly.select("week_start", "viewer_id").distinct().count()
