"""Play validation on rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from audimart import schemas
from audimart.operators import plays, rollups


def _events(spark, rows):
    ts = dt.datetime(2026, 3, 2, 10, 5)
    full = [(e, dt.date(2026, 3, 2), c, h, v, dt.date(2026, 3, 2), 10, ts) for e, c, h, v in rows]
    return spark.createDataFrame(full, schemas.PLAY_EVENTS)


def test_valid_and_rejected_rows_partition_the_input(spark):
    rows = [
        (1, "US", "1.50", 7),
        (1, "US", "1.50", 7),  # a repeated row stays repeated
        (2, "NA", " 2.345 ", 8),  # 'NA' is a country; outer spaces are trimmed; rounds half up
        (3, "JP", "2.3449999", 9),  # only the third decimal decides the rounding
        (4, "US", "4", 9),
        (None, "US", "1.00", 9),
        (5, None, "1.00", 9),
        (6, "US", "", 9),
        (7, "US", "n/a", 9),
        (8, "US", "NaN", 9),
        (9, "US", "-1.20", 9),
        (10, "US", "1,25", 9),
        (11, "US", "1.", 9),
        (12, "US", None, 9),
        (None, None, "abc", 9),  # the first failing rule wins
    ]
    events = _events(spark, rows)
    valid = {(r.episode_id, r.view_hours) for r in plays.valid_plays(events).collect()}
    assert valid == {(1, Decimal("1.50")), (2, Decimal("2.35")), (3, Decimal("2.34")), (4, Decimal("4.00"))}
    assert plays.valid_plays(events).count() == 5
    reasons = sorted((r.episode_id or 0, r.reason) for r in plays.play_rejects(events).collect())
    assert reasons == [
        (0, "no_episode"),
        (0, "no_episode"),
        (5, "no_country"),
        (6, "bad_hours"),
        (7, "bad_hours"),
        (8, "bad_hours"),
        (9, "bad_hours"),
        (10, "bad_hours"),
        (11, "bad_hours"),
        (12, "bad_hours"),
    ]
    report = plays.quality_report(events).collect()[0]
    assert report.rows == len(rows)
    assert report.valid + report.no_episode + report.no_country + report.bad_hours == report.rows
    assert report.repeated == 1


def test_hourly_stats_conserve_views_and_hours(spark):
    rows = [(1, "US", "1.50", 7), (1, "US", "0.50", 8), (1, "JP", "3.00", 9), (2, "US", "2.00", 7)]
    valid = plays.valid_plays(_events(spark, rows))
    stats = rollups.view_stats_hourly(valid).collect()
    assert sum(r.views for r in stats) == 4
    assert sum(r.view_time for r in stats) == Decimal("7.00")
    us1 = [r for r in stats if r.episode == 1 and r.country == "US"][0]
    assert (us1.views, us1.view_time) == (2, Decimal("2.00"))


def test_a_table_with_another_layout_fails_to_read(spark, scratch):
    import os

    import pytest
    from pyspark.sql import functions as F

    from audimart.sources.tables import SchemaMismatch, Tables
    from tests.conftest import data_dir

    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "play_events.parquet"))
    # Made-up breakage: hours stored as numbers instead of the landed text.
    src.withColumn("view_hours", F.col("view_hours").try_cast("double")).write.parquet(
        os.path.join(scratch, "play_events.parquet")
    )
    with pytest.raises(SchemaMismatch):
        Tables(spark, scratch).play_events()


def test_rollups_do_not_depend_on_partitioning_and_agree_per_hour(spark):
    from pyspark.sql import functions as F

    from audimart.plans.model import Viewership
    from tests.conftest import data_dir

    m = Viewership.shared(spark, data_dir("sf0.01"))
    valid = m.valid_plays
    a = sorted(map(tuple, rollups.view_stats_hourly(valid).collect()))
    b = sorted(map(tuple, rollups.view_stats_hourly(valid.repartition(13, "viewer_id")).collect()))
    assert a == b
    per_hour_stats = rollups.view_stats_hourly(valid).groupBy("dt", "hour").agg(F.sum("views"), F.sum("view_time"))
    per_hour_users = rollups.user_show_hourly(valid, m.show_lookup).groupBy("dt", "hour").agg(
        F.sum("views"), F.sum("view_time")
    )
    assert sorted(map(tuple, per_hour_stats.collect())) == sorted(map(tuple, per_hour_users.collect()))
    total = valid.agg(F.count(F.lit(1)), F.sum("view_hours")).first()
    assert tuple(rollups.view_stats_hourly(valid).agg(F.sum("views"), F.sum("view_time")).first()) == tuple(total)
