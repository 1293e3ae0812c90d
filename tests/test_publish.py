"""A mart is published as a whole or not at all."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from audimart.plans import publish
from audimart.plans.model import Viewership
from tests.conftest import data_dir


def _rows(tables: dict) -> dict:
    return {name: sorted(map(str, table.collect())) for name, table in tables.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_period_holds_what_its_facts_use(spark, scratch, scale):
    m = Viewership.shared(spark, data_dir(scale))
    first, last = m.stored_daily_views.agg(F.min("viewdate"), F.max("viewdate")).first()
    monday = m.show_viewers.where(F.col("week_start") > first).agg(F.min("week_start")).first()[0]
    report = {r.mart_table: r for r in publish.publish_mart_job(spark, data_dir(scale), scratch, monday, last).collect()}
    live = {name: table.toPandas() for name, table in publish.live_mart(spark, scratch).items()}
    assert {name: len(table) for name, table in live.items()} == {name: r.rows for name, r in report.items()}
    views, viewers = live["daily_views"], live["show_viewers"]
    assert views.viewdate.min() >= monday and len(views) == m.daily_views.where(F.col("viewdate") >= monday).count()
    weeks = m.show_viewers.where((F.col("week_start") >= monday) & (F.date_add("week_start", 6) <= last))
    assert len(viewers) == weeks.count()
    shows, episodes = set(live["shows"].id), set(live["episodes"].id)
    assert shows <= set(views.show_id) | set(viewers.show_id) and episodes <= set(views.episode)
    assert report["daily_views"].orphans == (~views.episode.isin(episodes) | ~views.show_id.isin(shows) & views.show_id.notna()).sum()
    assert report["show_viewers"].orphans == (~viewers.show_id.isin(shows)).sum()
    types = live["shows"].show_type
    assert report["shows"].orphans == (types.notna() & ~types.isin(live["show_types"].id)).sum() and report["show_types"].orphans == 0


def test_failed_loads_leave_the_live_mart(spark, scratch):
    # A made-up mart; then one with a repeated key, one with a null key and one that stops while it is written.
    tables = {
        "daily_views": spark.sql("select date'2026-03-02' viewdate, 1L episode, 5L show_id, 'NL' country union all select date'2026-03-02', 2L, 6L, 'NL'"),
        "show_viewers": spark.sql("select date'2026-03-02' week_start, 5L show_id, 'NL' country"),
        "episodes": spark.sql("select 1L id, 5L show_id"),
        "shows": spark.sql("select 5L id, 9L show_type"),
        "show_types": spark.sql("select 1L id, 'Scripted' code"),
    }
    assert publish.live_mart(spark, scratch) == {}
    got = {r.mart_table: (r.rows, r.orphans) for r in publish.publish(spark, tables, scratch).collect()}
    assert got == {"daily_views": (2, 1), "show_viewers": (1, 0), "episodes": (1, 0), "shows": (1, 1), "show_types": (1, 0)}
    before = _rows(publish.live_mart(spark, scratch))
    types = tables["show_types"]
    for broken in (types.union(types), types.union(spark.sql("select null, 'Reality'")), types.withColumn("code", F.raise_error(F.lit("lost")))):
        with pytest.raises((ValueError, PySparkException)):
            publish.publish(spark, tables | {"show_types": broken}, scratch)
        assert _rows(publish.live_mart(spark, scratch)) == before
    reading = publish.live_mart(spark, scratch)
    publish.publish(spark, tables | {"shows": spark.sql("select 5L id, 1L show_type")}, scratch)
    assert _rows(reading) == before and _rows(publish.live_mart(spark, scratch))["shows"] == ["Row(id=5, show_type=1)"]
