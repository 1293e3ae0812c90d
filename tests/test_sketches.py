"""Approximate counts stay within 5% of exact ones; quantiles within rank error."""

from __future__ import annotations

from collections import defaultdict

from audimart.plans import reports
from tests.conftest import data_dir


def test_approx_reach_within_five_percent(spark):
    root = data_dir("sf0.01")
    approx = {(r.week_start, r.show_id): r.reach for r in reports.approx_show_reach(spark, root).collect()}
    exact = {}
    for r in reports.user_show_weekly(spark, root).groupBy("week_start", "show_id").count().collect():
        exact[(r.week_start, r.show_id)] = r["count"]
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_approx_daily_active_viewers_within_five_percent(spark):
    root = data_dir("sf0.01")
    approx = {(r.view_date, r.country): r.viewers for r in reports.approx_daily_active_viewers(spark, root).collect()}
    exact = {(r.view_date, r.country): r.viewers for r in reports.daily_active_viewers(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_quantiles_are_viewer_totals_near_the_exact_rank(spark):
    root = data_dir("sf0.01")
    totals = defaultdict(lambda: defaultdict(float))
    for r in reports.plays_with_show(spark, root).where("show_id IS NOT NULL").collect():
        totals[r.show_id][r.viewer_id] += float(r.view_hours)
    for r in reports.approx_viewer_hours_quantiles(spark, root).collect():
        values = sorted(round(v, 2) for v in totals[r.show_id].values())
        n = len(values)
        assert r.viewers == n
        for q, got in [(0.5, r.p50), (0.9, r.p90)]:
            ranks = [i for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks, (r.show_id, got)
            target = q * (n - 1)
            assert min(abs(i - target) for i in ranks) <= max(0.01 * n, 1)
