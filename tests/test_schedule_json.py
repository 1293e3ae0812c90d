"""Landed JSON snapshots round-trip to the feed table's rows."""

from __future__ import annotations

import json
import os

from audimart.sources.schedule_json import convert_snapshots
from audimart.sources.tables import Tables
from tests.conftest import data_dir


def test_json_snapshots_round_trip(spark, scratch):
    feed = Tables(spark, data_dir("sf0.001")).schedule_feed()
    rows = feed.orderBy("dt", "feed_pos").collect()
    by_day = {}
    for r in rows:
        d = r.asDict(recursive=True)
        day = d.pop("dt").isoformat()
        d.pop("feed_pos")
        by_day.setdefault(day, []).append(d)
    landed = os.path.join(scratch, "landed")
    for day, elements in by_day.items():
        os.makedirs(os.path.join(landed, f"dt={day}"))
        with open(os.path.join(landed, f"dt={day}", "schedule.json"), "w", encoding="utf-8") as f:
            json.dump(elements, f, ensure_ascii=False)
    back = convert_snapshots(spark, landed, os.path.join(scratch, "feed"))
    cols = ["dt", "feed_pos", "id", "name", "airdate", "airtime", "airstamp", "type"]
    want = sorted(tuple(r) for r in feed.select(*cols).collect())
    got = sorted(tuple(r) for r in back.select(*cols).collect())
    assert got == want
    shows = sorted(tuple(r) for r in back.select("dt", "feed_pos", "_embedded.show.id", "_embedded.show.genres").collect())
    assert shows == sorted(tuple(r) for r in feed.select("dt", "feed_pos", "_embedded.show.id", "_embedded.show.genres").collect())
