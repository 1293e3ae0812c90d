"""Conformance rules and type codes on rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from audimart.functions.columns import instant_text
from audimart.operators import dimensions


def test_episode_rules_name_every_broken_column(spark):
    stamp = dt.datetime(2026, 3, 2, 1, 0)
    rows = [
        (1, dt.date(2026, 3, 2), stamp, "20:00", "Pilot", None, None, 2021, "regular", 10, "https://x/1"),
        (2, dt.date(2026, 3, 2), stamp, None, "N" * 129, None, None, 1, "regular", 10, "https://x/2"),
        (3, None, None, None, "   ", None, None, 65536, None, None, None),
        (4, dt.date(2026, 3, 2), stamp, None, "N" * 128, None, None, 0, "r" * 32, 10, "u" * 255),
    ]
    df = spark.createDataFrame([(dt.date(2026, 3, 2), *r) for r in rows], EPISODE_ROWS)
    ok, bad = dimensions.conform(df, dimensions.episode_reasons())
    assert sorted(r.id for r in ok.collect()) == [1, 4]
    reasons = {r.id: r.reasons for r in bad.collect()}
    assert reasons == {
        2: ["name"],
        3: ["airdate", "airstamp", "ep_type", "name", "season", "show_id", "src_url"],
    }


def test_type_codes_match_without_case_or_outer_spaces(spark):
    types = spark.createDataFrame([(1, "Scripted"), (3, "Talk Show")], "id long, code string")
    codes = spark.createDataFrame([("scripted",), (" Reality",), ("reality",), ("Talk show",), (None,)], "code string")
    extended = {r.code: r.id for r in dimensions.extract_show_types(types, codes).collect()}
    assert extended == {"Scripted": 1, "Talk Show": 3, "Reality": 4}
    shows = spark.createDataFrame([(1, "SCRIPTED "), (2, "  "), (3, None), (4, "reality")], "id long, type string")
    dimension = spark.createDataFrame([(v, k) for k, v in extended.items()], "id long, code string")
    resolved = {r.id: r.show_type for r in dimensions.resolve_show_type(shows, dimension).collect()}
    assert resolved == {1: 1, 2: None, 3: None, 4: 4}


def test_offset_air_times_become_utc_instants(spark):
    df = spark.createDataFrame([("2026-03-02T20:00:00-05:00",), ("2026-03-03T01:00:00+00:00",), ("bad",)], "s string")
    got = [r.t for r in df.select(instant_text("s").alias("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2026, 3, 3, 1, 0) and got[2] is None


EPISODE_ROWS = (
    "dt date, id long, airdate date, airstamp timestamp, airtime string, name string, ep_num decimal(6,1), "
    "runtime decimal(5,1), season int, ep_type string, show_id long, src_url string"
)
