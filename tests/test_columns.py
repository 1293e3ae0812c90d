"""Exact rounding and date helpers."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from audimart.functions.columns import daypart, tenths_half_up, unpack_genres, week_start


def test_tenths_half_up_matches_decimal_rounding(spark):
    cases = [(a, b) for a in range(0, 60) for b in range(1, 9)]
    df = spark.createDataFrame(cases, "a long, b long")
    got = {(r.a, r.b): r.t for r in df.select("a", "b", tenths_half_up(F.col("a"), F.col("b")).alias("t")).collect()}
    for a, b in cases:
        want = (Decimal(a) / Decimal(b)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert got[(a, b)] == want, (a, b)


def test_week_daypart_and_genres(spark):
    df = spark.createDataFrame(
        [("2026-03-08", "04:59", "Crime_Drama"), ("2026-03-09", "05:00", ""), ("2026-03-10", "", None)],
        "d string, t string, g string",
    )
    rows = df.select(
        week_start(F.col("d").cast("date")).cast("string").alias("w"), daypart("t").alias("p"), unpack_genres("g").alias("g")
    ).collect()
    assert [r.w for r in rows] == ["2026-03-02", "2026-03-09", "2026-03-09"]
    assert [r.p for r in rows] == ["night", "morning", "unknown"]
    assert [r.g for r in rows] == [["Crime", "Drama"], [], []]
