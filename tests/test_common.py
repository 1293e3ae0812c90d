"""Relational building blocks against straightforward equivalents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from audimart.operators.common import first_by, global_rank, rank_within


def test_global_rank_equals_sorted_positions(spark):
    rnd = random.Random(5)
    # Made-up rows with many ties on the value, broken by the unique id.
    rows = [(i, rnd.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.rank for r in global_rank(df, [F.desc("v"), F.asc("id")], partitions=7).collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_first_by_and_rank_within(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 5, "w")]
    df = spark.createDataFrame(rows, "k string, pos int, val string")
    got = {r.k: (r.pos, r.val) for r in first_by(df, ["k"], ["pos"], ["pos", "val"]).collect()}
    assert got == {"a": (1, "y"), "b": (5, "w")}
    top = {(r.k, r.pos): r.rank for r in rank_within(df, ["k"], [F.desc("pos")], k=2).collect()}
    assert top == {("a", 3): 1, ("a", 2): 2, ("b", 5): 1}


def test_scale_settings_apply(spark):
    from audimart.session import SCALE_SETTINGS, apply_scale_settings

    before = {k: spark.conf.get(k, None) for k in SCALE_SETTINGS}
    apply_scale_settings(spark)
    try:
        assert all(spark.conf.get(k) == v for k, v in SCALE_SETTINGS.items())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
