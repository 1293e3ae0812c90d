"""Approximate distinct counts and quantiles with mergeable sketches.

Distinct viewers are counted with HyperLogLog sketches (``hll_sketch_agg``):
a sketch per fine grain (day and country) is small and can be unioned into
any coarser grain later, so weekly reach never needs a pass over raw plays
again. Quantiles use ``percentile_approx``, whose per-group state is a
bounded summary rather than the group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.functions.columns import week_start

# log2 of the number of HLL buckets: 2^14 buckets give a relative standard
# error near 0.8%, so estimates sit well inside a 5% bound.
LG_K = 14


def viewer_sketches(plays: DataFrame, keys: list) -> DataFrame:
    """One HLL sketch of distinct viewers per ``keys`` group (column ``sketch``)."""
    return plays.groupBy(*keys).agg(
        F.hll_sketch_agg("viewer_id", LG_K).alias("sketch"), F.count(F.lit(1)).alias("views")
    )


def merge_sketches(sketches: DataFrame, keys: list) -> DataFrame:
    """Union finer sketches into ``keys`` groups and estimate distinct viewers."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("reach"),
        F.sum("views").cast("long").alias("views"),
    )


def approx_show_reach(plays_with_show: DataFrame) -> DataFrame:
    """Approximate distinct viewers per week and show, built from daily per-country sketches."""
    known = plays_with_show.where(F.col("show_id").isNotNull()).withColumn("week_start", week_start("view_date"))
    daily = viewer_sketches(known, ["week_start", "show_id", "view_date", "country"])
    return merge_sketches(daily, ["week_start", "show_id"])


def approx_daily_active_viewers(plays: DataFrame) -> DataFrame:
    """Approximate distinct viewers per view date and country."""
    return plays.groupBy("view_date", "country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("viewer_id", LG_K)).cast("double").alias("viewers")
    )


def approx_viewer_hours_quantiles(plays_with_show: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per show: exact viewer count and approximate median and 90th percentile of viewer hours."""
    per_viewer = (
        plays_with_show.where(F.col("show_id").isNotNull())
        .groupBy("show_id", "viewer_id")
        .agg(F.sum("view_hours").cast("double").alias("hours"))
    )
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return per_viewer.groupBy("show_id").agg(F.count(F.lit(1)).alias("viewers"), q.alias("q")).select(
        "show_id", "viewers", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
