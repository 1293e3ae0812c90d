"""Exact reach of shows from stored audiences, for any dates and without plays.

Distinct viewers don't add up over days, but sets of viewers do. A show's
audience of a day is kept as bits: viewer ids are cut into blocks of 64, and
each block with a viewer is one row with one long. A block with a single viewer
takes no more room than the viewer's id, a full one a 64th, and a popular
show's audience spreads over as many groups as it has blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audimart.schemas import HOURS_SUM


def _measures() -> list:
    return [F.sum("views").cast("long").alias("views"), F.sum("view_time").cast(HOURS_SUM).alias("view_time")]


def daily_audiences(viewing: DataFrame) -> DataFrame:
    """Audiences per (view_date, show_id, block) from rows of viewers' ``views`` and ``view_time``."""
    bit = F.expr("shiftleft(1L, cast(viewer_id & 63 as int))")
    return (
        viewing.where("show_id is not null and viewer_id is not null")
        .groupBy("view_date", "show_id", F.shiftright("viewer_id", 6).alias("block"))
        .agg(F.bit_or(bit).alias("viewers"), *_measures())
    )


def period_reach(audiences: DataFrame) -> DataFrame:
    """Distinct viewers, views and hours per show over all dates of ``audiences``."""
    blocks = audiences.groupBy("show_id", "block").agg(F.bit_or("viewers").alias("viewers"), *_measures())
    return blocks.groupBy("show_id").agg(
        F.sum(F.bit_count("viewers")).cast("long").alias("viewers"),
        F.sum("views").cast("long").alias("views"),
        F.sum("view_time").cast(HOURS_SUM).alias("hours"),
    )


def rolling_reach(audiences: DataFrame, days: tuple[int, ...] = (1, 7, 28), last: int | None = None) -> DataFrame:
    """Per show and date, distinct viewers of the last ``days`` days, that date included.

    There is a row for every date up to the last one of ``audiences`` whose
    longest period holds any viewer. Periods overlap, yet no viewer is copied
    into every date they count for: only the dates on which viewers enter and
    leave a period are found, and a running total per show gives the rest.
    Where the ``last`` date is known, give it as days since 1970-01-01: it is
    looked up otherwise.
    """
    if last is None:
        last = audiences.agg(F.unix_date(F.max("view_date"))).first()[0]  # One number.
    block = Window.partitionBy("show_id", "block").orderBy("day")
    seen = F.col("viewers")

    def new_to(start: int, end: int):
        """Viewers of a day who don't watch between ``start`` and ``end`` days from it."""
        others = F.coalesce(F.bit_or("viewers").over(block.rangeBetween(start, end)), F.lit(0).cast("long"))
        return F.bit_count(seen.bitwiseAND(F.bitwise_not(others))).cast("long")

    names = [f"viewers_{n}d" for n in days]
    steps = audiences.withColumn("day", F.unix_date("view_date")).select(
        "show_id", "day", *[new_to(-n, -1).alias(f"in_{n}") for n in days], *[new_to(1, n).alias(f"out_{n}") for n in days]
    )
    none = F.lit(0).cast("long")
    entering = F.struct(F.col("day"), *[F.col(f"in_{n}").alias(name) for n, name in zip(days, names)])
    leaving = [
        F.struct((F.col("day") + n).alias("day"), *[(-F.col(f"out_{n}") if n == m else none).alias(name) for m, name in zip(days, names)])
        for n in days
    ]
    changes = steps.select("show_id", F.inline(F.array(entering, *leaving))).groupBy("show_id", "day").agg(*[F.sum(c).alias(c) for c in names])
    # One row per show and date from here on: windows are bounded by the calendar.
    so_far = Window.partitionBy("show_id").orderBy("day")
    totals = changes.select("show_id", "day", F.lead("day").over(so_far).alias("next"), *[F.sum(c).over(so_far).alias(c) for c in names])
    end = F.least(F.col("next") - 1, F.lit(last).cast("int"))
    held = reduce(lambda a, b: a | b, [F.col(c) > 0 for c in names]) & (F.col("day") <= F.lit(last).cast("int"))
    dates = totals.where(held).withColumn("day", F.explode(F.sequence("day", end)))
    return dates.select("show_id", F.date_from_unix_date("day").alias("view_date"), *names)
