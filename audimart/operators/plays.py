"""Validation and row-level reports over landed play events.

A landed row is a *valid play* when it names an episode and a country and its
``view_hours`` text, trimmed, is an unsigned decimal number. Every other row is
rejected with the first reason that applies. Valid and rejected rows together
are exactly the input: nothing is dropped silently, and repeated rows stay
repeated because a re-sent event is still a play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.functions.columns import parse_hours, week_start
from audimart.operators.common import dealt

PLAY_COLUMNS = ["episode_id", "view_date", "country", "view_hours", "viewer_id", "dt", "hour", "received_ts"]

REJECT_REASONS = ["no_episode", "no_country", "bad_hours"]


def reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule, or null for a valid play."""
    return df.withColumn(
        "reason",
        F.when(F.col("episode_id").isNull(), F.lit("no_episode"))
        .when(F.col("country").isNull(), F.lit("no_country"))
        .when(parse_hours("view_hours").isNull(), F.lit("bad_hours")),
    )


def valid_plays(events: DataFrame) -> DataFrame:
    """Valid plays, typed: ``view_hours`` becomes ``decimal(8,2)`` rounded half up."""
    return (
        events.where(F.col("episode_id").isNotNull() & F.col("country").isNotNull())
        .withColumn("view_hours", parse_hours("view_hours"))
        .where(F.col("view_hours").isNotNull())
        .select(*PLAY_COLUMNS)
    )


def play_rejects(events: DataFrame) -> DataFrame:
    """Every row that is not a valid play, unchanged, with its reason."""
    return reject_reason(events).where(F.col("reason").isNotNull()).select(*PLAY_COLUMNS, "reason")


def quality_report(events: DataFrame) -> DataFrame:
    """Per landed (dt, hour): rows, valid plays, rejects by reason and repeated rows.

    Repeats are rows minus distinct rows, comparing all columns with nulls
    equal. Both counts come from one pass: rows are first grouped by their full
    content, then rolled up to the hour.
    """
    tagged = reject_reason(dealt(events.select(*PLAY_COLUMNS), *PLAY_COLUMNS))
    per_content = tagged.groupBy(*PLAY_COLUMNS, "reason").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_content.groupBy("dt", "hour")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(F.when(F.col("reason").isNull(), F.col("copies")).otherwise(0)).alias("valid"),
            *[
                F.sum(F.when(F.col("reason") == r, F.col("copies")).otherwise(0)).alias(r)
                for r in REJECT_REASONS
            ],
            F.sum(F.col("copies") - 1).alias("repeated"),
        )
        .select(
            "dt",
            "hour",
            *[F.col(c).cast("long") for c in ["rows", "valid", *REJECT_REASONS, "repeated"]],
        )
    )


def late_event_report(events: DataFrame) -> DataFrame:
    """Rows per receipt date by days between viewing and receipt (all rows)."""
    return (
        events.withColumn("lag_days", F.datediff("dt", "view_date"))
        .groupBy("dt", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def viewer_country_conflicts(plays: DataFrame) -> DataFrame:
    """Viewers whose valid plays in one Monday-start week carry two or more countries.

    Repeated plays go first, in an aggregation that hashes instead of sorting;
    lists are built from the few rows left, one per viewer, week and country.
    """
    seen = plays.select(week_start("view_date").alias("week_start"), "viewer_id", "country").distinct()
    return (
        seen.groupBy("week_start", "viewer_id")
        .agg(F.array_sort(F.collect_list("country")).alias("countries"))
        .withColumn("n_countries", F.size("countries"))
        .where(F.col("n_countries") >= 2)
    )


def daily_active_viewers(plays: DataFrame) -> DataFrame:
    """Exact distinct viewers and plays per view date and country.

    Planned as two aggregations: first per (date, country, viewer), which
    spreads a popular country over many tasks, then per (date, country).
    """
    per_viewer = plays.groupBy("view_date", "country", "viewer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_viewer.groupBy("view_date", "country").agg(
        F.count(F.lit(1)).alias("viewers"), F.sum("n").alias("plays")
    )
