"""Publishing a mart for a period as a whole: readers see the old one or the new one, never a mixture.

A published mart is a folder of loads and a list of those that went live. A
load writes all tables into a folder of its own, and its keys are checked.
Only then one row naming the folder is added to the list, as a single file:
that is the swap. Whatever fails before it leaves the live mart as it was.
Folders of earlier loads stay, since queries may still be reading them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audimart import session
from audimart.operators.joins import join_dimension
from audimart.plans.model import Viewership

KEYS = {
    "daily_views": ["viewdate", "episode", "country"],
    "show_viewers": ["week_start", "show_id", "country"],
    "episodes": ["id"],
    "shows": ["id"],
    "show_types": ["id"],
}

# Columns that name a row of another table by its id.
NAMED = {
    "daily_views": {"episode": "episodes", "show_id": "shows"},
    "show_viewers": {"show_id": "shows"},
    "episodes": {"show_id": "shows"},
    "shows": {"show_type": "show_types"},
    "show_types": {},
}

_LIVE = "version long, load string"


def mart_tables(spark: SparkSession, root: str, start=None, end=None) -> dict[str, DataFrame]:
    """The mart's tables for ``[start, end]``: both facts, the dimension rows they use and all show types.

    The weekly fact holds the weeks that lie in the period as a whole.
    """
    m = Viewership.shared(spark, root)
    views, viewers = m.stored_daily_views, m.show_viewers
    if start is not None:
        first = F.lit(start).cast("date")
        views, viewers = views.where(F.col("viewdate") >= first), viewers.where(F.col("week_start") >= first)
    if end is not None:
        last = F.lit(end).cast("date")
        views, viewers = views.where(F.col("viewdate") <= last), viewers.where(F.col("week_start") <= F.date_sub(last, 6))
    viewers = session.materialize(viewers, "period-show-viewers")
    used = views.select(F.col("show_id").alias("id")).union(viewers.select("show_id")).distinct()
    return {
        "daily_views": views,
        "show_viewers": viewers,
        "episodes": m.merged_episodes.join(views.select(F.col("episode").alias("id")).distinct(), "id", "left_semi"),
        "shows": m.current_shows.join(used, "id", "left_semi"),
        "show_types": m.show_types,
    }


def check_key(name: str, table: DataFrame, key: list[str]) -> None:
    """Stop with a ``ValueError`` if a key of ``table`` is repeated or holds a null."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    bad = table.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(missing | (F.col("copies") > 1)).first()
    if bad is not None:
        raise ValueError(f"{name}: {bad['copies']} rows with key {[bad[c] for c in key]}")


def orphans(table: DataFrame, named: dict[str, DataFrame]) -> int:
    """Rows of ``table`` with a value in a column of ``named`` that is no id of the table given for it; nulls name nothing."""
    lost = F.lit(False)
    for column, other in named.items():
        table = join_dimension(table, other.select(F.col("id").alias(column), F.lit(True).alias(f"{column}_found")), column, "left")
        lost = lost | (F.col(column).isNotNull() & F.col(f"{column}_found").isNull())
    return table.where(lost).count() if named else 0


def live_mart(spark: SparkSession, mart: str) -> dict[str, DataFrame]:
    """The tables of the mart that is live now; none before the first is published."""
    if not session.exists(spark, f"{mart}/live"):
        return {}
    current = spark.read.schema(_LIVE).parquet(f"{mart}/live").orderBy(F.desc("version"), F.desc("load")).first()
    return {name: spark.read.parquet(f"{mart}/{current['load']}/{name}") for name in KEYS} if current else {}


def publish(spark: SparkSession, tables: dict[str, DataFrame], mart: str) -> DataFrame:
    """Load ``tables`` beside the live mart, check their keys and put them in its place together.

    Returns ``mart_table, rows, orphans`` for each table. Orphans are reported
    and published; a repeated or null key stops the job before the swap.
    """
    load = f"loads/{uuid.uuid4().hex}"
    for name in KEYS:
        tables[name].write.parquet(f"{mart}/{load}/{name}")
    loaded = {name: spark.read.parquet(f"{mart}/{load}/{name}") for name in KEYS}
    for name, key in KEYS.items():
        check_key(name, loaded[name], key)
    report = [(name, table.count(), orphans(table, {c: loaded[other] for c, other in NAMED[name].items()})) for name, table in loaded.items()]
    known = session.exists(spark, f"{mart}/live")
    before = spark.read.schema(_LIVE).parquet(f"{mart}/live").agg(F.max("version")).first()[0] if known else None
    spark.createDataFrame([((before or 0) + 1, load)], _LIVE).coalesce(1).write.mode("append").parquet(f"{mart}/live")
    return spark.createDataFrame(report, "mart_table string, rows long, orphans long")


def publish_mart_job(spark: SparkSession, root: str, mart: str, start=None, end=None) -> DataFrame:
    """Build the mart for a period, without dates for all of them, and publish it under ``mart``."""
    session.configure(spark)
    return publish(spark, mart_tables(spark, root, start, end), mart)


def publish_mart_query(spark: SparkSession, root: str) -> DataFrame:
    return publish_mart_job(spark, root, session.run_dir(spark, "published_mart"))
