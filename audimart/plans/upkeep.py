"""Keeping the mart up to date from stored roll-ups, so that raw plays can be discarded.

A mart folder holds hourly roll-ups per source (``view_stats`` and
``viewer_stats`` of landed play events, ``stream_view_stats`` and
``stream_viewer_stats`` of stream records) and what is built from them: the
daily fact and the plays of unknown episodes, audiences of shows by day, and
the three weekly tables. A run looks for what is missing by comparing totals,
so it mends whatever an earlier run left unfinished, and changes nothing if
there is nothing new.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audimart import session
from audimart.functions.columns import week_start
from audimart.operators import audience, reach, rollups
from audimart.operators.joins import join_dimension
from audimart.plans import stream_jobs
from audimart.plans.model import Viewership
from audimart.schemas import HOURS_SUM
from audimart.sources.sinks import replace_covered, write_partitions

HOUR = ["dt", "hour"]
VIEW_STATS = "date date, episode long, country string, views long, view_time decimal(18,2), dt date, hour int"
VIEWER_STATS = (
    "view_date date, viewer_id long, episode_id long, country string, views long, view_time decimal(18,2), dt date, hour int"
)
REJECTS = "viewdate date, episode long, country string, views long, view_time decimal(18,2)"
FACT = "viewdate date, episode long, show_id long, country string, views long, hours_watched long, view_time decimal(18,2)"
SHOW_MEASURES = ["viewer_count", "mhpv", "vch", "vcl", "vcml", "mnsw", "vss", "vms"]
SHOW_VIEWERS = (
    "week_start date, show_id long, country string, viewer_count long, mhpv decimal(4,1), vch long, vcl long, vcml long, "
    "mnsw decimal(4,1), vss long, vms long"
)
AUDIENCES = "show_id long, block long, viewers long, views long, view_time decimal(18,2), view_date date"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """What is stored at ``path``; no rows before the first run."""
    return spark.read.schema(schema).parquet(path) if session.exists(spark, path) else spark.createDataFrame([], schema)


def roll_up_hours(
    plays: DataFrame, path: str, complete: bool = False, build=rollups.view_stats_hourly, schema: str = VIEW_STATS
) -> None:
    """Store the stats of the receipt hours that have valid ``plays`` but no up-to-date stats at ``path``.

    An hour's stats are up to date when their views are as many as its plays;
    with ``complete``, hours never change once they are there. Plays are read
    and checked once: where nothing is stored yet, every hour is due.
    """
    spark, plays = plays.sparkSession, plays.dropna(subset=HOUR)
    if session.exists(spark, path):
        stored = _stored(spark, path, schema).groupBy(*HOUR).agg(F.sum("views").alias("stored"))
        if complete:
            held = spark.createDataFrame(stored.collect(), stored.schema)  # One row per hour.
            plays = plays.join(F.broadcast(held), HOUR, "left_anti")
        else:
            counts = plays.groupBy(*HOUR).agg(F.count(F.lit(1)).alias("n"))
            hours = counts.join(stored, HOUR, "left").where(~F.col("n").eqNullSafe(F.col("stored"))).select(*HOUR)
            due = spark.createDataFrame(hours.collect(), hours.schema)  # One row per hour.
            if due.isEmpty():
                return
            plays = plays.join(F.broadcast(due), HOUR, "left_semi")
    write_partitions(build(plays), path, HOUR, many=True)


def roll_up_sources(spark: SparkSession, root: str, mart: str, name: str, build, schema: str) -> DataFrame:
    """Land the play stream and store hourly roll-ups of play events and of stream records; returns both together.

    Hours of play events are rolled up once; after that their raw plays aren't read.
    """
    m = Viewership.shared(spark, root)
    if m.tables.input_files("play_events"):
        roll_up_hours(m.valid_plays, f"{mart}/{name}", True, build, schema)
    roll_up_hours(stream_jobs.land(spark, root, f"{mart}/stream"), f"{mart}/stream_{name}", False, build, schema)
    return _stored(spark, f"{mart}/{name}", schema).unionByName(_stored(spark, f"{mart}/stream_{name}", schema))


def refresh_daily_views(spark: SparkSession, stats: DataFrame, episodes: DataFrame, mart: str) -> DataFrame:
    """Bring the daily fact under ``mart`` in line with hourly view stats; returns the whole fact.

    Only view dates whose totals differ from the stats' are written, and those
    with plays whose episode has become known since.
    """
    fact_path, rejects_path = f"{mart}/daily_views", f"{mart}/rejects/daily_views"
    fact, rejects = _stored(spark, fact_path, FACT), _stored(spark, rejects_path, REJECTS)
    measures = [F.sum("views").alias("views"), F.sum("view_time").alias("view_time")]
    have = fact.select("viewdate", "views", "view_time").union(rejects.select("viewdate", "views", "view_time")).groupBy("viewdate").agg(*measures)
    want = stats.groupBy(F.col("date").alias("viewdate")).agg(*measures)
    differ = want.subtract(have.select(want.columns)).select("viewdate")
    known = rejects.join(episodes.select(F.col("id").alias("episode")), "episode", "left_semi").select("viewdate")
    # Without a stored fact every date is new, and no totals are needed to tell.
    dates = differ.union(known).distinct() if session.exists(spark, fact_path) else want.select("viewdate")
    changed = spark.createDataFrame(dates.collect(), dates.schema)  # One row per day.
    if not changed.isEmpty():
        per_day = (
            stats.withColumnRenamed("date", "viewdate")
            .join(F.broadcast(changed), "viewdate", "left_semi")
            .groupBy("viewdate", "episode", "country")
            .agg(F.sum("views").cast("long").alias("views"), F.sum("view_time").cast(HOURS_SUM).alias("view_time"))
        )
        per_day = session.materialize(per_day, "changed-days")
        unknown = per_day.join(episodes.select(F.col("id").alias("episode")), "episode", "left_anti")
        replace_covered(rollups.known_views(per_day, episodes), changed, fact_path, ["viewdate"])
        replace_covered(unknown, changed, rejects_path, ["viewdate"])
    return _stored(spark, fact_path, FACT).select("viewdate", "episode", "show_id", "country", "views", "hours_watched", "view_time")


def refresh_daily_views_job(spark: SparkSession, root: str, mart: str) -> DataFrame:
    """Land the play stream, roll up the hours it changed and bring the daily fact up to date.

    The fact covers landed play events and stream records together.
    """
    stats = roll_up_sources(spark, root, mart, "view_stats", rollups.view_stats_hourly, VIEW_STATS)
    return refresh_daily_views(spark, stats, Viewership.shared(spark, root).episode_map, mart)


def refresh_daily_views_query(spark: SparkSession, root: str) -> DataFrame:
    return refresh_daily_views_job(spark, root, session.run_dir(spark, "refreshed_mart"))


# -- audiences ---------------------------------------------------------------


def _viewing(spark: SparkSession, root: str, mart: str) -> DataFrame:
    """Who watched what, from stored hourly roll-ups, with the show of every known episode."""
    stats = roll_up_sources(spark, root, mart, "viewer_stats", rollups.viewer_stats_hourly, VIEWER_STATS)
    episodes = Viewership.shared(spark, root).episode_map.select(F.col("id").alias("episode_id"), "show_id")
    return join_dimension(stats, episodes.where("show_id is not null"), "episode_id", "inner")


def _states(per_show: DataFrame, period: str) -> DataFrame:
    """One number per ``period`` that changes with any of its rows; brought to the driver, one row per day or week."""
    mark = F.xxhash64(*per_show.columns).cast("decimal(38,0)")
    states = per_show.groupBy(period).agg(F.sum(mark).alias("state"))
    return per_show.sparkSession.createDataFrame(states.collect(), states.schema)


def _outdated(states: DataFrame, path: str) -> DataFrame:
    """The periods whose state is not the one noted at ``path`` when their tables were last written."""
    noted = _stored(states.sparkSession, path, states.schema)
    differ = states.subtract(noted).union(noted.subtract(states)).select(states.columns[0]).distinct()
    return states.sparkSession.createDataFrame(differ.collect(), differ.schema)


def _per_show(viewing: DataFrame, period: str) -> DataFrame:
    return viewing.groupBy(period, "show_id").agg(F.sum("views").alias("views"), F.sum("view_time").cast(HOURS_SUM).alias("view_time"))


def _refresh_changed(viewing: DataFrame, period: str, noted: str, totals, sum_up, write) -> None:
    """Sum up the periods of ``viewing`` that differ from the states noted at ``noted``, and ``write`` them.

    ``totals`` gives a period's rows per show, the same from viewing as from
    what ``sum_up`` makes of it. So if no states are noted yet, every period is
    due, and viewing is read only once. Viewing without a period or a show is
    left out.
    """
    changed, viewing = None, viewing.dropna(subset=[period, "show_id"])
    if session.exists(viewing.sparkSession, noted):
        states = _states(totals(viewing), period)
        changed = _outdated(states, noted)
        if changed.isEmpty():
            return
        viewing = viewing.join(F.broadcast(changed), period, "left_semi")
    # Kept on the executors' disks: several tables come from these sums, and tasks keep their memory.
    sums = sum_up(viewing).persist(StorageLevel.DISK_ONLY)
    try:
        if changed is None:
            states = _states(totals(sums), period)
            changed = states.select(period)
        if not changed.isEmpty():
            write(sums, changed)
            states.coalesce(1).write.mode("overwrite").parquet(noted)  # Last: an unfinished run is repeated.
    finally:
        sums.unpersist()


def refresh_audiences(viewing: DataFrame, mart: str) -> DataFrame:
    """Bring the stored audiences of shows by view date in line with ``viewing``; returns them all.

    Only dates with new plays are written. :func:`audimart.operators.reach.period_reach`
    gives the exact reach of any selection of dates.
    """
    path, viewing = f"{mart}/audiences", viewing.dropna(subset=["viewer_id"])

    def totals(rows: DataFrame) -> DataFrame:
        return _per_show(rows, "view_date")

    def write(audiences: DataFrame, changed: DataFrame) -> None:
        replace_covered(audiences, changed, path, ["view_date"])

    _refresh_changed(viewing, "view_date", f"{mart}/audience_states", totals, reach.daily_audiences, write)
    return _stored(viewing.sparkSession, path, AUDIENCES)


def refresh_show_reach_job(spark: SparkSession, root: str, mart: str) -> DataFrame:
    """Land the play stream, update the audiences of the dates it changed; returns each show's reach of 1, 7 and 28 days."""
    audiences = refresh_audiences(_viewing(spark, root, mart), mart)
    # States are noted for each stored date, so the last one is found without going over the audiences.
    last = _stored(spark, f"{mart}/audience_states", "view_date date").agg(F.unix_date(F.max("view_date"))).first()[0]
    return reach.rolling_reach(audiences, last=last)


def refresh_show_reach_query(spark: SparkSession, root: str) -> DataFrame:
    return refresh_show_reach_job(spark, root, session.run_dir(spark, "refreshed_reach"))


def refresh_weekly_audience(viewing: DataFrame, shows: DataFrame, mart: str) -> DataFrame:
    """Bring weekly viewing, profiles and the show-viewers fact in line with ``viewing``; returns the whole fact.

    A week is written anew as a whole when it has new plays or one of its shows
    changed its language: either can change the rows of every show that the
    same viewers watched.
    """
    languages = shows.select(F.col("id").alias("show_id"), F.coalesce("language", F.lit("")).alias("language"))

    def totals(rows: DataFrame) -> DataFrame:
        return join_dimension(_per_show(rows, "week_start"), languages, "show_id", "left")

    def write(detail: DataFrame, changed: DataFrame) -> None:
        replace_covered(audience.user_show_weekly(detail), changed, f"{mart}/user_show_weekly", ["week_start"])
        replace_covered(audience.viewer_profiles(detail, shows), changed, f"{mart}/viewer_profiles", ["week_start"])
        replace_covered(audience.show_viewers(detail, shows), changed, f"{mart}/show_viewers", ["week_start"])

    viewing = viewing.withColumn("week_start", week_start("view_date"))
    _refresh_changed(viewing, "week_start", f"{mart}/week_states", totals, audience.weekly_sums, write)
    return _stored(viewing.sparkSession, f"{mart}/show_viewers", SHOW_VIEWERS).select("week_start", "show_id", "country", *SHOW_MEASURES)


def refresh_weekly_audience_job(spark: SparkSession, root: str, mart: str) -> DataFrame:
    """Land the play stream and bring the weeks it changed up to date, from stored viewer-level roll-ups."""
    return refresh_weekly_audience(_viewing(spark, root, mart), Viewership.shared(spark, root).current_shows, mart)


def refresh_weekly_audience_query(spark: SparkSession, root: str) -> DataFrame:
    return refresh_weekly_audience_job(spark, root, session.run_dir(spark, "refreshed_weeks"))
