"""Entry-point jobs that read a data folder and write their outputs.

Each job is safe to rerun: outputs are replaced partition by partition (an
hour, a day, a week) or written as new table versions, never appended twice.
Rejected rows go to a quarantine folder with their reasons instead of failing
the job. Paths are arguments; the ``*_query`` wrappers that take only
``(spark, root)`` write under a fresh folder of the shared checkpoint
directory and return what they wrote.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audimart import schemas, session
from audimart.operators import audience, dimensions, plays, rollups, schedule
from audimart.plans.model import Viewership
from audimart.sources.play_csv import read_records
from audimart.sources.sinks import (
    VersionedStore,
    fingerprint,
    partition_path,
    read_files,
    replace_covered,
    replace_partition,
    write_partitions,
    writer,
)
from audimart.sources.tables import Tables, received

# -- hourly roll-ups ---------------------------------------------------------

VIEW_STATS_COLUMNS = ["dt", "hour", "date", "episode", "country", "views", "view_time"]
USER_SHOW_COLUMNS = ["dt", "hour", "date", "user", "show", "views", "view_time", "country"]


HOURLY_SCHEMAS = {
    "view_stats": T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("episode", T.LongType()),
            T.StructField("country", T.StringType()),
            T.StructField("views", T.LongType()),
            T.StructField("view_time", schemas.HOURS_SUM),
        ]
    ),
    "user_show": T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("user", T.LongType()),
            T.StructField("show", T.LongType()),
            T.StructField("views", T.LongType()),
            T.StructField("view_time", schemas.HOURS_SUM),
            T.StructField("country", T.StringType()),
        ]
    ),
}


def _hourly(spark, root, out, name, day, hour, build, fmt="parquet", events=None) -> DataFrame:
    session.configure(spark)
    events = Tables(spark, root).play_events(day, hour) if events is None else received(events, day, hour)
    _write_scope(plays.play_rejects(events), events, f"{out}/quarantine/play_events", day, hour)
    _write_scope(build(plays.valid_plays(events)), events, f"{out}/{name}", day, hour, fmt)
    schema = HOURLY_SCHEMAS[name]
    if day is None:
        with_parts = T.StructType(
            [*schema.fields, T.StructField("dt", T.DateType()), T.StructField("hour", T.IntegerType())]
        )
        return read_files(spark, f"{out}/{name}", with_parts, fmt)
    return read_files(spark, partition_path(f"{out}/{name}", dt=day, hour=hour), schema, fmt).select(
        F.lit(day).cast("date").alias("dt"), F.lit(int(hour)).alias("hour"), "*"
    )


def _write_scope(df: DataFrame, events: DataFrame, path: str, day, hour, fmt: str = "parquet") -> None:
    """Replace one (dt, hour) partition, or with no hour given, every hour that ``events`` covers."""
    if day is None:
        replace_covered(df, events, path, ["dt", "hour"], fmt, many=True)
    else:
        replace_partition(df, path, fmt, dt=date.fromisoformat(str(day)), hour=int(hour))


def hourly_view_stats_job(
    spark: SparkSession, root: str, out: str, day=None, hour=None, fmt: str = "parquet", events: DataFrame | None = None
) -> DataFrame:
    """Roll one landed hour (or, without ``day``, every landed hour) up by date, episode, country.

    ``fmt`` is ``parquet`` or headed ``csv``; an hour is one file either way.
    ``events`` replaces the stored play events, for example with landed stream
    rows or CSV files.
    """
    return _hourly(spark, root, out, "view_stats", day, hour, rollups.view_stats_hourly, fmt, events).select(
        *VIEW_STATS_COLUMNS
    )


def hourly_user_show_job(
    spark: SparkSession, root: str, out: str, day=None, hour=None, fmt: str = "parquet", events: DataFrame | None = None
) -> DataFrame:
    """Roll one landed hour up by date, viewer and show, with the lookup of its receipt date; ``events`` as above."""
    model = Viewership.shared(spark, root)
    if day is None:
        lookup = model.show_lookup
    else:
        # Only snapshot D of the feed is read; the filter reaches the scan.
        snapshot = model.feed.where(F.col("dt") == F.lit(day).cast("date"))
        lookup = schedule.show_lookup(schedule.day_broadcasts(snapshot))
    return _hourly(
        spark, root, out, "user_show", day, hour, lambda p: rollups.user_show_hourly(p, lookup), fmt, events
    ).select(*USER_SHOW_COLUMNS)


def hourly_view_stats_query(spark: SparkSession, root: str) -> DataFrame:
    return hourly_view_stats_job(spark, root, session.run_dir(spark, "hourly_view_stats"))


def hourly_user_show_query(spark: SparkSession, root: str) -> DataFrame:
    return hourly_user_show_job(spark, root, session.run_dir(spark, "hourly_user_show"))


def import_csv_hours_job(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Import hourly CSV files of play events, laid out as ``dt=.../hour=...`` under ``files``.

    Valid plays go to ``<out>/play_events.parquet``, so that the hourly jobs can
    take ``out`` as their data folder. All other records go to
    ``<out>/quarantine/play_csv`` with their raw text and reason. Only the hours
    among the files are replaced. Returns the imported plays of these hours.
    """
    session.configure(spark)
    records = session.materialize(read_records(spark, files), "csv-records")
    valid = records.where("reason is null").drop("raw", "reason")
    stored = valid.withColumns({"view_hours": F.col("view_hours").cast("string"), "received_ts": F.lit(None).cast("timestamp")})
    hours = ["dt", "hour"]
    replace_covered(stored.select(*schemas.PLAY_EVENTS.names), records, f"{out}/play_events.parquet", hours, many=True)
    replace_covered(records.where("reason is not null").select("raw", "reason", *hours), records, f"{out}/quarantine/play_csv", hours, many=True)
    return valid


# -- dimension snapshots -----------------------------------------------------



SNAPSHOT_SCHEMAS = {
    "show_lookup": schemas.SHOW_LOOKUP,
    "episodes": schemas.EPISODE_SNAPSHOT,
    "shows": schemas.SHOW_SNAPSHOT,
}


def daily_dimension_job(spark: SparkSession, root: str, out: str, day=None, fmt: str = "parquet") -> DataFrame:
    """Write the show lookup, episode and show snapshots of one date (or every date).

    With a date only that snapshot of the feed is read (the filter reaches
    the scan). The day's feed broadcasts are computed once and persisted for
    the three outputs. ``fmt`` is ``parquet`` or headed ``csv``. Returns rows
    written per (output, dt), counted from the files.
    """
    m = Viewership.shared(spark, root)
    feed = m.feed
    if day is not None:
        feed = feed.where(F.col("dt") == F.lit(day).cast("date"))
    broadcasts = schedule.day_broadcasts(feed).persist()
    try:
        outputs = {
            "show_lookup": schedule.show_lookup(broadcasts),
            "episodes": schedule.normalize_episodes(broadcasts),
            "shows": schedule.normalize_shows(broadcasts),
        }
        counts = []
        for name, df in outputs.items():
            path = f"{out}/{name}"
            if day is None:
                write_partitions(df, path, ["dt"], fmt)
            else:
                replace_partition(df, path, fmt, dt=date.fromisoformat(str(day)))
            written = read_files(spark, path, SNAPSHOT_SCHEMAS[name], fmt)
            if day is not None:
                written = written.where(F.col("dt") == F.lit(day).cast("date"))
            counts.append(written.groupBy(F.lit(name).alias("output"), "dt").agg(F.count(F.lit(1)).alias("rows")))
    finally:
        broadcasts.unpersist()
    result = counts[0].unionByName(counts[1]).unionByName(counts[2])
    # Every snapshot date reports all three outputs, with 0 for an empty one.
    if day is None:
        dates = feed.select("dt").distinct()
    else:
        dates = spark.createDataFrame([(date.fromisoformat(str(day)),)], "dt date")
    grid = dates.select("dt", F.explode(F.array(*[F.lit(n) for n in outputs])).alias("output"))
    return grid.join(result, ["output", "dt"], "left").select(
        "output", "dt", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def daily_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_dimension_job(spark, root, session.run_dir(spark, "daily_dimensions"))


def all_days_dimension_job(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Write one all-days episode snapshot, its shows and lookup, de-duplicated across dates.

    They go to ``<out>/all_days``, which the loader accepts as "all dates".
    """
    m = Viewership.shared(spark, root)
    kept = schedule.all_days_broadcasts(m.feed).persist()
    try:
        for name, df in [
            ("episodes", schedule.all_days_episodes(kept)),
            ("shows", schedule.all_days_shows(kept)),
            ("show_lookup", schedule.all_days_lookup(kept)),
        ]:
            writer(df, fmt).save(f"{out}/all_days/{name}")
    finally:
        kept.unpersist()
    return read_files(spark, f"{out}/all_days/episodes", _without_dt(schemas.EPISODE_SNAPSHOT), fmt)


def all_days_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return all_days_dimension_job(spark, root, session.run_dir(spark, "all_days_dimensions"))


# -- loading the mart --------------------------------------------------------

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("mart_table", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)


def seed_mart(spark: SparkSession, root: str, mart: str) -> VersionedStore:
    """Start a mart from the stored dimensions of a data folder (version 1 of each table)."""
    store = VersionedStore(spark, mart)
    tables = Tables(spark, root)
    for name, df in [
        ("show_types", tables.dim_show_type()),
        ("shows", tables.dim_show()),
        ("episodes", tables.dim_episode()),
    ]:
        if store.current_version(name) is None:
            store.write(name, df)
    return store


def read_snapshots(
    spark: SparkSession, snapshots: str, day=None, fmt: str = "parquet", all_days: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Daily show and episode snapshots written by the daily job, or the all-days ones.

    ``snapshots`` is the daily job's output folder, or (``all_days=True``) its
    ``all_days`` folder, whose snapshot has no ``dt`` and stands for all dates.
    Columns bind by name to the snapshot schemas.
    """
    if all_days:
        shows = read_files(spark, f"{snapshots}/shows", _without_dt(schemas.SHOW_SNAPSHOT), fmt)
        episodes = read_files(spark, f"{snapshots}/episodes", _without_dt(schemas.EPISODE_SNAPSHOT), fmt)
        return (
            shows.withColumn("dt", F.lit(None).cast("date")),
            episodes.withColumn("dt", F.lit(None).cast("date")),
        )
    shows = read_files(spark, f"{snapshots}/shows", schemas.SHOW_SNAPSHOT, fmt)
    episodes = read_files(spark, f"{snapshots}/episodes", schemas.EPISODE_SNAPSHOT, fmt)
    if day is not None:
        shows = shows.where(F.col("dt") == F.lit(day).cast("date"))
        episodes = episodes.where(F.col("dt") == F.lit(day).cast("date"))
    return shows, episodes


def _without_dt(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "dt"])


def load_dimensions(store: VersionedStore, shows: DataFrame, episodes: DataFrame, quarantine: str) -> DataFrame:
    """Load show types, then shows, then episodes into the mart; report per table.

    Show types are extracted from the accepted shows before their types are
    resolved; shows load before episodes. Each table gets a new version only
    when rows were added, so a repeated load writes nothing and adds nothing.
    """
    spark = store.spark
    ok_shows, bad_shows = dimensions.conform(shows, dimensions.show_reasons())
    ok_eps, bad_eps = dimensions.conform(episodes, dimensions.episode_reasons())
    bad = bad_shows.select(F.lit("show").alias("entity"), "dt", "id", "reasons").unionByName(
        bad_eps.select(F.lit("episode").alias("entity"), "dt", "id", "reasons")
    )
    replace_covered(bad, shows.select("dt").union(episodes.select("dt")), quarantine, ["dt"])
    rejected = {"shows": bad_shows.count(), "episodes": bad_eps.count(), "show_types": 0}

    report = []

    def step(table: str, merged: DataFrame, before: DataFrame) -> DataFrame:
        n_before = before.count()
        n_after = merged.count()
        if n_after > n_before:
            _, merged = store.write(table, merged)
        report.append((table, n_before, n_after - n_before, n_after, rejected[table]))
        return merged

    types_before = store.read("show_types")
    types = step(
        "show_types",
        dimensions.extract_show_types(types_before, ok_shows.select(F.col("type").alias("code"))),
        types_before,
    )
    resolved = dimensions.resolve_show_type(ok_shows, types)
    shows_before = store.read("shows")
    step("shows", dimensions.merge_shows(shows_before, resolved), shows_before)
    eps_before = store.read("episodes")
    step("episodes", dimensions.merge_episodes(eps_before, ok_eps), eps_before)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def load_dimensions_job(spark: SparkSession, root: str, work: str, day=None) -> DataFrame:
    """Build the daily snapshots of a date (or all), then load them into a mart under ``work``."""
    snapshots = f"{work}/snapshots"
    daily_dimension_job(spark, root, snapshots, day)
    store = seed_mart(spark, root, f"{work}/mart")
    shows, episodes = read_snapshots(spark, snapshots, day)
    return load_dimensions(store, shows, episodes, f"{work}/quarantine/dimensions")


def load_dimensions_query(spark: SparkSession, root: str) -> DataFrame:
    return load_dimensions_job(spark, root, session.run_dir(spark, "load_dimensions"))


def load_all_days_job(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Build the all-days snapshot and load it into a mart under ``work``; loading it again adds nothing."""
    snapshots = f"{work}/snapshots"
    all_days_dimension_job(spark, root, snapshots)
    store = seed_mart(spark, root, f"{work}/mart")
    shows, episodes = read_snapshots(spark, f"{snapshots}/all_days", all_days=True)
    return load_dimensions(store, shows.where("id is not null"), episodes, f"{work}/quarantine/dimensions")


def load_all_days_query(spark: SparkSession, root: str) -> DataFrame:
    return load_all_days_job(spark, root, session.run_dir(spark, "load_all_days"))


# -- weekly audience ---------------------------------------------------------


def weekly_audience_job(
    spark: SparkSession, root: str, out: str, week=None, late_days: int | None = None
) -> DataFrame:
    """Build weekly viewing, profiles and the show-viewers fact for week ``week`` (a Monday).

    Plays viewed in the week are read from the receipt partitions of the week
    and all later ones, so late plays count in the week they were watched;
    ``late_days`` limits how many days after the week are read. Without ``week`` every week is rebuilt in one pass. Each output is
    written partitioned by week_start, replacing only the weeks built.
    """
    m = Viewership.shared(spark, root)
    if week is not None:
        monday = date.fromisoformat(str(week))
        if monday.weekday() != 0:
            raise ValueError(f"{monday} is not a Monday")
        events = m.tables.play_events().where(F.col("dt") >= F.lit(monday))
        if late_days is not None:
            events = events.where(F.col("dt") <= F.lit(monday + timedelta(days=7 + late_days)))
        plays_in_week = plays.valid_plays(events).where(
            F.col("view_date").between(F.lit(monday), F.lit(monday + timedelta(days=6)))
        )
        pws = rollups.plays_with_show(plays_in_week, m.episode_map)
    else:
        pws = m.plays_with_show
    detail = audience.weekly_detail(pws).persist()
    try:
        for name, rows in (
            ("user_show_weekly", audience.user_show_weekly(detail)),
            ("viewer_profiles", audience.viewer_profiles(detail, m.current_shows)),
            ("show_viewers", audience.show_viewers(detail, m.current_shows)),
        ):
            if week is None:
                write_partitions(rows, f"{out}/{name}", ["week_start"])
            else:  # Replaced even if the week has become empty.
                replace_partition(rows, f"{out}/{name}", week_start=monday)
    finally:
        detail.unpersist()
    result = spark.read.parquet(f"{out}/show_viewers")
    if week is not None:
        result = result.where(F.col("week_start") == F.lit(monday))
    return result.select(
        "week_start", "show_id", "country", "viewer_count", "mhpv", "vch", "vcl", "vcml", "mnsw", "vss", "vms"
    )


def weekly_audience_query(spark: SparkSession, root: str) -> DataFrame:
    return weekly_audience_job(spark, root, session.run_dir(spark, "weekly_audience"))


# -- the daily fact ----------------------------------------------------------


def daily_views_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the daily fact partitioned by viewdate (replacing those dates) and its rejects."""
    fact, rejects = Viewership.shared(spark, root).daily_views_and_rejects
    write_partitions(fact, f"{out}/daily_views", ["viewdate"])
    # Plays whose broadcast has become known are in the fact now, and no longer rejected.
    covered = fact.select(F.col("viewdate").alias("view_date"))
    replace_covered(rejects, covered, f"{out}/quarantine/daily_views", ["view_date"])
    return spark.read.parquet(f"{out}/daily_views").select(
        "viewdate", "episode", "show_id", "country", "views", "hours_watched", "view_time"
    )


# -- a mart for a period -----------------------------------------------------


def period_mart(spark: SparkSession, root: str, start=None, end=None, prefix: str = "mart_") -> DataFrame:
    """Daily facts of ``[start, end]`` plus the dimension rows they use, as temp views.

    Views: ``<prefix>daily_views``, ``<prefix>episodes`` (merged episodes the
    facts use), ``<prefix>shows`` (current shows of those episodes) and
    ``<prefix>show_types``. Facts come from the stored daily fact, so queries
    on the mart don't go over plays.
    """
    m = Viewership.shared(spark, root)
    fact = m.stored_daily_views
    if start is not None:
        fact = fact.where(F.col("viewdate") >= F.lit(start).cast("date"))
    if end is not None:
        fact = fact.where(F.col("viewdate") <= F.lit(end).cast("date"))
    episodes = m.merged_episodes.join(fact.select(F.col("episode").alias("id")).distinct(), "id", "left_semi")
    shows = m.current_shows.join(fact.select(F.col("show_id").alias("id")).distinct(), "id", "left_semi")
    fact.createOrReplaceTempView(f"{prefix}daily_views")
    episodes.createOrReplaceTempView(f"{prefix}episodes")
    shows.createOrReplaceTempView(f"{prefix}shows")
    m.show_types.createOrReplaceTempView(f"{prefix}show_types")
    return fact


def period_mart_query(spark: SparkSession, root: str) -> DataFrame:
    return period_mart(spark, root)


# -- running SQL against the mart ---------------------------------------------

# Hours and reach-free measures per show and viewer country over the mart,
# for shows with at least :min_views views.
DEFAULT_MART_SQL = """
SELECT f.show_id, s.name AS show_name, f.country, SUM(f.views) AS views, SUM(f.view_time) AS hours
FROM mart_daily_views f LEFT JOIN mart_shows s ON s.id = f.show_id
GROUP BY f.show_id, s.name, f.country
HAVING SUM(f.views) >= :min_views
"""


def mart_sql(spark: SparkSession, root: str, sql: str = DEFAULT_MART_SQL, args: dict | None = None) -> DataFrame:
    """Run caller SQL with named parameters (``:name``) against the mart's views."""
    period_mart(spark, root)
    return spark.sql(sql, args=args if args is not None else {"min_views": 1})


def mart_first_row(
    spark: SparkSession, root: str, sql: str = DEFAULT_MART_SQL, order_by=None, args: dict | None = None
) -> DataFrame:
    """The first row of a mart query under ``order_by``, or no row; a distributed top-1."""
    order = order_by or [F.desc("hours"), F.asc("show_id"), F.asc("country")]
    return mart_sql(spark, root, sql, args).orderBy(*order).limit(1)


def mart_sql_query(spark: SparkSession, root: str) -> DataFrame:
    return mart_sql(spark, root)


def mart_first_row_query(spark: SparkSession, root: str) -> DataFrame:
    return mart_first_row(spark, root)


# -- publishing to a relational database -------------------------------------


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict, partitions: int = 4) -> None:
    """Replace ``table``'s contents with ``df`` through JDBC, in batches, with few connections."""
    (
        df.coalesce(partitions)
        .write.mode("overwrite")
        .option("batchsize", 10_000)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties)
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict, key: str, partitions: int = 4) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range scans over the integer column ``key``."""
    bounds = spark.read.jdbc(
        url, f'(SELECT MIN("{key}") AS LO, MAX("{key}") AS HI FROM {table}) B', properties=properties
    ).first()
    if bounds["LO"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(bounds["LO"]),
        upperBound=int(bounds["HI"]) + 1,
        numPartitions=partitions,
        properties=properties,
    )


def mart_jdbc_roundtrip(spark: SparkSession, root: str, url: str, properties: dict | None = None) -> DataFrame:
    """Publish the merged dimensions and the daily fact to a database and read the shows back.

    Tables ``shows``, ``episodes``, ``show_types`` and ``daily_views`` are
    replaced. The returned DataFrame reads ``shows`` from the database; its
    row count is checked against what was published.
    """
    props = dict(properties or {})
    m = Viewership.shared(spark, root)
    published = {
        "shows": m.merged_shows,
        "episodes": m.merged_episodes,
        "show_types": m.show_types,
        "daily_views": m.daily_views,
    }
    counts = {}
    for table, df in published.items():
        # Stored first: computed once, with all tasks, whatever number of connections publishes it.
        df = session.materialize(df, f"published-{table}")
        publish_jdbc(df, url, table, props)
        counts[table] = df.count()
    for table, n in counts.items():
        back = spark.read.jdbc(url, table, properties=props).count()
        if back != n:
            raise RuntimeError(f"{table}: published {n} rows, read back {back}")
    shows = read_jdbc(spark, url, "shows", props, "id")
    return shows.select(*dimensions.SHOW_COLUMNS)


def mart_jdbc_query(spark: SparkSession, root: str) -> DataFrame:
    """Round trip through an embedded in-memory database that only this process sees."""
    import uuid

    url = f"jdbc:derby:memory:audimart_{uuid.uuid4().hex[:8]};create=true"
    return mart_jdbc_roundtrip(spark, root, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


# -- stored outputs of the building blocks ------------------------------------
#
# Each of these runs one building block the way a scheduled job would: it
# writes its output (and any quarantine) under a fresh folder of the shared
# directory and returns what it wrote.


def scan_play_events_job(spark: SparkSession, root: str, quarantine: str, day=None, hour=None) -> DataFrame:
    """Valid plays of the requested partitions (all when not given); rejects go to ``quarantine``.

    Rejected rows keep their raw values and reason, partitioned by receipt date
    and hour. A run for one hour replaces that hour, even if nothing is
    rejected any more, and leaves the others alone.
    """
    session.configure(spark)
    events = Tables(spark, root).play_events(day, hour)
    rejects = plays.play_rejects(events)
    if day is not None and hour is not None:
        replace_partition(rejects, quarantine, dt=day, hour=hour)
    else:
        replace_covered(rejects, events, quarantine, ["dt", "hour"], many=True)
    return plays.valid_plays(events)


def scan_play_events_query(spark: SparkSession, root: str) -> DataFrame:
    return scan_play_events_job(spark, root, session.run_dir(spark, "play_event_quarantine"))


def daily_views_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_views_job(spark, root, session.run_dir(spark, "daily_views"))


def show_lookup_job(spark: SparkSession, root: str, out: str, day=None) -> DataFrame:
    """Write the daily episode-to-show lookup partitioned by dt (one date, or all)."""
    lookup = Viewership.shared(spark, root).show_lookup
    if day is None:
        write_partitions(lookup, out, ["dt"])
        return spark.read.parquet(out).select("dt", "id", "show", "lang")
    replace_partition(lookup.where(F.col("dt") == F.lit(day).cast("date")), out, dt=date.fromisoformat(str(day)))
    return spark.read.parquet(partition_path(out, dt=day)).select(
        F.lit(day).cast("date").alias("dt"), "id", "show", "lang"
    )


def show_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    return show_lookup_job(spark, root, session.run_dir(spark, "show_lookup"))


def _weekly_output(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    out = session.run_dir(spark, name)
    m = Viewership.shared(spark, root)
    write_partitions(build(m), out, ["week_start"])
    return spark.read.parquet(out)


def viewer_profiles_query(spark: SparkSession, root: str) -> DataFrame:
    return _weekly_output(spark, root, "viewer_profiles", lambda m: m.viewer_profiles).select(
        "week_start", "viewer_id", "country", "views", "hours", "n_shows", "n_languages"
    )


def show_viewers_query(spark: SparkSession, root: str) -> DataFrame:
    return _weekly_output(spark, root, "show_viewers", lambda m: m.show_viewers).select(
        "week_start", "show_id", "country", "viewer_count", "mhpv", "vch", "vcl", "vcml", "mnsw", "vss", "vms"
    )


def conform_dimension_job(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """Write the rejected daily show and episode rows, with reasons, to ``quarantine``."""
    m = Viewership.shared(spark, root)
    write_partitions(dimensions.conform_report(m.daily_shows, m.daily_episodes), quarantine, ["entity"])
    return spark.read.parquet(quarantine).select("entity", "dt", "id", "reasons")


def conform_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return conform_dimension_job(spark, root, session.run_dir(spark, "dimension_quarantine"))


def _new_version(spark: SparkSession, root: str, table: str, seed: DataFrame, build) -> DataFrame:
    """Seed a versioned table, write the built table as its next version, return it.

    A build equal to the stored table (nothing added or changed) writes no
    new version, so repeating the load adds nothing.
    """
    store = VersionedStore(spark, session.run_dir(spark, "mart"))
    store.write(table, seed)
    stored = store.read(table)
    built = build(stored)
    if fingerprint(built) == fingerprint(stored):
        return stored
    return store.write(table, built)[1]


def extract_show_types_query(spark: SparkSession, root: str) -> DataFrame:
    m = Viewership.shared(spark, root)
    codes = m.feed.select(F.col("_embedded.show.type").alias("code"))
    return _new_version(
        spark, root, "show_types", m.tables.dim_show_type(), lambda t: dimensions.extract_show_types(t, codes)
    )


def merge_shows_query(spark: SparkSession, root: str) -> DataFrame:
    m = Viewership.shared(spark, root)
    return _new_version(
        spark, root, "shows", m.tables.dim_show(), lambda t: dimensions.merge_shows(t, m.accepted_shows)
    )


def merge_episodes_query(spark: SparkSession, root: str) -> DataFrame:
    m = Viewership.shared(spark, root)
    return _new_version(
        spark, root, "episodes", m.tables.dim_episode(), lambda t: dimensions.merge_episodes(t, m.accepted_episodes)
    )


def upsert_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    m = Viewership.shared(spark, root)
    return _new_version(
        spark,
        root,
        "shows",
        m.tables.dim_show(),
        lambda t: dimensions.upsert(t, m.accepted_shows, dimensions.SHOW_COLUMNS),
    )


def scan_schedule_json_query(spark: SparkSession, root: str) -> DataFrame:
    """The flattened feed, converted once to Parquet partitioned by snapshot date."""
    out = session.run_dir(spark, "schedule")
    write_partitions(schedule.flatten_feed(Viewership.shared(spark, root).feed), out, ["dt"])
    return spark.read.parquet(out).select(
        "dt", "feed_pos", "id", "name", "season", "number", "ep_type", "airdate", "airtime", "airstamp", "runtime",
        "src_url", "show_id", "show_name", "show_type", "show_language", "show_genres", "show_premiered",
        "show_ended", "show_src_url",
    )
