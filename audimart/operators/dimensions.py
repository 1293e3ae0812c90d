"""Mart dimensions: conformance rules, show types, merges, upserts and history.

The mart keeps three dimensions: shows, broadcasts ("episodes") and show
types. Loading is insert-if-new by key: the first version of a key wins and
stored rows never change, so loading the same batch twice adds nothing.
``upsert`` is the alternative that keeps shows current (newest snapshot wins).
Merges are anti-join plus union, never a whole-row set difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audimart import schemas
from audimart.operators.common import first_by
from audimart.operators.joins import checked_broadcast

SHOW_COLUMNS = [f.name for f in schemas.DIM_SHOW.fields]
EPISODE_COLUMNS = [f.name for f in schemas.DIM_EPISODE.fields]


def _blank(c: Column) -> Column:
    return c.rlike(r"^\s*$")


def _reasons(*rules: tuple[str, Column]) -> Column:
    """Sorted, distinct names of the broken rules (each rule is true when broken)."""
    flagged = [F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


def show_reasons() -> Column:
    name, url = F.col("name"), F.col("src_url")
    return _reasons(
        ("name", name.isNull() | _blank(name) | (F.char_length(name) > schemas.NAME_MAX)),
        ("src_url", url.isNull() | (F.char_length(url) > schemas.URL_MAX)),
        ("language", F.char_length("language") > schemas.LANGUAGE_MAX),
        ("genres", F.char_length("genres") > schemas.GENRES_MAX),
    )


def episode_reasons() -> Column:
    name, url, season, ep_type = F.col("name"), F.col("src_url"), F.col("season"), F.col("ep_type")
    return _reasons(
        ("airdate", F.col("airdate").isNull()),
        ("airstamp", F.col("airstamp").isNull()),
        ("name", name.isNull() | _blank(name) | (F.char_length(name) > schemas.NAME_MAX)),
        ("ep_type", ep_type.isNull() | (F.char_length(ep_type) > schemas.EP_TYPE_MAX)),
        ("season", season.isNull() | ~season.between(0, schemas.SEASON_MAX)),
        ("show_id", F.col("show_id").isNull()),
        ("src_url", url.isNull() | (F.char_length(url) > schemas.URL_MAX)),
    )


def conform(rows: DataFrame, reasons: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(accepted, rejected)``; rejected rows carry ``reasons``."""
    tagged = rows.withColumn("reasons", reasons)
    accepted = tagged.where(F.size("reasons") == 0).drop("reasons")
    rejected = tagged.where(F.size("reasons") > 0)
    return accepted, rejected


def conform_report(shows: DataFrame, episodes: DataFrame) -> DataFrame:
    """Rejected (entity, dt, id) rows of daily show and episode snapshots with their reasons."""
    _, bad_shows = conform(shows, show_reasons())
    _, bad_eps = conform(episodes, episode_reasons())
    return bad_shows.select(F.lit("show").alias("entity"), "dt", "id", "reasons").unionByName(
        bad_eps.select(F.lit("episode").alias("entity"), "dt", "id", "reasons")
    )


def type_key(code: Column) -> Column:
    """Type codes match without regard to outer spaces or case."""
    return F.lower(F.trim(code))


def extract_show_types(types: DataFrame, codes: DataFrame) -> DataFrame:
    """The type dimension extended with unseen codes from ``codes`` (column ``code``).

    A new code is stored as the smallest of its trimmed spellings and gets the
    next id after the current maximum, in ascending order of stored code. The
    ranking window runs over the new distinct codes only, a handful of rows;
    the current maximum id is one value read from the stored dimension.
    """
    known = types.select(type_key(F.col("code")).alias("key"))
    seen = (
        codes.where(F.col("code").isNotNull() & ~_blank(F.col("code")))
        .groupBy(type_key(F.col("code")).alias("key"))
        .agg(F.min(F.trim("code")).alias("code"))
    )
    new = seen.join(known, "key", "left_anti")
    top = types.agg(F.max("id")).first()[0] or 0
    numbered = new.withColumn("id", F.lit(top) + F.row_number().over(Window.orderBy("code")))
    return types.select("id", "code").unionByName(numbered.select(F.col("id").cast("long"), "code"))


def resolve_show_type(shows: DataFrame, types: DataFrame) -> DataFrame:
    """Replace the show's ``type`` text by the dimension's id (``show_type``); null if unknown."""
    keyed = types.groupBy(type_key(F.col("code")).alias("_key")).agg(F.min("id").alias("show_type"))
    with_key = shows.withColumn("_key", F.when(~_blank(F.col("type")), type_key(F.col("type"))))
    return with_key.join(checked_broadcast(keyed), "_key", "left").drop("_key")


def _first_per_id(batch: DataFrame, newest: bool) -> DataFrame:
    """Per id, the batch row of the earliest (or newest) snapshot date."""
    order = (-F.datediff("dt", F.lit("1970-01-01"))) if newest else F.datediff("dt", F.lit("1970-01-01"))
    cols = [c for c in batch.columns if c not in ("id",)]
    return first_by(batch.withColumn("_day", order), ["id"], ["_day"], cols).drop("_day")


def insert_new(target: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """``target`` unchanged plus the batch rows whose id it does not hold."""
    fresh = batch.join(target.select("id"), "id", "left_anti")
    return target.select(*columns).unionByName(fresh.select(*columns))


def merge_shows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert shows whose id is new; per id the earliest snapshot's row is the candidate."""
    return insert_new(target, _first_per_id(batch, newest=False), SHOW_COLUMNS)


def merge_episodes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert broadcasts whose id is new; per id the earliest snapshot's row is the candidate."""
    return insert_new(target, _first_per_id(batch, newest=False), EPISODE_COLUMNS)


def upsert(target: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """The newest batch row of each id replaces the stored one; other stored rows stay."""
    latest = _first_per_id(batch, newest=True).select(*columns)
    kept = target.join(latest.select("id"), "id", "left_anti").select(*columns)
    return kept.unionByName(latest)


def show_history(feed: DataFrame) -> DataFrame:
    """Validity ranges of each show's attributes across daily snapshots.

    Per snapshot a show is taken as embedded in its lowest-``feed_pos``
    broadcast. A version starts where the attributes differ (null-safe) from
    the show's previous appearance and ends at the next version's start. The
    windows run per show over one row per snapshot, so a group holds at most
    one row per day of history.
    """
    s = "_embedded.show"
    per_day = first_by(
        feed.where(F.col(f"{s}.id").isNotNull()).withColumn("show_id", F.col(f"{s}.id")),
        ["show_id", "dt"],
        ["feed_pos"],
        [
            F.col(f"{s}.name").alias("name"),
            F.col(f"{s}.type").alias("type"),
            F.col(f"{s}.language").alias("language"),
            F.col(f"{s}.genres").alias("genres"),
            F.col(f"{s}.status").alias("status"),
            F.col(f"{s}.runtime").alias("runtime"),
            F.col(f"{s}.premiered").alias("premiered"),
            F.col(f"{s}.ended").alias("ended"),
        ],
    )
    attrs = ["name", "type", "language", "genres", "status", "runtime", "premiered", "ended"]
    w = Window.partitionBy("show_id").orderBy("dt")
    current = F.struct(*attrs)
    changed = per_day.withColumn(
        "_new", ~F.coalesce(F.lag(current).over(w).eqNullSafe(current), F.lit(False))
    )
    starts = changed.where("_new").drop("_new")
    return starts.select(
        "show_id",
        F.col("dt").alias("valid_from"),
        F.lead("dt").over(w).alias("valid_to"),
        *attrs,
    )


def feed_snapshot_diff(broadcasts: DataFrame) -> DataFrame:
    """Per snapshot, broadcasts added, dropped, changed and kept since the previous snapshot.

    Each snapshot's broadcasts are paired with those of the previous snapshot
    date by a full outer join on (previous date, id), so the work is one
    shuffle join however many snapshots there are.
    """
    cols = ["name", "airdate", "airtime", "airstamp", "show_id"]
    b = broadcasts.select("dt", "id", "name", "airdate", "airtime", "airstamp", F.col("show.id").alias("show_id"))
    # One row per snapshot date (bounded by the calendar), so it is broadcast as is.
    dates = b.select("dt").distinct()
    prev = dates.withColumn("prev_dt", F.lag("dt").over(Window.orderBy("dt")))
    cur = b.join(F.broadcast(prev), "dt").where(F.col("prev_dt").isNotNull())
    # The previous snapshot's rows, keyed by the date they are compared against.
    nxt = prev.where(F.col("prev_dt").isNotNull()).select(F.col("prev_dt").alias("p"), F.col("dt").alias("next_dt"))
    old = b.join(F.broadcast(nxt), b["dt"] == nxt["p"]).select(
        F.col("next_dt").alias("dt"), "id", *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_old")
    )
    pairs = cur.withColumn("_cur", F.lit(True)).join(old, ["dt", "id"], "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"o_{c}"))
    both = F.col("_cur").isNotNull() & F.col("_old").isNotNull()
    diff = pairs.groupBy("dt").agg(
        F.count_if(F.col("_old").isNull()).alias("added"),
        F.count_if(F.col("_cur").isNull()).alias("dropped"),
        F.count_if(both & ~same).alias("changed"),
        F.count_if(both).alias("kept"),
    )
    return diff.join(F.broadcast(prev), "dt").select("dt", "prev_dt", "added", "dropped", "changed", "kept")
