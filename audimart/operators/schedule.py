"""The broadcast schedule feed: flattening, de-duplication and daily snapshots.

The feed is a daily snapshot of a JSON array, one element per broadcast (an
"episode" here is one airing at one time). Within a snapshot the first element
of a broadcast id is the valid one; a show is taken as embedded in its first
surviving broadcast. All "first" choices use the lowest ``feed_pos`` (and the
earliest snapshot date across snapshots), never an arbitrary duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.functions.columns import blank_to_null, date_text, instant_text, pack_genres
from audimart.operators.common import first_by

SHOW = "_embedded.show"


def flatten_feed(feed: DataFrame) -> DataFrame:
    """Every feed row as typed broadcast columns carrying the embedded show's fields.

    Text is kept exactly; dates that are not valid ``YYYY-MM-DD`` become null,
    and ``airstamp`` becomes the UTC instant its offset text denotes.
    """
    return feed.select(
        "dt",
        "feed_pos",
        "id",
        "name",
        "season",
        "number",
        F.col("type").alias("ep_type"),
        date_text("airdate").alias("airdate"),
        blank_to_null("airtime").alias("airtime"),
        instant_text("airstamp").alias("airstamp"),
        "runtime",
        F.col("_links.self.href").alias("src_url"),
        F.col(f"{SHOW}.id").alias("show_id"),
        F.col(f"{SHOW}.name").alias("show_name"),
        F.col(f"{SHOW}.type").alias("show_type"),
        F.col(f"{SHOW}.language").alias("show_language"),
        F.col(f"{SHOW}.genres").alias("show_genres"),
        date_text(f"{SHOW}.premiered").alias("show_premiered"),
        date_text(f"{SHOW}.ended").alias("show_ended"),
        F.col(f"{SHOW}._links.self.href").alias("show_src_url"),
    )


def episodes_per_day(feed: DataFrame) -> DataFrame:
    """Feed rows per snapshot and raw air-date text, duplicates included."""
    return feed.groupBy("dt", "airdate").agg(F.count(F.lit(1)).alias("n_rows"))


def filter_airdate(feed: DataFrame, day: str | None = None) -> DataFrame:
    """Rows of a day's own snapshot that air that day, all copies kept.

    With ``day`` only the snapshot of that date is read; without it every
    snapshot keeps the broadcasts airing on its own date.
    """
    airs_on_snapshot = F.col("airdate") == F.date_format("dt", "yyyy-MM-dd")
    if day is not None:
        feed = feed.where(F.col("dt") == F.lit(day).cast("date"))
    return feed.where(airs_on_snapshot).select("dt", "feed_pos", "id", "name", "airdate")


def _broadcast_fields() -> list:
    """Feed fields every downstream daily dataset needs, kept through de-duplication."""
    return [
        "feed_pos",
        "name",
        "season",
        "number",
        "type",
        "airdate",
        "airtime",
        "airstamp",
        "runtime",
        F.col("_links.self.href").alias("src_url"),
        show_struct().alias("show"),
    ]


def show_struct():
    """The embedded show's fields the snapshots use.

    Only these nested columns are read from Parquet; long texts such as the
    show summary are never loaded.
    """
    s = SHOW
    return F.struct(
        F.col(f"{s}.id").alias("id"),
        F.col(f"{s}.name").alias("name"),
        F.col(f"{s}.type").alias("type"),
        F.col(f"{s}.language").alias("language"),
        F.col(f"{s}.genres").alias("genres"),
        F.col(f"{s}.runtime").alias("runtime"),
        F.col(f"{s}.premiered").alias("premiered"),
        F.col(f"{s}.ended").alias("ended"),
        F.col(f"{s}._links.self.href").alias("src_url"),
    )


def feed_broadcasts(feed: DataFrame) -> DataFrame:
    """Per (dt, id), the feed row with the lowest ``feed_pos`` of that snapshot."""
    return first_by(feed, ["dt", "id"], ["feed_pos"], _broadcast_fields())


def dedup_episodes(feed: DataFrame) -> DataFrame:
    return feed_broadcasts(feed).select("dt", "id", "feed_pos", "name")


def dedup_shows(feed: DataFrame) -> DataFrame:
    """Per (dt, show id): the show as embedded in its first surviving broadcast."""
    b = feed_broadcasts(feed)
    return first_by(
        b.withColumn("show_id", F.col("show.id")).where(F.col("show_id").isNotNull()),
        ["dt", "show_id"],
        ["feed_pos"],
        ["feed_pos", F.col("show.name").alias("name"), F.col("show.type").alias("type")],
    ).select("dt", "show_id", "feed_pos", "name", "type")


def day_broadcasts(feed: DataFrame) -> DataFrame:
    """Feed broadcasts of each snapshot that air on the snapshot's own date."""
    b = feed_broadcasts(feed)
    return b.where(F.col("airdate") == F.date_format("dt", "yyyy-MM-dd"))


def show_lookup(broadcasts: DataFrame) -> DataFrame:
    """Episode-to-show lookup: (dt, id, show, lang) from day broadcasts."""
    return broadcasts.select(
        "dt", "id", F.col("show.id").alias("show"), F.col("show.language").alias("lang")
    )


def episode_columns(broadcasts: DataFrame, keep: list[str]) -> DataFrame:
    """Broadcast rows in the mart's episode layout, typed; bad values become null."""
    return broadcasts.select(
        *keep,
        "id",
        date_text("airdate").alias("airdate"),
        instant_text("airstamp").alias("airstamp"),
        blank_to_null("airtime").alias("airtime"),
        "name",
        F.col("number").try_cast("decimal(6,1)").alias("ep_num"),
        F.col("runtime").try_cast("decimal(5,1)").alias("runtime"),
        F.col("season").try_cast("int").alias("season"),
        F.col("type").alias("ep_type"),
        F.col("show.id").alias("show_id"),
        "src_url",
    )


def show_columns(shows: DataFrame, keep: list[str]) -> DataFrame:
    """Embedded shows (column ``show``) lifted into the nine show-snapshot columns."""
    return shows.select(
        *keep,
        F.col("show.id").alias("id"),
        F.col("show.name").alias("name"),
        F.col("show.type").alias("type"),
        F.col("show.language").alias("language"),
        F.col("show.runtime").try_cast("decimal(5,1)").alias("runtime"),
        date_text("show.premiered").alias("premiered"),
        date_text("show.ended").alias("ended"),
        pack_genres("show.genres").alias("genres"),
        F.col("show.src_url").alias("src_url"),
    )


def normalize_episodes(broadcasts: DataFrame) -> DataFrame:
    """Daily episode snapshot from day broadcasts: one row per (dt, id)."""
    return episode_columns(broadcasts, ["dt"])


def normalize_shows(broadcasts: DataFrame) -> DataFrame:
    """Daily show snapshot: each show as embedded in its lowest-``feed_pos`` day broadcast."""
    firsts = first_by(
        broadcasts.where(F.col("show.id").isNotNull()).withColumn("show_id", F.col("show.id")),
        ["dt", "show_id"],
        ["feed_pos"],
        ["show"],
    )
    return show_columns(firsts, ["dt"])


def all_days_broadcasts(feed: DataFrame) -> DataFrame:
    """One row per broadcast id across every snapshot: earliest dt, then lowest feed_pos."""
    return first_by(feed, ["id"], ["dt", "feed_pos"], ["dt", *_broadcast_fields()])


def all_days_episodes(broadcasts: DataFrame) -> DataFrame:
    return episode_columns(broadcasts, [])


def all_days_shows(broadcasts: DataFrame) -> DataFrame:
    """Each show as embedded in its first kept broadcast (earliest dt, then feed_pos)."""
    firsts = first_by(
        broadcasts.where(F.col("show.id").isNotNull()).withColumn("show_id", F.col("show.id")),
        ["show_id"],
        ["dt", "feed_pos"],
        ["show"],
    )
    return show_columns(firsts, [])


def all_days_lookup(broadcasts: DataFrame) -> DataFrame:
    return broadcasts.select("id", F.col("show.id").alias("show"), F.col("show.language").alias("lang"))


def episode_map(feed: DataFrame, dim_episode: DataFrame) -> DataFrame:
    """Every known broadcast with its show, local air date and air time.

    A broadcast's first feed row (earliest dt, lowest feed_pos) decides; a
    broadcast only in the mart's episode dimension takes its values from
    there, as does a feed row without a show id. One row per broadcast: it
    grows with the catalogue, not with plays.
    """
    first = first_by(
        feed,
        ["id"],
        ["dt", "feed_pos"],
        [
            F.col(f"{SHOW}.id").alias("show_id"),
            date_text("airdate").alias("airdate"),
            F.col("airtime").alias("airtime"),
        ],
    ).withColumn("in_feed", F.lit(True))
    mart = dim_episode.select("id", "show_id", "airdate", "airtime")
    joined = first.join(mart.withColumnsRenamed({c: f"m_{c}" for c in ["show_id", "airdate", "airtime"]}), "id", "full")
    from_feed = F.col("in_feed").isNotNull()
    return joined.select(
        "id",
        F.when(from_feed, F.coalesce("show_id", "m_show_id")).otherwise(F.col("m_show_id")).alias("show_id"),
        F.when(from_feed, F.col("airdate")).otherwise(F.col("m_airdate")).alias("airdate"),
        F.when(from_feed, F.col("airtime")).otherwise(F.col("m_airtime")).alias("airtime"),
    )


def show_network(feed: DataFrame) -> DataFrame:
    """Each show's network as embedded in its latest snapshot's first broadcast."""
    rows = feed.where(F.col(f"{SHOW}.id").isNotNull()).select(
        F.col(f"{SHOW}.id").alias("show_id"),
        (-F.datediff("dt", F.lit("1970-01-01"))).alias("neg_day"),
        "feed_pos",
        F.col(f"{SHOW}.network.id").alias("network_id"),
        F.col(f"{SHOW}.network.name").alias("network_name"),
    )
    return first_by(rows, ["show_id"], ["neg_day", "feed_pos"], ["network_id", "network_name"])
