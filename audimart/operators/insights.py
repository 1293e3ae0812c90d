"""Reports that answer the catalogue and engagement questions.

Every report first rolls plays up to the coarsest grain it needs (usually per
show and country) with a map-side combined aggregate, and only then joins
show attributes, explodes genres or ranks. Ranking windows therefore run over
aggregated rows whose groups are bounded by the catalogue, not by plays.

Reports of views and hours alone take ``viewing``: the daily fact, whose rows
have the number of plays in ``views`` and their hours in ``view_hours``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audimart.functions.columns import daypart, unpack_genres, week_start
from audimart.operators.common import dealt, global_rank, rank_within
from audimart.operators.joins import checked_broadcast
from audimart.schemas import HOURS_SUM
from audimart.session import materialize


def _known(plays_with_show: DataFrame) -> DataFrame:
    return plays_with_show.where(F.col("show_id").isNotNull())


def _hours(col: str = "view_hours") -> F.Column:
    return F.sum(col).cast(HOURS_SUM)


def _genres(shows: DataFrame) -> DataFrame:
    return shows.select(F.col("id").alias("show_id"), unpack_genres("genres").alias("genres"))


def genre_hours_by_country(viewing: DataFrame, shows: DataFrame, k: int = 5) -> DataFrame:
    """Genres ranked by hours within each viewer country; a show counts toward each genre."""
    per_show = _known(viewing).groupBy("country", "show_id").agg(_hours().alias("hours"))
    exploded = per_show.join(checked_broadcast(_genres(shows)), "show_id").select(
        "country", F.explode("genres").alias("genre"), "hours"
    )
    per_genre = exploded.groupBy("country", "genre").agg(_hours("hours").alias("hours"))
    return rank_within(per_genre, ["country"], [F.desc("hours"), F.asc("genre")], k).select(
        "country", "genre", "hours", F.col("rank").cast("int")
    )


def genre_by_daypart(viewing: DataFrame, episodes: DataFrame, shows: DataFrame) -> DataFrame:
    """Views and hours by viewer country, genre and time of day of the broadcast."""
    per_ep = _known(viewing).groupBy("country", "show_id", "episode_id").agg(
        F.sum("views").alias("views"), _hours().alias("hours")
    )
    slots = episodes.select(F.col("id").alias("episode_id"), daypart("airtime").alias("daypart"))
    timed = per_ep.join(checked_broadcast(slots), "episode_id", "left").withColumn(
        "daypart", F.coalesce("daypart", F.lit("unknown"))
    )
    per_part = timed.groupBy("country", "show_id", "daypart").agg(
        F.sum("views").alias("views"), _hours("hours").alias("hours")
    )
    exploded = per_part.join(checked_broadcast(_genres(shows)), "show_id").select(
        "country", F.explode("genres").alias("genre"), "daypart", "views", "hours"
    )
    return exploded.groupBy("country", "genre", "daypart").agg(
        F.sum("views").cast("long").alias("views"), _hours("hours").alias("hours")
    )


def popularity_after_end(viewing: DataFrame, shows: DataFrame, days: int = 14) -> DataFrame:
    """For ended shows: hours in the ``days`` up to the end date against the ``days`` after."""
    ended = shows.where(F.col("ended").isNotNull()).select(F.col("id").alias("show_id"), "ended")
    per_day = _known(viewing).groupBy("show_id", "view_date").agg(_hours().alias("hours"))
    lag = F.datediff("view_date", "ended")
    zero = F.lit(0).cast(HOURS_SUM)
    sums = per_day.join(checked_broadcast(ended), "show_id").groupBy("show_id").agg(
        _hours_if(lag.between(-(days - 1), 0)).alias("hours_before"),
        _hours_if(lag.between(1, days)).alias("hours_after"),
    )
    out = ended.join(sums, "show_id", "left").select(
        "show_id",
        "ended",
        F.coalesce("hours_before", zero).alias("hours_before"),
        F.coalesce("hours_after", zero).alias("hours_after"),
    )
    return out.withColumn(
        "ratio",
        F.when(F.col("hours_before") != 0, F.col("hours_after").cast("double") / F.col("hours_before").cast("double")),
    )


def _hours_if(cond: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("hours"))), F.lit(0)).cast(HOURS_SUM)


def multilingual_favourites(show_viewers: DataFrame, k: int = 10) -> DataFrame:
    """Per week, shows ranked by multilingual viewers summed over countries."""
    per_show = show_viewers.groupBy("week_start", "show_id").agg(
        F.sum("vcml").cast("long").alias("multilingual_viewers")
    )
    return rank_within(per_show, ["week_start"], [F.desc("multilingual_viewers"), F.asc("show_id")], k).select(
        "week_start", "show_id", "multilingual_viewers", F.col("rank").cast("int")
    )


def small_loyal_shows(show_viewers: DataFrame) -> DataFrame:
    """Per week, shows with reach below the week's median and heavy share above its median."""
    per_show = show_viewers.groupBy("week_start", "show_id").agg(
        F.sum("viewer_count").cast("long").alias("reach"), F.sum("vch").alias("heavy")
    ).withColumn("heavy_share", F.col("heavy").cast("double") / F.col("reach").cast("double"))
    # One row per week, bounded by the calendar: broadcast as is.
    medians = per_show.groupBy("week_start").agg(
        F.median("reach").alias("m_reach"), F.median("heavy_share").alias("m_share")
    )
    return (
        per_show.join(F.broadcast(medians), "week_start")
        .where((F.col("reach") < F.col("m_reach")) & (F.col("heavy_share") > F.col("m_share")))
        .select("week_start", "show_id", "reach", "heavy_share")
    )


def binge_rate(plays_with_show: DataFrame, min_episodes: int = 3) -> DataFrame:
    """Per show, the share of viewer-days with at least ``min_episodes`` distinct episodes."""
    watched = _known(plays_with_show).select("show_id", "viewer_id", "view_date", "episode_id")
    watched = dealt(watched, "show_id", "viewer_id", "view_date").distinct()
    days = watched.groupBy("show_id", "viewer_id", "view_date").agg(F.count("episode_id").alias("n_eps"))
    return days.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("viewer_days"),
        F.count_if(F.col("n_eps") >= min_episodes).alias("binge_days"),
    ).withColumn("binge_rate", F.col("binge_days").cast("double") / F.col("viewer_days").cast("double"))


def regional_hits(daily_views: DataFrame, k: int = 10) -> DataFrame:
    """Shows outside the global top ``k`` by hours that are inside some country's top ``k``."""
    per_country = daily_views.groupBy("show_id", "country").agg(_hours("view_time").alias("country_hours"))
    per_show = per_country.groupBy("show_id").agg(_hours("country_hours").alias("hours"))
    ranked = global_rank(per_show, [F.desc("hours"), F.asc("show_id")], "global_rank").where(
        F.col("global_rank") > k
    )
    local = rank_within(per_country, ["country"], [F.desc("country_hours"), F.asc("show_id")], k, "country_rank")
    return local.join(ranked.select("show_id", "global_rank"), "show_id").select(
        "show_id",
        "country",
        F.col("country_rank").cast("int"),
        F.col("global_rank").cast("int"),
        "country_hours",
    )


def weeks_present(df: DataFrame) -> list:
    """The distinct Monday dates of ``df``: a calendar-bounded list (one per week)."""
    return [r[0] for r in df.select("week_start").distinct().orderBy("week_start").collect()]


def stored_weekly_hours(weekly: DataFrame) -> DataFrame:
    """Hours (``view_time``) per show and week, computed once and kept in the shared folder.

    Reports that also need the list of weeks or shows take it from these few
    rows instead of going over all plays again.
    """
    hours = weekly.groupBy("show_id", "week_start").agg(_hours("view_time").alias("view_time"))
    return materialize(hours, "weekly-hours")


def _every_week(ids: DataFrame, id_col: str, weeks: list) -> DataFrame:
    """``ids`` paired with every week in ``weeks`` (a short literal list)."""
    return ids.select(id_col, F.explode(F.array(*[F.lit(w) for w in weeks])).alias("week_start"))


def cancellation_impact(show_viewers: DataFrame, weekly: DataFrame, shows: DataFrame) -> DataFrame:
    """Per week and catalogue show: hours, reach and sole viewers; unwatched shows get zeros."""
    hours = stored_weekly_hours(weekly).withColumnRenamed("view_time", "hours")
    grid = _every_week(shows.select(F.col("id").alias("show_id")).distinct(), "show_id", weeks_present(hours))
    reach = show_viewers.groupBy("week_start", "show_id").agg(
        F.sum("viewer_count").cast("long").alias("viewers"), F.sum("vss").cast("long").alias("sole_viewers")
    )
    return (
        grid.join(hours, ["week_start", "show_id"], "left")
        .join(reach, ["week_start", "show_id"], "left")
        .select(
            "week_start",
            "show_id",
            F.coalesce("hours", F.lit(0).cast(HOURS_SUM)).alias("hours"),
            F.coalesce("viewers", F.lit(0).cast("long")).alias("viewers"),
            F.coalesce("sole_viewers", F.lit(0).cast("long")).alias("sole_viewers"),
        )
    )


def engagement_summary(profiles: DataFrame) -> DataFrame:
    """Per week and country: active viewers and views, hours and shows per viewer."""
    n = F.count(F.lit(1))
    return profiles.groupBy("week_start", "country").agg(
        n.alias("active_viewers"),
        (F.sum("views") / n).cast("double").alias("views_per_viewer"),
        (F.sum("hours").cast("double") / n).alias("hours_per_viewer"),
        (F.sum("n_shows") / n).cast("double").alias("shows_per_viewer"),
    )


def show_period_reach(plays_with_show: DataFrame) -> DataFrame:
    """Exact distinct viewers, views and hours per show over the whole period."""
    per_viewer = _known(plays_with_show).groupBy("show_id", "viewer_id").agg(
        F.count(F.lit(1)).alias("views"), _hours().alias("hours")
    )
    return per_viewer.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.sum("views").cast("long").alias("views"), _hours("hours").alias("hours")
    )


def unknown_episode_plays(unknown: DataFrame) -> DataFrame:
    """Per view date, the ``unknown`` plays: valid ones of episodes in no feed snapshot and no mart row."""
    per_ep = unknown.groupBy("view_date", "episode_id").agg(F.count(F.lit(1)).alias("plays"), _hours().alias("hours"))
    return per_ep.groupBy("view_date").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.count(F.lit(1)).alias("episodes"),
        _hours("hours").alias("hours"),
    )


def catch_up_share(viewing: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per show: plays on the air date, in the week after, later, before, or undated."""
    per_day = _known(viewing).groupBy("show_id", "episode_id", "view_date").agg(
        F.sum("views").alias("n")
    )
    aired = episodes.select(F.col("id").alias("episode_id"), F.col("airdate").alias("aired"))
    lag = F.datediff("view_date", "aired")

    def plays_if(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    return per_day.join(checked_broadcast(aired), "episode_id", "left").groupBy("show_id").agg(
        plays_if(lag == 0).alias("live"),
        plays_if(lag.between(1, 7)).alias("week"),
        plays_if(lag > 7).alias("later"),
        plays_if(lag < 0).alias("early"),
        plays_if(F.col("aired").isNull()).alias("undated"),
    )


def show_weekly_trend(weekly: DataFrame) -> DataFrame:
    """Week-over-week change of each show's hours, every show against every week."""
    hours = stored_weekly_hours(weekly).withColumnRenamed("view_time", "hours")
    grid = _every_week(hours.select("show_id").distinct(), "show_id", weeks_present(hours))
    filled = grid.join(hours, ["show_id", "week_start"], "left").withColumn(
        "hours", F.coalesce("hours", F.lit(0).cast(HOURS_SUM))
    )
    w = Window.partitionBy("show_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(prev_week == F.date_sub("week_start", 7), F.lag("hours").over(w))
    return filled.withColumn("prev_hours", prev).withColumn(
        "change",
        F.when(
            F.col("prev_hours") != 0,
            (F.col("hours") - F.col("prev_hours")).cast("double") / F.col("prev_hours").cast("double"),
        ),
    ).select("show_id", "week_start", "hours", "prev_hours", "change")


def top_shows_by_country(viewing: DataFrame, k: int = 10) -> DataFrame:
    """Per week and viewer country, the ``k`` shows with the most hours."""
    per_show = _known(viewing).groupBy(
        week_start("view_date").alias("week_start"), "country", "show_id"
    ).agg(_hours().alias("hours"))
    return rank_within(per_show, ["week_start", "country"], [F.desc("hours"), F.asc("show_id")], k).select(
        "week_start", "country", "show_id", "hours", F.col("rank").cast("int")
    )


def language_hours_by_country(viewing: DataFrame, shows: DataFrame) -> DataFrame:
    """Views and hours per viewer country by show language, with the language's share."""
    per_show = _known(viewing).groupBy("country", "show_id").agg(
        F.sum("views").alias("views"), _hours().alias("hours")
    )
    lang = shows.select(F.col("id").alias("show_id"), "language")
    per_lang = (
        per_show.join(checked_broadcast(lang), "show_id", "left")
        .withColumn("language", F.coalesce("language", F.lit("unknown")))
        .groupBy("country", "language")
        .agg(F.sum("views").cast("long").alias("views"), _hours("hours").alias("hours"))
    )
    total = F.sum("hours").over(Window.partitionBy("country"))
    return per_lang.withColumn(
        "share", F.when(total != 0, F.col("hours").cast("double") / total.cast("double"))
    )


def network_hours_by_country(plays_with_show: DataFrame, networks: DataFrame) -> DataFrame:
    """Views, hours and distinct viewers by broadcasting network and viewer country."""
    per_viewer = _known(plays_with_show).groupBy("show_id", "country", "viewer_id").agg(
        F.count(F.lit(1)).alias("views"), _hours().alias("hours")
    )
    net = networks.select(
        "show_id", "network_id", F.when(F.col("network_id").isNotNull(), F.col("network_name")).alias("network_name")
    )
    tagged = per_viewer.join(checked_broadcast(net), "show_id", "left")
    # A renamed network stays one row per country; every row takes the name that sorts last.
    names = net.where(F.col("network_id").isNotNull()).groupBy("network_id").agg(F.max("network_name").alias("network_name"))
    per_net_viewer = tagged.groupBy("network_id", "country", "viewer_id").agg(
        F.sum("views").alias("views"), _hours("hours").alias("hours")
    )
    per_net = per_net_viewer.groupBy("network_id", "country").agg(
        F.sum("views").cast("long").alias("views"), _hours("hours").alias("hours"), F.count(F.lit(1)).alias("viewers")
    )
    return per_net.join(checked_broadcast(names), "network_id", "left").select(
        "network_id", "network_name", "country", "views", "hours", "viewers"
    )


def show_retention(weekly: DataFrame) -> DataFrame:
    """Per show and week (except the data's last week): viewers and those back next week.

    ``weekly`` has one row per (week, viewer, show). A viewer is back when the
    next week they watched the show is the following calendar week: a
    ``lead`` over each (show, viewer) pair's weeks, so weekly viewing is
    shuffled once and a window holds at most one row per calendar week.
    """
    w = Window.partitionBy("show_id", "viewer_id").orderBy("week_start")
    flagged = weekly.select(
        "show_id",
        "week_start",
        (F.lead("week_start").over(w) == F.date_add("week_start", 7)).alias("back"),
    )
    per = flagged.groupBy("show_id", "week_start").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.coalesce("back", F.lit(False))).alias("returning")
    )
    per = materialize(per, "returning-viewers")
    last_week = per.agg(F.max("week_start")).first()[0]
    return per.where(F.col("week_start") < F.lit(last_week)).withColumn(
        "rate", F.col("returning").cast("double") / F.col("viewers").cast("double")
    )


def viewer_retention_cohorts(plays: DataFrame) -> DataFrame:
    """Viewers by first active week, counted as active in each later week."""
    active = plays.select(week_start("view_date").alias("week_start"), "viewer_id").distinct()
    cohort = active.withColumn("cohort_week", F.min("week_start").over(Window.partitionBy("viewer_id")))
    counts = cohort.groupBy("cohort_week", "week_start").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.where(F.col("week_start") == F.col("cohort_week")).select(
        "cohort_week", F.col("active").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_start", "active", "cohort_size")

