"""Weekly audience: viewing per viewer and show, viewer profiles, the show-viewers fact.

Reach and profiles do not add up across weeks or shows, so they are always
recomputed from viewer-level rows. Weeks start on Monday. Only plays of known
episodes (with a show) take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audimart import schemas
from audimart.functions.columns import tenths_half_up, to_cents, week_start
from audimart.operators.joins import checked_broadcast
from audimart.schemas import HOURS_SUM


def weekly_detail(plays_with_show: DataFrame) -> DataFrame:
    """Per (week_start, viewer, show): views, exact hours and the greatest country seen."""
    return weekly_sums(plays_with_show.withColumns({"views": F.lit(1), "view_time": F.col("view_hours")}))


def weekly_sums(viewing: DataFrame) -> DataFrame:
    """:func:`weekly_detail` from rows that already sum up some plays, as ``views`` and ``view_time``.

    Rows are first summed per country too: the greatest text of a group needs
    sorted rows, and this way only the few sums are sorted, not the plays. The
    sums are then dealt by viewer and week, as profiles and the show-viewers
    fact need them, so that neither has to shuffle them again.
    """
    measures = [F.sum("views").cast("long").alias("views"), F.sum("view_time").cast(HOURS_SUM).alias("view_time")]
    per_country = (
        viewing.where(F.col("show_id").isNotNull())
        .groupBy(week_start("view_date").alias("week_start"), "viewer_id", "show_id", "country")
        .agg(*measures)
    )
    by_viewer = per_country.repartition("week_start", "viewer_id")
    return by_viewer.groupBy("week_start", "viewer_id", "show_id").agg(*measures, F.max("country").alias("country"))


def user_show_weekly(detail: DataFrame) -> DataFrame:
    return detail.select("week_start", "viewer_id", "show_id", "views", "view_time")


def _with_language(detail: DataFrame, shows: DataFrame) -> DataFrame:
    lang = shows.select(F.col("id").alias("show_id"), "language")
    return detail.join(checked_broadcast(lang), "show_id", "left")


def viewer_profiles(detail: DataFrame, shows: DataFrame) -> DataFrame:
    """Per (week_start, viewer): country, views, hours, shows and languages watched.

    ``shows`` gives each show's language (current shows); a null language adds
    no language.
    """
    return (
        _with_language(detail, shows)
        .groupBy("week_start", "viewer_id")
        .agg(
            F.max("country").alias("country"),
            F.sum("views").cast("long").alias("views"),
            F.sum("view_time").cast(HOURS_SUM).alias("hours"),
            F.count(F.lit(1)).alias("n_shows"),
            # The languages of one viewer's week: a set bounded by the catalogue.
            F.size(F.collect_set("language")).cast("long").alias("n_languages"),
        )
    )


def show_viewers(
    detail: DataFrame,
    shows: DataFrame,
    heavy_hours: float = schemas.HEAVY_HOURS,
    light_hours: float = schemas.LIGHT_HOURS,
    min_other_shows: int = schemas.MIN_OTHER_SHOWS,
) -> DataFrame:
    """The weekly audience fact per (week_start, show, country of the viewer's profile).

    The profile measures a viewer's row needs (country, number of shows and of
    languages) are window aggregates over the viewer's weekly rows, so weekly
    viewing is shuffled once by (week, viewer) instead of being joined to a
    separately aggregated profile table. A viewer's window holds one row per
    show watched that week, bounded by the catalogue.
    """
    w = Window.partitionBy("week_start", "viewer_id")
    rows = _with_language(detail, shows).select(
        "week_start",
        "show_id",
        "view_time",
        F.max("country").over(w).alias("country"),
        F.count(F.lit(1)).over(w).alias("n_shows"),
        F.size(F.collect_set("language").over(w)).alias("n_languages"),
    )
    n = F.count(F.lit(1))
    return rows.groupBy("week_start", "show_id", "country").agg(
        n.alias("viewer_count"),
        tenths_half_up(F.sum(to_cents("view_time")), n * 100).alias("mhpv"),
        F.count_if(F.col("view_time") >= F.lit(heavy_hours)).alias("vch"),
        F.count_if(F.col("view_time") < F.lit(light_hours)).alias("vcl"),
        F.count_if(F.col("n_languages") >= 2).alias("vcml"),
        tenths_half_up(F.sum(F.col("n_shows") - 1), n).alias("mnsw"),
        F.count_if(F.col("n_shows") == 1).alias("vss"),
        F.count_if(F.col("n_shows") - 1 >= F.lit(min_other_shows)).alias("vms"),
    )
