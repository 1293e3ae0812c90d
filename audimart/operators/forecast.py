"""Next-week viewing hours per show from a least-squares trend over past weeks.

Each show's weekly hours are fitted with ``hours = a + b * week_index`` by
closed-form least squares. The sums the fit needs (n, Σx, Σy, Σxy, Σx²) are
ordinary aggregates, so the fit is one grouped aggregation over all shows, no
per-show Python. Weeks a show was not watched count as zero hours, and a show
seen in a single week is forecast flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.schemas import HOURS_SUM


def weekly_show_hours(weekly: DataFrame, weeks: list) -> DataFrame:
    """Hours per (show, week) for every show over ``weeks`` (Monday dates), zeros filled."""
    hours = weekly.groupBy("show_id", "week_start").agg(F.sum("view_time").cast(HOURS_SUM).alias("hours"))
    grid = weekly.select("show_id").distinct().select(
        "show_id", F.explode(F.array(*[F.lit(w) for w in weeks])).alias("week_start")
    )
    return grid.join(hours, ["show_id", "week_start"], "left").withColumn(
        "hours", F.coalesce("hours", F.lit(0).cast(HOURS_SUM))
    )


def fit_trend(series: DataFrame, first_week) -> DataFrame:
    """Per show: least-squares intercept and slope of hours against the week index."""
    x = (F.datediff("week_start", F.lit(first_week)) / 7).cast("double")
    y = F.col("hours").cast("double")
    s = series.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    return s.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )


def show_hours_forecast(weekly: DataFrame, weeks: list) -> DataFrame:
    """Forecast of each show's hours for the week after the last of ``weeks``.

    Columns: show_id, forecast_week, weeks_used, last_hours, slope (hours per
    week) and forecast_hours (never below zero).
    """
    weeks = sorted(weeks)
    first, last = weeks[0], weeks[-1]
    series = weekly_show_hours(weekly, weeks)
    fit = fit_trend(series, first)
    next_x = (len(weeks) and ((last - first).days // 7 + 1))
    last_hours = series.where(F.col("week_start") == F.lit(last)).select(
        "show_id", F.col("hours").cast("double").alias("last_hours")
    )
    return fit.join(last_hours, "show_id", "left").select(
        "show_id",
        F.date_add(F.lit(last), 7).alias("forecast_week"),
        F.col("n").alias("weeks_used"),
        "last_hours",
        "slope",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.lit(float(next_x))).alias("forecast_hours"),
    )


def backtest(weekly: DataFrame, weeks: list) -> DataFrame:
    """Held-out check: fit on all weeks but the last and score the forecast of the last.

    One row: shows scored, mean absolute error of the trend forecast and of
    the naive forecast (the last fitted week's hours repeated).
    """
    weeks = sorted(weeks)
    if len(weeks) < 3:
        raise ValueError("a backtest needs at least three weeks")
    held_out = weeks[-1]
    fitted = show_hours_forecast(weekly.where(F.col("week_start") < F.lit(held_out)), weeks[:-1])
    actual = weekly_show_hours(weekly, weeks).where(F.col("week_start") == F.lit(held_out)).select(
        "show_id", F.col("hours").cast("double").alias("actual")
    )
    scored = fitted.join(actual, "show_id")
    return scored.agg(
        F.count(F.lit(1)).alias("shows"),
        F.avg(F.abs(F.col("forecast_hours") - F.col("actual"))).alias("trend_mae"),
        F.avg(F.abs(F.col("last_hours") - F.col("actual"))).alias("naive_mae"),
    )
