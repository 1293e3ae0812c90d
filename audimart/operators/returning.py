"""How likely viewers are to watch again next week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.functions.columns import week_start
from audimart.session import materialize

WEEK = timedelta(days=7)
FEATURES = ["recent", "usual"]


def _at(weekly: DataFrame, week: date, first: date) -> DataFrame:
    """Viewers of the week before ``week``: their plays then, their mean in all earlier weeks, and whether they returned."""
    last = F.col("week_start") == F.lit(week - WEEK)
    earlier = max((week - WEEK - first).days // 7, 1)
    return (
        weekly.where(F.col("week_start") <= F.lit(week))
        .groupBy("viewer_id")
        .agg(
            F.log1p(F.sum(F.when(last, F.col("plays")))).alias("recent"),
            F.log1p(F.coalesce(F.sum(F.when(F.col("week_start") < F.lit(week - WEEK), F.col("plays"))), F.lit(0)) / earlier).alias("usual"),
            F.max((F.col("week_start") == F.lit(week)).cast("double")).alias("returned"),
        )
        .where("recent is not null")
        .withColumn("week_start", F.lit(week))
    )


def viewer_return_forecast(plays: DataFrame) -> DataFrame:
    """Chance that each viewer of the week before watches in the last week with plays, and in the next.

    A logistic model on a viewer's plays in the latest and in a usual earlier
    week learns from all pairs of weeks before the one it forecasts, and from
    nothing viewed in that week. ``chance`` is null where there are no two
    earlier weeks to learn from; ``returned`` tells what happened, null for
    the week to come.
    """
    weekly = materialize(plays.groupBy(week_start("view_date").alias("week_start"), "viewer_id").agg(F.count(F.lit(1)).alias("plays")), "weekly-plays")
    first, last = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    columns = ["week_start", "viewer_id", "chance", "returned"]
    if last is None:
        return plays.sparkSession.createDataFrame([], "week_start date, viewer_id long, chance double, returned boolean")
    found = None
    for week in (last, last + WEEK):
        rows = _at(weekly, week, first).withColumn("returned", F.col("returned") > 0 if week == last else F.lit(None).cast("boolean"))
        learnable = [first + WEEK * k for k in range(1, (week - first).days // 7)]
        past = None
        for earlier in learnable:
            some = _at(weekly, earlier, first)
            past = some if past is None else past.union(some)
        if past is None or past.isEmpty():
            rows = rows.withColumn("chance", F.lit(None).cast("double"))
        else:
            vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
            alike = past.groupBy(*FEATURES, "returned").agg(F.count(F.lit(1)).cast("double").alias("viewers"))
            model = LogisticRegression(labelCol="returned", weightCol="viewers", regParam=1e-4).fit(vectors.transform(alike))
            chances = model.transform(vectors.transform(rows).drop("returned")).select("viewer_id", vector_to_array("probability")[1].alias("chance"))
            rows = rows.join(chances, "viewer_id")
        rows = rows.select(*columns)
        found = rows if found is None else found.union(rows)
    return found
