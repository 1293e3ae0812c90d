"""Engagement segments of weekly viewers, clustered with Spark ML's k-means.

Features are the weekly profile measures on a log scale (viewing is heavily
skewed, so raw hours would let a few heavy viewers decide every centre),
standardised so each counts equally. Training and assignment run as Spark ML
stages over the whole profile table; only the k centres live on the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["views", "hours", "n_shows", "n_languages"]

# Profiles that one task of the training holds.
TASK_ROWS = 500_000


def viewer_segments(profiles: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Each weekly profile with its segment (0 .. k-1), numbered by ascending mean hours.

    Segment numbers are made stable by ordering the learned centres by the
    mean weekly hours of their members, so segment 0 is always the lightest.
    """
    logged = profiles.select(
        "week_start",
        "viewer_id",
        "country",
        *FEATURES,
        *[F.log1p(F.col(c).cast("double")).alias(f"_f_{c}") for c in FEATURES],
    )
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="_cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(_spread(logged))
    assigned = model.transform(logged)
    order = (
        assigned.groupBy("_cluster")
        .agg(F.avg(F.col("hours").cast("double")).alias("_mean_hours"))
        .withColumn("segment", F.row_number().over(_by_mean_hours()) - 1)
    )
    # k rows, one per cluster.
    return assigned.join(F.broadcast(order.select("_cluster", "segment")), "_cluster").select(
        "week_start", "viewer_id", "country", *FEATURES, F.col("segment").cast("int")
    )


def _spread(profiles: DataFrame) -> DataFrame:
    """``profiles`` over more tasks if these would hold more than ``TASK_ROWS`` rows on average.

    Training goes over its rows many times and keeps them as vectors, which
    take up many times the room of the compressed files they are read from.
    """
    tasks = math.ceil(profiles.count() / TASK_ROWS)
    return profiles.repartition(tasks, "week_start", "viewer_id") if tasks > profiles.rdd.getNumPartitions() else profiles


def _by_mean_hours():
    from pyspark.sql import Window

    # One row per cluster: k rows in total.
    return Window.orderBy("_mean_hours", "_cluster")


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per week and segment: viewers and mean profile measures."""
    return segments.groupBy("week_start", "segment").agg(
        F.count(F.lit(1)).alias("viewers"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in FEATURES],
    )
