"""Small relational building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: list[str], order: list[str], values: list[str | Column]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row that sorts first by ``order``.

    Expressed as ``min`` over a struct led by the ordering columns, so it is a
    plain aggregate with a map-side partial step: a key with millions of rows
    sends one candidate per task through the shuffle, unlike a window, which
    would pull the whole key into one task. ``order`` columns must be non-null
    and together unique within a key.
    """
    cols = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    vals = [F.col(v) if isinstance(v, str) else v for v in values]
    best = F.min(F.struct(*cols, *vals)).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    fields = [f.name for f in picked.schema["_best"].dataType.fields if not f.name.startswith("_o")]
    return picked.select(*keys, *[F.col(f"_best.{n}").alias(n) for n in fields])


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one of as many partitions as a shuffle has.

    For groups of hardly more than a row each. Aggregating such rows where they
    are read merges nothing, yet holds every row of a large, well compressed
    file in memory; dealt first, each task holds its small share only.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def rank_within(df: DataFrame, partition: list[str], order: list[Column], k: int | None = None, name: str = "rank") -> DataFrame:
    """Row-number ranks 1, 2, ... within each partition; keep ranks up to ``k``.

    With a ``k``, Spark inserts a per-task group limit before the shuffle, so
    a large group ships at most ``k`` rows from each task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(name) <= k)
    return out


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Ranks 1, 2, ... over the whole of ``df`` in ``order``, without a single-task window.

    Rows are range-partitioned on the ordering (Spark samples the bounds), each
    partition numbers its own rows, and every row adds the number of rows in
    the partitions before its own: one small count per partition. ``order``
    must be a total order (break ties with a unique column).
    """
    from pyspark.sql import Window

    n = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is a window over n rows.
    offsets = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return (
        local.join(F.broadcast(offsets.select("_part", "_before")), "_part")
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_before")
    )
