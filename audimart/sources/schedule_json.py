"""Landed schedule snapshots: one JSON array per day, converted once to Parquet.

A snapshot file holds the whole array the schedule service returned on its
date, under a ``dt=YYYY-MM-DD`` folder. Each file is parsed with the fixed
nested schema; ``posexplode`` keeps every element's position in the array
(``feed_pos``), which decides which duplicate is valid. A JSON array cannot be
split, so parsing scales across snapshot files, not within one; converting
each snapshot once to Parquet partitioned by ``dt`` lets every later job read
columns and prune snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audimart import schemas
from audimart.sources.sinks import write_partitions


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every landed snapshot under ``path`` in the feed table's layout.

    A file that is no whole JSON array (cut short, or an error page) stops the
    read with its name, instead of passing for a day without broadcasts.
    """
    elements = T.ArrayType(schemas.SCHEDULE_ELEMENT)
    broken = F.raise_error(F.concat(F.lit("no schedule snapshot: "), F.input_file_name())).cast(elements)
    raw = spark.read.text(path, wholetext=True)
    if "dt" not in raw.columns:
        raise ValueError(f"{path}: snapshot files must sit in dt=YYYY-MM-DD folders")
    parsed = raw.select(
        F.col("dt").cast("date").alias("dt"),
        F.posexplode(F.coalesce(F.from_json("value", elements), broken)).alias("feed_pos", "e"),
    )
    return parsed.select("dt", F.col("feed_pos").cast("int"), "e.*").select(
        *[f.name for f in schemas.SCHEDULE_FEED.fields]
    )


def convert_snapshots(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Convert landed snapshots to Parquet partitioned by ``dt`` (replacing those dates)."""
    write_partitions(read_snapshots(spark, path), out, ["dt"])
    return spark.read.parquet(out)
