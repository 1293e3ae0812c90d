"""Session settings the library relies on, and the shared working folder.

Every date and hour in the data is UTC, so entry points pin the session time
zone before building plans. Jobs that cut lineage or keep intermediate tables
use the cluster's shared checkpoint folder (``spark.checkpoint.dir``); the
library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every query relies on: UTC dates and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


# Settings for runs over very large inputs. Shuffles start with many
# partitions and adaptive execution merges them to about the advisory size,
# so a partition fits in executor memory whatever the input volume; scans
# split files into 256 MB tasks; skewed join partitions (a broadcast that
# draws a large share of all plays) are split once they exceed five times
# the median.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def apply_scale_settings(spark: SparkSession, settings: dict | None = None) -> SparkSession:
    """Apply :data:`SCALE_SETTINGS` (or ``settings``) to the session."""
    for key, value in (settings or SCALE_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The same folder is registered as the checkpoint directory of the context so
    that ``DataFrame.checkpoint()`` writes there. A checkpoint directory set on
    the context alone (``setCheckpointDir``) is accepted too; with neither,
    a folder under ``spark.sql.warehouse.dir`` is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        path = path.rstrip("/")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path
    path = spark.sparkContext.getCheckpointDir()
    if path:
        # The context appends a folder of its own to the configured directory.
        return path.rstrip("/").rsplit("/", 1)[0]
    # Neither is set: use a folder in the session's SQL warehouse, the
    # location the cluster already shares for tables.
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    path = f"{warehouse}/_audimart_shared"
    spark.sparkContext.setCheckpointDir(path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on the file system that Spark resolves it to."""
    system, found = _hadoop_path(spark, path)
    return system.exists(found)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system that Spark resolves it to."""
    system, found = _hadoop_path(spark, path)
    return system.makeQualified(found).toString()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative jobs so that plans stay small and lost executors
    recompute from the checkpoint instead of from the raw tables.
    """
    shared_dir(df.sparkSession)
    # Kept in memory (spilling to disk) while the checkpoint is written, so
    # the rows are computed once rather than once for counting and once for
    # writing.
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Used for dimension-sized results that several joins reuse: they are
    computed once, later plans start from the stored rows, and counting them
    reads only file metadata.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

