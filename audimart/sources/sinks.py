"""Writers: partition replacement and versioned tables.

* ``write_partitions`` replaces exactly the partitions present in the data
  (dynamic overwrite) and leaves every other partition alone.
* ``replace_partition`` replaces one partition by its own path, which also
  works when the new content is empty (dynamic overwrite would leave the old
  partition in place).
* ``VersionedStore`` keeps each table as numbered, immutable versions and a
  small version log; a job never overwrites the version it is reading.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def partition_path(root: str, **values) -> str:
    parts = [f"{k}={v.isoformat() if isinstance(v, date) else v}" for k, v in values.items()]
    return "/".join([root.rstrip("/"), *parts])


# Headed CSV that survives quotes, commas and newlines inside values: quotes
# are escaped by doubling and readers accept values spanning lines. Nulls are
# written as \N so that an empty string stays an empty string, and outer
# spaces are kept because they are part of the data.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def writer(df: DataFrame, fmt: str = "parquet"):
    """An overwriting writer for ``fmt`` (``parquet``, or headed ``csv`` with the options above)."""
    w = df.write.mode("overwrite").format(fmt)
    return w.options(**CSV_OPTIONS) if fmt == "csv" else w


def fingerprint(df: DataFrame) -> tuple:
    """Row count and the sum of row hashes: equal for tables holding the same rows.

    Order-independent and computed in one aggregate pass, so comparing two
    tables needs no shuffle. The hash skips nulls, so each column's null flag
    is hashed with it: a value that moves to another column changes the result.
    """
    row = df.select(F.xxhash64(*df.columns, *(F.col(f"`{c}`").isNull() for c in df.columns)).cast("decimal(38,0)").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("h").alias("s")
    ).first()
    return row["n"], row["s"]


def write_partitions(df: DataFrame, path: str, by: list[str], fmt: str = "parquet", many: bool = False) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds.

    The ``rebalance`` hint clusters rows by the partition columns, so each
    partition is written as a few files rather than one file per task, while
    adaptive execution splits a large partition (a busy day) over several
    tasks and merges small ones. With ``many``, partitions are dealt to all
    tasks instead: few rows would otherwise go to one task, which then writes
    hundreds of folders one after the other. ``fmt`` is ``parquet`` or ``csv``.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer(df.repartition(tasks, *by) if many else df.hint("rebalance", *by), fmt).option("partitionOverwriteMode", "dynamic").partitionBy(*by).save(path)


def replace_partition(df: DataFrame, root: str, fmt: str = "parquet", **values) -> str:
    """Replace one partition (``key=value`` folders under ``root``) with ``df``, even if empty.

    The ``rebalance`` hint lets adaptive execution write a small partition
    (one hour) as one file and a large one as several, while the work that
    produces the rows keeps its parallelism.
    """
    path = partition_path(root, **values)
    writer(df.drop(*values.keys()).hint("rebalance"), fmt).save(path)
    return path


def stored_partitions(spark: SparkSession, root: str, by: list[str], fmt: str = "parquet") -> DataFrame | None:
    """The partitions that hold rows under ``root``, one row each; None if nothing is stored there."""
    try:
        rows = spark.read.format(fmt).load(root).select(*by).distinct()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return spark.createDataFrame(rows.collect(), rows.schema)  # One row per hour, day or week.


def replace_covered(df: DataFrame, covered: DataFrame, path: str, by: list[str], fmt: str = "parquet", many: bool = False) -> None:
    """Replace all partitions whose values are in ``covered``, with nothing where ``df`` has no rows for them.

    ``df`` holds rows of covered partitions only. Give ``many`` for few rows
    over very many partitions.
    """
    before = stored_partitions(df.sparkSession, path, by, fmt)
    write_partitions(df, path, by, fmt, many)
    if before is not None:
        stale = before.join(covered.select(*by), by, "left_semi").join(df.select(*by), by, "left_anti")
        for row in stale.collect():
            replace_partition(df.limit(0), path, fmt, **row.asDict())


def read_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a dataset written by these writers with an explicit schema.

    CSV headers are checked against the schema's column names, so files
    with columns in another order fail instead of binding by position.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, multiLine="true", enforceSchema="false").csv(path)
    return reader.parquet(path)


VERSION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ]
)


class VersionedStore:
    """Tables kept as immutable versions ``<root>/<table>/v=<n>`` plus a version log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_versions"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(VERSION_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current_version(self, table: str) -> int | None:
        log = self._log()
        if log is None:
            return None
        row = log.where(F.col("table") == table).agg(F.max("version")).first()
        return None if row[0] is None else int(row[0])

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version}"

    def read(self, table: str) -> DataFrame:
        v = self.current_version(table)
        if v is None:
            raise FileNotFoundError(f"{table} has no version under {self.root}")
        return self.spark.read.parquet(self.path(table, v))

    def write(self, table: str, df: DataFrame) -> tuple[int, DataFrame]:
        """Write ``df`` as the next version of ``table``; return it read back."""
        v = (self.current_version(table) or 0) + 1
        path = self.path(table, v)
        df.write.mode("overwrite").parquet(path)
        written = self.spark.read.parquet(path)
        rows = written.count()
        entry = self.spark.createDataFrame([(table, v, rows)], VERSION_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return v, written
