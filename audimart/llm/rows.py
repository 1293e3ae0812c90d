"""Shared small steps of the text operators: reading tables and telling rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audimart.session import materialize

# A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"

# Bytes of a table at most for a copy of it to go to every executor.
COPIED_BYTES = 32 * 1024 * 1024

# Rows handed to Python together. A row may hold a whole document, and each task
# has a few such batches in memory on either side.
BATCH_ROWS = 1000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table of texts; the session passes them to Python in batches of ``BATCH_ROWS`` from then on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{root}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` stored once in the shared folder with a unique number per row in ``column``.

    Stored, because a number drawn while a plan runs could differ when a lost
    task runs again.
    """
    return materialize(df.withColumn(column, F.monotonically_increasing_id()), name)


def copied_if_small(stored: DataFrame, row_bytes: Column | int) -> DataFrame:
    """``stored`` with a broadcast hint if its rows, of ``row_bytes`` each, take up ``COPIED_BYTES`` at most.

    Joined to whole documents it then leaves them where they are.
    """
    size = stored.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(stored) if size <= COPIED_BYTES else stored


def without_rows(docs: DataFrame, column: str, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose number in ``column`` is among ``dropped`` (one column, ``row``)."""
    gone = materialize(dropped.select(F.col("row").alias(column)), "dropped-rows")
    return docs.join(copied_if_small(gone, 40), column, "left_anti")
