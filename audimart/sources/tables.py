"""Schema-bound readers for the stored tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files,
possibly partitioned). Readers always pass an explicit schema, so column
pruning and filter pushdown reach the Parquet scan, and they first compare
the stored schema with the expected one so that a layout change fails the job
instead of turning columns into nulls.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audimart import schemas


class SchemaMismatch(ValueError):
    """The stored table does not have the columns and types the job expects."""


def _shape(dtype: T.DataType):
    """A nullability-free description of a type, for comparison."""
    if isinstance(dtype, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dtype.fields))
    if isinstance(dtype, T.ArrayType):
        return ("array", _shape(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return ("map", _shape(dtype.keyType), _shape(dtype.valueType))
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return dtype.simpleString()


def check_schema(stored: T.StructType, expected: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every expected column is stored with its type."""
    have = {f.name: _shape(f.dataType) for f in stored.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing {f.name}")
        elif have[f.name] != _shape(f.dataType):
            problems.append(f"{f.name} is {have[f.name]}, expected {_shape(f.dataType)}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` bound to ``schema``, failing on a schema mismatch.

    The folder is listed once, for the bound read; the check reads the footer
    of one of its files (as schema inference would). Columns absent from the
    file must be partition columns of its path (``name=value`` folders). A
    file whose column types differ from the schema also fails when read.
    """
    df = spark.read.schema(schema).parquet(path)
    files = df.inputFiles()
    if files:
        stored = spark.read.parquet(files[0]).schema
        in_path = {f.name for f in schema.fields if f"/{f.name}=" in files[0]}
        present = T.StructType([f for f in schema.fields if f.name not in in_path])
        check_schema(stored, present, what or path)
    return df


def received(events: DataFrame, dt: date | str | None = None, hour: int | None = None) -> DataFrame:
    """The ``events`` of one receipt date and hour, or all where these are not given."""
    if dt is not None:
        events = events.where(F.col("dt") == F.lit(dt).cast("date"))
    if hour is not None:
        events = events.where(F.col("hour") == F.lit(int(hour)))
    return events


def read_play_csv(spark: SparkSession, path: str, dt: date | str | None = None, hour: int | None = None) -> DataFrame:
    """Play events from headed CSV files, with the columns of the stored table.

    Files are headed ``episode_id,view_date,country,view_hours,viewer_id``;
    other headings fail the job. The receipt date and hour come from ``dt=``
    and ``hour=`` folders under ``path``, or from the arguments for the files
    of a single hour; ``received_ts`` is null. Values that do not fit their
    column are null too, so the checks of play events reject those rows.
    """
    kinds = {f.name: f.dataType for f in schemas.PLAY_EVENTS}
    names = ["episode_id", "view_date", "country", "view_hours", "viewer_id"]
    if dt is None:
        names += ["dt", "hour"]
    schema = T.StructType([T.StructField(n, kinds[n]) for n in names])
    rows = spark.read.schema(schema).options(header="true", enforceSchema="false").csv(path)
    if dt is not None:
        rows = rows.withColumns({"dt": F.lit(dt).cast("date"), "hour": F.lit(hour).cast("int")})
    return rows.withColumn("received_ts", F.lit(None).cast("timestamp")).select(*kinds)


class Tables:
    """The tables of one data folder, read with their fixed schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLE_SCHEMAS[name], name)

    def input_files(self, name: str) -> list[str]:
        """The data files currently stored for table ``name``; none when the table is absent."""
        try:
            return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(self.path(name)).inputFiles()
        except AnalysisException:
            return []

    def file_state(self, names: list[str]) -> tuple:
        """A value that changes with path, size or modification time of any data file of the named tables."""
        paths = [self.path(name) for name in names if self.input_files(name)]
        if not paths:
            return ()
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        return tuple(files.agg(F.count(F.lit(1)), F.sum(mark)).first())

    def play_events(self, dt: date | str | None = None, hour: int | None = None) -> DataFrame:
        """Landed play events, optionally only one receipt date and hour.

        The filter is on the partition columns, so a folder laid out as
        ``dt=.../hour=...`` is pruned to one partition and a single file is
        pruned by row-group statistics.
        """
        return received(self.read("play_events"), dt, hour)

    def play_stream(self) -> DataFrame:
        return self.read("play_stream")

    def schedule_feed(self) -> DataFrame:
        return self.read("schedule_feed")

    def dim_show(self) -> DataFrame:
        return self.read("dim_show")

    def dim_show_type(self) -> DataFrame:
        return self.read("dim_show_type")

    def dim_episode(self) -> DataFrame:
        return self.read("dim_episode")
