"""Landed hourly CSV files of play events, read record by record without losing any.

Spark keeps a record's raw text only if the record does not fit the schema. The
schema here therefore expects one field more than the files have: every record
then comes with both its fields and its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audimart.functions.columns import INTEGER_PATTERN, date_text, parse_hours
from audimart.sources.sinks import CSV_OPTIONS

FIELDS = ["episode_id", "view_date", "country", "view_hours", "viewer_id"]
HEADER = ",".join(FIELDS)


class WrongHeader(ValueError):
    """A file does not have the columns that its readers expect."""


def check_headers(spark: SparkSession, path: str) -> None:
    """Raise :class:`WrongHeader`, naming files, unless the first line of every file under ``path`` is ``HEADER``."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    numbered = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"), "value")
    first = numbered.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    wrong = first.where(F.regexp_replace("header", r"^\uFEFF|\r$", "") != HEADER).orderBy("file").limit(10).collect()
    if wrong:
        raise WrongHeader(f"expected the header {HEADER}; " + "; ".join(f"{r.file} has {r.header}" for r in wrong))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the headed CSV files in the ``dt=`` and ``hour=`` folders under ``path``.

    Returns the five typed fields, ``dt``, ``hour``, the record's ``raw`` text
    and ``reason``, the first rule that it breaks: ``fields`` for a wrong number
    of fields, ``unreadable`` for a number or date that is none, and those of
    other play events. It is null for a valid play. Quotes, commas, line breaks
    and outer spaces within a field stay; an empty field is null. A record with
    just one empty field too many has no raw text of its own and gets one made
    from its fields.
    """
    check_headers(spark, path)
    schema = ", ".join([*(f"{name} string" for name in FIELDS), "beyond date", "raw string", "dt date", "hour int"])
    options = CSV_OPTIONS | {"nullValue": "", "multiLine": "true", "columnNameOfCorruptRecord": "raw"}
    rows = spark.read.schema(schema).options(**options).csv(path)
    fitting = F.col("raw").isNull()  # The record had the extra field.
    episode, viewer = (F.when(F.col(c).rlike(INTEGER_PATTERN), F.col(c).try_cast("long")) for c in ("episode_id", "viewer_id"))
    unreadable = (
        (F.col("episode_id").isNotNull() & episode.isNull()) | (F.col("viewer_id").isNotNull() & viewer.isNull()) | (F.col("view_date").isNotNull() & date_text("view_date").isNull())
    )
    # Commas within quotes part no fields.
    count = F.size(F.split(F.regexp_replace("raw", r'"(?:[^"]|"")*"', ""), ",", -1))
    reason = (
        F.when(fitting | (count != len(FIELDS)), F.lit("fields"))
        .when(unreadable, F.lit("unreadable"))
        .when(F.col("episode_id").isNull(), F.lit("no_episode"))
        .when(F.col("country").isNull(), F.lit("no_country"))
        .when(parse_hours("view_hours").isNull(), F.lit("bad_hours"))
    )
    return rows.select(
        episode.alias("episode_id"),
        date_text("view_date").alias("view_date"),
        "country",
        parse_hours("view_hours").alias("view_hours"),
        viewer.alias("viewer_id"),
        "dt",
        "hour",
        F.coalesce("raw", F.to_csv(F.struct(*FIELDS, F.col("beyond").cast("string").alias("beyond")))).alias("raw"),
        reason.alias("reason"),
    )
