"""Exact duplicates by merging sorted digest runs up a tree.

Every input partition turns its texts into a run: one entry per distinct text,
sorted by SHA-256 digest, with the row that stays and the number of rows. Runs
then meet in rounds. A run's place is a number written in base ``FAN_IN``; in
round *k* each run is cut into ``FAN_IN`` slices by digit *k* of the digests'
own places, and the slices go to the places that differ in that digit alone,
where the ``FAN_IN`` sorted slices are merged into one. After the last round
each place holds one slice of the digest space, merged over all partitions:
the exchange is that of a binomial tree, but no task ever holds more than its
share, and a text copied millions of times adds at most one entry per place
and round.

Entries merge only if digest, length in bytes and a second hash all agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.llm.rows import free_name, numbered, without_rows
from audimart.session import materialize

FAN_IN = 8

_RUN = "place int, digest binary, bytes long, second long, keep_id long, keep_row long, n long"
_TEXT = ["digest", "bytes", "second"]


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring entries of one text; the entry that sorts first among them stays.

    Batches arrive sorted by place, digest and preference. The last entry of a
    batch is held back, since the next batch may continue its text.
    """
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        if not rows.num_rows:
            continue
        merged = rows.group_by(["place", *_TEXT], use_threads=False).aggregate(
            [("keep_id", "first"), ("keep_row", "first"), ("n", "sum")]
        )
        merged = merged.rename_columns([c.removesuffix("_first").removesuffix("_sum") for c in merged.column_names])
        merged = merged.select(rows.column_names).cast(rows.schema)
        held = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).combine_chunks().to_batches()
    if held is not None:
        yield from held.combine_chunks().to_batches()


def _places(partitions: int) -> int:
    """The power of ``FAN_IN`` that is at least the number of shuffle partitions."""
    places = FAN_IN
    while places < partitions:
        places *= FAN_IN
    return places


def _merged_runs(prints: DataFrame, keep: str) -> DataFrame:
    """One entry per distinct text of ``prints``: the row that stays and the number of rows."""
    places = _places(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    preference = [F.desc_nulls_last("keep_id") if keep == "largest" else F.asc_nulls_last("keep_id"), F.asc("keep_row")]
    runs = prints.select(
        F.pmod(F.spark_partition_id(), F.lit(places)).alias("place"),
        *_TEXT,
        F.col("id").alias("keep_id"),
        F.col("row").alias("keep_row"),
        F.lit(1).cast("long").alias("n"),
    )
    runs = runs.sortWithinPartitions("place", *_TEXT, *preference).mapInArrow(_merge_sorted, _RUN)
    own = F.pmod(F.xxhash64("digest"), F.lit(places)).cast("int")
    digit = 1
    while digit < places:
        moved = F.col("place") + (F.floor(own / digit) % FAN_IN - F.floor(F.col("place") / digit) % FAN_IN) * digit
        runs = (
            runs.withColumn("place", moved.cast("int"))
            .repartitionById(places, "place")
            .sortWithinPartitions("place", *_TEXT, *preference)
            .mapInArrow(_merge_sorted, _RUN)
        )
        digit *= FAN_IN
    return runs


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest", row_col: str | None = None
) -> DataFrame:
    """Per row of ``docs``: which row of its group of identical texts stays.

    Returns ``id, digest, row, keep_id, keep_row, group_size, kept``, dropped
    rows included; ``digest`` is the text's SHA-256 in UTF-8. Texts are equal
    when byte for byte the same; a null text counts as empty. The row with the
    ``"largest"`` (or ``"smallest"``) id stays; a null id loses to any other,
    and of rows that repeat the same id just one stays. ``row`` is ``row_col``,
    a column of unique numbers, or drawn here if there is none.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    prints = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(text).alias("second"),
        *([F.col(row_col).alias("row")] if row_col else []),
    )
    prints = materialize(prints, "digests") if row_col else numbered(prints, "row", "digests")
    groups = materialize(_merged_runs(prints, keep), "digest-groups")
    return prints.join(groups.drop("place"), _TEXT).select(
        "id", "digest", "row", "keep_id", "keep_row", F.col("n").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept")
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with their columns unchanged."""
    row = free_name(docs, "row_number")
    stored = numbered(docs, row, "numbered-documents")
    copies = exact_copies(stored, id_col, text_col, keep, row).where("not kept")
    return without_rows(stored, row, copies).select(*docs.columns)
