"""Toxicity scores of documents by a recurrent network over overlapping windows."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audimart.llm.recurrent_model import RecurrentModel
from audimart.session import materialize

# Labelled documents of each label used for fitting at most, drawn by a hash of
# the id whatever their length, and bytes of text after which no more are drawn.
# Each is read whole. Scoring has no such limits.
FIT_ROWS = 1500
FIT_BYTES = 12_000_000

# Characters of text scored together.
BATCH_CHARS = 3_000_000


def _sample(docs: DataFrame, labels: DataFrame, may_learn) -> tuple[list[str], np.ndarray]:
    """Texts and labels for fitting. Documents are drawn by id and digest, so only the drawn texts leave the scan."""
    known = labels.where("id is not null and label is not null").groupBy("id").agg(F.max("label").cast("int").alias("label"))
    usable = docs.where(may_learn(F.col("id")) & F.col("text").isNotNull()).withColumn("digest", F.xxhash64("text"))
    keys = materialize(usable.select("id", "digest", F.octet_length("text").alias("size")).join(known, "id").distinct(), "labelled-keys")
    halves = [keys.where(F.col("label") == value).orderBy(F.xxhash64("id"), "digest").limit(FIT_ROWS) for value in (0, 1)]
    so_far = Window.partitionBy("label").orderBy(F.xxhash64("id"), "digest")
    drawn = halves[0].union(halves[1]).withColumn("before", F.sum("size").over(so_far) - F.col("size")).where(F.col("before") < FIT_BYTES)
    rows = usable.join(F.broadcast(drawn.select("id", "digest", "label")), ["id", "digest"]).select("id", "digest", "label", "text")
    rows = rows.dropDuplicates(["id", "digest"])
    rows = rows.orderBy("label", F.xxhash64("id"), "digest").select("text", "label").toArrow()
    texts, values = rows.column("text").to_pylist(), rows.column("label").to_pylist()
    order = np.random.default_rng(3).permutation(len(texts))
    return [texts[i] for i in order], np.array(values, np.int64)[order]


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    may_learn=lambda doc_id: F.lit(True),
) -> DataFrame:
    """``id, score`` per row of ``docs``; higher scores mean label 1 is likelier.

    ``labels`` has the same id column and ``label_col`` with 0 and 1; rows with
    a null are ignored. ``may_learn`` turns the id column into a condition for
    rows whose label may be used. Every window of every text counts, however
    long the text; null and empty texts have one empty window. Without labels
    of both kinds all texts score alike.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts, values = _sample(rows, labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label")), may_learn)
    model = RecurrentModel().fit(texts, values)
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))  # About a megabyte, whatever the data.

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            ids, texts = batch.column("id"), batch.column("text").to_pylist()
            start = chars = 0
            for end, text in enumerate(texts, 1):
                chars += len(text or "")
                if chars >= BATCH_CHARS or end == len(texts):
                    yield pa.RecordBatch.from_arrays([ids.slice(start, end - start), pa.array(model.score(texts[start:end]))], ["id", "score"])
                    start, chars = end, 0

    return rows.mapInArrow(scored, "id long, score double")
