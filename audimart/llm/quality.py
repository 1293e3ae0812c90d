"""Quality scores of documents from the shape of their text.

Every whole text is measured once; an additive model fitted on labelled
documents turns the measures into a score. Only the text is measured: not the
document's id, language, source or label.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import eq
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.llm.additive_model import AdditiveModel, fit
from audimart.llm.rows import free_name

# Labelled documents used for fitting at most; they are drawn by a hash of the id.
FIT_ROWS = 20_000

_LETTERS, _CAPITALS, _DIGITS = ascii_letters.encode(), ascii_uppercase.encode(), digits.encode()
_BEYOND = bytes(range(128, 256))
_COMMON = b" \n.,"

MEASURES = (
    "log words",
    "bytes per word",
    "share of letters",
    "share of capitals",
    "share of digits",
    "share of other signs",
    "share of bytes beyond ASCII",
    "share of distinct words",
    "share of words that repeat the one before",
    "share of the most frequent word",
    "share of one-sign words",
    "share of repeated lines",
    "log words per line",
    "share of commas and full stops",
)


def measures(text: str | None) -> list[float]:
    """The :data:`MEASURES` of a text; zeros for one without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    size, count = len(data), len(words)

    def share(signs: bytes) -> float:
        return (size - len(data.translate(None, signs))) / size

    frequent = Counter(words).most_common(1)[0][1]
    lines = [line for line in data.split(b"\n") if line.strip()]
    letters, beyond, numbers = share(_LETTERS), share(_BEYOND), share(_DIGITS)
    return [
        math.log1p(count),
        size / count,
        letters,
        share(_CAPITALS),
        numbers,
        1 - letters - beyond - numbers - share(_COMMON),
        beyond,
        len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        frequent / count,
        sum(len(w) == 1 for w in words) / count,
        1 - len(set(lines)) / len(lines),
        math.log1p(count / len(lines)),
        share(b".,"),
    ]


def _features(texts: pa.Array) -> np.ndarray:
    return np.array([measures(t) for t in texts.to_pylist()], np.float64).reshape(-1, len(MEASURES))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array(_features(batch.column("text")).tolist(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([*batch.select(["id", "label"]).columns, found], ["id", "label", "measures"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, may_learn) -> AdditiveModel:
    """The model fitted on at most :data:`FIT_ROWS` labelled documents; only their measures reach the driver.

    They are drawn by id first, so no other text is read or measured.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"))
    known = known.where("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(may_learn(F.col("id")))
    drawn = texts.select("id").distinct().join(known, "id").orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS)
    rows = texts.join(F.broadcast(drawn), "id").select("id", "label", "text").mapInArrow(_measured, "id long, label long, measures array<double>")
    # An id may stand for several texts.
    rows = rows.orderBy(F.xxhash64("id"), "id", "measures").limit(FIT_ROWS).select("measures", "label").toArrow()
    features = np.array(rows.column("measures").to_pylist(), np.float64).reshape(-1, len(MEASURES))
    return fit(features, rows.column("label").to_numpy().astype(np.int64))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    score_col: str = "score",
    may_learn=lambda doc_id: F.lit(True),
) -> DataFrame:
    """``docs`` with a column ``score_col``; higher scores mean label 1 is likelier.

    ``labels`` has the same id column and ``label_col`` with 0 and 1; rows with
    a null are ignored. ``may_learn`` turns the id column into a condition for
    rows whose label may be used. Null and empty texts are scored like any
    other. Without any label all scores are one half. A column of ``docs``
    named ``score_col`` is an error.
    """
    if score_col.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"documents already have a column {score_col!r}")
    model = fit_quality(docs, labels, id_col, text_col, label_col, may_learn)
    names = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(_features(batch.column(text_col))))], [*names, score_col])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{score_col}` double"])
    return docs.mapInArrow(scored, schema)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with their columns unchanged."""
    score = free_name(docs, "score")
    scored = quality_scores(docs, labels, id_col, text_col, score_col=score)
    return scored.where(F.col(score) >= least).select(*docs.columns)
