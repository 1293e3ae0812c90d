"""Training-corpus pipeline: from raw documents to a deduplicated, mixed and tokenised corpus.

Every stage takes the session, the documents that the stage before kept and
the data folder, and returns a DataFrame. Stages are written as Parquet and
read again, so each starts from stored rows.

All stages take empty tables, repeated rows, null and empty texts, and further
columns of any name, which they hand on unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audimart.llm import exact_dedup, jaccard_join, mixing, pieces, quality
from audimart.llm.rows import free_name, table
from audimart.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, fitted on the ``labels`` table, finds good.

    A null text is judged like an empty one.
    """
    return quality.keep_good(docs, table(spark, root, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with identical texts, the one with the smallest id stays; null and empty texts are identical."""
    return exact_dedup.drop_exact_copies(docs, keep="smallest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by four fifths or more of their five-word shingles stays.

    A text without words has no shingles, so it stays too.
    """
    return jaccard_join.drop_near_copies(docs, width=5, per=8, of=10)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's target asks, from never to twice.

    A null source is a source like any other; one without any words is not taken.
    """
    return mixing.take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document with the ids of its whole text and the text decoded from them.

    A null or empty text has the end id alone. The ids are in column ``ids``,
    with underscores in front if the documents have one of that name.
    """
    return pieces.encode_documents(docs, pieces.model_bytes(), ids_col=free_name(docs, "ids"), decoded_col="text")


STAGES = [
    ("quality", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("tokenisation", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; the result of the last."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
