"""Shows to recommend: those whose audiences are most like the audiences of what a viewer has seen."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.operators.common import rank_within
from audimart.operators.overlap import co_viewing
from audimart.session import materialize

# Similar pairs of shows sent to every task at once (24 bytes each); further ones follow in passes of their own.
PAIRS = 4_000_000

# Scores closer than this many decimals are equal.
DECIMALS = 9


def show_similarity(audience: DataFrame) -> DataFrame:
    """``seen, other, similarity`` for shows with viewers in common, in both directions.

    The similarity is the number of common viewers over the root of the product
    of the audiences. It is cut to whole multiples of 2**-40, so that sums
    don't depend on their order.
    """
    sizes = materialize(audience.groupBy("show_id").agg(F.count(F.lit(1)).cast("double").alias("n")), "audience-sizes")
    pairs = co_viewing(audience.withColumn("_all", F.lit(0)), ["_all"])
    both = pairs.join(sizes.toDF("show_a", "n_a"), "show_a").join(sizes.toDF("show_b", "n_b"), "show_b")
    value = F.round(F.col("shared") / F.sqrt(F.col("n_a") * F.col("n_b")) * 2.0**40) / 2.0**40
    both = both.select("show_a", "show_b", value.alias("similarity"))
    return both.toDF("seen", "other", "similarity").union(both.select("show_b", "show_a", "similarity"))


def _indexed(similar: pa.Table) -> tuple:
    """Similarities by seen show: the shows, where each one's entries start, and the entries."""
    seen, other, value = (similar.column(c).to_numpy() for c in ("seen", "other", "similarity"))
    order = np.argsort(seen, kind="stable")
    rows, starts = np.unique(seen[order], return_index=True)
    shows, places = np.unique(other[order], return_inverse=True)
    return rows, np.append(starts, len(order)), shows, places, value[order]


def _scored(viewers: list[list[int]], part, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per viewer, the ``k`` best unseen shows and their scores."""
    rows, starts, shows, places, values = part
    for seen in viewers:
        at = np.searchsorted(rows, seen)
        at = at[(at < len(rows)) & (rows[np.minimum(at, len(rows) - 1)] == seen)]
        spans = [slice(starts[a], starts[a + 1]) for a in at]
        scores = np.zeros(len(shows))
        for span in spans:
            scores[places[span]] += values[span]
        scores[np.isin(shows, seen)] = 0
        found = np.flatnonzero(scores > 0)
        order = np.lexsort((shows[found], -np.round(scores[found], DECIMALS)))[:k]
        yield shows[found[order]], scores[found[order]]


def recommend_shows(plays_with_show: DataFrame, k: int = 10) -> DataFrame:
    """Per viewer, the ``k`` unseen shows most similar to all they have seen: ``viewer_id, show_id, score, rank``.

    A show's score is the sum of its similarities to the viewer's shows.
    Similarities go to the viewers in parts of ``PAIRS`` pairs at most, divided
    by recommended show, so a viewer never meets more than one part at once and
    no pairs of viewers and shows are shuffled but the ``k`` best of each part.
    """
    spark = plays_with_show.sparkSession
    audience = materialize(plays_with_show.where("show_id is not null and viewer_id is not null").select("show_id", "viewer_id").distinct(), "show-audiences")
    similar = materialize(show_similarity(audience), "similar-shows")
    viewers = materialize(audience.groupBy("viewer_id").agg(F.collect_list("show_id").alias("seen")), "viewers-shows")
    parts = similar.count() // PAIRS + 1
    schema = "viewer_id long, show_id long, score double"
    best = None
    for number in range(parts):
        table = similar.where(F.pmod(F.xxhash64("other"), F.lit(parts)) == number).toArrow()
        if not table.num_rows:
            continue
        shared = spark.sparkContext.broadcast(pickle.dumps(_indexed(table)))

        def scored(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            part = pickle.loads(shared.value)
            for batch in batches:
                found = list(_scored(batch.column("seen").to_pylist(), part, k))
                if found:
                    counts = [len(shows) for shows, _ in found]
                    columns = [np.repeat(batch.column("viewer_id").to_numpy(), counts), *(np.concatenate(c) for c in zip(*found))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["viewer_id", "show_id", "score"])

        rows = viewers.mapInArrow(scored, schema)
        best = rows if best is None else best.union(rows)
    if best is None:
        best = spark.createDataFrame([], schema)
    return rank_within(best, ["viewer_id"], [F.desc(F.round("score", DECIMALS)), F.asc("show_id")], k)
