"""Ranked lexical search: the best documents of every query, in blocks of queries.

Two passes over the documents serve all queries of a block. The first counts
documents and terms. In the second, each document's impacts (what a term adds
to a score there) fold into a short sketch: terms hash to its places, and a
place holds the greatest impact among them. Looking a query's terms up in the
sketches bounds its score in every document from above. Documents are then
scored exactly in descending order of these bounds, until no bound reaches
the score of the last document in the query's result.

Scores are whole numbers below 2**53, which double precision holds exactly.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.operators.common import rank_within
from audimart.session import materialize

# Queries answered by the same two passes; what tasks hold of queries is bounded by it.
QUERIES = 2000

# Places of a sketch, and impacts held in memory at once.
PLACES = 512
IMPACTS = 4_000_000

# Everything in ASCII but letters and digits separates terms; only A-Z change case.
_FOLDED = bytes(
    code + 32 if chr(code) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else code if code >= 128 or chr(code).isalnum() else 32 for code in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and any characters beyond ASCII."""
    return (text or "").encode().translate(_FOLDED).split()


def _counted(batches: Iterator[pa.RecordBatch], places: dict[bytes, int]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of batches with each document's number of terms and of each known term."""
    rows = max(1, min(1000, IMPACTS // max(len(places), 1)))
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            batch = whole.slice(at, rows)
            found = np.zeros((batch.num_rows, len(places)), np.int64)
            sizes = np.zeros(batch.num_rows, np.int64)
            for k, text in enumerate(batch.column("text")):
                words = terms(text.as_py())
                sizes[k] = len(words)
                known = [place for place in map(places.get, words) if place is not None]
                found[k] = np.bincount(known, minlength=len(places)) if known else 0
            yield batch, sizes, found


def _statistics(rows: DataFrame, places: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all documents, and documents that hold each known term."""
    shared = rows.sparkSession.sparkContext.broadcast(places)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        totals = np.zeros(len(places) + 2, np.int64)
        for _, sizes, found in _counted(batches, places):
            totals += np.array([np.count_nonzero(sizes), sizes.sum(), *np.count_nonzero(found, axis=0)])
        kept = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(totals[kept])], ["place", "n"])

    totals = np.zeros(len(places) + 2, np.int64)
    for place, n in rows.select("text").mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    return int(totals[0]), int(totals[1]), totals[2:]


class Searcher:
    """The queries of one block, ready to search batches of documents."""

    def __init__(self, queries: list[list[int]], vocabulary: list[bytes], documents: int, words: int, holding: np.ndarray, k: int):
        self.queries, self.k = [np.array(q, np.int64) for q in queries], k
        self.documents, self.words = documents, words
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
        place = np.array([zlib.crc32(term) % PLACES for term in vocabulary], np.int64)
        self.order = np.argsort(place, kind="stable")
        self.starts = np.flatnonzero(np.diff(place[self.order], prepend=-1))
        self.lookups = np.zeros((len(self.starts), len(queries)))  # Terms of a query at each place in use.
        for q, known in enumerate(self.queries):
            np.add.at(self.lookups[:, q], np.searchsorted(place[self.order][self.starts], place[known]), 1)
        # Per query, the best scores so far with their documents, best first.
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]

    def impacts(self, sizes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """What each known term adds to a score in each document: less in long ones, and less with each occurrence."""
        length = 10 + (90 * sizes * self.documents) // max(self.words, 1)
        return (self.weights * ((1_000_000_000 * found) // (1000 * found + 8 * length[:, None]))).astype(float)

    def search(self, ids: np.ndarray, sizes: np.ndarray, found: np.ndarray) -> None:
        """Bring ``best`` up to date with a batch of documents."""
        impacts = self.impacts(sizes, found)
        sketches = np.maximum.reduceat(impacts[:, self.order], self.starts, axis=1)
        bounds = sketches @ self.lookups
        for q, known in enumerate(self.queries):
            best, bound = self.best[q], bounds[:, q]
            least = best[-1][0] if len(best) == self.k else 1
            hopeful = np.flatnonzero(bound >= least)
            hopeful = hopeful[np.argsort(-bound[hopeful], kind="stable")]
            for at in range(0, len(hopeful), 32):
                some = hopeful[at : at + 32]
                if len(best) == self.k and bound[some[0]] < best[-1][0]:
                    break
                scores = impacts[np.ix_(some, known)].sum(axis=1).astype(np.int64)
                best = sorted([*best, *((s, i) for s, i in zip(scores.tolist(), ids[some].tolist()) if s > 0)], key=lambda b: (-b[0], b[1]))[: self.k]
            self.best[q] = best


def _search_block(rows: DataFrame, queries: list[tuple[int, str | None]], k: int) -> DataFrame:
    """``query, id, score``: each task's best documents, the best of all among them."""
    known = [sorted(set(terms(text))) for _, text in queries]
    places = {term: place for place, term in enumerate(sorted(set().union(*known)))}
    documents, words, holding = _statistics(rows, places) if places else (0, 0, np.zeros(0, np.int64))
    searcher = Searcher([[places[t] for t in q] for q in known], list(places), documents, words, holding, k)
    shared = rows.sparkSession.sparkContext.broadcast(pickle.dumps((places, searcher)))
    numbers = [number for number, _ in queries]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, searcher = pickle.loads(shared.value)
        for batch, sizes, found in _counted(batches, places) if places else ():
            searcher.search(batch.column("id").to_numpy(zero_copy_only=False), sizes, found)
        hits = [(number, i, score) for number, best in zip(numbers, searcher.best) for score, i in best]
        columns = [pa.array(values, pa.int64()) for values in zip(*hits)] if hits else [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    return rows.where("id is not null").mapInArrow(searched, "query long, id long, score long")


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of each query: ``query_id`` column, ``rank``, ``id``, ``score``.

    A term's weight falls with the share of documents that hold it; what it
    adds to a score grows with its occurrences in the document, the less the
    longer the document is. Each term of a query counts once. Only scores
    above 0 count, and equal scores rank by ascending id. Documents with a null
    id are counted but never returned. Null texts have no terms. Repeated rows
    of ``queries`` are one query; rows with equal ids and different texts are
    ranked separately. Queries without terms, or without matching documents,
    have no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id).alias("asked"), F.col(query_text).alias("text")).distinct()
    asked = materialize(asked.withColumn("query", F.monotonically_increasing_id()), "queries")
    hits = None
    last = -1
    while block := [tuple(r) for r in asked.where(F.col("query") > last).orderBy("query").limit(QUERIES).select("query", "text").collect()]:
        last = block[-1][0]
        found = materialize(_search_block(rows, block, k), "search-hits")
        hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = docs.sparkSession.createDataFrame([], "query long, id long, score long")
    ranked = rank_within(hits, ["query"], [F.desc("score"), F.asc("id")], k)
    named = ranked.join(asked.select("query", "asked"), "query")
    return named.select(F.col("asked").alias(query_id), "rank", "id", "score")
