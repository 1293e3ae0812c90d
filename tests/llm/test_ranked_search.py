"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from audimart.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = {}
    for q, text in set(queries):
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text))
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("places, block", [(512, 2000), (2, 3)])
def test_results_match_scoring_everything(spark, monkeypatch, places, block):
    monkeypatch.setattr(ranked_search, "PLACES", places)
    monkeypatch.setattr(ranked_search, "QUERIES", block)
    draw = random.Random(5)
    words = ["The", "the", "Ärger", "ärger", "x1", "a-b", "日本", "z\x7fz", *(f"w{int(draw.expovariate(0.1))}" for _ in range(60))]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(500)]
    docs += [(600 + i, docs[7][1]) for i in range(30)]  # Equal scores.
    docs += [(700, None), (701, ""), (702, "w1 " * 50_000), (None, "w1 w2 w3")]
    queries = [(q, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for q in range(8)] + [(8, None), (9, "nowhere"), (10, docs[7][1]), (10, docs[7][1])]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    found = ranked_search.ranked_search(rows, spark.createDataFrame(queries, "item_id long, text string"))
    assert {(r.item_id, r["rank"]): (r.id, r.score) for r in found.collect()} == brute_force(docs, queries, 10)


def test_nothing_to_search(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked_search(docs.limit(0), queries).count() == 0
    assert ranked_search.ranked_search(docs, queries.limit(0)).count() == 0
