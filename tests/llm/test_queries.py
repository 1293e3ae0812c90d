"""Ready-made runs over whole tables, with nulls and repeated rows among them, equal plain Python."""

from __future__ import annotations

import base64
import math
import os
import re
from collections import Counter, defaultdict
from hashlib import sha1, sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from audimart.llm import pieces, queries
from tests.conftest import data_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def stored(name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"), columns=list(columns))
    return list(zip(*(table.column(c).to_pylist() for c in columns)))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def same(df, want) -> None:
    assert Counter(map(tuple, df.collect())) == Counter(want)


def groups(ids: list, links) -> dict:
    """The smallest id that each id reaches by links."""
    first = {i: i for i in ids}

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        first[high] = low
    return {i: root(i) for i in ids}


def test_exact_copies(spark):
    docs, copies = stored("documents", "doc_id", "text"), defaultdict(list)
    for i, text in docs:
        copies[text or ""].append(i)
    want = [(i, max(copies[t or ""]), len(copies[t or ""]), i == max(copies[t or ""]), digest(t or "")) for i, t in docs]
    same(queries.exact_copies(spark, data_dir("odd")), want)


def test_similar_documents(spark):
    docs, sets = stored("documents", "doc_id", "text"), {}
    for i, text in docs:
        words = WORDS.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    ids = sorted(sets)
    near = (
        (a, b) for n, a in enumerate(ids) for b in ids[n + 1 :]
        if sets[a] and 10 * min(len(sets[a]), len(sets[b])) >= 9 * max(len(sets[a]), len(sets[b])) and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    )
    smallest = groups(ids, near)
    same(queries.similar_documents(spark, data_dir("odd")).select("doc_id", "n_shingles", "component_id"), [(i, len(sets[i]), smallest[i]) for i, _ in docs])


def test_similar_vectors(spark):
    rows = {i: np.array([math.nan if x is None else x for x in v or [0.0]], float) for i, v in stored("embeddings", "vec_id", "embedding")}
    usable = {i: v / np.linalg.norm(v) for i, v in rows.items() if np.isfinite(v).all() and v.any()}
    ids = sorted(usable)
    close = np.stack([usable[i] for i in ids]) @ np.stack([usable[i] for i in ids]).T >= 0.9
    np.fill_diagonal(close, False)
    smallest = groups(sorted(rows), ((ids[a], ids[b]) for a, b in np.argwhere(close)))
    links = dict(zip(ids, close.sum(axis=1).tolist()))
    same(queries.similar_vectors(spark, data_dir("odd")), [(i, links.get(i, 0), smallest[i], smallest[i] == i) for i in rows])


def test_piece_tokens(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.model_bytes())
    coded = [(i, library.encode(text or "", add_eos=True)) for i, text in stored("documents", "doc_id", "text")]
    same(queries.piece_tokens(spark, data_dir("odd")), [(i, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))) for i, ids in coded])


def test_page_archives(spark):
    pages = [(i, (html or "").encode()) for i, html in stored("pages", "page_id", "html")]
    last = {}
    for i, payload in pages:
        last[payload] = max(i, last.get(payload, i))
    want = [
        (i, len(p), base64.b32encode(sha1(p).digest()).decode(), *(("response", None) if last[p] == i else ("revisit", last[p]))) for i, p in pages
    ]
    same(queries.page_archives(spark, data_dir("odd")), want)


def test_middles_moved(spark):
    want = []
    for i, text in stored("documents", "doc_id", "text"):
        text = text or ""
        units, drawn = UNITS.findall(text), digest(f"42:{i}")
        h1, h2, h3, h4 = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
            want.append((i, len(units), "plain", None, None, digest(text), digest(text)))
        else:
            form, moved = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
            want.append((i, len(units), form, len(prefix), len(middle), digest(moved), digest(text)))
    same(queries.middles_moved(spark, data_dir("odd")), want)


def test_best_documents(spark):
    terms = {i: Counter(TERMS.findall((text or "").translate(LOWER))) for i, text in stored("documents", "doc_id", "text")}
    n_docs, total = sum(map(bool, terms.values())), sum(c.total() for c in terms.values())
    held = Counter(term for c in terms.values() for term in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in held.items()}
    want = []
    for item, text in set(stored("benchmark", "item_id", "text")):
        asked = set(TERMS.findall((text or "").translate(LOWER))) & held.keys()
        scores = []
        for i, c in terms.items():
            m = 10 + 90 * c.total() * n_docs // total
            scores.append((-sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if t in c), i))
        want.extend((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1) if score < 0)
    same(queries.best_documents(spark, data_dir("odd")), want)


def test_source_mix(spark):
    docs = stored("documents", "doc_id", "text", "source")
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(WORDS.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, left, targets = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, 1.5 * sum(sizes.values()), {}
    while over := [s for s in order if s not in targets and left * weights[s] / sum(weights[o] for o in order if o not in targets) > 2 * sizes[s]]:
        targets |= {s: 2.0 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    open_ = sum(weights[s] for s in order if s not in targets)
    targets |= {s: left * weights[s] / open_ for s in order if s not in targets}
    source_of = {i: (len(WORDS.findall(text or "")), source) for i, text, source in docs}
    got = queries.source_mix(spark, data_dir("odd")).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, *_ in docs)
    for r in got:
        size, source = source_of[r.doc_id]
        assert (r["size"], r.source_size) == (size, sizes[source]) and r.target == pytest.approx(targets[source]) and 0 <= r.taken <= 2 * size


def test_pipeline_stages_hand_on_columns_and_take_empty_tables(spark):
    # Made-up documents; the further columns have names that stages use inside.
    rows = [(i, f"text {i % 3} " * 9 if i else None, "s", i, "x") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix long, ids string")
    for name, stage in corpus_pipeline.STAGES[1:]:
        done = stage(spark, docs, data_dir("odd"))
        assert set(docs.columns) <= set(done.columns), name
        assert all(r.mix == r.doc_id and r.ids == "x" for r in done.collect()), name
        assert stage(spark, docs.limit(0), data_dir("odd")).count() == 0, name
