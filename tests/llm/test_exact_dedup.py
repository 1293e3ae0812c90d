"""Exact dedup against a plain grouping, with tiny batches so that merging crosses them."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from audimart.llm.exact_dedup import drop_exact_copies, exact_copies

# Made-up rows: nulls, an empty text, repeats of a whole row, and one text copied many times.
ROWS = [(i, f"text {i % 7}") for i in range(60)] + [(100 + i, "hot") for i in range(200)]
ROWS += [(None, "hot"), (300, None), (301, ""), (302, "once"), (303, "twice"), (303, "twice"), (None, "alone")]


@pytest.fixture()
def small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_groups_match_plain_grouping(spark, small_batches, keep):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    got = exact_copies(docs, keep=keep).collect()
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[text or ""].append(i)
    assert len(got) == len(ROWS)
    by_digest = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    stayed = defaultdict(int)
    for r in got:
        ids = by_digest[bytes(r.digest)]
        known = [i for i in ids if i is not None]
        assert r.group_size == len(ids)
        assert r.keep_id == ((max if keep == "largest" else min)(known) if known else None)
        if r.kept:
            assert r.id == r.keep_id
            stayed[bytes(r.digest)] += 1
    assert stayed == dict.fromkeys(by_digest, 1)


def test_kept_rows_have_their_columns_unchanged(spark):
    # Made-up columns whose names clash with those used inside.
    docs = spark.createDataFrame([(1, "a", 5, "x"), (2, "a", 6, "y"), (3, None, 7, None)], "doc_id long, text string, row int, row_number string")
    got = sorted(map(tuple, drop_exact_copies(docs).collect()))
    assert got == [(2, "a", 6, "y"), (3, None, 7, None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies(docs).count() == 0
    assert drop_exact_copies(docs).count() == 0
