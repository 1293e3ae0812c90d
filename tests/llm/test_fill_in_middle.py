"""Middles moved behind their texts, against a plain regular expression and back again."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from audimart.llm.fill_in_middle import SkipList, fill_in_middle, restored, unit_widths

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_cuts_lie_where_the_units_end():
    draw = random.Random(3)
    for size in [0, 1, 2, 15, 16, 17, 300, 5000]:
        text = "".join(draw.choices(["a", "é", "🎉", " ", "\n", "\x85", "\x0b", " "], k=size))
        units = UNIT.findall(text)
        assert unit_widths(text).tolist() == [len(u) for u in units]
        lanes = SkipList(unit_widths(text))
        assert all(lanes.chars_before(r) == len("".join(units[:r])) for r in {0, 1, len(units) // 2, len(units)} if r <= len(units))


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    units = UNIT.findall(text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_comes_back(spark):
    # Made-up texts, some with parts of the marks in them, one very long.
    draw = random.Random(8)
    rows = [(i, "".join(draw.choices(["word", " ", "<", "<P", "S>", "<M>" if i % 9 == 0 else "M", "\n", "é", "🎉"], k=i % 40))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "long text " * 200_000), (None, "no id"), (7, "again"), (7, "again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, output string")
    got = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[-1])
    want = sorted(((i, *expected(i, t), t or "") for i, t in rows), key=order)
    assert sorted((tuple(r) for r in got), key=order) == want
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
