"""Shared audiences, overlap clusters and greedy reach against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest

from audimart.operators import overlap
from audimart.plans import reports
from tests.conftest import data_dir


def _audiences(spark, scale):
    pws = reports.plays_with_show(spark, data_dir(scale))
    rows = pws.where("show_id IS NOT NULL").select("show_id", "viewer_id").distinct().collect()
    aud = defaultdict(set)
    for r in rows:
        aud[r.show_id].add(r.viewer_id)
    return pws, aud


def test_co_viewing_blocks_equal_pair_counts(spark):
    # Made-up audiences: viewer 1 watches many shows, so its pairs span a whole block.
    rows = [(0, s, v) for v, shows in {1: range(10), 2: [1, 2], 3: [2, 3, 9], 4: [5]}.items() for s in shows]
    audience = spark.createDataFrame(rows, "g int, show_id long, viewer_id long")
    got = {(r.show_a, r.show_b): r.shared for r in overlap.co_viewing(audience, ["g"], blocks=3).collect()}
    want = defaultdict(int)
    by_viewer = defaultdict(set)
    for _, s, v in rows:
        by_viewer[v].add(s)
    for shows in by_viewer.values():
        for a, b in combinations(sorted(shows), 2):
            want[(a, b)] += 1
    assert got == dict(want)


def test_pairs_counted_in_many_steps_equal_plain_counts(monkeypatch):
    """One viewer watched everything, some a single show, the rest a few."""
    monkeypatch.setattr(overlap, "_PAIR_BATCH", 50)
    watched = {0: range(60), **{v: range(v % 7, v % 7 + v % 5) for v in range(1, 40)}}
    rows = pd.DataFrame([(v, 3 * s) for v, shows in watched.items() for s in shows], columns=["viewer_id", "show_id"])
    expected = Counter(pair for shows in watched.values() for pair in combinations([3 * s for s in shows], 2))
    found = overlap._block_pairs((), rows.sample(frac=1, random_state=1))
    assert {(a, b): n for a, b, n in found.itertuples(index=False)} == expected


def test_overlap_components_match_union_find(spark):
    pws, aud = _audiences(spark, "sf0.001")
    parent = {s: s for s in aud}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(aud), 2):
        shared = len(aud[a] & aud[b])
        if shared * 5 >= len(aud[a] | aud[b]):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {s: find(s) for s in aud}
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    got = {r.show_id: (r.component, r.size) for r in overlap.show_overlap_components(pws).collect()}
    assert got == {s: (comp[s], sizes[comp[s]]) for s in aud}


def test_greedy_reach_matches_brute_force(spark):
    pws, aud = _audiences(spark, "sf0.001")
    covered, steps = set(), []
    left = dict(aud)
    for step in range(1, 21):
        best = min(left, key=lambda s: (-len(left[s] - covered), s), default=None)
        if best is None or not (left[best] - covered):
            break
        added = len(left[best] - covered)
        covered |= left[best]
        steps.append((step, best, added, len(covered)))
        del left[best]
    got = [tuple(r) for r in overlap.catalog_reach_greedy(pws).orderBy("step").collect()]
    assert got == steps


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_weekly_overlap_matches_self_join(spark, scale):
    weekly = reports.user_show_weekly(spark, data_dir(scale))
    rows = weekly.select("week_start", "show_id", "viewer_id").distinct().collect()
    aud = defaultdict(set)
    for r in rows:
        aud[(r.week_start, r.show_id)].add(r.viewer_id)
    want = {}
    weeks = {w for w, _ in aud}
    for w in weeks:
        shows = sorted(s for ww, s in aud if ww == w)
        for a, b in combinations(shows, 2):
            shared = len(aud[(w, a)] & aud[(w, b)])
            if shared:
                na, nb = len(aud[(w, a)]), len(aud[(w, b)])
                want[(w, a, b)] = (shared, na, nb, round(shared / (na + nb - shared), 9))
    got = {
        (r.week_start, r.show_a, r.show_b): (r.shared, r.viewers_a, r.viewers_b, round(r.jaccard, 9))
        for r in overlap.show_audience_overlap(weekly).collect()
    }
    assert got == want
