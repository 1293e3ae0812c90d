"""Connected components: long chains, hubs, loops, repeats and lone nodes."""

from __future__ import annotations

from audimart.operators.components import connected_components


def _labels(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    e = spark.createDataFrame(edges, "src long, dst long")
    return {r.node: r.label for r in connected_components(n, e).collect()}


def test_chain_hub_and_odd_edges(spark):
    chain = [(i + 1, i) for i in range(1, 150)]
    hub = [(1000, 1000 + i) for i in range(1, 300)]
    odd = [(2000, 2000), (2001, None), (None, 2002), (2003, 2004), (2004, 2003), (2003, 2004)]
    nodes = [*range(1, 151), *range(1000, 1300), *range(2000, 2005)]
    got = _labels(spark, nodes, chain + hub + odd)
    want = {i: 1 for i in range(1, 151)} | {1000 + i: 1000 for i in range(300)}
    want |= {2000: 2000, 2001: 2001, 2002: 2002, 2003: 2003, 2004: 2003}
    assert got == want


def test_no_edges(spark):
    assert _labels(spark, [3, 4], []) == {3: 3, 4: 4}
