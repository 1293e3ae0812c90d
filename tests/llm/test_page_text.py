"""Main texts of pages whose articles are known, and marginals against all combinations of states."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from audimart.llm.labelled_pages import labelled_pages
from audimart.llm.page_text import PageModel, main_texts
from audimart.llm.page_tree import PageTree
from audimart.llm.tree_model import Forest, TreeModel


@pytest.fixture(scope="module")
def model():
    return PageModel()


def test_marginals_match_all_combinations():
    draw = np.random.default_rng(1)
    parents = np.array([-1, 0, 0, 1, 1, 4, -1, 6])
    forest = Forest(parents, draw.integers(0, 2, 8), np.arange(8), np.arange(8))
    model = TreeModel(8, 2)
    model.weights, model.links = draw.normal(size=8), draw.normal(size=(2, 2, 2))
    total, ones, pairs = 0.0, np.zeros(8), np.zeros((8, 2, 2))
    for states in itertools.product((0, 1), repeat=8):
        score = sum(w * s for w, s in zip(model.weights, states))
        score += sum(model.links[forest.kinds[i], states[p], states[i]] for i, p in enumerate(parents) if p >= 0)
        total += np.exp(score)
        ones += np.exp(score) * np.array(states)
        for i, p in enumerate(parents):
            if p >= 0:
                pairs[i, states[p], states[i]] += np.exp(score)
    chance, joint = model.marginals(forest)
    assert np.allclose(chance, ones / total) and np.allclose(joint, pairs / total)


def test_articles_of_pages_not_learnt_from(model):
    pages = labelled_pages(copies=8, seed=77)
    right = 0
    for html, got in zip(pages, model.texts(pages)):
        tree = PageTree(html)
        right += got == " ".join("".join(text for node, text in tree.pieces if node < 0 or tree.main[node]).split())
    assert right / len(pages) > 0.95


# A made-up page with faults that browsers forgive.
PAGE = """<!DOCTYPE html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
<div class="ad">Buy this.</div><!-- no --><article><h1>Bread &amp; wine</h1><p><b>One\n  t<i>w</i>o.<br>Three &lt;p> &copy 3 &am</b><p>Four.</i></p><div class="comments"><p>First! I was here.</p></div></article><footer>&copy; nobody"""


def test_faulty_markup(model):
    assert model.texts([PAGE, None, "", "<p", "</div></p>"]) == ["Bread & wine One two. Three <p> © 3 &am Four.", "", "", "", ""]


def test_rows_of_pages_stay(spark):
    # Made-up rows: repeats, nulls, a deep page, a long one, and columns with clashing names.
    long = "<nav>Menu</nav><article>" + "<p>Some words here.</p>" * 20_000 + "</article>"
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None), (2, "v", "<div>" * 3000 + "deep", "y"), (3, "w", long, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string")
    got = {r.page_id: r for r in main_texts(pages).collect()}
    assert main_texts(pages).count() == 5 and set(got) == {1, 2, 3, None} and got[None].main_text == ""
    assert got[3].main_text == " ".join(["Some words here."] * 20_000)
    assert main_texts(pages.limit(0)).count() == 0
