"""The main text of web pages: the article without what surrounds it.

A model over the tree of a page's blocks finds the chance that a block belongs
to the article (:mod:`tree_model`). It learns from labelled pages: blocks by
themselves say little, but a block in an article is mostly article too.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.llm.labelled_pages import labelled_pages
from audimart.llm.page_tree import PageTree
from audimart.llm.tree_model import Forest, TreeModel

# Elements that carry text rather than structure; they follow their parents more closely.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr td th address".split())

# Characters of pages handled at once.
BATCH_CHARS = 2_000_000


def _features(page: PageTree) -> list[list[str]]:
    """What is known of each block: its element, the words in its attributes, and its own text's length and links."""
    sizes = [0] * len(page.parents)
    for node, text in page.pieces:
        if node >= 0:
            sizes[node] += len(text.strip())
    out = []
    for tag, words, size, linked in zip(page.tags, page.words, sizes, page.linked):
        found = [f"<{tag}>", f"size {min(size.bit_length(), 9) // 3}", *set(words)]
        if linked * 2 > size:
            found.append("links")
        out.append(found)
    return out


class PageModel:
    """Tells main text from the rest of a page."""

    def __init__(self, pages: list[str] | None = None):
        """Learn from ``pages`` whose articles are marked (see :mod:`labelled_pages`), by default the built-in ones."""
        trees = [PageTree(html) for html in (labelled_pages() if pages is None else pages)]
        described = [_features(tree) for tree in trees]
        names = sorted({name for page in described for node in page for name in node})
        self.places = {name: place for place, name in enumerate(names)}
        states = np.array([main for tree in trees for main in tree.main], np.int64)
        self.model = TreeModel(len(names), 2).fit(self._forest(trees, described), states)

    def _forest(self, trees: list[PageTree], described: list[list[list[str]]]) -> Forest:
        parents, kinds, owners, features = [], [], [], []
        for tree, nodes in zip(trees, described):
            first = len(parents)
            parents += [parent + first if parent >= 0 else -1 for parent in tree.parents]
            kinds += [int(tag in TEXT) for tag in tree.tags]
            for node, names in enumerate(nodes, first):
                known = [self.places[name] for name in names if name in self.places]
                owners += [node] * len(known)
                features += known
        return Forest(*(np.array(values, np.int64) for values in (parents, kinds, owners, features)))

    def texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page: white space as single spaces, none at either end."""
        trees = [PageTree(html) for html in pages]
        chances, _ = self.model.marginals(self._forest(trees, [_features(tree) for tree in trees]))
        out, first = [], 0
        for tree in trees:
            main = [*(chances[first : first + len(tree.parents)] >= 0.5).tolist(), True]  # The last stands for breaks, node -1.
            out.append(" ".join("".join(text for node, text in tree.pieces if main[node]).split()))
            first += len(tree.parents)
        return out


def main_texts(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html", labelled: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``pages``, unchanged, with ``main_text``, the main text of each page.

    Every row gives a row, repeated ones too; a null or empty page, and one
    without an article, has an empty text. Other columns, whatever their
    names, are left out. ``labelled`` are marked pages to learn from instead
    of the built-in ones.
    """
    shared = pages.sparkSession.sparkContext.broadcast(pickle.dumps(PageModel(labelled)))
    rows = pages.select(*keep, F.col(html_col).alias("main_text"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            start = chars = 0
            for end, html in enumerate(batch.column("main_text"), 1):
                chars += len(html.as_py() or "")
                if chars >= BATCH_CHARS or end == batch.num_rows:
                    some = batch.slice(start, end - start)
                    texts = pa.array(model.texts(some.column("main_text").to_pylist()), pa.string())
                    yield pa.RecordBatch.from_arrays([*some.columns[:-1], texts], batch.schema.names)
                    start, chars = end, 0

    return rows.mapInArrow(extracted, rows.schema)
