"""Fill-in-the-middle training texts: a document's middle moves behind its prefix and suffix.

The two cuts are ranks in the document's sequence of words, each word with the
white space before it. A :class:`SkipList` over the words finds the code
point at each rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Links of one lane that a link of the lane above spans.
SPAN = 16

_RESULT = "id long, n long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """A sequence of units whose lanes of links tell both how many units and how many code points they pass.

    The lowest lane has one link per unit; each link of an express lane passes
    ``SPAN`` links of the lane below.
    """

    def __init__(self, widths: np.ndarray):
        units = np.ones(len(widths), np.int64)
        self.lanes = [(units, widths)]
        while len(units) > SPAN:
            starts = np.arange(0, len(units), SPAN)
            units, widths = np.add.reduceat(units, starts), np.add.reduceat(widths, starts)
            self.lanes.append((units, widths))

    def chars_before(self, rank: int) -> int:
        """Code points that the first ``rank`` units take up."""
        link = passed = chars = 0
        for units, widths in reversed(self.lanes):
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                chars += int(widths[link])
                link += 1
            link *= SPAN
        return chars


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit: white space and the word behind it, or white space that ends the text."""
    if not text:
        return np.empty(0, np.int64)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    blank = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    last = np.append(blank[1:], True) & ~blank
    last[-1] = True
    return np.diff(np.flatnonzero(last), prepend=-1)


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4]) for at in range(0, 16, 4)]


def transform(text: str, doc_id: int | None, seed: int, rate: int, suffix_first: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text."""
    widths = unit_widths(text)
    n = len(widths)
    first, second, whether, order = _draws(seed, doc_id)
    if not text or whether % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    units = SkipList(widths)
    a, b = (units.chars_before(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80
) -> DataFrame:
    """One row per row of ``docs``: ``id, n, form, prefix_chars, middle_chars, output``.

    ``rate`` per cent of the documents are cut at two ranks, all drawn by a
    hash of ``seed`` and id, so that reruns agree. Of these, ``suffix_first``
    per cent have form ``spm`` (suffix, prefix, middle), the others ``psm``.
    The rest stay as they are (``plain``), as do empty texts and texts that
    hold one of the three marks. ``n`` counts a text's units. A null text is
    an empty one; rows with a null id share one draw, and so do rows that
    repeat an id.
    """

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows = [
                    transform(text or "", doc_id, seed, rate, suffix_first)
                    for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())
                ]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", *names])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(transformed, _RESULT)


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output`` of this ``form``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
