"""Near-duplicate documents: those whose word shingles reach a Jaccard ratio.

1. Each text becomes the set of its distinct shingles. Equal sets are one
   class from there on, however many documents have them.
2. Minima of several hash functions are read off each set, a few to a key.
   Sets that share a key, directly or over others, form a family, and no
   other sets are compared. Two sets at the threshold agree on none of the
   keys, and are then missed, with a chance under ``MISS``; all else is exact.
3. Families are cut into tiles of bounded size (by size class, as sets of very
   different size cannot be similar), and a signature tree per tile finds the
   linked sets, with exact overlaps. Tiles report only links that connect, not
   every pair of a large group.
4. Links are joined to components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.llm.rows import copied_if_small, free_name, numbered, without_rows
from audimart.llm.signature_tree import linking_pairs
from audimart.operators.components import connected_components
from audimart.session import materialize

# Highest chance that two sets exactly at the threshold share no key.
MISS = 1e-9

# Bytes of shingles and sets in one side of a tile at most, and fewest sets that make splitting worthwhile.
TILE_BYTES = 32 * 1024 * 1024
TILE_MOST = 8_000
TILE_LEAST = 128

_DESCRIBED = "id long, row long, text_key binary, n long, set_key binary, keys array<long>"


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words.

    Words are runs of anything but the six ASCII white-space characters, with
    A-Z in lower case. A text of fewer words is one shingle; one without words
    has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : len(words) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _plan(ratio: float) -> tuple[int, int]:
    """Minima per key and number of keys for a threshold."""
    rows = 4 if ratio >= 0.9 else 3
    return rows, math.ceil(math.log(MISS) / math.log(1 - ratio**rows))


def _keys(sets: list[np.ndarray], rows: int, keys: int) -> np.ndarray:
    """One row of keys per non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    draw = np.random.default_rng(2024)
    out = np.zeros((len(sets), keys), np.uint64)
    for k in range(keys):
        for _ in range(rows):
            factor = np.uint64(int(draw.integers(1 << 63, dtype=np.uint64)) * 2 + 1)
            out[:, k] = (out[:, k] ^ np.minimum.reduceat(flat * factor, starts)) * np.uint64(0xD6E8FEB86659FD93)
            out[:, k] ^= out[:, k] >> np.uint64(32)
        out[:, k] += np.uint64(k)
    return out.view(np.int64)


def _describe(width: int, ratio: float):
    rows, keys = _plan(ratio)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sets = [shingles(t, width) for t in batch.column("text").to_pylist()]
                full = [s for s in sets if len(s)]
                found = iter(_keys(full, rows, keys).tolist() if full else [])
                columns = [
                    batch.column("id"),
                    batch.column("row"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(found) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "row", "text_key", "n", "set_key", "keys"])

    return described


def _families(sets: DataFrame) -> DataFrame:
    """Sets that share keys, directly or over others: ``row, family``; lone sets are left out."""
    keyed = sets.select("row", F.explode("keys").alias("key"))
    hubs = materialize(
        keyed.groupBy("key").agg(F.min("row").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "hub"), "shared-keys"
    )
    links = materialize(keyed.join(hubs, "key").where("row != hub").select(F.col("row").alias("src"), F.col("hub").alias("dst")).distinct(), "family-links")
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    return connected_components(nodes, links).select(F.col("node").alias("row"), F.col("label").alias("family"))


def _tiles(members: DataFrame, ratio: float) -> DataFrame:
    """``members`` (``row, n, family``) with the tiles each set takes part in.

    A family cut into size classes has tiles within a class and between
    neighbouring classes; a class cut into slots has one for each two slots.
    """
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_task = min(TILE_MOST, max(TILE_LEAST, members.count() // parts))
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("members"), F.max("n").alias("largest"))
    small = (F.col("members") <= per_task) & (F.col("members") * F.col("largest") * 8 <= TILE_BYTES)
    step = math.log(1 / ratio) * 1.000001
    placed = materialize(
        members.join(materialize(sizes, "family-sizes"), "family").withColumn("part", F.when(small, -1).otherwise(F.floor(F.log("n") / step)).cast("int")), "family-parts"
    )
    cuts = placed.groupBy("family", "part").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / per_task), F.ceil(F.sum("n") * 8 / TILE_BYTES)).cast("int").alias("slots")
    )
    cuts = cuts.withColumn("slots", F.when(F.col("part") < 0, 1).otherwise(F.col("slots")))
    cuts = materialize(cuts, "family-cuts")
    above = cuts.select("family", (F.col("part") - 1).alias("part"), F.col("slots").alias("above")).where("part >= 0")
    below = cuts.select("family", (F.col("part") + 1).alias("part"), F.col("slots").alias("below")).where("part > 0")
    cuts = materialize(cuts.join(above, ["family", "part"], "left").join(below, ["family", "part"], "left"), "family-tiles")
    own = F.pmod(F.xxhash64("row"), F.col("slots")).cast("int")

    def each(count: str, tile) -> F.Column:
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), F.col(count) - 1), tile)).otherwise(F.array())

    def tile(part, a, b, step_up: int, second) -> F.Column:
        return F.struct(part.alias("part"), a.cast("int").alias("a"), b.cast("int").alias("b"), F.lit(step_up).alias("up"), second.alias("second"))

    part = F.col("part")
    tiles = F.concat(
        each("slots", lambda k: tile(part, F.least(own, k), F.greatest(own, k), 0, own > k)),
        each("above", lambda k: tile(part, own, k, 1, F.lit(False))),
        each("below", lambda k: tile(part - 1, k, own, 1, F.lit(True))),
    )
    return placed.join(cuts, ["family", "part"]).select("row", "family", tiles.alias("tiles"))


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    per: int = 8,
    of: int = 10,
    row_col: str | None = None,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by at least ``per / of`` of their union.

    Returns ``id, row, n_shingles, component_id, kept`` per row of ``docs``.
    ``component_id`` is the smallest id reachable over links, the document's
    own included; one row of each component, with that id, is ``kept``. A null
    or blank text has no shingles and stays on its own. Ids should be unique;
    a null id counts as larger than any. ``row`` is ``row_col``, a column of
    unique numbers, or drawn here if there is none.
    """
    ratio = per / of
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), (F.col(row_col) if row_col else F.lit(0)).cast("long").alias("row")
    ).withColumn("text_key", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    described = rows.mapInArrow(_describe(width, ratio), _DESCRIBED)
    described = materialize(described, "shingle-sets") if row_col else numbered(described.drop("row"), "row", "shingle-sets")

    # The first document of each distinct set stands for the set.
    firsts = materialize(described.where("n > 0").groupBy("set_key").agg(F.min(F.struct("id", "row")).alias("first")).select("set_key", "first.row"), "distinct-sets")
    sets = described.join(firsts.select("row"), "row")
    members = materialize(_families(sets).join(described, "row").select("row", "family", "n", "id", "text_key"), "families")
    placed = _tiles(members.select("row", "family", "n"), ratio).join(members.select("row", "id", "text_key"), "row")
    placed = materialize(placed, "tiles")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = pa.array([shingles(t, width).tobytes() for t in batch.column("text").to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "family", "tiles")), sets], ["row", "family", "tiles", "shingles"])

    def linked(tile: pa.Table) -> pa.Table:
        ids = tile.column("row").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in tile.column("shingles").to_pylist()]
        links = linking_pairs(sets, np.array(tile.column("second").to_pylist(), bool), per, of)
        return pa.table({"src": pa.array([ids[a] for a, _ in links], pa.int64()), "dst": pa.array([ids[b] for _, b in links], pa.int64())})

    near = copied_if_small(placed, 120 + 56 * F.size("tiles"))
    texts = rows.select("id", "text_key", "text").join(near, rows["id"].eqNullSafe(near["id"]) & (rows["text_key"] == near["text_key"]))
    tile_type = placed.schema["tiles"].dataType.simpleString()
    tiles = (
        texts.select("row", "family", "tiles", "text")
        .mapInArrow(read, f"row long, family long, tiles {tile_type}, shingles binary")
        .select("row", "family", "shingles", F.explode("tiles").alias("tile"))
        .select("row", "family", "shingles", "tile.*")
    )
    links = tiles.groupBy("family", "part", "a", "b", "up").applyInArrow(linked, "src long, dst long")
    labels = connected_components(firsts.select(F.col("row").alias("node")), materialize(links, "similar-links"))

    # Back from sets to documents.
    groups = materialize(firsts.join(labels.withColumnRenamed("node", "row"), "row").select("set_key", "label"), "set-groups")
    named = described.join(groups, "set_key")
    smallest = materialize(
        named.groupBy("label").agg(F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "row")).alias("first")), "group-firsts"
    )
    groups = materialize(groups.join(smallest, "label").select("set_key", "first"), "named-groups")
    return described.join(groups, "set_key", "left").select(
        "id",
        "row",
        F.col("n").alias("n_shingles"),
        F.coalesce("first.id", "id").alias("component_id"),
        (F.coalesce("first.row", "row") == F.col("row")).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, per: int = 8, of: int = 10) -> DataFrame:
    """The rows of ``docs`` that :func:`similar_documents` keeps, with their columns unchanged."""
    row = free_name(docs, "row_number")
    stored = numbered(docs, row, "numbered-documents")
    copies = similar_documents(stored, id_col, text_col, width, per, of, row).where("not kept")
    return without_rows(stored, row, copies).select(*docs.columns)
