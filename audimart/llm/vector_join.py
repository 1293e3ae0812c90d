"""Near-duplicate vectors: exact pairs above a cosine, by cover trees met two at a time.

The top of the tree is fitted on a bounded sample: a few centres far apart.
Every vector joins its nearest centre's cell; large cells are cut into blocks
of bounded size. Each block gets a cover tree and is stored as one row; two
blocks meet only if their radii allow a near pair. Tasks read the blocks from
where they are stored, so vectors are never copied for the blocks they meet,
and report each vector's number of links and one link towards its group, never
all pairs.

Where vectors have no structure, radii cannot rule out any two cells, and the
number of block pairs grows with the square of the number of vectors; that is
the price of exact results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audimart.llm.cover_tree import centres, near_pairs
from audimart.llm.rows import numbered
from audimart.operators.components import connected_components
from audimart.session import materialize

# Vectors from which the top centres are chosen, and the number of centres.
SAMPLE = 2048
CELLS = 12

# Vectors per block at most, and fewest that make cutting worthwhile.
BLOCK_MOST = 4096
BLOCK_LEAST = 256


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as unit vectors in double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return _units(values.flatten(), len(values))


def _units(values: pa.Array, count: int) -> np.ndarray:
    """The components of ``count`` vectors of equal length, one after the other, as unit vectors."""
    vectors = values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(count, -1)
    # Scaled first, so that squares of very large or small components stay in range.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _far_apart(vectors: np.ndarray) -> np.ndarray:
    """Up to ``CELLS`` of the vectors, each the furthest from those before it."""
    chosen = [0]
    nearest = 2 - 2 * vectors @ vectors[0]
    while len(chosen) < CELLS and nearest.max() > 1e-9:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, 2 - 2 * vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Per row of ``vectors``: ``id, row, n_links, component_id``.

    ``n_links`` counts the other rows at this cosine or above, equal vectors
    included; ``component_id`` is the smallest id reachable over links. Vectors
    that are null, empty, zero, or have a null or non-finite component link
    with nothing, and those of different lengths not with each other.
    """
    value = F.col(vector_col)
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    usable = value.isNotNull() & (F.size(value) > 0) & ~odd & F.exists(value, lambda x: x != 0)
    rows = numbered(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.when(F.coalesce(usable, F.lit(False)), value).alias("vector")), "row", "vectors"
    )
    whole = rows.where("vector is not null").withColumn("dims", F.size("vector"))
    links = [_links_of_length(whole.where(F.col("dims") == r.dims).drop("dims"), r.n, cosine) for r in whole.groupBy("dims").agg(F.count(F.lit(1)).alias("n")).collect()]
    if not links:
        return rows.select("id", "row", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    found = materialize(found, "vector-links")
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    labels = materialize(connected_components(counts.select(F.col("row").alias("node")), found.select(F.col("row").alias("src"), F.col("hub").alias("dst"))), "vector-groups")
    named = rows.select("id", "row").join(labels.withColumnRenamed("node", "row"), "row")
    smallest = materialize(named.groupBy("label").agg(F.min("id").alias("component_id")), "vector-group-ids")
    linked = labels.join(smallest, "label").select(F.col("node").alias("row"), "component_id").join(counts, "row")
    return rows.select("id", "row").join(linked, "row", "left").select(
        "id", "row", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def _links_of_length(rows: DataFrame, count: int, cosine: float) -> DataFrame:
    """``row, n, hub`` for vectors of one length: links met in a task, and a row of the same group."""
    spark = rows.sparkSession
    kind = rows.schema["vector"].dataType.simpleString()
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE).select("vector").toArrow()
    tops = _far_apart(_unit(sample.column("vector")))

    def in_cells(batches):
        for batch in batches:
            if batch.num_rows:
                cell = (_unit(batch.column("vector")) @ tops.T).argmax(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], [*batch.schema.names, "cell"])

    # One row per cell, at most CELLS.
    sizes = rows.select("vector").mapInArrow(in_cells, f"vector {kind}, cell int").groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r.cell: r.n for r in sizes.collect()}
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = min(BLOCK_MOST, max(BLOCK_LEAST, math.ceil(count / (2 * math.sqrt(parts)))))
    plan, number = [], 0
    for cell in range(len(tops)):
        blocks = max(1, math.ceil(sizes.get(cell, 0) / size))
        plan.append((cell, number, blocks))
        number += blocks
    plan = spark.createDataFrame(plan, "cell int, first int, blocks int")
    own = (F.col("first") + F.pmod(F.xxhash64("row"), F.col("blocks"))).cast("int")

    def with_tree(block: pa.Table) -> pa.Table:
        vectors, cell = _unit(block.column("vector")), block.column("cell")[0].as_py()
        values = block.column("vector").combine_chunks().flatten()
        return pa.table(
            {
                "block": block.column("block")[:1],
                "cell": block.column("cell")[:1],
                "radius": [float(np.linalg.norm(vectors - tops[cell], axis=1).max())],
                "ids": pa.array([block.column("row").to_numpy()], pa.list_(pa.int64())),
                "vectors": pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values),
                "path": pa.array([centres(vectors).astype(np.int32).ravel()], pa.list_(pa.int32())),
            }
        )

    placed = rows.select("row", "vector").mapInArrow(in_cells, f"row long, vector {kind}, cell int")
    placed = placed.join(F.broadcast(plan), "cell").select("row", "vector", "cell", own.alias("block"))
    packed = f"block int, cell int, radius double, ids array<long>, vectors {kind}, path array<int>"
    blocks = materialize(placed.groupBy("block").applyInArrow(with_tree, packed), "vector-blocks")

    def met(batches):
        for batch in batches:
            for pair in range(batch.num_rows):
                yield _links_between(*[_block(batch, pair, side) for side in "ab"], cosine)

    # Each task reads two parts of the stored blocks. Sent through a shuffle, every block would be copied once for
    # each block it meets.
    a, b = [blocks.select([F.col(c).alias(f"{c}_{side}") for c in blocks.columns]) for side in "ab"]
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6
    apart = F.lit(np.linalg.norm(tops[:, None] - tops[None], axis=2).tolist())
    near = apart[F.col("cell_a")][F.col("cell_b")] <= F.col("radius_a") + F.col("radius_b") + reach
    pairs = a.hint("shuffle_replicate_nl").join(b, (F.col("block_a") <= F.col("block_b")) & near)
    return pairs.drop("cell_a", "cell_b", "radius_a", "radius_b").mapInArrow(met, "row long, n long, hub long")


def _block(batch: pa.RecordBatch, place: int, side: str) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number, row numbers, unit vectors and tree of one block of a pair."""
    number, ids, vectors, path = [batch.column(f"{name}_{side}")[place] for name in ("block", "ids", "vectors", "path")]
    ids = ids.values.to_numpy()
    return number.as_py(), ids, _units(vectors.values, len(ids)), path.values.to_numpy().reshape(len(ids), -1)


def _links_between(one: tuple, two: tuple, cosine: float) -> pa.RecordBatch:
    """Links between two blocks, or within one that meets itself: ``row, n, hub`` of the rows that have any."""
    (_, ids, vectors, path), same = one, one[0] == two[0]
    shift = 0 if same else len(ids)
    if not same:
        ids = np.concatenate([ids, two[1]])
    n, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i, j in near_pairs((vectors, path), None if same else two[2:], cosine):
        j = j + shift
        n += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
        _join_groups(group, i, j)
    linked = np.flatnonzero(n)
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(n[linked]), pa.array(ids[group[linked]])], ["row", "n", "hub"])


def _join_groups(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked positions one group number each, in place."""
    while len(i):
        a, b = group[i], group[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = group[group]
            if (up == group).all():
                break
            group[:] = up
