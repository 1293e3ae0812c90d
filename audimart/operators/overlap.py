"""Shared audiences between shows: co-viewing counts, overlap clusters, greedy reach.

Co-viewing counts are the product ``Xᵀ X`` of the viewer-by-show incidence
matrix. Rather than joining audiences to themselves (one row per pair of shows
per viewer, all of a heavy viewer's pairs in one task), viewers are hashed
into blocks and each block's partial product is summed with numpy inside an
Arrow-batched ``applyInPandas`` task. A block emits at most one row per pair
of shows it touches, whatever its viewers watched; Spark then adds the
blocks' partial counts with a map-side combined aggregate.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audimart.operators.components import connected_components
from audimart.session import materialize

# Pairs of shows collected inside one block before they are counted.
_PAIR_BATCH = 2_000_000

# Target (show, viewer) rows per viewer block handed to one pandas call.
ROWS_PER_BLOCK = 1_000_000

_PAIR_SCHEMA = "show_a bigint, show_b bigint, shared bigint"


def _block_pairs(keys: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial co-viewing counts of one viewer block (rows: viewer_id, show_id)."""
    if pdf.empty:
        return pd.DataFrame({"show_a": [], "show_b": [], "shared": []}).astype("int64")
    pdf = pdf.sort_values(["viewer_id", "show_id"], kind="stable")
    shows, local = np.unique(pdf["show_id"].to_numpy(dtype=np.int64), return_inverse=True)
    n_local = np.int64(len(shows))
    local, viewers = local.astype(np.int64), pdf["viewer_id"].to_numpy()
    starts = np.flatnonzero(np.r_[True, viewers[1:] != viewers[:-1]])
    sizes = np.diff(np.r_[starts, len(viewers)])
    end = np.repeat(starts + sizes, sizes)
    codes: list[np.ndarray] = []
    pending = 0
    done_codes: list[np.ndarray] = []
    done_counts: list[np.ndarray] = []

    # Each step pairs every row with the one ``gap`` rows on, for all viewers who have that many shows.
    at = np.arange(len(viewers))
    for gap in range(1, int(sizes.max())):
        at = at[at + gap < end[at]]
        codes.append(local[at] * n_local + local[at + gap])
        pending += len(at)
        if pending >= _PAIR_BATCH or gap == sizes.max() - 1:
            u, c = np.unique(np.concatenate(codes), return_counts=True)
            done_codes.append(u)
            done_counts.append(c)
            codes, pending = [], 0
    if not done_codes:
        return pd.DataFrame({"show_a": [], "show_b": [], "shared": []}).astype("int64")
    code, inverse = np.unique(np.concatenate(done_codes), return_inverse=True)
    cnt = np.bincount(inverse, weights=np.concatenate(done_counts)).astype(np.int64)
    return pd.DataFrame({"show_a": shows[code // n_local], "show_b": shows[code % n_local], "shared": cnt})


def co_viewing(audience: DataFrame, group: list[str], blocks: int | None = None) -> DataFrame:
    """Viewers shared by each pair of shows (``show_a < show_b``) within ``group`` keys.

    ``audience`` holds distinct (``*group``, show_id, viewer_id) rows. Only
    pairs with at least one shared viewer appear. The audience is written once
    to the shared folder; its row count sets the number of viewer blocks so a
    block holds about ``ROWS_PER_BLOCK`` rows whatever the data size (one
    viewer's rows always share a block, and they are bounded by the catalogue).
    """
    spark = audience.sparkSession
    audience = materialize(audience, "audience")
    if blocks is None:
        floor = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1) * 4
        blocks = max(floor, -(-audience.count() // ROWS_PER_BLOCK))
    n = blocks
    blocked = audience.withColumn("_block", F.pmod(F.xxhash64("viewer_id"), F.lit(n)))
    schema = ", ".join([f"{g} {audience.schema[g].dataType.simpleString()}" for g in group] + [_PAIR_SCHEMA])

    def per_block(key, pdf):
        out = _block_pairs(key, pdf[["viewer_id", "show_id"]])
        for i, g in enumerate(group):
            out.insert(i, g, key[i])
        return out

    partial = blocked.groupBy(*group, "_block").applyInPandas(per_block, schema)
    return partial.groupBy(*group, "show_a", "show_b").agg(F.sum("shared").cast("long").alias("shared"))


def show_audience_overlap(weekly: DataFrame) -> DataFrame:
    """Per week, pairs of shows sharing viewers, with audience sizes and Jaccard ratio."""
    audience = weekly.select("week_start", "show_id", "viewer_id").distinct()
    sizes = audience.groupBy("week_start", "show_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = co_viewing(audience, ["week_start"])
    a = sizes.select("week_start", F.col("show_id").alias("show_a"), F.col("n").alias("viewers_a"))
    b = sizes.select("week_start", F.col("show_id").alias("show_b"), F.col("n").alias("viewers_b"))
    out = pairs.join(a, ["week_start", "show_a"]).join(b, ["week_start", "show_b"])
    return out.select(
        "week_start",
        "show_a",
        "show_b",
        "shared",
        "viewers_a",
        "viewers_b",
        (F.col("shared") / (F.col("viewers_a") + F.col("viewers_b") - F.col("shared"))).cast("double").alias("jaccard"),
    )


def show_overlap_components(plays_with_show: DataFrame, min_jaccard: float = 0.2) -> DataFrame:
    """Clusters of shows linked by audiences with Jaccard ratio at least ``min_jaccard``.

    The threshold is compared exactly, as ``shared * q >= union * p`` for
    ``min_jaccard = p / q``, so a ratio of exactly 0.2 links.
    """
    ratio = Fraction(str(min_jaccard))

    def exact(count, factor: int):
        return count.cast("decimal(18,0)") * F.lit(Decimal(factor))

    audience = (
        plays_with_show.where(F.col("show_id").isNotNull()).select("show_id", "viewer_id").distinct()
    )
    audience = audience.withColumn("_all", F.lit(0))
    sizes = audience.groupBy("show_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = co_viewing(audience, ["_all"]).drop("_all")
    a = sizes.select(F.col("show_id").alias("show_a"), F.col("n").alias("na"))
    b = sizes.select(F.col("show_id").alias("show_b"), F.col("n").alias("nb"))
    links = (
        pairs.join(a, "show_a")
        .join(b, "show_b")
        .where(
            exact(F.col("shared"), ratio.denominator)
            >= exact(F.col("na") + F.col("nb") - F.col("shared"), ratio.numerator)
        )
        .select(F.col("show_a").alias("src"), F.col("show_b").alias("dst"))
    )
    labels = connected_components(sizes.select(F.col("show_id").alias("node")), links)
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(size, "label").select(
        F.col("node").alias("show_id"), F.col("label").alias("component"), "size"
    )


def catalog_reach_greedy(plays_with_show: DataFrame, k: int = 20) -> DataFrame:
    """Greedy maximum coverage: pick ``k`` shows, each adding the most uncovered viewers.

    The audience is written once to the shared folder, one row per viewer with
    the shows they watched (bounded by the catalogue). Each step reads it,
    passes over viewers of the shows already chosen and counts the others'
    shows, so only per-show counts are shuffled. The chosen show's id and count
    alone reach the driver.
    """
    spark = plays_with_show.sparkSession
    pairs = plays_with_show.where(F.col("show_id").isNotNull()).select("viewer_id", "show_id").distinct()
    viewers = materialize(pairs.groupBy("viewer_id").agg(F.collect_list("show_id").alias("shows")), "viewer-shows")
    steps: list[tuple[int, int, int, int]] = []
    covered = 0
    for step in range(1, k + 1):
        chosen = F.array(*[F.lit(show) for _, show, _, _ in steps]).cast("array<bigint>")
        left = viewers.where(~F.arrays_overlap("shows", chosen)) if steps else viewers
        counts = left.select(F.explode("shows").alias("show_id")).groupBy("show_id").agg(F.count(F.lit(1)).alias("n"))
        best = counts.orderBy(F.desc("n"), F.asc("show_id")).first()
        if best is None:
            break
        covered += best["n"]
        steps.append((step, best["show_id"], best["n"], covered))
    schema = T.StructType(
        [
            T.StructField("step", T.IntegerType()),
            T.StructField("show_id", T.LongType()),
            T.StructField("added", T.LongType()),
            T.StructField("covered", T.LongType()),
        ]
    )
    return spark.createDataFrame(steps, schema)
