"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's
target divided by its size in words. Documents are laid in a line per source,
their expected copies are summed along it from one random start, and a
document is taken once for every whole number that its stretch crosses. Along
the line sizes rise, so the words taken stay close to the target.

The running sum needs no task that sees a whole source. The line is cut into
size classes and each class into slots by a hash of the id; counts per slot
are small, their running sums give each slot its start, and only rows of one
slot are put in order together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audimart.llm.rows import WORD, free_name
from audimart.session import materialize

# Slots per size class of a source at least, and documents for each further one.
# Each slot is ordered by one task on its own.
SLOTS = 64
SLOT_ROWS = 100_000

# Size classes per e-fold of a document's size.
CLASSES = 8


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source from ``missing, source, source_size`` (one row per source).

    Sources in code-point order, the null source last, take ``weights`` in
    turn and share ``share`` times all words. No target exceeds ``most`` times
    its source's size; what is cut goes to the others by weight. The common
    level of the uncapped targets is the largest of the levels met when
    sources are capped one by one in the order in which they fill up.
    """
    turn = F.row_number().over(Window.orderBy("missing", "source")) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("cap", F.col("source_size") * float(most)).withColumn("fills_at", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    from_here = Window.orderBy("fills_at", "missing", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * float(min(share, most))
    capped_before = F.sum("cap").over(everything) - F.sum("cap").over(from_here)
    levels = weighted.withColumn("level", (total - capped_before) / F.sum("weight").over(from_here))
    return levels.select(
        "missing", "source", "source_size", F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with a struct column ``mix`` of ``size, source_size, target, copies``.

    ``size`` is the number of words, 0 for null. ``copies`` says how often the
    mix takes the document, at most ``most`` (rounded up) times and possibly
    never. A source without any word has target 0 and is not taken. Reruns
    agree: order and start come from hashes of ids, texts, sources and
    ``seed``, so only rows that are equal in all of these can change places. An
    existing column ``mix`` is an error; other columns pass unchanged.
    """
    if "mix" in (c.lower() for c in docs.columns):
        raise ValueError("documents already have a column 'mix'")
    m, s, z, c, t, k = (free_name(docs, x) for x in ("missing", "source_key", "size_words", "size_class", "slot", "place_hash"))
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    keyed = docs.withColumns({m: F.col(source_col).isNull(), s: F.coalesce(F.col(source_col).cast("string"), F.lit("")), z: size})
    keyed = keyed.withColumns({c: F.floor(F.log1p(z) * CLASSES).cast("int"), k: F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed))})
    keyed = keyed.withColumn(t, F.pmod(F.col(k), F.lit(max(SLOTS, docs.count() // SLOT_ROWS))).cast("int"))
    group = [m, s, c, t]

    slots = materialize(keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum(z).alias("words")), "mix-slots")
    classes = slots.groupBy(m, s, c).agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    sources = classes.groupBy(F.col(m).alias("missing"), F.col(s).alias("source")).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, share, most).withColumnsRenamed({"missing": m, "source": s})

    def before(by: list[str], order: str) -> F.Column:
        return F.sum("n").over(Window.partitionBy(*by).orderBy(order)) - F.col("n")

    class_starts = classes.select(m, s, c, before([m, s], c).alias("class_start"))
    starts = (
        slots.select(*group, before([m, s, c], t).alias("slot_start"))
        .join(class_starts, [m, s, c])
        .join(targets, [m, s])
        .select(*group, "source_size", "target", (F.col("class_start") + F.col("slot_start")).alias("start"))
    )
    facts = free_name(docs, "facts")
    starts = starts.select(*group, F.struct("source_size", "target", "start").alias(facts))

    place = F.row_number().over(Window.partitionBy(*group).orderBy(z, k, id_col)) + F.col(f"{facts}.start")
    rate = F.when(F.col(f"{facts}.source_size") > 0, F.col(f"{facts}.target") / F.col(f"{facts}.source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(m, s, F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0
    copies = F.floor(rate * place + offset) - F.floor(rate * (place - 1) + offset)
    mixed = F.struct(
        F.col(z).alias("size"), F.col(f"{facts}.source_size").alias("source_size"), F.col(f"{facts}.target").alias("target"), copies.cast("long").alias("copies")
    )
    return keyed.join(starts, group).withColumn("mix", mixed).select(*docs.columns, "mix")


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as :func:`mix_sources` takes it, its columns unchanged."""
    plain = docs.toDF(*(f"column_{k}" for k in range(len(docs.columns))))  # No column can clash with ``mix``.
    names = dict(zip(docs.columns, plain.columns))
    keys = {key: names[options.pop(key, default)] for key, default in (("id_col", "doc_id"), ("text_col", "text"), ("source_col", "source"))}
    mixed = mix_sources(plain, **keys, **options)
    taken = mixed.select(*plain.columns, F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int"))))
    return taken.select(*(F.col(new).alias(old) for old, new in names.items()))
