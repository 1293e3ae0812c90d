"""Ready-made runs of the text operators over a data folder's tables.

Each function takes the session and the folder, works on every row and whole
text, and returns a DataFrame with one row per document, page, vector or
rendered turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audimart.llm import (
    archives,
    exact_dedup,
    fill_in_middle,
    jaccard_join,
    licences,
    mixing,
    page_text,
    perspectives,
    pieces,
    quality,
    ranked_search,
    toxicity,
    vector_join,
)
from audimart.llm.rows import table
from audimart.session import run_dir


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of identical texts stays: the one with the largest id."""
    copies = exact_dedup.exact_copies(table(spark, root, "documents"), keep="largest")
    return copies.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1 and 2 in turn."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text decoded from them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    coded = pieces.encode_documents(docs, pieces.model_bytes())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list the records read back from them."""
    index = archives.write_archives(table(spark, root, "pages"), run_dir(spark, "archives"))
    return archives.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by at least nine tenths of their three-word shingles."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = jaccard_join.similar_documents(docs, width=3, per=9, of=10)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more to others; the one with the smallest id of each group is kept."""
    found = vector_join.similar_vectors(table(spark, root, "embeddings"), cosine=0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def _remainder(doc_id, of: int):
    """A fixed split of documents: CRC-32 of the id as text, modulo ``of``."""
    return F.crc32(doc_id.cast("string")) % of


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of them is held out of fitting."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scores = quality.quality_scores(docs, table(spark, root, "labels"), may_learn=lambda doc_id: _remainder(doc_id, 4) != 2)
    return _predictions(scores.withColumnRenamed("doc_id", "id"), F.coalesce(_remainder(F.col("id"), 4) == 2, F.lit(False)))


def _predictions(scores: DataFrame, held_out) -> DataFrame:
    return scores.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out of fitting."""
    scores = toxicity.toxicity_scores(
        table(spark, root, "documents"), table(spark, root, "labels"), may_learn=lambda doc_id: _remainder(doc_id, 3) != 1
    )
    return _predictions(scores, F.coalesce(_remainder(F.col("id"), 3) == 1, F.lit(False)))


def licence_matches(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states, in order of appearance."""
    found = licences.licence_matches(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.transform("licences", lambda x: x["licence"]).alias("licences"), F.size("licences").alias("n_matches"))


def rotated_chats(spark: SparkSession, root: str) -> DataFrame:
    """All conversations, rendered once per participant."""
    return perspectives.rotate_perspectives(table(spark, root, "conversations")).withColumnRenamed("conversation", "conv_id")


def middles_moved(spark: SparkSession, root: str) -> DataFrame:
    """Half of the documents with their middle behind prefix and suffix, and the texts rebuilt from them."""
    moved = fill_in_middle.fill_in_middle(table(spark, root, "documents"), seed=42, rate=50, suffix_first=80)
    return moved.select(
        F.col("id").alias("doc_id"),
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.main_texts(table(spark, root, "pages"), keep=("page_id", "url"))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    hits = ranked_search.ranked_search(table(spark, root, "documents"), table(spark, root, "benchmark"), k=10)
    return hits.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
