"""Corpus jobs ``(spark, root) -> DataFrame`` over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.llm import backoff, language, minhash, mixing, neighbours, pieces, quality, sharding, simhash, urls


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fluency_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's mean log score under the word pairs of all documents."""
    return backoff.scored_documents(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of 1.5 times all words takes from each document."""
    plan = mixing.planned_copies(table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it."""
    judged = quality.judged_documents(table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of their decoded text."""
    return pieces.encoding_digests(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is a multiple of 20."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language by a model learned from two thirds of them."""
    return language.identified(table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's verdict by the longest URL rule, or by its aliases."""
    return urls.judged_urls(table(spark, root, "pages"))


def record_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place among eight shards, and its shard among nine."""
    found = sharding.sharded(table(spark, root, "documents"))
    return found.withColumn("law", F.lit("key")).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of texts that share four fifths of their runs of
    four words."""
    return minhash.near_duplicates(table(spark, root, "documents"), length=4)
