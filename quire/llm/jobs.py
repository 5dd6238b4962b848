"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, folder)`` and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import chat, jaccard, mixing, near_vectors, nearest, packing, quality, substrings, suffixes, warc
from quire.llm.store import read_corpus


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to WARC files and read back: type, digest and length per page."""
    return warc.archive_pages(read_corpus(spark, folder, "pages"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources at their target weights takes from each document."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text", "source")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the words left, joined by one space, passages of 20 words."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    kept = substrings.remove_repeated_passages(docs)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(read_corpus(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by nine tenths of their three-word sequences: set size and component."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return jaccard.link_similar_documents(docs, words=3, percent=90).drop("text")


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes and spans, and a digest of what is left per document, strings of 200 bytes."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return suffixes.remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    vectors = read_corpus(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more: links, component and whether one stays."""
    return near_vectors.link_near_vectors(read_corpus(spark, folder, "embeddings"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_corpus(spark, folder, "labels").where(~held_out)
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return quality.score_quality(docs, labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def render_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All chat turns with repaired roles, rendered for training."""
    return chat.render_conversations(read_corpus(spark, folder, "conversations"))
