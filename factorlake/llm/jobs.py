"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm import (exact_dedup, line_dedup, mixing, near_dedup, pieces, quality, source_audit,
                            substring_dedup, toxicity, warc, word_pieces)
from factorlake.session import checkpoint_dir, new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the 32k BPE model, decode it again and digest both."""
    return pieces.encode_digests(_table(spark, root, "documents"), pieces.model_bytes())


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the equal document that stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder and read every record back."""
    folder = new_run_dir(spark, "warc", checkpoint_dir(spark))
    warc.write_archives(_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mixed_sizes(_table(spark, root, "documents")).drop("source", "copies")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Base counts of every document and whether the quality rules keep it."""
    return quality.verdicts(_table(spark, root, "documents")).drop("version")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; the fifth of them whose id's checksum is divisible by 5 is held out of the fit."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, root, "labels").filter(~held_out).select("doc_id", "toxic")
    field = toxicity.fit_field(docs, labels)
    return toxicity.scored(docs, field).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses as later copies of repeated passages, and what is left."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes each document loses because an earlier one holds the same 50-byte strings."""
    return substring_dedup.without_repeated_strings(_table(spark, root, "documents"))


def word_piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the 49k word-end BPE model, decode it again and digest both."""
    docs, source = _table(spark, root, "documents"), word_pieces.tokenizer_json()
    return word_pieces.encode_digests(docs, source, word_pieces.share_lexicon(docs, source))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language stand apart, and the terms that set each one off."""
    return source_audit.source_divergence(_table(spark, root, "documents"))
