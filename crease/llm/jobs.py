"""The operators applied to the tables in a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (
    decontamination,
    language_id,
    language_model,
    license_scan,
    line_dedup,
    pieces,
    quality_ranking,
    quality_rules,
    sharding,
    shingle_join,
    warc,
)
from crease.llm.columns import in_fold, send_small_batches
from crease.session import ensure_checkpoint_dir

# The vocabulary used, a file in the folder that the environment variable TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the standard policy."""
    ledger = quality_rules.rule_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails(quality_rules.BASE).alias("base_failed"),
        (~quality_rules.fails(quality_rules.STANDARD)).alias("kept"),
        "failed_rules", F.lit(quality_rules.STANDARD.version).alias("policy"))


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are boilerplate on its source."""
    docs = _table(spark, folder, "documents")
    return line_dedup.drop_boilerplate(docs, dropped="n_dropped_lines").select(
        "doc_id", "source", "text", "n_dropped_lines")


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 24, seed: int = 7) -> DataFrame:
    """Where every document landed after the corpus was shuffled and written in shards."""
    docs = _table(spark, folder, "documents")
    location = sharding.write_shards(docs, shards=shards, seed=seed)
    rows = sharding.read_shards(spark, location, docs.schema).select("shard", "slot", "row.doc_id", "row.text")
    return rows.select(
        "doc_id", sharding.row_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of("doc_id", shards + 1, seed).alias("grown_shard"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, with their terms."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 5)
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record states it, after writing all pages and reading the archives back."""
    location = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_archives(spark, location).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how alike they are."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of three-word shingles and its component of near duplicates."""
    return shingle_join.link_components(_table(spark, folder, "documents"), width=3, percent=90)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of nine tenths of the corpus."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 10)
    model, word_counts = language_model.fit(docs.where(~held_out).select(F.col("text").cast("binary")))
    return language_model.score(docs, model, word_counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, with the checksum of what they decode to."""
    send_small_batches(spark)
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    encoded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return (pieces.decode(encoded, vocabulary, keep_ids=True)
            .select("doc_id", F.size("piece_ids").alias("n_pieces"), F.col("piece_ids").alias("pieces"),
                    F.crc32(F.col("text").cast("binary")).alias("decoded_crc32")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from 0 to 1, learned from four fifths of the labelled ones."""
    ensure_checkpoint_dir(spark)
    # Each text is measured once; training and scoring read only the measurements.
    measured = quality_ranking.measure(_table(spark, folder, "documents")).select("doc_id", "measured").checkpoint()
    held_out = in_fold(F.col("doc_id"), 5)
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    ranking = quality_ranking.fit(measured.where(~held_out).join(labels, "doc_id"))
    return quality_ranking.score(measured, ranking).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality_ranking.CUT).cast("int").alias("predicted"))
