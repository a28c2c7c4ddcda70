"""From raw documents to encoded training text, stage by stage.

Every stage is a function of the session, the documents its predecessor kept
and the folder of the tables.  Results are stored between stages, so a lost
executor costs one stage at most, and each stage judges only what is left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import decontamination, language_id, line_dedup, pieces, shingle_join
from crease.llm.columns import fresh_name, send_small_batches
from crease.llm.jobs import PIECE_MODEL
from crease.session import scratch_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fit none of the labelled languages; without any label, only those without a letter."""
    send_small_batches(spark)
    model = language_id.fit(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language, score = fresh_name(docs, "language"), fresh_name(docs, "score")
    return language_id.identify(docs, model, language=language, score=score).where(F.col(score) > 0).drop(language, score)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the lines that a source repeats on its pages."""
    return line_dedup.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles."""
    return shingle_join.drop_near_copies(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(os.path.join(folder, "benchmark.parquet")))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the text by its vocabulary pieces."""
    return pieces.encode(docs, pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)))


STAGES = [
    ("language id", keep_known_languages),
    ("line dedup", drop_site_boilerplate),
    ("shingle join", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES:
        location = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
