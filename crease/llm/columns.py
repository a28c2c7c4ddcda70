"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import ensure_checkpoint_dir

BROADCAST_KEYS = 1_000_000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000

WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, _UPPER, _UPPER.lower())


def in_fold(key: Column, folds: int) -> Column:
    """Whether a row falls in fold 0 of ``folds``, decided by the CRC-32 of its key as text.

    A NULL key counts as the empty string.
    """
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds == 0


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not use yet, whatever the case."""
    taken = {c.lower() for c in df.columns}
    name = f"_{stem}"
    while name.lower() in taken:
        name += "_"
    return name


def send_small_batches(spark: SparkSession) -> None:
    """Let Python tasks take texts in batches of ``TEXTS_PER_BATCH`` at most, unless the session has a smaller limit.

    A batch is held in memory several times over, in the JVM and in Python.
    """
    if not 0 < int(spark.conf.get(_BATCH_ROWS)) <= TEXTS_PER_BATCH:
        spark.conf.set(_BATCH_ROWS, TEXTS_PER_BATCH)


def without_keys(docs: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``docs`` without the rows whose key is in ``keys``; rows with a NULL key stay.

    The keys are stored and counted first: few enough are broadcast, which spares
    the texts a shuffle.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = keys.select(key).distinct().checkpoint()
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return docs.join(keys, key, "left_anti").select(*docs.columns)
