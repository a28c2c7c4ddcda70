"""Gap-free numbering at scale: surrogate keys and load-order row ids.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single task.  That is fine for a dimension of a few thousand names, but not
for a dimension that grows with the data nor for the fact table.  Both
numberings here split the ordering key into ordered ranges, count each range,
take running totals of the counts and add a ``row_number`` inside the range,
so every task sorts only its own range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.session import ensure_checkpoint_dir

# Dimensions up to this many distinct names are numbered in one task; beyond
# it the names are range-partitioned first.
SINGLE_TASK_NAMES = 2_000_000


def rank_distinct(names: DataFrame, name_col: str, key_col: str,
                  single_task_limit: int = SINGLE_TASK_NAMES,
                  num_ranges: int | None = None,
                  materialize: bool = True,
                  rows_bound: int | None = None) -> tuple[DataFrame, int]:
    """Number the rows of ``names`` 1..n in ascending code-point order of ``name_col``.

    ``names`` must already hold one row per distinct name; other columns are
    carried along.  Returns the numbered frame and its row count, which
    callers use to size later joins.  Small inputs are numbered by one
    window; larger ones are split into sorted ranges whose boundaries are
    fixed by a checkpoint, so a recomputed task sees the same split as its
    neighbours.

    A caller that already knows an upper bound on the number of names passes
    it as ``rows_bound``; when it is within ``single_task_limit`` no count is
    run and the bound is returned in place of the exact count.
    """
    if rows_bound is not None and rows_bound <= single_task_limit:
        w = Window.orderBy(F.col(name_col).asc())
        return names.withColumn(key_col, F.row_number().over(w).cast("int")), rows_bound
    ensure_checkpoint_dir(names.sparkSession)
    if materialize:
        # The distinct names are materialised once, so that counting them, the
        # ranking and every later lookup read this small snapshot instead of
        # re-deriving it from the feeds.  Callers whose input is already such
        # a snapshot pass ``materialize=False``.
        names = names.checkpoint(eager=True)
    n_names = names.count()
    if n_names <= single_task_limit:
        w = Window.orderBy(F.col(name_col).asc())
        return names.withColumn(key_col, F.row_number().over(w).cast("int")), n_names

    spark = names.sparkSession
    if num_ranges is None:
        num_ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                         n_names // single_task_limit + 1)
    # The range split samples the data, so it is materialised once: every task
    # that numbers a range, and any retry of it, sees the same boundaries.
    ranged = (names.repartitionByRange(num_ranges, F.col(name_col).asc())
                   .withColumn("_range", F.spark_partition_id())
                   .checkpoint(eager=True))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(F.col(name_col).asc())
    # offsets has one row per range (at most num_ranges), so it is broadcast.
    keyed = (ranged.join(F.broadcast(offsets), "_range")
                   .withColumn(key_col, (F.col("_offset") + F.row_number().over(within)).cast("int"))
                   .drop("_range", "_offset"))
    return keyed, n_names


# Fact rows are numbered in buckets of 2**16 consecutive order values.
BUCKET_BITS = 16


def sequential_ids(df: DataFrame, order_col: str, id_col: str = "id", bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``id_col`` = 1..n in ascending ``order_col`` (unique, non-NULL integers).

    The bucket of a row is a function of its order value alone, so no sampling
    is involved and a re-run gives the same ids.  A bucket holds at most
    2**``bucket_bits`` rows, whatever the range of the values, and is numbered
    by one task.
    """
    bucketed = df.withColumn("_bucket", F.shiftright(order_col, bucket_bits))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(order_col).asc())
    # A left join on the unique bucket key: when a query never reads the id,
    # the optimizer can drop the numbering altogether.  The offsets grow with
    # the rows, so whether they are broadcast is left to adaptive execution.
    return (bucketed.join(offsets, "_bucket", "left")
                    .withColumn(id_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
                    .drop("_bucket", "_offset"))
