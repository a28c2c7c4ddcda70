"""Name-to-key lookups whose join strategy is chosen by a checked size.

A fact column such as ``batter`` is replaced by a surrogate key through a
left join with its dimension.  The fact side is huge and skewed (one batter
can be on a large share of all lines), so a shuffle on the name would put all
those lines into one task.

* Up to ``limit`` dimension rows (the caller knows the exact count), the
  dimension is broadcast and the fact is never shuffled.
* Beyond it, the join is a shuffle join with hot names split: names on at
  least ``hot_rows`` lines are found by a partial aggregate, each gets
  ``ceil(lines / hot_rows)`` salt values, the fact lines of a hot name are
  spread over its salts, and only the dimension rows of hot names are
  replicated once per salt.  No task receives more than about ``hot_rows``
  lines of one name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import ensure_checkpoint_dir

# Dimensions up to this many rows are broadcast to every task.
BROADCAST_ROWS = 2_000_000
# In the shuffle join, a name on this many lines or more is split.
HOT_ROWS = 1_000_000


def sized(dim: DataFrame, rows: int | None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when its known row count is within ``limit``."""
    if rows is not None and rows <= limit:
        return F.broadcast(dim)
    return dim


def _salted_join(df: DataFrame, side: DataFrame, hot_rows: int,
                 counted: DataFrame) -> DataFrame:
    """Left join of ``df._lk_value`` with ``side._lk_name``, hot names split over salts.

    Hot names are counted in ``counted._lk_value``, which may hold more lines
    than ``df`` (salting a name that turns out not to be hot costs nothing).
    """
    hot = (counted.where(F.col("_lk_value").isNotNull()).groupBy("_lk_value")
           .agg(F.count(F.lit(1)).alias("_lines"))
           .where(F.col("_lines") >= hot_rows)
           .select(F.col("_lk_value").alias("_hot"),
                   F.ceil(F.col("_lines") / F.lit(hot_rows)).cast("int").alias("_salts")))
    # The hot list is counted before it is broadcast; should it ever exceed
    # the broadcast limit it is joined by a shuffle on the name instead, which
    # is safe because it holds one row per name.
    ensure_checkpoint_dir(df.sparkSession)
    hot = hot.checkpoint(eager=True)
    hot = sized(hot, hot.count(), BROADCAST_ROWS)
    probe = (df.join(hot, F.col("_lk_value") == F.col("_hot"), "left")
               .withColumn("_salt", F.when(
                   F.col("_salts").isNotNull(),
                   F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_salts")))
                   .otherwise(F.lit(0)))
               .drop("_hot", "_salts"))
    build = (side.join(hot, F.col("_lk_name") == F.col("_hot"), "left")
                 .withColumn("_salt_b", F.explode(F.when(
                     F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1))
                     .otherwise(F.array(F.lit(0)))))
                 .drop("_hot", "_salts"))
    return (probe.join(build, (F.col("_lk_value") == F.col("_lk_name"))
                       & (F.col("_salt") == F.col("_salt_b")), "left")
                 .drop("_salt", "_salt_b"))


def lookup_key(df: DataFrame, column: str | Column, dim: DataFrame, dim_name: str,
               dim_key: str, out_col: str, dim_rows: int | None = None,
               limit: int = BROADCAST_ROWS, hot_rows: int = HOT_ROWS,
               hot_source: DataFrame | None = None) -> DataFrame:
    """Add ``out_col`` = ``dim_key`` of the dimension row whose ``dim_name``
    equals ``column`` exactly; NULL when there is none.  Every row of ``df``
    stays, and ``dim_name`` must be unique in ``dim``.

    ``hot_source`` is a cheaper frame holding ``column`` on at least the lines
    of ``df`` (for example the feed before deduplication); hot names are
    counted there instead of recomputing ``df``.
    """
    value = F.col(column) if isinstance(column, str) else column
    # Grouping on the name states its uniqueness to the optimizer, which then
    # drops the whole lookup from any query that never reads ``out_col``.
    side = (dim.groupBy(F.col(dim_name).alias("_lk_name"))
               .agg(F.min(dim_key).alias(out_col)))
    probe = df.withColumn("_lk_value", value)
    if dim_rows is not None and dim_rows <= limit:
        joined = probe.join(F.broadcast(side), F.col("_lk_value") == F.col("_lk_name"), "left")
    else:
        counted = (hot_source if hot_source is not None else df).select(value.alias("_lk_value"))
        joined = _salted_join(probe, side, hot_rows, counted)
    return joined.drop("_lk_value", "_lk_name")
