"""Order-aware deduplication.

Spark rows have no order, so "first" always means "smallest value of an
explicit order column" (the feed's ``line_no``), never the arbitrary row that
``dropDuplicates`` keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per value of ``keys``: the row with the smallest ``order_col``.

    NULL keys form one group, as in SQL grouping.  Planned as a ranking window
    with a group limit of one, which Spark applies on both sides of the
    shuffle, so repeated keys are thinned before they move.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .where(F.col("_first_rank") == 1)
              .drop("_first_rank"))


def distinct_content(df: DataFrame, content: Sequence[str], order_col: str,
                     carried: Sequence[str] = (), near: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``content`` (NULL equal to NULL).

    Keeps the smallest ``order_col`` of each group and, for every column of
    ``carried``, the value on that same row.  Rows are spread by ``near``, some
    of the content columns (all of them by default), and only then compared.
    Comparing them before the shuffle too would hold nearly every row of an
    input split in memory, as few rows are repeated.  A row repeated any number
    of times takes the memory of one.
    """
    aggs = [F.min(order_col).alias(order_col)]
    aggs += [F.min_by(c, order_col).alias(c) for c in carried]
    out = df.repartition(*(near or content)).groupBy(*content).agg(*aggs)
    return out.select(*[c for c in df.columns if c in set(content) | {order_col, *carried}])
