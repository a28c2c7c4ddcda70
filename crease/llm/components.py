"""Connected components of a graph whose links never leave the cluster.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to the smallest node it knows, then its smaller ones are.  Each round
about halves the distances, so long chains take few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import ensure_checkpoint_dir


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every node to the smallest node it knows."""
    both = links.union(links.select("b", "a")).toDF("a", "b") if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = both.join(low, "a")
    if larger:
        joined = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        joined = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
    return joined.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of the pairs in ``links``.

    Links of a node to itself and NULLs are ignored; nodes with no other link are not returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        links = _to_smallest(_to_smallest(links, larger=True), larger=False).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.toDF("node", "component")
        before = state
