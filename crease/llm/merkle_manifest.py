"""A Merkle tree over a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf.  The leaves of a group stand in the order of their keys and
are hashed together three at a time, level by level, up to the group's digest;
the groups' digests, in the order of their names, are hashed the same way up to
the root.  Whoever knows the root can check a single row with its proof alone.

No leaf is sorted to find its place.  Keys are marked in bitmaps, cut into words
of 64 keys of which only those with a mark are stored, with a directory of how
many marks stand before each word; the place of a key is that number plus the
marks before it in its own word.  Places then deal the leaves to arrays of
``ARRAY`` slots, and each array reduces ``LEVELS`` levels at once, so a group of
any size takes few steps and its leaves are spread over many tasks.

Rows: a NULL in any column, the group included, is a value of its own.  A row
with a NULL key has no place: its results are NULL.  If several rows of a group
share a key, the one with the smallest leaf is part of the tree; all of them get
its proof, which therefore fails for those that differ from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.keys import rank_distinct
from crease.session import ensure_checkpoint_dir

RUN = 3
LEVELS = 7
ARRAY = RUN ** LEVELS
_NO_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf_digest(*columns: Column) -> Column:
    """The SHA-256 of a row: per column, the length of its text in bytes, a colon and the text; ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts))
                  .cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after).cast("binary"), 256))


def _slots(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Add ``slot``, the place of each key in its ``tree``, and ``n``, the leaves of the tree; and the largest ``n``."""
    leaves = leaves.withColumn("word", F.shiftright("key", 6))
    marks = (leaves.groupBy("tree", "word").agg(F.expr("bit_or(shiftleft(1L, CAST(key & 63 AS INT)))").alias("marks"))
             .withColumn("block", F.shiftright("word", 9)).checkpoint())
    blocks = marks.groupBy("tree", "block").agg(F.sum(F.bit_count("marks")).alias("own"))
    earlier = Window.partitionBy("tree").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("tree", "block", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("blocks_before"),
                           F.sum("own").over(Window.partitionBy("tree")).alias("n")).checkpoint()
    earlier = Window.partitionBy("tree", "block").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    directory = marks.join(blocks, ["tree", "block"]).select(
        "tree", "word", "marks", "n",
        (F.col("blocks_before") + F.coalesce(F.sum(F.bit_count("marks")).over(earlier), F.lit(0))).alias("before"))
    placed = leaves.join(directory, ["tree", "word"]).withColumn(
        "slot", F.expr("before + bit_count(marks & ~shiftleft(-1L, CAST(key & 63 AS INT)))"))
    return placed.drop("word", "marks", "before"), blocks.agg(F.max("n")).first()[0] or 0


def _climb(nodes: DataFrame, largest: int, above) -> DataFrame:
    """Add ``proof``, the steps from each node to the root, and what ``above`` adds to the top of each tree.

    ``nodes`` has the columns tree, slot, n (nodes of the tree, ``largest`` at most)
    and digest; any others are carried along and must have an order.
    """
    others = [c for c in nodes.columns if c not in ("tree", "slot", "n", "digest")]
    arrays = (nodes.groupBy("tree", F.expr(f"slot div {ARRAY}").alias("array"))
              .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("slot", "digest", *others))).alias("nodes"))
              .checkpoint())
    reduced = arrays.withColumn("level0", F.expr(
        "transform(filter(nodes, (x, i) -> i = 0 OR x.slot <> nodes[i - 1].slot), x -> x.digest)"))
    for k in range(LEVELS):
        reduced = reduced.withColumn(f"level{k + 1}", F.expr(f"""
            transform(sequence(0, CAST((size(level{k}) - 1) div {RUN} AS INT)),
                      j -> sha2(CAST(array_join(slice(level{k}, {RUN} * j + 1, {RUN}), '') AS BINARY), 256))"""))
    # A tree of n nodes has as many levels as there are powers of 3 below n.
    depth = f"size(filter(array({', '.join(str(RUN ** k) for k in range(LEVELS))}), p -> p < n))"
    tops = reduced.select("tree", F.col("array").alias("slot"), F.expr(f"(n - 1) div {ARRAY} + 1").alias("n"), F.expr(
        f"element_at(array({', '.join(f'level{k}[0]' for k in range(LEVELS + 1))}), {depth} + 1)").alias("digest"))
    over = _climb(tops, (largest - 1) // ARRAY + 1, above) if largest > ARRAY else above(tops)
    added = [c for c in over.columns if c not in ("tree", "slot", "digest", "proof")]

    def step(k: int) -> str:
        own = f"CAST(x.slot % {ARRAY} div {RUN ** k} AS INT)"
        return (f"named_struct('before', array_join(slice(level{k}, {own} - {own} % {RUN} + 1, {own} % {RUN}), ''), "
                f"'after', array_join(slice(level{k}, {own} + 2, {RUN - 1} - {own} % {RUN}), ''))")

    proven = reduced.join(over.select("tree", F.col("slot").alias("array"), F.col("proof").alias("rest"), *added),
                          ["tree", "array"])
    steps = f"concat(slice(array({', '.join(map(step, range(LEVELS)))}), 1, {depth}), rest)"
    return (proven.select("tree", *added, F.expr(
        f"explode(transform(nodes, x -> named_struct('node', x, 'proof', {steps})))").alias("leaf"))
        .select("tree", "leaf.node.slot", "leaf.node.digest", *(F.col(f"leaf.node.{c}") for c in others), "leaf.proof", *added))


def _join_trees(subroots: DataFrame) -> DataFrame:
    """Hash the tops of all trees together, in the order of their names."""
    ranked, n = rank_distinct(subroots.select("tree", "digest"), "tree", "rank")
    nodes = ranked.select(F.lit("").alias("tree"), (F.col("rank") - 1).cast("long").alias("slot"),
                          F.lit(n).cast("long").alias("n"), "digest", F.col("tree").alias("name"))
    top = lambda tops: tops.select("tree", "slot", F.expr(_NO_PROOF).alias("proof"), F.col("digest").alias("root"))
    return _climb(nodes, n, top).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("slot"), "proof",
                                        F.col("digest").alias("subroot"), "root")


def build_manifest(leaves: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf") -> DataFrame:
    """Add ``subroot`` (the group's digest), ``root`` and ``proof`` to rows with an integer key and a digest each.

    ``proof`` lists, from the leaf up, the digests that stand before and after the
    row's own node in its run.  Other columns are carried along and must have an order.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    given = F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("given")
    # A NULL group comes before all names, the empty one included.
    rows = leaves.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{leaf}`").alias("digest"), F.coalesce(
        F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"), given)
    placed, largest = _slots(rows.where("key IS NOT NULL"))
    proven = _climb(placed.drop("key"), largest, _join_trees).select("given.*", "subroot", "root", "proof")
    nothing = [F.lit(None).cast(proven.schema[c].dataType).alias(c) for c in ("subroot", "root", "proof")]
    return proven.unionByName(leaves.where(F.col(f"`{key}`").isNull()).select("*", *nothing))
