"""Find benchmark items inside documents.

Every window of a document that is as long as an item and shares a run of
words with it gets a SimHash fingerprint of its words.  A multi-index over
blocks of the fingerprints then finds every item within a Hamming radius, and
the weighted similarity of the five-word shingles decides.

The index is complete: if two fingerprints differ in at most ``RADIUS`` of 64
bits, one of the four 16-bit blocks differs in at most ``RADIUS // 4``, and the
items are listed under all blocks that near.

A window without any shingle of an item has similarity 0, so windows are only
placed where a shingle occurs, at the start that lines it up with the item.

Rows: NULL and short texts, and NULL items or items under five words, match
nothing.  Repeated rows and repeated items give the same match once.  Case and
punctuation are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.columns import without_keys
from crease.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16
BROADCAST_ROWS = 1_000_000


def _tokens(text: str) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(tokens: str, width: int) -> Column:
    """The hash of every run of ``width`` tokens, in order."""
    run = ", ".join(f"t[i + {k}]" for k in range(width))
    return F.expr(f"transform(array({tokens}), t -> IF(size(t) < {width}, array(), "
                  f"transform(sequence(0, size(t) - {width}), i -> xxhash64({run}))))[0]")


def _fingerprint(tokens: str) -> Column:
    """64-bit SimHash of an array of words, each weighted by how often it occurs.

    Bit b is set if it is set in more than half of the word hashes.  Four bits
    are counted at a time in the 16-bit lanes of one long.
    """
    lanes = (f"transform(sequence(0, 15), k -> aggregate(transform({tokens}, w -> xxhash64(w)), 0L, "
             f"(a, h) -> a + (shiftrightunsigned(h, k) & 281479271743489L)))")
    bits = (f"transform(sequence(0, 63), b -> IF(2 * (shiftrightunsigned(lanes[b % 16], 16 * (b DIV 16)) & 65535L) "
            f"> size({tokens}), shiftleft(1L, CAST(b AS INT)), 0L))")
    return F.expr(f"transform(array({lanes}), lanes -> aggregate({bits}, 0L, (a, x) -> a | x))[0]")


def _block(fingerprint: str, block: str) -> str:
    return f"(shiftrightunsigned({fingerprint}, {BLOCK_BITS} * {block}) & {(1 << BLOCK_BITS) - 1}L)"


def _counted(shingles: str) -> Column:
    """Shingles with a running number per repetition, so that set sizes are weighted sums."""
    return F.expr(f"transform(array(sort_array({shingles})), s -> "
                  f"transform(s, (x, i) -> xxhash64(x, i - array_position(s, x))))[0]")


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Mark a frame for broadcast if it has few enough rows."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def find_leaks(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id",
               text: str = "text", item_text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of document and item with the best similarity and the first word of that window."""
    ensure_checkpoint_dir(docs.sparkSession)
    known = (items.select(F.col(item_key).alias("item"), _tokens(item_text).alias("words"))
             .where(F.size("words") >= SHINGLE_WORDS).distinct()
             .withColumns({"shingles": _shingles("words", SHINGLE_WORDS), "print": _fingerprint("words")})
             .withColumns({"size": F.size("words"), "counted": _counted("shingles")})
             .drop("words").checkpoint())
    n_items, n_shingles = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("shingles")), F.lit(0))).first()

    places = (known.select("size", F.posexplode("shingles").alias("offset", "shingle")).distinct())
    # Shingles leave their text behind: carrying it along would copy a long text once per word.
    # posexplode_outer keeps the optimiser from testing for empty arrays first, which would
    # cut every text into shingles twice; the join drops the empty ones.
    texts = docs.select(F.col(doc_key).alias("doc"), F.xxhash64(doc_key, text).alias("row"),
                        _tokens(text).alias("words"))
    starts = (texts.select("row", F.posexplode_outer(_shingles("words", SHINGLE_WORDS)).alias("at", "shingle"))
              .join(_small(places, n_shingles), "shingle")
              .select("row", F.struct(F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "size")
                      .alias("place"))
              .groupBy("row").agg(F.collect_set("place").alias("places")).checkpoint())
    cut = F.expr("transform(places, p -> named_struct('start', p.start, 'window', slice(words, p.start + 1, p.size)))")
    windows = (texts.join(_small(starts, starts.count()), "row")
               .select("doc", F.explode_outer(cut).alias("w")).select("doc", "w.start", "w.window").distinct())

    flips = F.array(*(F.lit(x).cast("long") for x in range(1 << BLOCK_BITS) if x.bit_count() <= RADIUS // BLOCKS))
    listed = (known.select("item", "print", F.explode(F.expr(f"sequence(0, {BLOCKS - 1})")).alias("block"))
              .withColumn("flip", F.explode(flips))
              .select("item", "print", "block", F.expr(f"{_block('print', 'block')} ^ flip").alias("value")))
    prints = windows.withColumn("window_print", _fingerprint("window"))
    blocks = F.array(*(F.struct(F.lit(b).alias("block"), F.expr(_block("window_print", str(b))).alias("value"))
                       for b in range(BLOCKS)))
    candidates = (prints.withColumn("b", F.explode(blocks))
                  .select("doc", "start", "window", "window_print", "b.block", "b.value")
                  .join(_small(listed, n_items * BLOCKS * 700), ["block", "value"])
                  .where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("print"))) <= RADIUS)
                  .select("doc", "start", "window", "item").distinct())

    verified = (candidates.withColumn("own", _shingles("window", SHINGLE_WORDS))
                .withColumn("own", _counted("own"))
                .join(_small(known.select("item", "counted"), n_shingles), "item")
                .withColumn("similarity", F.size(F.array_intersect("own", "counted"))
                            / F.size(F.array_union("own", "counted")))
                .where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back")))
    return (verified.groupBy("doc", "item").agg(best.alias("best"))
            .select(F.col("doc").alias(doc_key), F.col("item").alias(item_key),
                    F.col("best.similarity").alias("similarity"), (-F.col("best.back")).alias("first_word")))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark item; rows without a key stay."""
    return without_keys(docs, find_leaks(docs, items, key, text=text), key)
