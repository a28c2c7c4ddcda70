"""Join documents whose sets of word n-grams have a high Jaccard similarity.

If two sets are similar enough, their first few shingles under any fixed order
overlap.  Candidates must therefore share such a prefix shingle under every one
of several orders; all orders put rare shingles first and differ in how they
break ties.  Only candidates that pass all orders are compared in full.

Each set also has a parity sketch: every shingle flips one of ``SKETCH_BITS``
bits, so two sets differ in at least as many shingles as their sketches differ in
bits.  Pairs that differ in too many are dropped before anything is read again.

Texts with the same set form one class, which is compared once.  Inside large
groups of near copies most pairs would only confirm what is known, so classes
are first compared with one partner per shared shingle, the one with the fewest
rare shingles, as an original has among its edited copies; after that only pairs
from different components remain to be compared, all of them.

Rows: NULL and blank texts have no shingles and are linked with nothing.  A
text shorter than one shingle is a single shingle of its own.  NULL keys take
part but never name a component.  Repeated rows are linked with each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm import bloom
from crease.llm.columns import without_keys
from crease.llm.components import connected_components
from crease.llm.word_hashes import Words, hashed_words, mix, windows
from crease.session import ensure_checkpoint_dir, remove_own_folder, scratch_dir

# Shared counters that estimate how common a shingle is; only the orders rest on them,
# so crowding costs candidates, never links.
COUNTERS = 1 << 21
COUNTER_BLOCK = 1 << 13
MAX_FILTER_BYTES = 32 << 20
SKETCH_BITS = 2048
# Rows that meet by shingle carry their sketch folded to this size.
FOLDED_BITS = 512
_SKETCH_SEED = np.uint64(0x082EFA98EC4E6C89)
_SEEDS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344), np.uint64(0xA4093822299F31D0))
_ORDERS = [f"prefix{i}" for i in range(len(_SEEDS))]
# The first order finds candidates among all texts.  The others only test given pairs, for
# which half of a hash is enough: a chance match costs one comparison.
_KINDS = [np.int64, *(np.int32 for _ in _SEEDS[1:])]


def _sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a chunk, by text, and the bounds of each text's run."""
    shingles, texts = windows(words, width)
    n_words = np.diff(words.bounds)
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            more = n_words[short] > k
            whole[more] = mix(whole[more] * np.uint64(31) + words.hashes[words.bounds[short[more]] + k])
        shingles, texts = np.concatenate([shingles, whole]), np.concatenate([texts, short])
    order = np.lexsort((shingles, texts))
    shingles, texts = shingles[order], texts[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (texts[1:] != texts[:-1])
    shingles, texts = shingles[new], texts[new]
    return shingles, np.searchsorted(texts, np.arange(len(n_words) + 1))


def _classes(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For every set, a hash that equal sets share; NULL for an empty one."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles ^ _SEEDS[0]))))
    size = np.diff(bounds)
    return pa.array(mix(total[bounds[1:]] - total[bounds[:-1]] + size.astype(np.uint64)).view(np.int64), mask=size == 0)


def _lists(values: np.ndarray, bounds: np.ndarray, kind: type = np.int64) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64).astype(kind)))


def _commonness(texts: DataFrame, width: int) -> np.ndarray:
    """For every counter, the logarithm of how many texts hold one of its shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for words in hashed_words(batch.column(0)):
                shingles, _ = _sets(words, width)
                np.add(counters, np.bincount((shingles & np.uint64(COUNTERS - 1)).astype(np.int64),
                                             minlength=COUNTERS), out=counters, casting="unsafe")
        # Nearly all counts of one task are small, so they take a few bits each.
        blocks = [zlib.compress(b.tobytes(), 1) for b in counters.reshape(-1, COUNTER_BLOCK)] if counters.any() else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())],
                                         names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(zlib.decompress(counts.as_buffer()), np.int32)
                sums[block] = sums.get(block, 0) + own.astype(np.int64)
        levels = [(4 * np.log2(1 + s)).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())],
                                         names=["block", "levels"])

    rows = (texts.mapInArrow(count, "block int, counts binary").repartition("block")
            .mapInArrow(add, "block int, levels binary").toArrow())
    out = np.zeros(COUNTERS, np.uint8)
    for block, levels in zip(rows["block"].to_pylist(), rows["levels"].to_pylist()):
        out[block * COUNTER_BLOCK:(block + 1) * COUNTER_BLOCK] = np.frombuffer(levels, np.uint8)
    return out


def _prefixes(shingles: np.ndarray, bounds: np.ndarray, level: np.ndarray, seed: np.uint64,
              percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each set that an equal enough set cannot all lack, under one order."""
    size = np.diff(bounds)
    texts = np.repeat(np.arange(len(size)), size)
    rank = (level[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (
        mix(shingles ^ seed) >> np.uint64(8))
    ordered = shingles[np.lexsort((rank, texts))]
    length = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
    inside = np.arange(len(shingles)) - np.repeat(bounds[:-1], size) < np.repeat(length, size)
    return ordered[inside], np.concatenate(([0], np.cumsum(length)))


def _sketches(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For every set, one bit per slot: whether an odd number of its shingles falls there."""
    words = SKETCH_BITS // 64
    slot = mix(shingles ^ _SKETCH_SEED) & np.uint64(SKETCH_BITS - 1)
    bits = np.zeros((len(bounds) - 1) * words, np.uint64)
    place = np.repeat(np.arange(len(bounds) - 1) * words, np.diff(bounds)) + (slot >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(bits, place, np.uint64(1) << (slot & np.uint64(63)))
    return _lists(bits, np.arange(len(bounds)) * words)


def _may_be_similar(percent: int, sketch_bits: int = SKETCH_BITS) -> str:
    """Whether sets of ``n`` and ``m`` shingles with the sketches ``bits`` and ``other_bits`` can be similar enough."""
    differing = " + ".join(f"bit_count(bits[{i}] ^ other_bits[{i}])" for i in range(sketch_bits // 64))
    return f"{100 + percent} * ({differing}) <= {100 - percent} * (n + m)"


def _folded() -> str:
    """The sketch ``bits`` with its parts laid over each other; a shingle still flips one bit."""
    parts = " ^ ".join(f"bits[i + {first}]" for first in range(0, SKETCH_BITS // 64, FOLDED_BITS // 64))
    return f"transform(sequence(0, {FOLDED_BITS // 64 - 1}), i -> {parts})"


def _shared_postings(signed: DataFrame) -> DataFrame:
    """The prefix shingles under the first order that several classes hold: one row per class and shingle.

    ``at`` is the shingle's place in the prefix and ``partner`` the class where it comes first.
    Most shingles belong to a single class; a Bloom filter of the shared ones drops
    them where they are read, so they are shuffled once and without their class's data.
    """
    spark = signed.sparkSession
    shared = (signed.select("class", F.posexplode(_ORDERS[0]).alias("at", "shingle")).groupBy("shingle")
              .agg(F.min("class").alias("low"), F.max("class").alias("high"),
                   F.min_by("class", F.expr("shiftleft(CAST(at AS long), 32) + (class & 4294967295)")).alias("partner"))
              .where("low < high").select("shingle", "partner").checkpoint())
    wanted = spark.sparkContext.broadcast(bloom.build(shared.select("shingle"), MAX_FILTER_BYTES))

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column(2).offsets.to_numpy()
            size = np.diff(starts)
            shingles = batch.column(2).flatten().to_numpy()
            at = np.arange(len(shingles)) - np.repeat(starts[:-1] - starts[0], size)
            found = wanted.value.contains(shingles)
            rows = pa.array(np.repeat(np.arange(len(size)), size)[found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at[found].astype(np.int32)),
                 pa.array(shingles[found])], names=["class", "n", "at", "shingle"])

    return (signed.select("class", "n", _ORDERS[0]).where("class IS NOT NULL")
            .mapInArrow(unfold, "class long, n long, at int, shingle long")
            .join(shared, "shingle").distinct().checkpoint())


def _pass_sketches(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sketches do not differ too much.

    Both joins read the classes in exactly the same way, filter and columns
    included, which lets them share one shuffle.
    """
    sketched = (classes.where("class IS NOT NULL AND n IS NOT NULL AND bits IS NOT NULL")
                .select("class", F.struct("n", "bits").alias("sketch")))
    return (pairs.join(sketched.toDF("a", "left"), "a").join(sketched.toDF("b", "right"), "b")
            .select("a", "b", "left.n", "left.bits", F.col("right.n").alias("m"), F.col("right.bits").alias("other_bits"))
            .where(_may_be_similar(percent)).select("a", "b"))


def _pass_all_orders(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Of the candidate pairs ``a``, ``b`` under the first order, those that also share a shingle under the others.

    Pairs whose sketches differ too much are dropped first.
    """
    pairs = _pass_sketches(pairs, classes, percent)
    for order in _ORDERS[1:]:
        of = classes.select("class", order)
        pairs = (pairs.join(of.toDF("a", "left"), "a").join(of.toDF("b", "right"), "b")
                 .where(F.arrays_overlap("left", "right")).select("a", "b"))
    return pairs.checkpoint()


def _similar_pairs(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Of the candidate pairs, those similar enough, by their full sets.

    Only the texts of classes in a pair are cut into sets again.  A Bloom filter
    picks them out of the table where it is read, so other texts are not moved.
    A set tells its own class, so it is moved once, to where the copies of its class meet.
    """
    spark = pairs.sparkSession
    needed = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    chosen = classes.join(needed, "class", "left_semi").select("row_hash").checkpoint()
    wanted = spark.sparkContext.broadcast(bloom.build(chosen, MAX_FILTER_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value.contains(batch.column(0).to_numpy())))
            for words in hashed_words(batch.column(1)):
                shingles, bounds = _sets(words, width)
                yield pa.RecordBatch.from_arrays(
                    [_classes(shingles, bounds), _lists(shingles, bounds)], names=["class", "shingles"])

    sets_at = scratch_dir(spark, "shingle-sets")
    texts.mapInArrow(cut, "class long, shingles array<long>").dropDuplicates(["class"]).write.parquet(sets_at)
    sets = spark.read.parquet(sets_at).select("class", "shingles")
    common = F.size(F.array_intersect("left", "right"))
    similar = (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
               .where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")
               .checkpoint())
    remove_own_folder(spark, sets_at)
    return similar


def link_components(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                    percent: int = 90) -> DataFrame:
    """Per row of ``docs``: key, ``n_shingles`` and ``component_id``.

    Two rows are linked when 100 x (shared shingles) >= ``percent`` x (all their
    shingles); a component is named by the smallest key that links lead to.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    level = spark.sparkContext.broadcast(_commonness(docs.select(F.col(text).cast("binary")), width))
    source = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(text)).alias("row_hash"),
                         F.col(text).cast("binary").alias("text"))
    fields = [T.StructField("key", docs.schema[key].dataType), T.StructField("row_hash", T.LongType()),
              T.StructField("n", T.LongType()), T.StructField("class", T.LongType()),
              T.StructField("bits", T.ArrayType(T.LongType())),
              *(T.StructField(name, T.ArrayType(T.LongType() if kind is np.int64 else T.IntegerType()))
                for name, kind in zip(_ORDERS, _KINDS))]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(2)):
                shingles, bounds = _sets(words, width)
                rows = batch.slice(words.first, len(bounds) - 1)
                prefixes = [_lists(*_prefixes(shingles, bounds, level.value, seed, percent), kind)
                            for seed, kind in zip(_SEEDS, _KINDS)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(np.diff(bounds), pa.int64()), _classes(shingles, bounds),
                     _sketches(shingles, bounds), *prefixes], names=[f.name for f in fields])

    signed_at = scratch_dir(spark, "shingle-prefixes")
    source.mapInArrow(sign, T.StructType(fields)).write.parquet(signed_at)
    signed = spark.read.parquet(signed_at)

    postings = _shared_postings(signed)

    # One row stands for each class that shares a shingle.
    classes_at = scratch_dir(spark, "shingle-classes")
    (signed.join(postings.select("class").distinct(), "class", "left_semi")
     .select("class", "n", "row_hash", "bits", *_ORDERS[1:]).dropDuplicates(["class"]).write.parquet(classes_at))
    classes = spark.read.parquet(classes_at)
    texts = source.select("row_hash", "text")

    one_each = postings.where("class <> partner").select(
        F.least("class", "partner").alias("a"), F.greatest("class", "partner").alias("b")).distinct()
    links = _similar_pairs(_pass_all_orders(one_each, classes, percent), classes, texts, width, percent)
    known = connected_components(links)

    grouped = (postings.select("shingle", "class", "at").join(known.withColumnRenamed("node", "class"), "class", "left")
               .select("shingle", "class", "at", F.coalesce("component", "class").alias("component")))
    open_shingles = (grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                     .where("low < high").select("shingle", "low"))
    grouped = grouped.join(open_shingles, "shingle").join(
        classes.select("class", "n", F.expr(_folded()).alias("bits")), "class").select(
        "shingle", "class", "n", "at", "component", "bits", "low").checkpoint()
    # A component is named by its smallest class, so the lowest name tends to be that of the
    # largest one.  Its members are only met by others, never by each other.
    left = grouped.where("component <> low").toDF("shingle", "a", "n", "at", "own", "bits", "low")
    right = grouped.drop("low").toDF("shingle", "b", "m", "pos", "other", "other_bits")
    # At the first shingle that two sets share, whatever stands before it in either set is
    # missing from the other, which bounds what they can have in common.
    rest = (left.join(right, "shingle")
            .where(f"own <> other AND (other = low OR a < b)"
                   f" AND {100 + percent} * least(n - at, m - pos) >= {percent} * (n + m)"
                   f" AND {_may_be_similar(percent, FOLDED_BITS)}")
            .select("a", "b").distinct())
    more = _similar_pairs(_pass_all_orders(rest, classes, percent), classes, texts, width, percent)
    found = connected_components(links.union(more)).withColumnRenamed("node", "class")
    remove_own_folder(spark, classes_at)

    rows = (signed.select("key", "n", "class").join(found, "class", "left")
            .select("key", "n", F.coalesce("component", "class").alias("group")))
    names = rows.where("group IS NOT NULL").groupBy("group").agg(F.min("key").alias("smallest"))
    return rows.join(names, "group", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("smallest", "key").alias("component_id"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each component, the one with the smallest key.

    Rows that share a key are one document and stay or go together.
    """
    found = link_components(docs, key, text, width, percent)
    return without_keys(docs, found.where(F.col(key) != F.col("component_id")), key)
