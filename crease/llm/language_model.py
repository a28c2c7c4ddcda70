"""Score texts with a bigram model whose counts live in a Bloom filter.

A count is rounded down to a power of two and stored as one filter entry per
power reached; asking for growing powers until one is missing gives it back.
It holds every bigram and every word that is not among the frequent ones, which
have exact counts that every worker knows.

The filter grows with the training text.  It stays in segments that no worker
holds together: chunks of texts send each segment the hashes that fall in it,
and get the powers back.

Next to the model's score stands a baseline from exact word counts.  Rare words
take part in it through a join, so no worker needs the whole vocabulary.

Every text ends with an end token, which also precedes the first word.  Rows: a
NULL text is an empty one, with the end token alone.  Without training rows all
words are unknown.  Repeated rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm import bloom
from crease.llm.word_hashes import Words, hashed_words, mix
from crease.session import remove_own_folder, scratch_dir, write_and_free

FREQUENT_WORDS = 1 << 19
SEGMENT_BITS = 1 << 24
SMOOTHING = 0.1
# Share of a bigram's own evidence, reached as its first word becomes frequent.
BIGRAM_WEIGHT, CONTEXT_DAMPING = 0.5, 2.0
MEAN_IN_POWER = 2 * np.log(2)  # of counts between one power of two and the next, relative to the lower one
# The count that a number of powers found in the filter stands for.
_ESTIMATES = np.concatenate(([0.0, 1.0], MEAN_IN_POWER * 2.0 ** np.arange(1, 255)))
_FLUSH = 1 << 22
_END = np.uint64(0x452821E638D01377)
_PAIR = np.uint64(0xBE5466CF34E90C6D)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a chunk, each text closed by the end token, and where each text starts."""
    tokens = np.insert(words.hashes, words.bounds[1:], _END)
    return tokens, words.bounds[:-1] + np.arange(len(words.bounds) - 1)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it."""
    before = np.concatenate(([_END], tokens[:-1]))
    return mix(mix(before + _PAIR) + tokens)


def count_grams(texts: DataFrame) -> DataFrame:
    """``words`` (1 or 2), ``gram`` and ``n`` for every word and bigram of a one-column table of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {1: [], 2: []}

        def flush() -> Iterator[pa.RecordBatch]:
            for order, parts in held.items():
                if parts:
                    grams, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(grams), order, np.int8)), pa.array(grams.view(np.int64)), pa.array(n)],
                        names=["words", "gram", "n"])
                    parts.clear()

        waiting = 0
        for batch in batches:
            for words in hashed_words(batch.column(0)):
                tokens, _ = _tokens(words)
                held[1].append(tokens)
                held[2].append(_pairs(tokens))
                waiting += len(tokens)
                if waiting >= _FLUSH:
                    yield from flush()
                    waiting = 0
        yield from flush()

    # Counts arrive summed per task; dealing them out first spares a second map-side sum.
    return (texts.mapInArrow(count, "words byte, gram long, n long")
            .repartition("gram").groupBy("gram", "words").agg(F.sum("n").alias("n")))


_FILTER = "segment int, bits binary"


@dataclass
class LanguageModel:
    """``frequent`` (sorted hashes) with exact ``counts``, where the filter for the rest is, and the totals."""

    frequent: np.ndarray
    counts: np.ndarray
    rest_at: str
    segments: int
    tokens: int
    distinct: int

    @property
    def mass(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct + 1)

    def exact(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the frequent words, and which tokens are such words."""
        if not len(self.frequent):
            return np.zeros(len(tokens)), np.zeros(len(tokens), bool)
        place = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
        known = self.frequent[place] == tokens
        return np.where(known, self.counts[place], 0), known

    def sought(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes, sorted, that the filter is asked for, and where the rare words and then all pairs are in them."""
        rare = tokens[~self.exact(tokens)[1]]
        return np.unique(np.concatenate((rare, _pairs(tokens))), return_inverse=True)

    def log10_probabilities(self, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Of each token after the one before it, from the counts of the single tokens and of the ``pairs``."""
        context = np.concatenate(([self.exact(_END[None])[0][0]], counts[:-1]))
        pairs = np.minimum(pairs, context)
        weight = BIGRAM_WEIGHT * context / (context + CONTEXT_DAMPING)
        single = (counts + SMOOTHING) / self.mass
        return np.log10(weight * pairs / np.maximum(context, 1) + (1 - weight) * single)


def _entry(grams: np.ndarray, power: int) -> np.ndarray:
    return grams + np.uint64((power * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)


def _by_segment(grams: np.ndarray, segments: int) -> Iterator[tuple[int, slice]]:
    """The segments that sorted hashes fall in, each with its range of them."""
    numbers = ((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(numbers.astype(np.int64), prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(grams)]):
        yield int(numbers[a]), slice(a, b)


def _hashes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _store_filter(grams: DataFrame, segments: int, location: str) -> None:
    """Write the filter of ``gram`` and its highest ``power``, one row per segment."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            keys, powers = table["gram"].to_numpy().view(np.uint64), table["power"].to_numpy()
            order = np.argsort(keys)
            keys, powers = keys[order], powers[order].astype(np.uint8)
            parts = list(_by_segment(keys, segments))
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in parts], pa.int32()), pa.array([keys[at].tobytes() for _, at in parts], pa.binary()),
                 pa.array([powers[at].tobytes() for _, at in parts], pa.binary())], names=["segment", "grams", "powers"])
            held.clear()

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= _FLUSH:
                yield from flush()
        if held:
            yield from flush()

    def fill(table: pa.Table) -> pa.Table:
        keys, powers = _hashes(table["grams"]), np.frombuffer(b"".join(table["powers"].to_pylist()), np.uint8)
        # Entry p of a gram stands for a count of 2**p or more.
        entries = (_entry(keys[powers >= p], p) for p in range(int(powers.max()) + 1))
        bits = bloom.BloomFilter.of(entries, SEGMENT_BITS).packed.tobytes()
        return pa.table({"segment": table["segment"][:1], "bits": pa.array([bits], pa.binary())})

    write_and_free(grams.mapInArrow(deal, "segment int, grams binary, powers binary")
                   .groupBy("segment").applyInArrow(fill, _FILTER), location)


def fit(texts: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """The model of a one-column table of texts, and the stored table of its exact word counts."""
    spark = texts.sparkSession
    location = scratch_dir(spark, "gram-counts")
    write_and_free(count_grams(texts), location, "words")
    grams = spark.read.schema("gram long, n long, words int").parquet(location)
    words = grams.where("words = 1").select("gram", "n")

    # The lowest eighth of a power of two from which on few enough words are frequent.
    steps = words.groupBy(F.floor(8 * F.log2("n")).alias("step")).agg(
        F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("tokens")).orderBy(F.desc("step")).collect()
    frequent, least = 0, None
    for row in steps:
        frequent += row.distinct
        if frequent > FREQUENT_WORDS:
            break
        least = row.step
    is_frequent = F.lit(False) if least is None else F.floor(8 * F.log2("n")) >= least
    top = words.where(is_frequent).toArrow()
    hashes, counts = top["gram"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(hashes)

    stored = grams.where((F.col("words") == 2) | ~is_frequent)
    stored = stored.select("gram", F.floor(F.log2("n")).cast("int").alias("power"))
    entries = stored.agg(F.sum(F.col("power") + 1)).first()[0] or 0
    segments = entries * bloom.BITS_PER_KEY // SEGMENT_BITS + 1
    rest_at = scratch_dir(spark, "gram-filter")
    _store_filter(stored, segments, rest_at)
    remove_own_folder(spark, f"{location}/words=2")
    return LanguageModel(hashes[order], counts[order], rest_at, segments, sum(r.tokens for r in steps),
                         sum(r.distinct for r in steps)), words


def score(docs: DataFrame, model: LanguageModel, word_counts: DataFrame, key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, ``n_tokens``, ``n_known``, ``base_score`` and ``score``."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    key_type = docs.schema[key].dataType
    chunk_schema = T.StructType([
        T.StructField("keys", T.ArrayType(key_type)), T.StructField("starts", T.BinaryType()),
        T.StructField("tokens", T.BinaryType())])
    schema = T.StructType([
        T.StructField("key", key_type), T.StructField("n_tokens", T.LongType()),
        T.StructField("known", T.LongType()), T.StructField("base", T.DoubleType()),
        T.StructField("score", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                tokens, starts = _tokens(words)
                keys = batch.column(0).slice(words.first, len(starts))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                     pa.array([starts.astype(np.int64).tobytes()]), pa.array([tokens.tobytes()])],
                    names=chunk_schema.names)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, tokens in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, _ = shared.value.sought(np.frombuffer(tokens.as_buffer(), np.uint64))
                parts = list(_by_segment(grams, shared.value.segments))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n for n, _ in parts], pa.int32()), pa.array([chunk] * len(parts), pa.int64()),
                     pa.array([grams[at].tobytes() for _, at in parts], pa.binary())], names=["segment", "chunk", "grams"])

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        grams = _hashes(asked["grams"])
        powers = np.zeros(len(grams), np.uint8)
        if len(held):
            part = bloom.BloomFilter(np.frombuffer(held["bits"][0].as_buffer(), np.uint8))
            left = np.arange(len(grams))
            while len(left):  # each further power of two is one more membership probe
                left = left[part.contains(_entry(grams[left], int(powers[left[0]])))]
                powers[left] += 1
        ends = np.cumsum([len(x.as_buffer()) // 8 for x in asked["grams"]], dtype=np.int64)
        return pa.table({"chunk": asked["chunk"], "segment": asked["segment"], "powers": pa.array(
            [powers[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)], pa.binary())})

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lm = shared.value
        for batch in batches:
            for keys, starts, tokens, powers in zip(*batch.columns):
                starts, tokens = np.frombuffer(starts.as_buffer(), np.int64), np.frombuffer(tokens.as_buffer(), np.uint64)
                counts, frequent = lm.exact(tokens)
                base = np.where(frequent, np.log10((counts + SMOOTHING) / lm.mass), 0)
                rare = np.flatnonzero(~frequent)
                estimates = _ESTIMATES[np.frombuffer(b"".join(powers.as_py()), np.uint8)][lm.sought(tokens)[1]]
                counts[rare] = estimates[:len(rare)]
                bounds = np.searchsorted(rare, np.append(starts, len(tokens))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    keys.values,
                    pa.array(np.diff(np.append(starts, len(tokens)))),
                    pa.array(np.add.reduceat(frequent, starts, dtype=np.int64)),
                    pa.array(np.add.reduceat(base, starts)),
                    pa.array(np.add.reduceat(lm.log10_probabilities(counts, estimates[len(rare):]), starts)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(tokens[rare].view(np.int64)))],
                    names=schema.names)

    # Written first, so that chunk numbers stay what they are.
    chunks_at = scratch_dir(spark, "text-chunks")
    (docs.select(key, F.col(text).cast("binary")).mapInArrow(cut, chunk_schema)
     .withColumn("chunk", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(chunks_at))
    chunks = spark.read.parquet(chunks_at)
    asked = chunks.select("chunk", "tokens").mapInArrow(ask, "segment int, chunk long, grams binary")
    held = spark.read.schema(_FILTER).parquet(model.rest_at)
    # The answers are an eighth of the questions, which need not stay for the next step.
    answers_at = scratch_dir(spark, "filter-answers")
    write_and_free(asked.groupBy("segment").cogroup(held.groupBy("segment"))
                   .applyInArrow(answer, "chunk long, segment int, powers binary"), answers_at)
    answers = spark.read.parquet(answers_at).groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("segment", "powers"))).alias("answers"))
    # Written before the rare words leave their rows, so that row numbers stay what they are.
    scored_at = scratch_dir(spark, "text-scores")
    write_and_free(chunks.join(answers, "chunk").select("keys", "starts", "tokens", "answers.powers")
                   .mapInArrow(apply, schema).withColumn("row", F.monotonically_increasing_id()), scored_at)
    remove_own_folder(spark, chunks_at)
    remove_own_folder(spark, answers_at)
    scored = spark.read.parquet(scored_at)
    rare = (scored.select("row", F.explode("rare").alias("gram")).join(word_counts, "gram", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"),
                                F.sum(F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / F.lit(model.mass)))
                                .alias("more_base")))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score")
