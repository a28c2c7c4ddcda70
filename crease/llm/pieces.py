"""Encode texts as the pieces of a SentencePiece vocabulary, and decode them.

Encoding looks for the most probable split of every word.  All substrings of a
word up to the longest piece are looked up in the piece table, and the hits are
followed from the last character to the first, always keeping the best way to
the end (Viterbi).  All words of a stretch of text take each step together, so
a step costs little however short they are, and long words take time in
proportion.

The words counted most often in the corpus, ``COMMON_WORDS`` of them at most,
are solved once and sent to every task.  All other words are solved where they
occur, once per stretch of text, so the result does not depend on that number.
The piece table has a fixed size and is joined inside the tasks; texts are never
shuffled.

Spaces become the mark U+2581 and one is put in front of a text, as the format
asks; characters without a piece become the pieces of their bytes.  Decoding
returns the exact text unless it holds that mark itself.  Rows: a NULL or empty
text has no pieces and decodes to an empty one.  Repeated rows are encoded one
by one.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.session import ensure_checkpoint_dir

MARK = "▁"
STRETCH_BYTES = 1 << 20
COMMON_WORDS = 1 << 18
# Distinct words that a task counts before it hands the counts on.
COUNTED_WORDS = 1 << 17
DECODED_ROWS = 256
_CODE_BITS = np.int64(21)


@dataclass
class Trie:
    """All beginnings of pieces as numbered nodes.

    ``keys``, in order, join a node's number and the next character; ``nodes`` are where they lead.
    ``ids`` is -1 for a node that is no piece.
    """

    keys: np.ndarray
    nodes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


@dataclass
class Pieces:
    """Piece -> (id, log probability), the ids of the 256 single bytes, and the bytes of every id."""

    table: dict[str, tuple[int, float]]
    of_byte: list[int]
    spelling: list[bytes]

    @cached_property
    def unknown(self) -> float:
        return min(score for _, score in self.table.values()) - 10

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.table))

    @cached_property
    def trie(self) -> Trie:
        number = {"": 0}
        for beginning in sorted({piece[:n + 1] for piece in self.table for n in range(len(piece))}, key=len):
            number[beginning] = len(number)
        keys = np.array([(number[b[:-1]] << int(_CODE_BITS)) + ord(b[-1]) for b in number if b])
        order = np.argsort(keys)
        ids, scores = zip(*(self.table.get(b, (-1, 0.0)) for b in number))
        return Trie(keys[order], order + 1, np.array(ids, np.int32), np.array(scores))

    @cached_property
    def word(self) -> re.Pattern:
        """Matches the words of a text: stretches that no piece crosses, so each has its own best path.

        Characters that stand together in any piece belong to one group; a word
        is a run from one group with the spaces before it, or a single character.
        """
        group: dict[str, set[str]] = {}
        for piece in self.table:
            own = [group.setdefault(c, {c}) for c in piece if c != MARK]
            if any(one is not own[0] for one in own):
                joined = set().union(*own)
                group.update(dict.fromkeys(joined, joined))
        groups = {id(g): g for g in group.values() if len(g) > 1}.values()
        runs = ["[" + "".join(map(re.escape, sorted(g))) + "]+" for g in sorted(groups, key=len, reverse=True)]
        return re.compile(f"{MARK}*(?:{'|'.join([*runs, f'[^{MARK}]'])})|{MARK}+")

    def split(self, text: pa.Scalar) -> list[str]:
        """The words of a text, given as UTF-8, in the vocabulary's notation."""
        body = str(text.as_buffer(), "utf-8", "replace") if text.is_valid else ""
        return self.word.findall(MARK + body.replace(" ", MARK)) if body else []


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file with byte pieces.

    A vocabulary made by merges has ranks instead of log probabilities; they are
    turned into such by Zipf's law, under which rank r has a share near 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in normal}
    if all(score == int(score) for score in scores.values()):
        total = np.log(sum(1 / (1 - s) for s in scores.values()))
        scores = {i: float(-np.log(1 - s) - total) for i, s in scores.items()}
    of_byte = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
    if len(of_byte) != 256:
        raise ValueError(f"{path} has no pieces for single bytes")
    spelling = [b""] * len(ids)
    for i in normal:
        spelling[i] = model.id_to_piece(i).replace(MARK, " ").encode()
    for byte, i in of_byte.items():
        spelling[i] = bytes([byte])
    return Pieces({model.id_to_piece(i): (i, scores[i]) for i in normal}, [of_byte[b] for b in range(256)], spelling)


def _edges(pieces: Pieces, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every piece that starts at a character and ends within its word: place, number of characters, id, log probability.

    ``left`` is how many characters the word still has there.  A character without a
    piece is an edge with a negative id, its code point less than zero.
    """
    trie = pieces.trie
    at, node, alone = np.arange(len(codes)), np.zeros(len(codes), np.int64), np.ones(len(codes), bool)
    edges = []
    for size in range(1, pieces.longest + 1):
        inside = left[at] >= size
        at, key = at[inside], (node[inside] << _CODE_BITS) + codes[at[inside] + size - 1]
        place = np.minimum(np.searchsorted(trie.keys, key), len(trie.keys) - 1)
        known = trie.keys[place] == key
        at, node = at[known], trie.nodes[place[known]]
        whole = trie.ids[node] >= 0
        edges.append((at[whole], np.full(whole.sum(), size), trie.ids[node[whole]], trie.scores[node[whole]]))
        if size == 1:
            alone[at[whole]] = False
    strange = np.flatnonzero(alone)
    edges.append((strange, np.ones(len(strange), np.int64), (-codes[strange] - 1).astype(np.int32),
                  np.full(len(strange), pieces.unknown)))
    return tuple(map(np.concatenate, zip(*edges)))


def best_pieces(pieces: Pieces, words: Collection[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids on the words' best paths, one word after another, and how many each has; ties go to the longer piece."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(codes))
    at, size, piece, score = _edges(pieces, codes, left)
    order = np.lexsort((size, at, left[at]))
    at, size, piece, score = at[order], size[order], piece[order], score[order]
    # Where an edge leads; all words share one end, which costs nothing more.
    after = np.where(size == left[at], len(codes), at + size)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    best, taken = np.zeros(len(codes) + 1), np.zeros(len(codes), np.int64)
    # All characters as far from the end of their word are settled together, the last ones first.
    steps = np.searchsorted(left[at[first]], np.arange(1, left.max(initial=0) + 2)).tolist()
    bounds = np.append(first, len(at))
    for low, high in zip(steps, steps[1:]):
        begin, end = bounds[low], bounds[high]
        groups = first[low:high] - begin
        total = score[begin:end] + best[after[begin:end]]
        top = np.maximum.reduceat(total, groups)
        equal = total == np.repeat(top, np.diff(bounds[low:high + 1]))
        start = at[first[low:high]]
        best[start] = top
        taken[start] = np.maximum.reduceat(np.where(equal, np.arange(begin, end), -1), groups)

    # Follow all words from their first character at once.
    word = np.flatnonzero(sizes)
    place = (ends - sizes)[word]
    on_path = np.zeros(len(codes), bool)
    while len(place):
        on_path[place] = True
        place = after[taken[place]]
        place = place[place < len(codes)]
    ids = piece[taken[on_path]]
    owner = np.repeat(np.arange(len(words)), sizes)[on_path]
    if (ids < 0).any():
        spelled = [[i] if i >= 0 else [pieces.of_byte[x] for x in chr(-i - 1).encode()] for i in ids.tolist()]
        owner = np.repeat(owner, list(map(len, spelled)))
        ids = np.fromiter((i for some in spelled for i in some), np.int32)
    return ids, np.bincount(owner, minlength=len(words))


@dataclass
class CommonWords:
    """Numbers of words, and the piece ids of all of them one after another."""

    number: dict[str, int]
    ids: np.ndarray
    sizes: np.ndarray


def solve_common_words(texts: DataFrame, pieces: Pieces, limit: int = COMMON_WORDS) -> CommonWords:
    """The best paths of the ``limit`` most frequent words of all texts, a column of UTF-8 bytes.

    A word that a task meets once among ``COUNTED_WORDS`` others is not counted there.
    """
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    shared = spark.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            often = {w: n for w, n in counts.items() if n > 1}
            return pa.RecordBatch.from_arrays(
                [pa.array(often, pa.string()), pa.array(often.values(), pa.int64())], names=["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(shared.value.split(text))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = best_pieces(shared.value, batch.column(0).to_pylist())
            bounds = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32()))],
                                             names=["word", "ids"])

    common = (texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "word").limit(limit).select("word").checkpoint())
    solved = (common.repartition(spark.sparkContext.defaultParallelism)
              .mapInArrow(solve, "word string, ids array<int>").toArrow())
    ids = solved["ids"].combine_chunks()
    return CommonWords({w: i for i, w in enumerate(solved["word"].to_pylist())}, ids.flatten().to_numpy(),
                       ids.value_lengths().to_numpy())


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", out: str = "piece_ids",
           common_words: int = COMMON_WORDS) -> DataFrame:
    """``docs`` with the text replaced by the array ``out`` of its piece ids."""
    kept = [f for f in docs.schema if f.name not in (text, out)]
    body = F.col(f"`{text}`").cast("binary")
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(pieces)
    known_words = context.broadcast(solve_common_words(docs.select(body), pieces, common_words))
    result = T.StructType([*kept, T.StructField(out, T.ArrayType(T.IntegerType()))])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = known_words.value, shared.value.split
        number = known.number

        def close(columns: list[pa.Array], numbers: list[array], words: dict[str, int]) -> pa.RecordBatch:
            ids, sizes = best_pieces(shared.value, words)
            ids, sizes = np.concatenate([known.ids, ids]), np.concatenate([known.sizes, sizes])
            starts = np.cumsum(sizes) - sizes
            own = np.frombuffer(b"".join(numbers), np.int32)
            n = sizes[own]
            ends = np.append(0, np.cumsum(n))
            flat = ids[np.arange(ends[-1]) + np.repeat(starts[own] - ends[:-1], n)]
            bounds = ends[np.append(0, np.cumsum(list(map(len, numbers))))]
            spelled = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat, pa.int32()))
            return pa.RecordBatch.from_arrays([*columns, spelled], names=result.names)

        for batch in batches:
            words, numbers, first, size = {}, [], 0, 0
            for at, body in enumerate(batch.column(len(kept))):
                numbers.append(array("i", [number[w] if w in number else len(number) + words.setdefault(w, len(words))
                                           for w in split(body)]))
                size += len(numbers[-1]) * 4
                if size >= STRETCH_BYTES or at == len(batch) - 1:
                    yield close([c.slice(first, at + 1 - first) for c in batch.columns[:-1]], numbers, words)
                    words, numbers, first, size = {}, [], at + 1, 0

    return docs.select(*(F.col(f"`{f.name}`") for f in kept), body).mapInArrow(spell, result)


def decode(encoded: DataFrame, pieces: Pieces, ids: str = "piece_ids", text: str = "text",
           keep_ids: bool = False) -> DataFrame:
    """``encoded`` with the text that the array of piece ids spells, in place of the array unless ``keep_ids``."""
    read = [f for f in encoded.schema if f.name != text]
    kept = [f for f in read if keep_ids or f.name != ids]
    names, place = [f.name for f in kept], [f.name for f in read].index(ids)
    shared = encoded.sparkSession.sparkContext.broadcast(pieces.spelling)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = shared.value
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                texts = [str(b"".join([spelling[i] for i in one.values.to_numpy()])[1:], "utf-8", "replace")
                         if one.is_valid else "" for one in part.column(place)]
                columns = [c for i, c in enumerate(part.columns) if keep_ids or i != place]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*names, text])

    return (encoded.select(*(F.col(f"`{f.name}`") for f in read))
            .mapInArrow(join, T.StructType([*kept, T.StructField(text, T.StringType())])))
