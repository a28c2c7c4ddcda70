"""Find runs: stretches of a text in which the same words come round again and again.

A run has a period q if words q apart are the same all along it.  The words are
read once, in order, with a match length per active lag: if a word equals the one
that many places earlier, the lag's diagonal grows by one, otherwise it ends, and
one that was long enough is reported as a run at once.

Most earlier occurrences of a word lead nowhere.  A run repeats itself over at
least one period, so some aligned block of about half a period occurs again one
period earlier.  Hashes find such blocks and tell how far both places go on alike;
only lags that should hold for long enough are followed, each from where it
begins.  Whether they do hold is decided word by word.

Rows: NULL, empty and blank texts have no runs and collapse to an empty text.
Repeated rows get the same answer.  Words differ by case.  Time and memory of a
very long text grow little faster than its length, even if one word fills it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_LENGTH = 12
_BASE = 0x9E3779B97F4A7C15
_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_RESULT = T.StructType([T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.BinaryType())])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each pair; equal pairs get equal numbers, others hardly ever."""
    both = left * np.uint64(_BASE) + right
    return (both ^ (both >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class _Alike:
    """Tells by running hashes how far two places of a text go on alike; it never says less than is true."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        powers = np.full(self.n + 1, _BASE, np.uint64)
        powers[0] = 1
        self.power = np.multiply.accumulate(powers)
        self.sums = np.append(np.uint64(0), np.cumsum(_joined(words, words) * self.power[:-1]))

    def _same(self, start: np.ndarray, lag: np.ndarray, length: int) -> np.ndarray:
        """Whether ``length`` words from each start equal those a lag earlier; the lag must fit before the start."""
        here = self.sums[start + length] - self.sums[start]
        return here == (self.sums[start - lag + length] - self.sums[start - lag]) * self.power[lag]

    def extend(self, place: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and the last place (exclusive) of the matches around each place along its lag."""
        begin, end = place.copy(), place.copy()
        for length in (1 << k for k in range(self.n.bit_length() - 1, -1, -1)):
            fits = np.flatnonzero(end + length <= self.n)
            end[fits[self._same(end[fits], lag[fits], length)]] += length
            fits = np.flatnonzero(begin - length >= lag)
            begin[fits[self._same(begin[fits] - length, lag[fits], length)]] -= length
        return begin, end


def _promising(words: np.ndarray) -> dict[int, list[int]]:
    """Where diagonals that should become runs begin, with their lags.

    Lags 1 to 7 are tested with blocks of 3 words, which fit into the 6 matches that
    a run of ``MIN_LENGTH`` words has at least; lags from 2b to 4b with blocks of b.
    """
    pairs = _joined(words[:-1], words[1:])
    block, low, high, codes = 3, 1, 8, _joined(pairs[:-1], words[2:])
    fours = _joined(pairs[:-2], pairs[2:])
    alike = None
    periods: dict[tuple[int, int], int] = {}  # (begin of the run, its end) -> smallest lag
    while low + block <= len(words):
        # Column k of the view holds the codes high - 1 - k places before each aligned block.
        before = np.concatenate([np.zeros(high, np.uint64), codes])
        earlier = np.lib.stride_tricks.sliding_window_view(before, high - low)[1:len(codes) + 1:block]
        row, column = np.nonzero(earlier == codes[::block, None])
        place, lag = row * block, high - 1 - column
        new = place >= lag
        if periods:  # inside the longest run so far, multiples of its period tell nothing new
            start, stop = max(periods, key=lambda run: run[1] - run[0])
            new &= (lag % periods[start, stop] > 0) | (place - lag < start) | (place + block > stop)
        place, lag = place[new], lag[new]
        if len(place):
            alike = alike or _Alike(words)
            begin, end = alike.extend(place, lag)
            long_enough = end - begin >= np.maximum(lag, MIN_LENGTH - lag)
            found = np.unique(np.stack([begin - lag, end, lag])[:, long_enough], axis=1)
            for start, stop, period in found.T.tolist():
                periods.setdefault((start, stop), period)
        block, codes = (4, fours) if block == 3 else (2 * block, _joined(codes[:-block], codes[block:]))
        low, high = 2 * block, 4 * block
    begins: dict[int, list[int]] = {}
    for (start, _), period in periods.items():
        begins.setdefault(start + period, []).append(period)
    return begins


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run of at least ``MIN_LENGTH`` words and two periods."""
    n = len(words)
    if n < MIN_LENGTH:
        return []
    seen: dict[bytes, int] = {}
    numbers = np.fromiter(map(seen.setdefault, words, range(n)), np.int64, n)
    begins = _promising(numbers.astype(np.uint64))
    if not begins:
        return []
    numbers = [*numbers.tolist(), None]  # nothing equals the end of the text, so every diagonal ends
    matched: dict[int, int] = {}
    runs = []
    for at, word in enumerate(numbers):
        for lag in begins.get(at, ()):
            matched.setdefault(lag, 0)
        ended = []
        for lag in matched:
            if numbers[at - lag] == word:
                matched[lag] += 1
            else:
                ended.append(lag)
        for lag in ended:
            length = matched.pop(lag)
            if length >= max(lag, MIN_LENGTH - lag):
                runs.append((at - length - lag, length + lag, lag))
    return sorted(runs)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


@F.arrow_udf(_RESULT)
def _examine(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        runs, collapsed = [], []
        for text in column:
            words = text.as_py().split() if text.is_valid else []
            found = find_runs(words)
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
            collapsed.append(b" ".join(collapse(words, found)))
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        yield pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(collapsed, pa.binary())],
                                         names=["runs", "collapsed"])


def longest(runs: str | Column) -> Column:
    """The longest run of an array of them; ties go to the smallest start, then the smallest period."""
    order = F.transform(runs, lambda r: F.struct(r.length, (-r.start).alias("s"), (-r.period).alias("q")))
    best = F.array_max(order)
    return F.when(best.isNotNull(), F.struct((-best.s).alias("start"), best.length.alias("length"),
                                             (-best.q).alias("period")))


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with its array ``runs`` and the text ``collapsed``, in which every run is cut to one period.

    Columns of these names are replaced.
    """
    found = _examine(F.col(f"`{text}`").cast("binary"))
    return docs.withColumn(runs, F.struct(found.alias("found"))).withColumns(
        {collapsed: F.col(f"`{runs}`.found.collapsed").cast("string"), runs: F.col(f"`{runs}`.found.runs")})
