"""Language identification in two steps: first the family, then the language.

Languages that share most of their letter sequences are hard to tell apart in
one multi-class model.  A first set of linear support vector machines tells
language families apart; inside the winning family, one machine per pair of
languages votes.  Features are relative frequencies of hashed sequences of one
to three letters, scaled by how much each one varies in the training sample.

These machines only compare languages.  Whether a text is in any of them is told
by how likely its letter sequences are in the winning language: where they would
be likelier if all sequences were equally common, the score is 0.

Rows: a NULL text, or one without a letter, is ``und`` with score 0; so is every
text when the training rows have no language at all.  Ties in the votes go to
the larger sum of margins.  Repeated rows get the same answer.  The label
column is never read when predicting.  A label column with more than
``MAX_LANGUAGES`` values is refused.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.columns import fresh_name
from crease.llm.word_hashes import binary_parts, chunks

UNDETERMINED = "und"
# Families by ISO 639-1 code; a code that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
}
BITS = 11
DIMENSIONS = 1 << BITS
SAMPLE_PER_LANGUAGE = 1000
MAX_LANGUAGES = 500
LONGEST_SEQUENCE = 3

_LETTER = np.zeros(256, np.uint8)  # bytes that are letters, lower-cased; all others end a word
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _sequences(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Feature numbers of the letter sequences starting at each byte, one array per length.

    A sequence may begin or end with the edge of a word but not span two words or
    two texts; places without a sequence have feature 0, which stands for nothing.
    """
    letters = _LETTER[data].astype(np.uint32)
    edges = offsets[1:-1]
    code = letters
    for length in range(1, min(LONGEST_SEQUENCE, len(data)) + 1):
        if length > 1:
            code = (code[:-1] << np.uint32(8)) | letters[length - 1:]
        feature = ((code * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int32)
        for k in range(1, length - 1):
            feature[letters[k:k + len(feature)] == 0] = 0
        for k in range(1, length):
            feature[edges[(edges >= k) & (edges < len(feature) + k)] - k] = 0
        yield feature


def features(column: pa.Array) -> np.ndarray:
    """One row of relative feature frequencies per text."""
    data, offsets = binary_parts(column)
    out = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
    for first, last in chunks(offsets):
        part, own = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        row = np.repeat(np.arange(last - first) * DIMENSIONS, np.diff(own))
        for feature in _sequences(part, own):
            flat = np.bincount(row[:len(feature)] + feature, minlength=(last - first) * DIMENSIONS)
            out[first:last] += flat.reshape(last - first, DIMENSIONS)
    out[:, 0] = 0
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def margins(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """``features(column) @ weights[:-1] + weights[-1]``, without building the feature rows."""
    data, offsets = binary_parts(column)
    out = np.zeros((len(offsets) - 1, weights.shape[1]))
    seen = np.zeros(len(offsets) - 1)
    table = np.ascontiguousarray(weights[:-1].T, dtype=np.float64)
    table[:, 0] = 0
    for first, last in chunks(offsets):
        part, own = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        for feature in _sequences(part, own):
            rows = np.flatnonzero((np.diff(own) > 0) & (own[:-1] < len(feature)))
            if len(rows):
                for machine, weight in enumerate(table):
                    out[first + rows, machine] += np.add.reduceat(weight[feature], own[rows], dtype=np.float64)
                seen[first + rows] += np.add.reduceat(feature > 0, own[rows], dtype=np.int64)
    return out / np.maximum(seen, 1)[:, None] + weights[-1]


def _fit_svm(x: np.ndarray, positive: np.ndarray, steps: int = 100, penalty: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a linear SVM with squared hinge loss, by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    curvature = 2 * float((share * (x * x).sum(axis=1)).sum()) + penalty
    w = v = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        gap = np.maximum(0, 1 - y * (x @ v))
        new = v - (penalty * v - 2 * x.T @ (share * y * gap)) / curvature
        v = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """One column of weights per family, per pair of languages within a family, and per language against none."""

    families: dict[str, list[str]]
    weights: np.ndarray
    columns: dict[str | tuple[str, str], int]

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and a score from 0 to 1 for a column of texts."""
        names = list(self.families)
        language, score = np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
        if not names:
            return language, score
        margin = margins(column, self.weights)
        of_family = margin[:, [self.columns[name] for name in names]]
        family = of_family.argmax(axis=1)
        for i, name in enumerate(names):
            rows, members = np.flatnonzero(family == i), self.families[name]
            votes = np.zeros((len(rows), len(members)))
            lead = np.full((len(rows), len(members)), np.inf)
            for a, b in combinations(range(len(members)), 2):
                duel = margin[rows, self.columns[members[a], members[b]]]
                votes[:, a] += (duel > 0) + 1e-3 * np.tanh(duel)
                votes[:, b] += (duel <= 0) - 1e-3 * np.tanh(duel)
                lead[:, a], lead[:, b] = np.minimum(lead[:, a], duel), np.minimum(lead[:, b], -duel)
            best = votes.argmax(axis=1)
            language[rows] = np.array(members, object)[best]
            sure = _probability(of_family[rows, i]) if len(names) > 1 else 1.0
            against_none = np.array([self.columns[x, UNDETERMINED] for x in members])[best]
            score[rows] = sure * _probability(lead[np.arange(len(rows)), best]) * (margin[rows, against_none] > 0)
        return language, score


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-4 * np.clip(margin, -50, 50)))


def fit(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
        per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` labelled texts of each language, chosen by a hash of the key and text.

    All labelled rows are counted; only the sample, whose size does not grow
    with the table, reaches the driver, as feature rows.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values; is it a language column?")
    if not counts:
        return LanguageModel({}, np.zeros((DIMENSIONS + 1, 0)), {})
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64(F.lit("sample"), key, text), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < share[F.col(label)]).select(F.col(label).alias("label"), F.col(text).alias("text"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [r.astype(np.float16).tobytes() for r in features(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary())], ["label", "x"])

    rows = sample.mapInArrow(vectors, "label string, x binary").toArrow()
    if not len(rows):
        return LanguageModel({}, np.zeros((DIMENSIONS + 1, 0)), {})
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(len(rows), DIMENSIONS).astype(np.float32)
    y = np.array(rows["label"].to_pylist(), object)
    order = np.lexsort((x[:, 0], x.sum(axis=1), y.astype(str)))  # the result shall not depend on the order of arrival
    return _train(x[order], y[order])


def _train(x: np.ndarray, y: np.ndarray) -> LanguageModel:
    # Per sequence, how many times as common as in a text without any preference; a tenth is left to unseen ones.
    own_weights = {v: np.append(np.log(0.9 * DIMENSIONS * x[y == v].mean(axis=0) + 0.1), 0) for v in set(y)}
    scale = 1 / (x.std(axis=0) + 1e-4)
    x = x * scale / np.sqrt(DIMENSIONS)
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    families: dict[str, list[str]] = {}
    for language in sorted(set(y)):
        families.setdefault(family_of.get(language.lower(), language), []).append(language)

    def machine(rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
        w = _fit_svm(x[rows], positive[rows])
        return np.append(w[:-1] * scale / np.sqrt(DIMENSIONS), w[-1])

    own = np.array([family_of.get(v.lower(), v) for v in y], object)
    machines = {name: machine(np.ones(len(y), bool), own == name) for name in families}
    for members in families.values():
        for a, b in combinations(members, 2):
            machines[a, b] = machine((y == a) | (y == b), y == a)
    machines |= {(v, UNDETERMINED): own_weights[v] for v in sorted(own_weights)}
    return LanguageModel(families, np.array(list(machines.values())).T, {k: i for i, k in enumerate(machines)})


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Add the predicted language and its score; columns of these names are replaced.

    Only the texts go to Python, where the model (a few weight rows) is shared by all tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType([T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            names, scores = shared.value.predict(column)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["language", "score"])

    found = fresh_name(docs, "found")
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    judged = docs.drop(language, score).withColumn(
        found, F.struct(predict(F.col(text)).alias("of"), has_letter.alias("any")))
    return judged.withColumns({
        language: F.when(F.col(f"{found}.any"), F.col(f"{found}.of.language")).otherwise(UNDETERMINED),
        score: F.when(F.col(f"{found}.any"), F.col(f"{found}.of.score")).otherwise(0.0)}).drop(found)
