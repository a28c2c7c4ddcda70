"""Score documents by quality, learned from which of two documents is the better one.

Labels say which documents are good and which are not.  Every pair of a good and
a bad document is one preference, and a Bradley-Terry model gives each document a
strength such that the better one of a pair wins with the probability
1 / (1 + exp(worse - better)).  Strengths are weighted sums of measurements of the
text, so the model is a logistic regression on the pairs' differences.

Strengths have no zero point of their own.  The cut lies at the quantile of the
labelled strengths that equals the share of bad documents, and scores are moved so
that it falls on ``CUT``, whatever the share.

Rows: NULL, empty and blank texts measure zero everywhere and get the score that
follows from it.  Repeated rows get the same score.  Without labels of both kinds
nothing can be preferred, and every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.columns import words

CUT = 0.3
# Labelled documents of each kind that are compared, chosen by a hash; the quantile rests on all of them.
SAMPLE_PER_LABEL = 2000
PARTNERS = 10
STRETCH_WORDS = 1000


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))


def _measurements(text: Column) -> list[Column]:
    """What the strength of a text rests on: shares between 0 and 1, so long texts weigh no more than short ones."""
    body = F.coalesce(text, F.lit(""))
    size = F.length(body)
    without = lambda pattern: size - F.length(F.regexp_replace(body, pattern, ""))
    letters, own, lines = without(r"\p{L}+"), words(text), F.split(body, "\n")
    # Long texts repeat more words, so repeats count only within a stretch.
    placed = F.transform(own, lambda word, at: F.concat_ws(" ", F.floor(at / STRETCH_WORDS), word))
    return [
        _share(without(r"\p{Lu}+"), letters),                                  # capitals
        _share(without(r"[^\p{L}\p{N}\s.,;:'\"()?-]+"), size),                  # signs that prose has few of
        _share(without(r"\p{N}+"), size),                                       # digits
        _share(without(r"[.,;:?]+"), F.size(own)),                              # punctuation per word
        _share(letters, size),
        _share(F.size(F.array_distinct(placed)), F.size(own)),                  # words new to their stretch
        _share(F.size(F.array_distinct(lines)), F.size(lines)),
        F.least(_share(letters, 20.0 * F.size(own)), F.lit(1.0)),               # length of words
        F.least(F.log1p(F.size(own)) / 10, F.lit(1.0)),                         # length of the text
    ]


def measure(docs: DataFrame, text: str = "text", out: str = "measured") -> DataFrame:
    """Add ``out``, the array of measurements that fitting and scoring read; a column of this name is replaced."""
    return docs.withColumn(out, F.array(*_measurements(F.col(f"`{text}`"))))


@dataclass
class Ranking:
    """The weight of each measurement, and the strength at which documents count as good."""

    weights: list[float]
    cut: float


def _strength(values: str, weights: list[float]) -> Column:
    return sum((F.col(values)[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def _fit_pairs(better: np.ndarray, worse: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights that minimise the mean logistic loss of ``better - worse``, by Newton's method."""
    difference = better - worse
    weights = np.zeros(difference.shape[1])
    for _ in range(steps):
        upset = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        slope = penalty * weights - difference.T @ upset / len(difference)
        curve = (difference * (upset * (1 - upset))[:, None]).T @ difference / len(difference)
        weights = weights - np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
    return weights


def fit(labelled: DataFrame, label: str = "quality", measured: str = "measured",
        per_label: int = SAMPLE_PER_LABEL) -> Ranking:
    """Learn from measured texts with label 1 (good) or 0; other labels and NULL are left out.

    Only the measurements of at most ``per_label`` documents of each kind reach the driver.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(label).alias("label"), F.col(measured).alias("x"), F.xxhash64(measured).alias("draw"))
    sample = {kind: np.array([r.x for r in rows.where(F.col("label") == kind).orderBy("draw").limit(per_label).collect()])
              for kind in (0, 1)}
    bad, good = sample[0], sample[1]
    if not len(bad) or not len(good):
        return Ranking([], 0.0)
    # The longer side meets PARTNERS others each, at distances that cover the shorter side evenly.
    first = np.tile(np.arange(max(len(bad), len(good))), PARTNERS)
    second = first + np.repeat(np.arange(PARTNERS) * 97, len(first) // PARTNERS)
    long_is_good = len(good) >= len(bad)
    weights = _fit_pairs(good[(first if long_is_good else second) % len(good)],
                         bad[(second if long_is_good else first) % len(bad)]).tolist()
    strengths = rows.select("label", _strength("x", weights).alias("strength"))
    share = strengths.agg(F.avg(1 - F.col("label"))).first()[0]
    cut = strengths.agg(F.percentile_approx("strength", float(share), 10_000)).first()[0]
    return Ranking(weights, cut + 1e-9)  # the document at the quantile is a bad one


def score(docs: DataFrame, ranking: Ranking, measured: str = "measured", out: str = "score") -> DataFrame:
    """Add ``out``, from 0 to 1; from ``CUT`` on a document counts as good.  A column of this name is replaced."""
    if not ranking.weights:
        return docs.withColumn(out, F.lit(0.5))
    shift = float(np.log(CUT / (1 - CUT)) - ranking.cut)
    return docs.withColumn(out, 1 / (1 + F.exp(-(_strength(measured, ranking.weights) + shift))))
