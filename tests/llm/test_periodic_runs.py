"""Runs against a search over all periods, on random words made up for the test."""

from __future__ import annotations

import random

import pytest

from crease.llm.periodic_runs import MIN_LENGTH, find_runs, with_runs


def all_runs(words):
    """Try every period at every place; the smallest period of a stretch is found first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        begin = None
        for i in range(period, len(words) + 1):
            same = i < len(words) and words[i] == words[i - period]
            if same and begin is None:
                begin = i
            elif not same and begin is not None:
                if i - begin + period >= max(MIN_LENGTH, 2 * period):
                    found.setdefault((begin - period, i - begin + period), period)
                begin = None
    return sorted((*stretch, period) for stretch, period in found.items())


@pytest.mark.parametrize("seed", range(8))
def test_runs_are_those_of_an_exhaustive_search(seed):
    draw = random.Random(seed)
    for _ in range(150):
        n, kinds = draw.randint(0, 150), draw.choice([1, 2, 3, 40])
        words = [b"%d" % draw.randrange(kinds) for _ in range(n)]
        if n and draw.random() < 0.5:
            start = draw.randrange(n)
            period = 1 + draw.randrange(max(1, (n - start) // 2))
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert find_runs(words) == all_runs(words)


def test_a_very_long_text_of_one_word_is_one_run():
    assert find_runs([b"a"] * 60_000) == [(0, 60_000, 1)]


def test_odd_rows_collapse_without_runs(spark):
    again = "x " + "a b c\t" * 5 + "A"
    rows = [(1, None, "k", 1), (2, "", "k", 2), (3, " \n", None, 3), (4, again, "k", 4), (4, again, "k", 4), (None, "é é", "k", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, RUNS string, found int")
    got = sorted(((r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in with_runs(docs).collect()), key=str)
    assert got == sorted([(1, "", []), (2, "", []), (3, "", []), (4, "x a b c A", [(1, 15, 3)]),
                          (4, "x a b c A", [(1, 15, 3)]), (None, "é é", [])], key=str)
    assert with_runs(docs.limit(0)).count() == 0
