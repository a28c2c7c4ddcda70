"""Win streaks against a straightforward sequential replay."""

from __future__ import annotations

import datetime
import random

import pytest

from crease.plans.sequences import longest_win_streak
from crease.plans.star import Warehouse
from crease.schemas import DIM_MATCH, DIM_PLAYER, DIM_TEAM, DIM_VENUE, FACT_DELIVERIES


@pytest.fixture(scope="module")
def season(spark):
    """A made-up season: 6 teams, 400 matches on 40 days, some undecided,
    some with unknown sides, one team playing itself and some undated."""
    rng = random.Random(7)
    matches = []
    for mid in range(400):
        t1, t2 = rng.sample(range(1, 7), 2)
        if mid == 5:
            t2 = t1
        if mid in (11, 12):
            t2 = None
        win = rng.choice([t1, t2, t1, t2, None, 9])
        day = None if mid % 97 == 0 else datetime.date(2016, 4, 1) + datetime.timedelta(days=rng.randrange(40))
        matches.append((1000 - mid, day.year if day else None, day, None, t1, t2, None, win, None,
                        None, None, None))
    return matches


@pytest.fixture(scope="module")
def warehouse(spark, season):
    def empty(schema):
        return spark.createDataFrame([], schema)

    return Warehouse(
        dim_team=spark.createDataFrame([(i, f"Team {i}") for i in range(1, 7)], DIM_TEAM),
        dim_venue=empty(DIM_VENUE), dim_player=empty(DIM_PLAYER),
        dim_match=spark.createDataFrame(season, DIM_MATCH), fact_deliveries=empty(FACT_DELIVERIES))


def ordered(season):
    return sorted((m for m in season if m[2] is not None), key=lambda m: (m[2], m[0]))


def test_longest_win_streak(warehouse, season):
    games: dict[int, list[bool]] = {}
    for m in ordered(season):
        for team in {m[4], m[5]} - {None}:
            games.setdefault(team, []).append(m[7] == team)
    expected = {}
    for team, results in games.items():
        best = run = 0
        for won in results:
            run = run + 1 if won else 0
            best = max(best, run)
        expected[f"Team {team}"] = (len(results), best)
    got = {r["team_name"]: (r["games"], r["longest_streak"]) for r in longest_win_streak(warehouse).collect()}
    assert got == expected
