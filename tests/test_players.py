"""Form, adjusted rates and repairs of a stored warehouse, against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.jobs import _stored
from crease.plans.players import _pull, batter_form, opponent_adjusted_rates
from crease.plans.repair import repair_warehouse
from crease.plans.star import Warehouse
from tests.helpers import normalised


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark, data_root):
    w = _stored(spark, os.path.join(data_root, request.param))
    return w, {table: [r.asDict() for r in df.collect()] for table, df in w.tables().items()}


def test_batter_form_uses_earlier_matches_only(stored):
    w, rows = stored
    names = {p["player_id"]: p["player_name"] for p in rows["dim_player"]}
    dates = {m["match_id"]: m["date"] for m in rows["dim_match"] if m["date"]}
    played = defaultdict(list)
    for b in rows["fact_deliveries"]:
        if b["batsman_id"] in names and b["match_id"] in dates:
            played[names[b["batsman_id"]], b["match_id"]].append(b["runs_scored"] or 0)
    expected = {}
    for name, match in played:
        earlier = sorted((dates[m], m) for n, m in played if n == name and (dates[m], m) < (dates[match], match))
        runs = [sum(played[name, m]) for _, m in earlier]
        expected[name, match] = (sum(played[name, match]), len(played[name, match]), len(runs), sum(runs),
                                 pytest.approx(np.mean(runs[-10:])) if runs else None)
    got = batter_form(w).collect()
    assert len(got) == len(expected)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected


def test_adjusted_rates_solve_the_least_squares_problem(stored):
    w, rows = stored
    names = {p["player_id"]: p["player_name"] for p in rows["dim_player"]}
    balls = [(("bat", names[b["batsman_id"]]), ("bowl", names[b["bowler_id"]]), b["runs_scored"])
             for b in rows["fact_deliveries"]
             if b["batsman_id"] in names and b["bowler_id"] in names and b["runs_scored"] is not None]
    place = {p: i for i, p in enumerate(sorted({p for b in balls for p in b[:2]}))}
    mean = np.mean([runs for *_, runs in balls])
    left, right = 100 * np.eye(len(place)), np.zeros(len(place))
    for batter, bowler, runs in balls:
        both = [place[batter], place[bowler]]
        left[np.ix_(both, both)] += 1
        right[both] += runs - mean
    effects = np.linalg.solve(left, right)
    got = {(r.role, r.player_name): r.rate for r in opponent_adjusted_rates(w).collect()}
    assert got == {p: pytest.approx(mean + effects[i], rel=1e-5) for p, i in place.items()}


def test_repair_sets_broken_deliveries_aside(stored, tmp_path):
    w, rows = stored
    repaired = repair_warehouse(w, str(tmp_path / "repaired"))

    def stays(table, key, name):
        first = {}
        for row in sorted(rows[table], key=lambda r: r[key]):
            first.setdefault(row[name], row[key])
        return {row[key]: first[row[name]] for row in rows[table]}

    players, teams = stays("dim_player", "player_id", "player_name"), stays("dim_team", "team_id", "team_name")
    matches = {m["match_id"] for m in rows["dim_match"]}
    kept, aside, seen = [], {}, set()
    for b in sorted(rows["fact_deliveries"], key=lambda b: b["id"]):
        fixed = b | {c: players.get(b[c]) for c in ("batsman_id", "bowler_id")} \
            | {c: teams.get(b[c]) for c in ("batting_team_id", "bowling_team_id")}
        content = tuple(v for c, v in fixed.items() if c != "id")
        reason = ("match" if b["match_id"] not in matches else "batter" if fixed["batsman_id"] is None
                  else "bowler" if fixed["bowler_id"] is None
                  else "runs" if b["runs_scored"] is not None and not 0 <= b["runs_scored"] <= 7
                  else "duplicate" if content in seen else None)
        if reason:
            aside[b["id"]] = reason
        else:
            seen.add(content)
            kept.append(tuple(fixed.values()))
    assert normalised(repaired.warehouse.fact_deliveries.collect()) == normalised(kept)
    assert {r.id: r.reason for r in repaired.set_aside.collect()} == aside
    assert {r.check_name for r in repaired.report.where(~F.col("passed")).collect()} <= {
        "check_fact_not_empty", "check_match_not_empty", "check_team_count", "check_season_count"}
    again = repair_warehouse(repaired.warehouse, str(tmp_path / "again"))
    for table, df in repaired.warehouse.tables().items():
        assert normalised(getattr(again.warehouse, table).collect()) == normalised(df.collect())
    assert again.set_aside.count() == 0


def test_empty_tables_give_no_players(stored):
    w, _ = stored
    empty = Warehouse(**w.tables() | {"fact_deliveries": w.fact_deliveries.limit(0)})
    assert batter_form(empty).count() == opponent_adjusted_rates(empty).count() == 0


@pytest.mark.parametrize("players", [4, 10_000_000])
def test_steps_are_sent_to_the_pairs_unless_there_are_too_many(spark, players):
    pairs = spark.createDataFrame([(0, 1, 10), (0, 3, 5), (2, 1, 4), (1, 0, 10), (3, 0, 5), (1, 2, 4)],
                                  "player long, other long, balls long")
    steps = spark.createDataFrame([(0, 1.0), (1, 0.5), (2, -1.0), (3, 2.0)], "player long, step double")
    pull = _pull(pairs, steps, players)
    assert {r.player: r.pull for r in pull.collect()} == {0: 15.0, 2: 2.0, 1: 6.0, 3: 5.0}
    assert ("strategy=broadcast" in pull._jdf.queryExecution().optimizedPlan().toString()) == (players == 4)
