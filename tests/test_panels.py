"""Dashboard panels and checks against plain Python over the collected tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from crease import jobs
from crease.plans import analytics as A
from crease.plans import quality as Q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark, data_root):
    w = jobs._stored(spark, os.path.join(data_root, request.param))
    rows = {name: [r.asDict() for r in df.collect()] for name, df in w.tables().items()}
    return w, rows


def total(values):
    """A sum as SQL takes it: NULL when there is nothing to add."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def high(value):
    """Descending order with NULL first."""
    return value is not None, -(value or 0)


def ratio(top, bottom, places):
    if top is None:
        return None
    return float((Decimal(top) / Decimal(bottom)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def expected_panels(rows, season):
    """The panels of one season (None: all) as {panel: [(name, value, sample), ...]}."""
    matches = {m["match_id"]: m for m in rows["dim_match"] if season is None or m["season"] == season}
    balls = [b for b in rows["fact_deliveries"] if b["match_id"] in matches]
    players = {p["player_id"]: p["player_name"] for p in rows["dim_player"]}
    venues = {v["venue_id"]: v["venue_name"] for v in rows["dim_venue"]}
    runs, conceded, totals = defaultdict(list), defaultdict(list), defaultdict(list)
    for b in balls:
        totals[b["match_id"]].append(b["total_runs"])
        if b["batsman_id"] in players:
            runs[players[b["batsman_id"]]].append(b["runs_scored"])
        if b["bowler_id"] in players:
            conceded[players[b["bowler_id"]]].append(b["total_runs"])
    games = Counter(m[side] for m in matches.values() for side in ("team1_id", "team2_id"))
    wins = Counter(m["winner_id"] for m in matches.values())
    grounds = defaultdict(list)
    for match, scored in totals.items():
        if matches[match]["venue_id"] in venues:
            grounds[venues[matches[match]["venue_id"]]].append(total(scored))
    least = 500 if season is None else 120
    return {
        "kpis": [("matches", len(matches), None), ("runs", sum(b["total_runs"] or 0 for b in balls), None),
                 ("wickets", sum(bool(b["is_wicket"]) for b in balls), None),
                 ("sixes", sum(b["runs_scored"] == 6 for b in balls), None)],
        "top_run_scorers": sorted(((n, total(r), None) for n, r in runs.items()), key=lambda x: (high(x[1]), x[0]))[:10],
        "bowling_economy": sorted(((n, ratio(total(x and 6 * x for x in r), len(r), 2), len(r)) for n, r in conceded.items() if len(r) >= least),
                                  key=lambda x: (x[1] is None, x[1], x[0]))[:10],
        "team_win_pct": sorted(((t["team_name"], ratio(100 * wins[t["team_id"]], games[t["team_id"]], 1),
                                 games[t["team_id"]]) for t in rows["dim_team"] if games[t["team_id"]] >= 5),
                               key=lambda x: (-x[1], x[0], -x[2])),
        "venue_scoring": sorted(((n, ratio(total(t), sum(x is not None for x in t), 0), None) for n, t in grounds.items()
                                 if len(t) >= 5), key=lambda x: (high(x[1]), x[0]))[:12],
    }


def test_dashboard_equals_plain_python(stored):
    w, rows = stored
    got = defaultdict(list)
    for r in sorted(A.dashboard(w).collect(), key=lambda r: r.position):
        got[r.season, r.panel].append((r.name, r.value, r["sample"]))
    expected = {}
    for season in {None} | {m["season"] for m in rows["dim_match"]}:
        for panel, cells in expected_panels(rows, season).items():
            if cells:
                expected["All" if season is None else str(season), panel] = cells
    assert dict(got) == expected


def test_one_season_equals_its_part_of_the_dashboard(stored):
    w, rows = stored
    season = max(m["season"] for m in rows["dim_match"] if m["season"])
    expected = expected_panels(rows, season)
    assert [tuple(r) for r in A.top_run_scorers(w, season).collect()] == [x[:2] for x in expected["top_run_scorers"]]
    assert [tuple(r) for r in A.bowling_economy(w, season).collect()] == expected["bowling_economy"]
    assert list(A.kpis(w, season).first()) == [x[1] for x in expected["kpis"]]


def test_team_season_record_equals_plain_python(stored):
    w, rows = stored
    matches = rows["dim_match"]
    games = Counter((m["season"], m[side]) for m in matches for side in ("team1_id", "team2_id"))
    wins = Counter((m["season"], m["winner_id"]) for m in matches)
    names = {t["team_id"]: t["team_name"] for t in rows["dim_team"]}
    expected = [(season, names[team], n, wins[season, team], ratio(100 * wins[season, team], n, 1))
                for (season, team), n in games.items() if team in names]
    assert sorted(map(tuple, A.team_season_record(w).collect()), key=str) == sorted(expected, key=str)


def test_all_checks_of_a_stored_warehouse(stored):
    w, rows = stored
    got = {r.check_name: (r.value, r.passed) for r in Q.validate_warehouse(w).collect()}
    fact = rows["fact_deliveries"]
    matches, players = ({r[k] for r in rows[t]} for t, k in (("dim_match", "match_id"), ("dim_player", "player_id")))
    assert len(got) == 27
    assert got["check_orphan_match"][0] == sum(b["match_id"] not in matches for b in fact)
    assert got["check_null_bowler"][0] == sum(b["bowler_id"] is None for b in fact)
    assert got["foreign_key fact_deliveries.batsman_id"][0] == sum(
        b["batsman_id"] is not None and b["batsman_id"] not in players for b in fact)


def test_progress_and_matchups(stored):
    w, rows = stored
    played = defaultdict(list)
    for b in rows["fact_deliveries"]:
        if b["match_id"] is not None and b["inning"] is not None:
            played[b["match_id"], b["inning"]].append(b)
    last = lambda x: (x is None, x)
    expected = {}
    for (match, inning), balls in played.items():
        score = wickets = 0
        target = 1 + sum(b["total_runs"] or 0 for b in played[match, 1]) if inning == 2 and (match, 1) in played else None
        for b in sorted(balls, key=lambda b: (last(b["over"]), last(b["ball"]), b["id"])):
            score, wickets = score + (b["total_runs"] or 0), wickets + bool(b["is_wicket"])
            expected[b["id"]] = (match, inning, score, wickets, None if target is None else target - score)
    assert {r.id: tuple(r)[1:] for r in A.match_progress(w).collect()} == expected
    names = {p["player_id"]: p["player_name"] for p in rows["dim_player"]}
    met = Counter((names[b["batsman_id"]], names[b["bowler_id"]]) for b in rows["fact_deliveries"]
                  if b["batsman_id"] in names and b["bowler_id"] in names)
    assert {(r.batter, r.bowler): r.balls for r in A.batter_bowler_matchups(w).collect()} == dict(met)


def test_a_feed_file_without_a_column_fails(spark, tmp_path):
    from crease.sources.feeds import FeedSchemaError, read_team_renames
    spark.createDataFrame([("A", "B")], "old_name string, new_name string").write.parquet(str(tmp_path / "t"))
    spark.createDataFrame([("C",)], "old_name string").write.mode("append").parquet(str(tmp_path / "t"))
    with pytest.raises(FeedSchemaError, match="new_name"):
        read_team_renames(spark, str(tmp_path / "t"))


def test_csv_integers_may_carry_a_zero_fraction(spark, tmp_path):
    from pyspark.sql import types as T
    from crease.sources.feeds import read_table
    (tmp_path / "a.csv").write_text("n\n223.0\n7\nNA\n")
    schema = T.StructType([T.StructField("n", T.IntegerType())])
    assert [r.n for r in read_table(spark, str(tmp_path / "a.csv"), schema, "csv").collect()] == [223, 7, None]
    (tmp_path / "b.csv").write_text("n\n223.5\n")
    with pytest.raises(Exception, match="not a whole number"):
        read_table(spark, str(tmp_path / "b.csv"), schema, "csv").collect()
