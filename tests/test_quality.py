"""Checks and audits pass on clean tables and fail on tables corrupted for them."""

from __future__ import annotations

import datetime

import pytest

from crease.plans import quality as Q
from crease.plans.star import Warehouse
from crease.schemas import DIM_MATCH, DIM_PLAYER, DIM_TEAM, DIM_VENUE, FACT_DELIVERIES

D = datetime.date(2016, 4, 1)


def make(spark, teams=None, venues=None, players=None, matches=None, facts=None):
    teams = teams if teams is not None else [(i, f"Team {i}") for i in range(1, 16)]
    venues = venues if venues is not None else [(1, "Oval", "Town")]
    players = players if players is not None else [(1, "Asha"), (2, "Zane")]
    matches = matches if matches is not None else [
        (100 + s, 2008 + s, D.replace(year=2008 + s), "Town", 1, 2, 1, 1, 1, "runs", 5, None)
        for s in range(17)]
    facts = facts if facts is not None else [
        (1, 100, 1, 0, 1, 1, 2, 1, 2, 4, 0, 4, False, None)]
    return Warehouse(
        dim_team=spark.createDataFrame(teams, DIM_TEAM),
        dim_venue=spark.createDataFrame(venues, DIM_VENUE),
        dim_player=spark.createDataFrame(players, DIM_PLAYER),
        dim_match=spark.createDataFrame(matches, DIM_MATCH),
        fact_deliveries=spark.createDataFrame(facts, FACT_DELIVERIES))


def report(w):
    return {r["check_name"]: (r["value"], r["passed"]) for r in Q.quality_report(w).collect()}


def test_clean_tables_pass_everything(spark):
    w = make(spark)
    assert all(ok for _, ok in report(w).values())
    assert Q.audit_violations(w) == []
    Q.enforce(Q.quality_report(w))


@pytest.mark.parametrize("corruption,check,value", [
    (dict(facts=[]), "check_fact_not_empty", 0),
    (dict(matches=[]), "check_match_not_empty", 0),
    (dict(teams=[(1, "A")]), "check_team_count", 1),
    (dict(facts=[(1, 999, 1, 0, 1, 1, 2, 1, 2, 4, 0, 4, False, None),
                 (2, None, 1, 0, 1, 1, 2, 1, 2, 4, 0, 4, False, None)]), "check_orphan_match", 2),
    (dict(facts=[(1, 100, 1, 0, 1, 7, 2, 1, 2, 4, 0, 4, False, None)]), "check_orphan_batsman", 1),
    (dict(facts=[(1, 100, 1, 0, 1, None, 2, 1, 2, 4, 0, 4, False, None)]), "check_null_batsman", 1),
    (dict(facts=[(1, 100, 1, 0, 1, 1, None, 1, 2, 4, 0, 4, False, None)]), "check_null_bowler", 1),
    (dict(facts=[(1, 100, 1, 0, 1, 1, 2, 1, 2, 8, 0, 8, False, None),
                 (2, 100, 1, 0, 2, 1, 2, 1, 2, -1, 0, -1, False, None),
                 (3, 100, 1, 0, 3, 1, 2, 1, 2, None, 0, 0, False, None)]), "check_runs_range", 2),
    (dict(matches=[(100, 2016, D, "T", 1, 2, 1, 1, 1, "runs", 5, None)]), "check_season_count", 1),
])
def test_each_check_fails_on_its_corruption(spark, corruption, check, value):
    r = report(make(spark, **corruption))
    assert r[check] == (value, False)
    with pytest.raises(Q.QualityCheckFailed):
        Q.enforce(Q.quality_report(make(spark, **corruption)))


def test_primary_key_audit_finds_nulls_and_duplicates(spark):
    w = make(spark, teams=[(1, "A"), (1, "B"), (None, "C"), (2, "D"), (2, "E"), (2, "F")])
    row = [r for r in Q.audit_primary_keys(w).collect() if r["table_name"] == "dim_team"][0]
    assert (row["key_column"], row["null_keys"], row["duplicate_keys"]) == ("team_id", 1, 2)


def test_not_null_audit_counts_null_names_but_not_empty_ones(spark):
    w = make(spark, players=[(1, None), (2, ""), (3, "Bo")])
    got = {(r["table_name"], r["column_name"]): r["null_values"] for r in Q.audit_not_null(w).collect()}
    assert got[("dim_player", "player_name")] == 1


def test_foreign_key_audit_ignores_nulls(spark):
    w = make(spark, matches=[(100, 2016, D, "T", 1, 99, None, None, 5, "runs", 5, None)])
    got = {r["column_name"]: r["unresolved"] for r in Q.audit_foreign_keys(w).collect()
           if r["table_name"] == "dim_match"}
    assert got == {"team1_id": 0, "team2_id": 1, "toss_winner_id": 0, "winner_id": 0, "venue_id": 1}
    assert len(Q.audit_violations(w)) == 2


def test_all_checks_of_a_stored_warehouse_read_the_fact_twice(spark, tmp_path):
    """A fact that breaks several rules at once, made up for the test; the expected figures are counted by hand."""
    facts = [(1, 100, 1, 0, 1, 1, 2, 1, 2, 4, 0, 4, False, None), (1, 999, 1, 0, 1, 7, None, 1, 99, 9, 0, 9, False, None),
             (None, None, 1, 0, 1, None, 2, None, 2, None, 0, 0, False, None)]
    w = make(spark, facts=facts, venues=[])
    w.fact_deliveries.write.parquet(str(tmp_path / "fact"))
    stored = Warehouse(**w.tables() | {"fact_deliveries": spark.read.parquet(str(tmp_path / "fact"))})
    checked = Q.validate_warehouse(stored)
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan parquet" in line for line in plan.splitlines()) == 2
    got = {r.check_name: r.value for r in checked.collect()}
    assert len(got) == 27
    assert {name: n for name, n in got.items() if n and not name.endswith(("_empty", "_count"))} == {
        "check_orphan_match": 2, "check_orphan_batsman": 2, "check_null_batsman": 1, "check_null_bowler": 1,
        "check_runs_range": 1, "primary_key fact_deliveries.id": 2, "foreign_key fact_deliveries.match_id": 1,
        "foreign_key fact_deliveries.batsman_id": 1, "foreign_key fact_deliveries.bowling_team_id": 1,
        "foreign_key dim_match.venue_id": 17}
